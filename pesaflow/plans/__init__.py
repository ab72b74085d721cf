"""Jobs: each takes a SparkSession and the folder holding the landed tables,
reads what it needs and returns the report as a DataFrame."""
