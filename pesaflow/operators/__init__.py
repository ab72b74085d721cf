"""Domain operators: DataFrames in, DataFrame out, parameters with the domain's defaults."""
