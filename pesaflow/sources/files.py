"""Loads from delimited files and reads with a fallback.

Raw extracts often arrive as headed CSV files. ``csv_full_load`` reads them with
a declared schema (no inference pass over the data) and replaces the raw table
in one write; ``table_scan_with_fallback`` reads a table and falls back to its
CSV snapshot, then to an empty frame, so a dashboard query never fails for a
missing source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


# Text comes back as it was written: an unquoted empty field is null and a quoted one '', quotes are
# doubled, and padding and line breaks stay. Used for reading and writing.
EMPTY = "\ue000"  # Stands for '' while Spark reads, since it would take that for null. No text consists of this private character.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV with a declared schema; malformed fields become null rather than
    failing the load."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, emptyValue=EMPTY, mode="PERMISSIVE").csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.replace(EMPTY, "", texts) if texts else rows


def csv_full_load(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Replace the raw table at ``target`` with the rows of the CSV files at ``path``
    and return the table as written."""
    read_csv(spark, path, schema).write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def table_scan_with_fallback(spark: SparkSession, table_path: str, snapshot_path: str | None,
                             schema: T.StructType) -> DataFrame:
    """The Parquet table at ``table_path``; if it cannot be read, its headed CSV snapshot;
    if that fails too, an empty frame with ``schema``."""
    try:
        df = spark.read.schema(schema).parquet(table_path)
        df.limit(1).collect()  # force the listing now, so a missing table falls back here
        return df
    except AnalysisException:
        pass
    if snapshot_path:
        try:
            df = read_csv(spark, snapshot_path, schema)
            df.limit(1).collect()
            return df
        except AnalysisException:
            pass
    return spark.createDataFrame([], schema)


def latest_year_benchmark(spark: SparkSession, path: str, usd_rate: float = 130.0) -> DataFrame:
    """World import benchmarks from a trade-statistics export: a preamble, then a headed
    CSV table with 'Code', 'Product label' and one 'Value in <year>' column per year (in
    thousand USD). Keeps the last year's column as million KES (at ``usd_rate``), with
    duty at 25% of value, origin 'World', volume 0 and risk 5."""
    import csv

    lines = spark.read.text(path).withColumn("_i", F.monotonically_increasing_id())
    is_header = F.regexp_replace(F.col("value"), '"', "").startswith("Code,")
    header = lines.where(is_header).orderBy("_i").first()  # one line of column names
    if header is None:
        raise ValueError(f"no 'Code' header line in {path}")
    names = next(csv.reader([header.value]))
    value_cols = [n for n in names if "Value in" in n]
    if not value_cols:
        raise ValueError(f"no 'Value in <year>' column in {path}")
    latest = value_cols[-1]
    year = int(latest.split()[-1])
    fields = [f"c{i}" for i in range(len(names))]
    row = F.from_csv(F.col("value"), ", ".join(f"{f} string" for f in fields))
    body = lines.where(F.col("_i") > header._i).select(row.alias("r"))
    value = F.regexp_replace(F.col(f"r.{fields[names.index(latest)]}"), ",", "").try_cast("double") * 1000 * usd_rate / 1e6
    return body.select(
        F.col(f"r.{fields[names.index('Code')]}").alias("hs_code"),
        F.col(f"r.{fields[names.index('Product label')]}").alias("commodity"),
        F.lit("World").alias("origin_country"), F.lit(year).alias("year"), F.lit(0.0).alias("volume_tons"),
        value.alias("value_m_kes"), (value * 0.25).alias("duty_m_kes"), F.lit(5.0).alias("risk_score")
    ).where(F.col("hs_code").isNotNull() & (F.col("hs_code") != ""))
