"""Tables that streams write: a folder of Parquet files for every micro-batch.

A batch adds its folder and touches nothing else, so its work follows its own size. A batch that
runs again after a crash finds its folder complete and leaves it, so that readers, other streams
among them, see its rows once. Tables of changing rows keep every version; ``read_latest`` gives
the newest of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesaflow.sources.sinks import exists

BATCH = "batch"


def batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """What ``foreachBatch`` calls to add each batch's rows to the table once."""
    def write(rows: DataFrame, batch_id: int) -> None:
        folder = f"{target}/{BATCH}={batch_id}"
        if not exists(rows.sparkSession, f"{folder}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(folder)
    return write


def read_appended(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All rows that the batches added."""
    if not exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def read_latest(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row of every key."""
    if not exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(target)
    others = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("row"))
    return latest.select(*(c if c in keys else F.col(f"row.{c}").alias(c) for c in schema.fieldNames()))
