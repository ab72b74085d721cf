"""Sinks: full mart rebuilds, append-only loads, keyed upserts and exports.

Plain Parquet has no transactions, so every rewrite goes to a new version
folder and readers switch to it afterwards; the folder being read is never
overwritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pesaflow.functions.columns import scalars
from pesaflow.session import new_location
from pesaflow.sources.files import CSV_OPTIONS


def write_mart(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               sort_by: Sequence[str] = ()) -> str:
    """Rebuild a mart in full at ``path`` (overwrite), partitioned by the given
    columns and sorted inside each file for tight Parquet statistics.

    A partitioned write is rebalanced on the partition columns first: adaptive
    execution gathers each partition value's rows into a few tasks (splitting a
    value too big for one), so every folder gets a few well-sized files instead
    of one small file from every task.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    keys = [*partition_by, *sort_by]
    if keys:
        writer_df = writer_df.sortWithinPartitions(*keys)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_mart(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written mart back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def rebuild_mart(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                 sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a fresh mart version under the storage root and return it as read back."""
    path = write_mart(df, new_location(spark, f"marts/{name}"), partition_by, sort_by)
    return read_mart(spark, path, df)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the storage root and read it back.

    Later steps that read the result several times (a cut-off over all rows and
    the rows themselves, say) then scan a file instead of recomputing the plan,
    and the lineage is cut, so a lost executor costs a re-read, not a rerun.
    """
    spark = df.sparkSession
    path = new_location(spark, f"work/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def incremental_append(spark: SparkSession, target_path: str, incoming: DataFrame, ts_col: str) -> int:
    """Append incoming rows strictly newer than the target's newest ``ts_col``.

    Rows equal to or older than that high-water mark are dropped, so running
    the same batch twice appends nothing the second time. An absent or empty
    target takes every row. Returns the number of rows appended.
    """
    if exists(spark, target_path):
        target = spark.read.schema(incoming.schema).parquet(target_path)
        mark = scalars(target.agg(F.max(ts_col).alias("mark")))["mark"]
        new_rows = incoming.where(mark.isNull() | (F.col(ts_col) > mark))
    else:
        new_rows = incoming
    new_rows = new_rows.persist()
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(target_path)
    new_rows.unpersist()
    return n


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last by ``order`` (rank-1 filter, cut per partition before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_by_key(spark: SparkSession, register_path: str | None, incoming: DataFrame,
                  keys: Sequence[str], order: Sequence[str], name: str = "register") -> str:
    """Merge ``incoming`` into a keyed register, last write (by ``order``) wins.

    The current register and the incoming rows are unioned and reduced to one
    row per key, so applying the same rows twice, or in any order, gives the
    same register. The result is written as a new version; the path returned
    replaces ``register_path``.
    """
    merged = incoming
    if register_path and exists(spark, register_path):
        current = spark.read.schema(incoming.schema).parquet(register_path)
        merged = current.unionByName(incoming)
    out = new_location(spark, f"registers/{name}")
    latest_per_key(merged, keys, order).write.mode("overwrite").parquet(out)
    return out


def replace_where(spark: SparkSession, target_path: str, incoming: DataFrame,
                  partition_by: Sequence[str]) -> str:
    """Replace only the partitions present in ``incoming`` (dynamic partition
    overwrite), so reloading one slice is idempotent."""
    (incoming.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(target_path))
    return target_path


def export_snapshot(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a mart as headed CSV or as JSON lines, in place of an earlier snapshot."""
    if fmt == "csv":
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unknown snapshot format {fmt!r}")
    return path


def same_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """One row: ``row_count`` of the first table, and whether both hold the same rows equally often (``restored``).

    Rows are counted with a sign for their table, so the tables are read once and never joined.
    """
    signed = one.withColumn("_sign", F.lit(1)).unionByName(other.withColumn("_sign", F.lit(-1)))
    left = signed.groupBy(*one.columns).agg(F.sum("_sign").alias("_left"), F.count_if(F.col("_sign") == 1).alias("_rows"))
    return left.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"), (F.count_if(F.col("_left") != 0) == 0).alias("restored"))
