"""Failed payment messages: another try, an incident for people, or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pesaflow.sources.tables import read_table_stream

KNOWN_REASONS = ("invalid_signature", "invalid_format", "duplicate_transaction", "database_error", "validation_error",
                 "unknown_error", "timeout", "region_mapping_failed")


def routed(failures: DataFrame) -> DataFrame:
    """The failed messages with their ``route``. Entries without a message id or a known reason go
    to 'quarantine', recoverable ones with tries left to 'retry' with the try counted, and the rest
    to 'incident'. Missing counts mean no try so far and three allowed; messages count as
    recoverable unless marked otherwise."""
    tries = F.coalesce("retry_count", F.lit(0))
    usable = F.col("message_id").isNotNull() & F.coalesce(F.col("failure_reason").isin(*KNOWN_REASONS), F.lit(False))
    again = F.coalesce("is_recoverable", F.lit(True)) & (tries < F.coalesce("max_retries", F.lit(3)))
    route = F.when(~usable, "quarantine").when(again, "retry").otherwise("incident")
    return failures.withColumn("route", route).withColumn(
        "retry_count", tries + F.when(F.col("route") == "retry", 1).otherwise(0))


def start_failure_routing(spark: SparkSession, source_base: str, target: str, checkpoint: str,
                          available_now: bool = True, processing_time: str = "30 seconds") -> StreamingQuery:
    """Route the stream of ``failed_messages`` into one Parquet table per route under ``target``,
    with payloads. Each is a partition of the whole, so one pass writes all three, and the file
    sink's log makes a restart neither lose nor repeat an entry."""
    writer = (routed(read_table_stream(spark, source_base, "failed_messages")).writeStream.format("parquet")
              .partitionBy("route").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(target)


def read_routed(spark: SparkSession, target: str, route: str | None = None) -> DataFrame:
    """All routed entries, or the table of one route."""
    entries = spark.read.parquet(target)
    return entries if route is None else entries.where(F.col("route") == route)


FAILURE_ROUTES_SQL = """
WITH f AS (
  SELECT entry_id, message_id, failure_reason, coalesce(retry_count, 0) AS tries, coalesce(max_retries, 3) AS allowed,
    coalesce(is_recoverable, true) AS recoverable
  FROM failed_messages),
r AS (
  SELECT *, CASE WHEN message_id IS NULL OR failure_reason IS NULL OR failure_reason NOT IN (
      'invalid_signature', 'invalid_format', 'duplicate_transaction', 'database_error', 'validation_error',
      'unknown_error', 'timeout', 'region_mapping_failed') THEN 'quarantine'
    WHEN recoverable AND tries < allowed THEN 'retry' ELSE 'incident' END AS route FROM f)
SELECT entry_id, message_id, failure_reason, route, CAST(tries + (route = 'retry')::INT AS INTEGER) AS retry_count FROM r
"""
