"""Streaming jobs run to completion over the tables present now (``availableNow``).

Each run gets fresh folders under the storage root for its tables and
checkpoints; the returned DataFrame is the sink table as it stands afterwards.
On a cluster the same ``start_*`` functions run continuously with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pesaflow.operators import quality as Q
from pesaflow.session import new_location
from pesaflow.sources.sinks import exists
from pesaflow.sources.tables import read_table
from pesaflow.streaming import failures as F
from pesaflow.streaming import payments as S
from pesaflow.streaming.tables import read_appended, read_latest


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def run_ingest(spark: SparkSession, base: str) -> str:
    """Stream the landed messages into a new staged payments table; returns its path."""
    root = new_location(spark, "streams/payment_ingest")
    target = f"{root}/staged"
    _finish(S.start_payment_ingest(spark, base, target, f"{root}/_checkpoint"))
    if not exists(spark, target):
        spark.createDataFrame([], S.STAGED_SCHEMA).write.parquet(target)  # A stream can't start on a missing folder.
    return target


def payment_stream_ingest(spark, base):
    return S.read_staged(spark, run_ingest(spark, base))


def raw_vs_staged_hourly(spark, base):
    return Q.raw_vs_staged_hourly(read_table(spark, base, "payment_events"), payment_stream_ingest(spark, base))


def stream_window_volumes(spark, base):
    staged = run_ingest(spark, base)
    root = new_location(spark, "streams/minute_volumes")
    _finish(S.start_minute_volumes(spark, staged, f"{root}/table", f"{root}/_checkpoint"))
    return read_latest(spark, f"{root}/table", ["window_start"], S.MINUTE_SCHEMA)


def stream_velocity(spark, base):
    staged = run_ingest(spark, base)
    root = new_location(spark, "streams/velocity")
    _finish(S.start_velocity_alerts(spark, staged, f"{root}/alerts", f"{root}/_checkpoint"))
    return read_appended(spark, f"{root}/alerts", S.VELOCITY_SCHEMA)


def stream_first_alert(spark, base):
    staged = run_ingest(spark, base)
    root = new_location(spark, "streams/first_alerts")
    _finish(S.start_first_alerts(spark, staged, f"{root}/alerts", f"{root}/_checkpoint"))
    return read_appended(spark, f"{root}/alerts", S.FIRST_ALERT_SCHEMA)


def stk_payment_status(spark, base):
    root = new_location(spark, "streams/prompt_status")
    _finish(S.start_prompt_status(spark, base, f"{root}/table", f"{root}/_checkpoint"))
    return read_latest(spark, f"{root}/table", ["checkout_request_id"], S.STATUS_SCHEMA)


def stream_confirm_upsert(spark, base):
    """The payment status register kept by the message stream, as it stands after the run."""
    root = new_location(spark, "streams/status_register")
    _finish(S.start_status_register(spark, base, f"{root}/table", f"{root}/_checkpoint"))
    return read_latest(spark, f"{root}/table", ["transaction_id"], S.STATUS_REGISTER_SCHEMA)


def stream_publish(spark, base):
    """Republish the landed messages as keyed envelopes (JSON-lines sink here; Kafka on
    a cluster with a broker) and return the published records."""
    from pesaflow.sources.tables import read_table_stream
    from pesaflow.streaming import publish as PB
    root = new_location(spark, "streams/publish")
    events = read_table_stream(spark, base, "payment_events")
    _finish(PB.publish_transactions(spark, events, f"{root}/_checkpoint", f"{root}/sink"))
    return spark.read.schema("key string, value string, topic string").json(f"{root}/sink")


def dead_letter_routing(spark, base):
    """Send failed messages to another try, to an incident or to quarantine, and return the routes."""
    root = new_location(spark, "streams/failures")
    _finish(F.start_failure_routing(spark, base, f"{root}/routed", f"{root}/_checkpoint"))
    return F.read_routed(spark, f"{root}/routed").select(
        "entry_id", "message_id", "failure_reason", "route", "retry_count")
