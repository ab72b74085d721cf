"""Payment events and fraud alerts republished as keyed message envelopes.

An envelope is a ``(key, value, topic)`` row: the value is the event as JSON,
the key the payer's phone, so a partitioned log keeps each payer's events in
order. The same frame feeds Spark's Kafka sink (``format="kafka"``), or a
JSON-lines folder where no broker is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pesaflow.operators.payments import PAYLOAD_SCHEMA, resolved_event_type

TRANSACTIONS_TOPIC = "mpesa-transactions"
ALERTS_TOPIC = "fraud-alerts"


def transaction_envelopes(events: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """One envelope per landed message: event type, ids, phone, amount as text, account
    reference (AccountReference, else BillRefNumber), event and arrival times, source,
    and the original payload under ``data`` (null when it is not JSON)."""
    parsed = events.withColumn("p", F.from_json(F.col("payload"), PAYLOAD_SCHEMA))
    parsed = parsed.withColumn("_event_type", resolved_event_type(parsed))
    phone = F.coalesce(F.col("p.MSISDN"), F.col("phone_number"))
    value = F.to_json(F.struct(
        F.col("_event_type").alias("event_type"),
        F.coalesce(F.col("p.TransID"), F.col("transaction_id")).alias("transaction_id"),
        phone.alias("phone_number"),
        F.coalesce(F.col("p.TransAmount"), F.col("amount").cast("string")).alias("amount"),
        F.coalesce(F.col("p.AccountReference"), F.col("p.BillRefNumber")).alias("account_reference"),
        F.col("p.TransTime").alias("transaction_time"),
        F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("received_at"),
        F.col("source"),
        F.try_parse_json(F.col("payload")).alias("data")))
    return parsed.select(phone.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def alert_envelopes(alerts: DataFrame, severity: str = "medium", key_col: str = "phone",
                    topic: str = ALERTS_TOPIC) -> DataFrame:
    """One envelope per alert row: alert type, severity, detection time (the alert's
    own ``alerted_at`` when it has one) and the whole alert row under ``alert_data``."""
    detected = F.col("alerted_at") if "alerted_at" in alerts.columns else F.current_timestamp()
    value = F.to_json(F.struct(F.lit("fraud_detection").alias("alert_type"), F.lit(severity).alias("severity"),
                               F.date_format(detected, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("detected_at"),
                               F.struct(*alerts.columns).alias("alert_data")))
    return alerts.select(F.col(key_col).cast("string").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def start_publish(envelopes: DataFrame, checkpoint: str, sink: str, fmt: str = "json",
                  options: dict[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Write a stream of envelopes to Kafka (``fmt='kafka'``, ``sink`` the bootstrap
    servers) or as JSON lines under the folder ``sink``."""
    w = envelopes.writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        w = w.format("kafka").option("kafka.bootstrap.servers", sink)
    else:
        w = w.format(fmt).option("path", sink)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def publish_transactions(spark: SparkSession, events_stream: DataFrame, checkpoint: str, sink: str,
                         fmt: str = "json") -> StreamingQuery:
    return start_publish(transaction_envelopes(events_stream), checkpoint, sink, fmt)
