"""Streaming payment jobs.

``start_payment_ingest`` turns landed messages into the staged payments table: parse, keep the
first delivery of each transaction id (across batches too) and append. The other jobs read that
staged table, or the landed ones, as a stream:

* per-minute volumes, kept current however late a payment arrives;
* velocity alerts, each judged against only the payments that arrived before it;
* first fraud alerts, one per customer, from running per-customer state;
* the payment status register, and payment-prompt status from requests and callbacks.

What a job must remember is streaming state, kept under the checkpoint folder that the caller
gives. So a batch reads no stored table, its work follows its own size, and a restart resumes
from the last committed batch. Sinks add every batch once (see ``streaming.tables``).
Payments are judged in order of arrival, so files must land in that order.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pesaflow.operators.payments import DEFAULT_EVENT_TYPE, INGEST_COLUMNS, ingest_rows, merge_status, status_messages
from pesaflow.operators.stk import parse_callbacks, prompt_status
from pesaflow.sources.tables import MONEY, read_table_stream
from pesaflow.streaming.tables import batch_writer, read_appended

STAGED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("amount", MONEY), T.StructField("transaction_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("short_code", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("account_reference", T.StringType())])

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare_state_store(spark: SparkSession) -> None:
    """Large keyed state belongs in RocksDB rather than the JVM heap; set only when unset."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, _ROCKSDB)


def _start(rows: DataFrame, mode: str, target: str, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Write a stream to the table ``target``, what is there now or without end."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(batch_writer(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    return writer.start()


def new_transactions(rows: DataFrame) -> DataFrame:
    """The first delivery of every transaction id that no earlier batch held.

    ``current_timestamp`` is the same within a batch and grows from one to the next, so an id
    is new if it was first seen when it was last seen. State holds one row per id for ever, as a
    redelivery may come at any time.
    """
    row = F.struct("received_at", "message_id", *(c for c in INGEST_COLUMNS if c not in ("received_at", "transaction_id")))
    seen = (rows.where(F.col("transaction_id").isNotNull()).withColumn("now", F.current_timestamp())
            .groupBy("transaction_id").agg(F.min(row).alias("first"), F.min("now").alias("since"), F.max("now").alias("until")))
    return seen.where("since = until").select("transaction_id", "first.*").select(*INGEST_COLUMNS)


def start_payment_ingest(spark: SparkSession, source_base: str, target: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream ``payment_events`` into the staged payments table at ``target``."""
    _prepare_state_store(spark)
    events = read_table_stream(spark, source_base, "payment_events", max_files_per_trigger)
    return _start(new_transactions(ingest_rows(events)), "update", target, checkpoint, available_now, processing_time)


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    return read_appended(spark, target, STAGED_SCHEMA)


def confirmed(staged: DataFrame) -> DataFrame:
    """The payments of the staged table (confirmations with phone and amount), keeping
    their arrival time."""
    return staged.where((F.col("event_type") == DEFAULT_EVENT_TYPE) & F.col("phone").isNotNull()
                        & F.col("amount").isNotNull())


def staged_stream(spark: SparkSession, target: str) -> DataFrame:
    """The staged payments table as a stream of payments."""
    return confirmed(spark.readStream.schema(STAGED_SCHEMA).parquet(target))


# ---------------------------------------------------------------- per-minute volumes

MINUTE_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("payments", T.LongType()), T.StructField("total", MONEY),
                              T.StructField("customers", T.LongType())])


def start_minute_volumes(spark: SparkSession, staged_target: str, table: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Count, value and distinct customers per minute of transaction time. A batch adds the new
    figures of the minutes that it changes (``read_latest`` by ``window_start`` gives the
    current ones), however late its payments arrive. There is no watermark: one would drop late
    payments, and a single payment dated in the future would make it drop all others.

    Distinct customers must be exact, which a streaming ``countDistinct`` cannot give;
    each minute's state holds the set of its payers instead, so state grows with the
    payers of a minute, not with the stream.
    """
    _prepare_state_store(spark)
    payments = staged_stream(spark, staged_target).where(F.col("transaction_time").isNotNull())
    minutes = (payments.groupBy(F.window("transaction_time", "1 minute").alias("w"))
               .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"),
                    F.size(F.collect_set("phone")).cast("bigint").alias("customers"))
               .select(F.col("w.start").alias("window_start"), "payments", F.col("total").cast(MONEY).alias("total"), "customers"))
    return _start(minutes, "update", table, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- velocity as payments arrive

VELOCITY_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("transaction_time", T.TimestampType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("n", T.LongType()), T.StructField("score", T.DoubleType())])


def arriving_alerts(payments: DataFrame, minutes: int = 30, threshold: int = 5) -> DataFrame:
    """Payments that are at least the ``threshold``-th of their phone within the trailing
    ``minutes`` of transaction time, counting only those that arrived no later.

    Time is cut into spans of that length. State holds the payments of a phone and span, and
    each payment also enters the next span, so the group in which a payment is judged holds all
    that it looks back on. A phone's payments are spread over one small group per span, and a
    batch touches the groups of its own payments alone.
    """
    span = minutes * 60
    at = F.unix_micros("transaction_time")
    place = F.floor(at / (span * 1_000_000))
    seen = (payments.where(F.col("transaction_time").isNotNull())
            .select("phone", F.struct(at.alias("at"), "received_at", "transaction_id", F.current_timestamp().alias("now")).alias("payment"),
                    place.alias("home"), F.explode(F.array(place, place + 1)).alias("span"))
            .groupBy("phone", "span").agg(F.collect_list(F.struct("payment", (F.col("home") == F.col("span")).alias("judged"))).alias("all"),
                                          F.max("payment.now").alias("now")))
    new = F.filter("all", lambda p: p["judged"] & (p["payment"]["now"] == F.col("now")))

    def before(p):
        """How many of the group lie in the payment's time window and came no later."""
        arrival = lambda x: F.struct(x["received_at"], x["transaction_id"])
        return F.size(F.filter("all", lambda other: other["payment"]["at"].between(p["at"] - span * 1_000_000, p["at"])
                               & (arrival(other["payment"]) <= arrival(p))))

    judged = seen.select("phone", F.explode(F.transform(new, lambda p: F.struct(
        p["payment"].alias("payment"), before(p["payment"]).cast("long").alias("n")))).alias("found")).where(F.col("found.n") >= threshold)
    return judged.select("found.payment.transaction_id", "phone", F.timestamp_micros("found.payment.at").alias("transaction_time"),
                         F.col("found.payment.received_at").alias("arrived_at"), "found.n",
                         F.least(F.lit(100.0), 10.0 * F.col("found.n")).alias("score"))


def start_velocity_alerts(spark: SparkSession, staged_target: str, alerts_target: str, checkpoint: str,
                          minutes: int = 30, threshold: int = 5, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Judge each newly staged payment against those received before it and append its alert once."""
    _prepare_state_store(spark)
    alerts = arriving_alerts(staged_stream(spark, staged_target), minutes, threshold)
    return _start(alerts, "update", alerts_target, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- first fraud alert per customer

FIRST_ALERT_SCHEMA = T.StructType([
    T.StructField("phone", T.StringType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("alerted_at", T.TimestampType()), T.StructField("score", T.DoubleType()),
    T.StructField("payments", T.LongType())])
# Customers lie in so many groups by hash. One call and one state row for each customer take far longer than the rule.
CUSTOMER_GROUPS = 1 << 11
_CUSTOMERS = {"payments": 0, "max_cents": -(1 << 62), "total_cents": 0, "alerted": False}  # with the figures of a new customer


def rule_scores(payments: np.ndarray, max_cents: np.ndarray, total_cents: np.ndarray) -> np.ndarray:
    """The customer fraud-score rule on running figures (amounts in cents)."""
    return np.select([(payments >= 10) & (max_cents >= 5_000_000), max_cents >= 10_000_000, total_cents >= 25_000_000], [0.9, 0.7, 0.6], 0.1)


def _first_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """First alerts of a group of customers. State is a table of their figures so far, by phone."""
    known = pd.read_feather(io.BytesIO(state.get[0])).set_index("phone") if state.exists else pd.DataFrame(_CUSTOMERS, index=pd.Index([], name="phone"))
    rows = pd.concat(list(batches)).sort_values(["received_at", "transaction_id"], ignore_index=True)
    at = known.index.get_indexer(rows["phone"])  # -1, and so the last value, for a new customer
    payments, max_cents, total_cents, alerted = (np.append(known[name].to_numpy(type(new)), new)[at] for name, new in _CUSTOMERS.items())
    cents = rows.groupby("phone", sort=False)["cents"]
    rows["payments"] = payments + cents.cumcount() + 1
    rows["max_cents"] = np.maximum(max_cents, cents.cummax())
    rows["total_cents"] = total_cents + cents.cumsum()
    rows["score"] = rule_scores(rows["payments"], rows["max_cents"], rows["total_cents"])
    hits = rows[(rows["score"] >= 0.7) & ~alerted].drop_duplicates("phone")
    rows["alerted"] = alerted | rows["phone"].isin(hits["phone"])
    latest = rows.drop_duplicates("phone", keep="last").set_index("phone")[list(_CUSTOMERS)]
    table = io.BytesIO()
    pd.concat([known[~known.index.isin(latest.index)], latest]).reset_index().to_feather(table)
    state.update((table.getvalue(),))
    if len(hits):
        yield hits.rename(columns={"received_at": "alerted_at"})[FIRST_ALERT_SCHEMA.names]


def start_first_alerts(spark: SparkSession, staged_target: str, alerts_target: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep running count, largest and total per customer; emit the payment that first
    lifts the rule score to 0.7, once per customer, even across restarts."""
    _prepare_state_store(spark)
    payments = staged_stream(spark, staged_target).select(
        "phone", "transaction_id", "received_at", (F.col("amount") * 100).cast("bigint").alias("cents"),
        F.pmod(F.xxhash64("phone"), F.lit(CUSTOMER_GROUPS)).alias("customers"))
    alerts = payments.groupBy("customers").applyInPandasWithState(
        _first_alerts, FIRST_ALERT_SCHEMA, "figures binary", "append", GroupStateTimeout.NoTimeout)
    return _start(alerts, "append", alerts_target, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- payment status register

STATUS_REGISTER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("phone_number", T.StringType()), T.StructField("amount", MONEY),
    T.StructField("account_reference", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("api_response", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType())])


def start_status_register(spark: SparkSession, source_base: str, table: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the payment status register current from the landed message stream. State holds the
    first and the latest message of every transaction, from which its row follows; a batch adds
    the rows that it changes (``read_latest`` by ``transaction_id`` gives the register)."""
    _prepare_state_store(spark)
    messages = status_messages(read_table_stream(spark, source_base, "payment_events", max_files_per_trigger))
    register = merge_status(None, messages).select(*STATUS_REGISTER_SCHEMA.fieldNames())
    return _start(register, "update", table, checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- payment-prompt status

STATUS_SCHEMA = T.StructType([
    T.StructField("checkout_request_id", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("amount", MONEY), T.StructField("account_reference", T.StringType()),
    T.StructField("initiated_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("result_code", T.IntegerType()), T.StructField("callback_count", T.LongType()),
    T.StructField("last_callback_at", T.TimestampType()), T.StructField("receipt", T.StringType())])


def start_prompt_status(spark: SparkSession, source_base: str, table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Read prompts and callbacks as two streams and keep the request, the number of callbacks and
    the latest one (by arrival, then id) of every checkout; a batch adds the rows that it changes."""
    _prepare_state_store(spark)
    status = prompt_status(read_table_stream(spark, source_base, "stk_requests"), parse_callbacks(read_table_stream(spark, source_base, "stk_callbacks")))
    return _start(status.select(*STATUS_SCHEMA.fieldNames()), "update", table, checkpoint, available_now, processing_time)
