"""Declared schemas of the landed tables and a reader that applies them.

Each table is stored as Parquet, one folder or file per table under a base
path. Timestamps are UTC instants; reading them as ``timestamp`` keeps them
instants whatever the writer's time-zone flag said. Money is decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pesaflow.session import prepare

MONEY = T.DecimalType(18, 2)
_S, _L, _I, _D, _TS, _DT, _B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
    T.TimestampType(), T.DateType(), T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])

SUBSCRIPTION = _schema(("product", _S), ("started_on", _DT), ("ended_on", _DT))
REMITTANCE = _schema(
    ("transfer_id", _L), ("sent_on", _DT), ("sender_country", _S), ("amount_usd", MONEY), ("transfer_fee_usd", MONEY),
    ("exchange_rate", _D))

SCHEMAS: dict[str, T.StructType] = {
    "payment_events": _schema(
        ("message_id", _L), ("received_at", _TS), ("source", _S), ("event_type", _S),
        ("transaction_id", _S), ("phone_number", _S), ("amount", MONEY), ("short_code", _S),
        ("transaction_time", _TS), ("payload", _S)),
    "wallet_transfers": _schema(
        ("txn_id", _L), ("ts", _TS), ("sender_id", _S), ("receiver_id", _S), ("amount", MONEY),
        ("txn_type", _S), ("channel", _S), ("county", _S), ("sim_swap_days", _I),
        ("is_fraud", _I), ("ingested_at", _TS)),
    "bank_ledger": _schema(
        ("entry_id", _L), ("bank_id", _S), ("account_id", _S), ("booked_at", _TS), ("txn_type", _S),
        ("amount", MONEY), ("currency", _S), ("description", _S), ("status", _S), ("country", _S),
        ("is_pep", _B)),
    "agent_updates": _schema(
        ("agent_id", _L), ("agent_name", _S), ("latitude", _D), ("longitude", _D), ("county", _S),
        ("constituency", _S), ("ward", _S), ("agent_type", _S), ("float_balance", MONEY),
        ("txns_today", _I), ("monthly_volume", MONEY), ("last_transaction_date", _DT),
        ("status", _S), ("is_active", _B), ("extracted_at", _TS)),
    "wards": _schema(
        ("ward_code", _S), ("county", _S), ("constituency", _S), ("ward_name", _S),
        ("geom", T.ArrayType(T.ArrayType(POINT)))),
    "credit_advances": _schema(
        ("advance_id", _L), ("customer_phone", _S), ("credit_amount", MONEY),
        ("interest_charged", MONEY), ("transaction_time", _TS), ("customer_rating", _I),
        ("previous_credit_count", _I), ("days_since_last_credit", _I)),
    "stk_requests": _schema(
        ("checkout_request_id", _S), ("merchant_request_id", _S), ("phone", _S), ("amount", MONEY),
        ("account_reference", _S), ("description", _S), ("initiated_at", _TS)),
    "stk_callbacks": _schema(
        ("callback_id", _L), ("received_at", _TS), ("body", _S), ("signature", _S)),
    "customs_declarations": _schema(
        ("declaration_id", _L), ("declared_on", _DT), ("hs_code", _S), ("commodity", _S),
        ("origin_country", _S), ("importer_pin", _S), ("weight_kg", _D),
        ("declared_value_kes", MONEY), ("duty_kes", MONEY), ("risk_score", _D)),
    "bank_returns": _schema(
        ("bank_id", _S), ("bank_name", _S), ("tier", _S), ("year", _I), ("metric", _S),
        ("value", MONEY), ("reported_date", _DT)),
    "loan_book": _schema(
        ("product", _S), ("cohort_month", _S), ("observation_month", _S), ("month_offset", _I),
        ("amount_disbursed_m_kes", MONEY), ("amount_repaid_m_kes", MONEY),
        ("npl_amount_m_kes", MONEY), ("active_loans_count", _L)),
    "tax_collections": _schema(
        ("tax_head", _S), ("year", _I), ("month", _I), ("actual_m_kes", MONEY),
        ("target_m_kes", MONEY), ("reported_date", _DT)),
    "customer_records": _schema(
        ("customer_id", _L), ("phone", _S), ("pin", _S), ("county", _S), ("sector", _S), ("registered_on", _DT),
        ("is_active", _B), ("subscriptions", T.ArrayType(SUBSCRIPTION)), ("remittances", T.ArrayType(REMITTANCE))),
    "request_log": _schema(
        ("request_id", _L), ("received_at", _TS), ("route", _S), ("forwarded_for", _S), ("remote_addr", _S)),
    "failed_messages": _schema(
        ("entry_id", _L), ("failed_at", _TS), ("message_id", _S), ("original_topic", _S), ("failure_reason", _S),
        ("retry_count", _I), ("max_retries", _I), ("is_recoverable", _B), ("payload", _S)),
    "statement_cells": _schema(
        ("table_id", _L), ("bank_id", _S), ("year", _I), ("published_on", _DT), ("row_no", _I), ("col_no", _I),
        ("text", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table under ``base`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream: new files under its folder are new data.

    ``base`` may hold the table as ``<name>.parquet`` (a file or a folder of
    part files); the stream watches ``base`` filtered to that name.
    """
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
