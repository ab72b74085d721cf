"""Raw-data hygiene jobs: phone cleaning, redaction, encryption, validation, rules and freshness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import payments as P
from pesaflow.operators import quality as Q
from pesaflow.operators import requests
from pesaflow.session import new_location
from pesaflow.sources.sinks import incremental_append, read_mart, write_mart
from pesaflow.sources.tables import SCHEMAS, read_table
from pesaflow.operators.payments import ts_lit

KEY_SETTING = "pesaflow.protect.key"


def events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payment_events")


def normalize_phones(spark, base):
    return Q.normalize_phones(events(spark, base))


def redact_payloads(spark, base):
    return Q.redact_payloads(events(spark, base))


def encryption_key(spark: SparkSession) -> str:
    """The phone key from the session setting; a session without one gets a fresh random
    key, kept in the session so the same session can reveal what it protected."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = os.urandom(16).hex()
        spark.conf.set(KEY_SETTING, key)
    return key


def protect_columns(spark, base):
    return Q.protect_columns(events(spark, base), encryption_key(spark))


def payment_dead_letters(spark, base):
    """Validate every message, write rejects to a dead-letter table and accepted messages
    to an accepted table, and return the dead letters as written."""
    validated = Q.validate_messages(events(spark, base)).persist()
    letters = Q.dead_letters(validated)
    dl_path = write_mart(letters, new_location(spark, "dead_letters/payment_events"))
    write_mart(Q.accepted_messages(validated), new_location(spark, "accepted/payment_events"))
    validated.unpersist()
    return read_mart(spark, dl_path, letters)


def dead_letter_stats(spark, base):
    return Q.dead_letter_stats(Q.validate_messages(events(spark, base)))


def check_constraints(spark, base):
    return Q.check_constraints(events(spark, base))


def freshness(spark, base):
    tables = {name: read_table(spark, base, name) for name, _ in Q.FRESHNESS_SOURCES}
    return Q.freshness(tables)


def duplicate_ids(spark, base):
    return Q.duplicate_ids(events(spark, base))


def completeness(spark, base):
    return Q.completeness(events(spark, base))


def volume_deviation(spark, base):
    return Q.volume_deviation(P.staged_from_events(events(spark, base)))


def callback_signature_audit(spark, base):
    return Q.callback_signature_audit(read_table(spark, base, "stk_callbacks"))


def incremental_payment_append(spark, base, cutoff: str = "2024-04-01 00:00:00"):
    """Seed a raw target with the messages received before ``cutoff``, then append the
    whole table to it incrementally; returns the final target."""
    ev = events(spark, base)
    target = new_location(spark, "raw/payment_events")
    ev.where(ev["received_at"] < ts_lit(cutoff)).write.mode("overwrite").parquet(target)
    incremental_append(spark, target, ev, "received_at")
    return spark.read.schema(SCHEMAS["payment_events"]).parquet(target)


def rate_limit_audit(spark, base):
    return requests.rate_limit_audit(read_table(spark, base, "request_log"))
