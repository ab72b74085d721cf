"""Payment jobs over ``payment_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import payments as P
from pesaflow.sources.sinks import rebuild_mart
from pesaflow.sources.tables import read_table


def events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payment_events")


def staged(spark: SparkSession, base: str) -> DataFrame:
    return P.staged_from_events(events(spark, base))


def stage_payments(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base)


def daily_customer_payments(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the daily customer mart, partitioned by payment date, and return it."""
    mart = P.daily_customer_payments(staged(spark, base))
    return rebuild_mart(spark, mart, "daily_customer_payments", partition_by=["payment_date"],
                        sort_by=["phone"])


def hourly_volumes(spark, base):
    return P.hourly_volumes(staged(spark, base))


def account_daily_heatmap(spark, base):
    return P.account_daily_heatmap(staged(spark, base))


def payment_statistics(spark, base):
    return P.payment_statistics(staged(spark, base))


def customer_concentration(spark, base):
    return P.customer_concentration(staged(spark, base))


def customer_value_bands(spark, base):
    return P.customer_value_bands(staged(spark, base))


def payment_mix(spark, base):
    return P.payment_mix(staged(spark, base))


def amount_histogram(spark, base):
    return P.amount_histogram(staged(spark, base))


def weekday_patterns(spark, base):
    return P.weekday_patterns(staged(spark, base))


def regional_shares(spark, base):
    return P.regional_shares(staged(spark, base))


def merchant_segments(spark, base):
    return P.merchant_segments(staged(spark, base))


def top_customers(spark, base):
    return P.top_customers(staged(spark, base))


def top_merchants(spark, base):
    return P.top_merchants(staged(spark, base))


def payment_sequence(spark, base):
    return P.payment_sequence(staged(spark, base))


def approx_daily_payers(spark, base):
    return P.approx_daily_payers(staged(spark, base))


def high_velocity_customers(spark, base):
    return P.high_velocity_customers(staged(spark, base))


def latest_payments(spark, base):
    return P.latest_payments(staged(spark, base))


def payment_lookup(spark: SparkSession, base: str, transaction_id: str | None = None,
                   phone: str | None = "254700999001", first_date: str | None = "2024-02-01",
                   last_date: str | None = "2024-05-31") -> DataFrame:
    """Payments by transaction id, customer phone and date range, for customer support."""
    return P.find_payments(events(spark, base), transaction_id, phone, first_date, last_date)
