"""Transfer jobs over ``wallet_transfers``: cleaning, volume and fraud marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import transfers as T
from pesaflow.sources.tables import read_table


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    return T.clean_transfers(read_table(spark, base, "wallet_transfers"))


def clean_transfers(spark, base):
    return cleaned(spark, base)


def volume_trend(spark, base):
    return T.volume_trend(cleaned(spark, base))


def county_performance(spark, base):
    return T.county_performance(cleaned(spark, base))


def channel_performance(spark, base):
    return T.channel_performance(cleaned(spark, base))


def fraud_by_time_bin(spark, base):
    return T.fraud_by_time_bin(cleaned(spark, base))


def fraud_by_hour_channel(spark, base):
    return T.fraud_by_hour_channel(cleaned(spark, base))


def amount_zscores(spark, base):
    return T.amount_zscores(cleaned(spark, base))


def fraud_by_county(spark, base):
    return T.fraud_by_county(cleaned(spark, base))


def fraud_money_trail(spark, base):
    return T.fraud_money_trail(cleaned(spark, base))
