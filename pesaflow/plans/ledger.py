"""Bank-ledger jobs over ``bank_ledger``: activity, currency, AML and credit scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import ledger as L
from pesaflow.sources.tables import read_table


def ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bank_ledger")


def account_activity(spark, base):
    return L.account_activity(ledger(spark, base))


def fx_normalize(spark, base):
    return L.fx_normalize(ledger(spark, base))


def structuring_count_rule(spark, base):
    return L.structuring_count_rule(ledger(spark, base))


def pep_high_value_rule(spark, base):
    return L.pep_high_value_rule(ledger(spark, base))


def aml_alert_queue(spark, base):
    return L.aml_alert_queue(ledger(spark, base))


def structured_deposits(spark, base):
    return L.structured_deposits(ledger(spark, base))


def rapid_cycles(spark, base):
    return L.rapid_cycles(ledger(spark, base))


def aml_risk_profile(spark, base):
    return L.aml_risk_profile(ledger(spark, base))


def cashflow_credit_score(spark, base):
    return L.cashflow_credit_score(ledger(spark, base))


def account_limit_alerts(spark, base):
    return L.account_limit_alerts(ledger(spark, base))
