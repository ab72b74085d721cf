"""Bank-return jobs over ``bank_returns``: ratios, restatements and sector views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import banking as B
from pesaflow.operators import statements
from pesaflow.sources.sinks import rebuild_mart
from pesaflow.sources.tables import read_table


def returns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bank_returns")


def latest(spark: SparkSession, base: str) -> DataFrame:
    return B.latest_returns(returns(spark, base))


def latest_returns(spark, base):
    return latest(spark, base)


def profitability(spark, base):
    return B.profitability(returns(spark, base))


def asset_quality(spark, base):
    return B.asset_quality(returns(spark, base))


def capital_adequacy(spark, base):
    return B.capital_adequacy(returns(spark, base))


def efficiency_ratio(spark, base):
    return B.efficiency_ratio(returns(spark, base))


def bank_ratios(spark, base):
    return B.bank_ratios(returns(spark, base))


def profit_growth(spark, base):
    return B.profit_growth(returns(spark, base))


def sector_consolidation(spark, base):
    return B.sector_consolidation(latest(spark, base))


def bank_contribution(spark, base):
    return B.bank_contribution(latest(spark, base))


def peer_ranking(spark, base):
    return B.peer_ranking(latest(spark, base))


def bank_sector_kpis(spark, base):
    """Rebuild the bank KPI mart in full and return it as written."""
    return rebuild_mart(spark, B.bank_sector_kpis(returns(spark, base)), "bank_sector_kpis",
                        sort_by=["bank_id", "year"])


def latest_year_headline(spark, base):
    return B.latest_year_headline(B.bank_sector_kpis(returns(spark, base)))


def statement_lines(spark, base):
    return statements.statement_lines(read_table(spark, base, "statement_cells"))


def published_metrics(spark, base):
    return statements.published_metrics(statement_lines(spark, base))


def npl_reconciliation(spark, base):
    returned = B.returned_npl(read_table(spark, base, "bank_returns"))
    return B.reconcile_npl(returned, B.published_npl(statement_lines(spark, base)))
