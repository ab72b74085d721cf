"""Banking-group views across subsidiaries: profit, consolidated metrics, intra-group
eliminations and regional customer engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pesaflow.functions.columns import pct
from pesaflow.operators.ledger import FX_RATES, KES_PER_USD
from pesaflow.sources.sinks import exists, latest_per_key, replace_where, written

# Metrics that are ratios: consolidation sums amounts only, ratios are recomputed from them.
RATIO_METRICS = ("npl_ratio_percent", "capital_ratio_percent", "roa_percent", "roe_percent", "nim_percentage",
                 "cost_to_income_percent")


def group_profit(subsidiaries: DataFrame) -> DataFrame:
    """Per period: group profit in USD and KES and the number of subsidiaries reporting."""
    return subsidiaries.groupBy("period").agg(
        F.sum("profit_usd").alias("total_profit_usd"), F.sum("profit_kes").alias("total_profit_kes"),
        F.countDistinct("subsidiary").alias("subsidiary_count"))


def consolidate_metrics(filings: DataFrame, ratio_metrics=RATIO_METRICS) -> DataFrame:
    """Per period and metric: the sum over subsidiaries of each metric present, taking
    each subsidiary's first filing (lowest ``filed_order``) for the period. Ratio metrics
    are not summed. ``filings`` has (subsidiary, period, filed_order, metrics map)."""
    first = filings.groupBy("subsidiary", "period").agg(F.min_by("metrics", "filed_order").alias("metrics"))
    values = first.select("subsidiary", "period", F.explode("metrics").alias("metric", "value"))
    return (values.where(~F.col("metric").isin(*ratio_metrics) & F.col("value").isNotNull())
            .groupBy("period", "metric").agg(F.sum("value").alias("value"),
                                             F.countDistinct("subsidiary").alias("subsidiaries")))


def intercompany_eliminations(transfers: DataFrame) -> DataFrame:
    """Intra-group amounts keyed ``<from>_<to>_<type>``, summed per key. They are a
    record for review; group totals are not reduced by them."""
    key = F.concat_ws("_", "from_subsidiary", "to_subsidiary", "transaction_type")
    return transfers.groupBy(key.alias("elimination_key")).agg(F.sum("amount").alias("amount"))


FILED_AMOUNTS = ("total_assets", "customer_deposits", "shareholders_equity", "profit_after_tax", "receivable", "payable")


def keep_filings(register: str, filings: DataFrame) -> None:
    """Put yearly filings of subsidiaries into the register of standing ones, a table at the path ``register``.

    ``filings`` has subsidiary, year, reported_date, currency, FILED_AMOUNTS (in millions of that
    currency), receivable_from and payable_to. Of a subsidiary's filings for a year the latest
    stands. Only the partitions of subsidiaries and years that file something newer are
    rewritten, so filings may come in any order and more than once.
    """
    spark = filings.sparkSession
    newest = latest_per_key(filings, ["subsidiary", "year"], ["reported_date"])
    if exists(spark, register):
        standing = read_filings(spark, register, filings.schema).select("subsidiary", "year", F.col("reported_date").alias("stood"))
        newest = newest.join(standing, ["subsidiary", "year"], "left").where(F.col("stood").isNull() | (F.col("reported_date") > F.col("stood"))).drop("stood")
    replace_where(spark, register, written(newest, "filings"), ["year", "subsidiary"])


def read_filings(spark: SparkSession, register: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(register).select(*schema.fieldNames())


def consolidate_group(filings: DataFrame, rates: dict[str, float] = FX_RATES) -> DataFrame:
    """Group accounts per year in million KES, from the standing filings of the subsidiaries.

    What a subsidiary is owed by another one that filed that year is no asset of the group
    (``eliminated``). ``unmatched`` sums by how much the two sides of such debts differ.
    """
    rate = F.create_map(*(F.lit(x) for k, v in rates.items() for x in (k, KES_PER_USD / v)))
    amounts = filings.select("subsidiary", "year", "receivable_from", "payable_to",
                             *((F.coalesce(F.col(c), F.lit(0)).cast("double") * rate[F.col("currency")]).alias(c) for c in FILED_AMOUNTS))
    debtors = amounts.select("year", F.col("subsidiary").alias("receivable_from"), F.col("payable_to").alias("creditor"), F.col("payable").alias("owed"))
    both = amounts.join(debtors, ["year", "receivable_from"], "left")
    apart = F.when(F.col("creditor") == F.col("subsidiary"), F.abs(F.col("receivable") - F.col("owed")))
    zero = F.lit(0.0)
    groups = both.groupBy("year").agg(
        F.count(F.lit(1)).alias("subsidiaries"), F.sum("total_assets").alias("gross_assets"), F.sum("customer_deposits").alias("deposits"),
        F.sum("shareholders_equity").alias("equity"), F.sum("profit_after_tax").alias("profit"),
        F.coalesce(F.sum(F.when(F.col("owed").isNotNull(), F.col("receivable"))), zero).alias("eliminated"), F.coalesce(F.sum(apart), zero).alias("unmatched"))
    groups = groups.withColumn("net_assets", F.col("gross_assets") - F.col("eliminated"))
    return groups.select("year", "subsidiaries", "gross_assets", "deposits", "equity", "profit", "eliminated", "net_assets", "unmatched",
                         pct("profit", "net_assets").alias("roa_pct"), pct("profit", "equity").alias("roe_pct"))


POOR_CREDIT_BUCKETS = ("Poor (300-579)", "Very Poor (<300)")


def regional_engagement(subsidiaries: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country and region of the subsidiaries: customers, mean digital engagement,
    the share with an active loan and in the two poorest credit buckets, and deposits.
    Customers are aggregated per subsidiary first, so the join carries one row per
    subsidiary; a market without customers keeps a count of 0 and null measures."""
    per_sub = customers.groupBy("subsidiary_name").agg(
        F.count("customer_id").alias("n"), F.sum("digital_engagement_score").alias("score_sum"),
        F.count("digital_engagement_score").alias("score_n"),
        F.count_if(F.col("loan_status") == "Active Loan").alias("loans"),
        F.count_if(F.col("credit_score_bucket").isin(*POOR_CREDIT_BUCKETS)).alias("poor"),
        F.sum("account_balance_usd").alias("deposits"))
    j = subsidiaries.join(per_sub, "subsidiary_name", "left")
    g = j.groupBy("country", "region").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_customers"), F.sum("score_sum").alias("_ss"),
        F.sum("score_n").alias("_sn"), F.sum("loans").alias("_loans"), F.sum("poor").alias("_poor"),
        F.sum("deposits").alias("total_deposits_usd"))
    return g.select("country", "region", "total_customers",
                    (F.col("_ss") / F.when(F.col("_sn") > 0, F.col("_sn"))).alias("avg_digital_score"),
                    pct("_loans", "total_customers").alias("loan_penetration_pct"),
                    pct("_poor", "total_customers").alias("high_risk_pct"), "total_deposits_usd")
