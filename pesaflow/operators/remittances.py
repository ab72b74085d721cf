"""Inbound remittances: corridors by sender country and the fees they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.columns import money


def top_corridors(transfers: DataFrame) -> DataFrame:
    """Per sender country: transfers, total and mean amount in USD, largest total first."""
    return (transfers.groupBy("sender_country")
            .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount_usd").alias("total_usd"),
                 F.avg("amount_usd").alias("mean_usd"))
            .orderBy(F.col("total_usd").desc(), "sender_country"))


def remittance_fees(transfers: DataFrame) -> DataFrame:
    """Per sender country: mean, lowest and highest fee as a percentage of the amount
    (transfers of zero amount left out), and the corridor's overall fee rate, total
    fees over total amount."""
    fee_pct = F.try_divide(F.col("fee_usd"), F.col("amount_usd")) * 100
    return transfers.groupBy("sender_country").agg(
        F.avg(fee_pct).alias("mean_fee_pct"), F.min(fee_pct).alias("min_fee_pct"), F.max(fee_pct).alias("max_fee_pct"),
        (F.try_divide(F.sum("fee_usd"), F.sum("amount_usd")) * 100).alias("overall_fee_pct"))


def customer_transfers(customers: DataFrame) -> DataFrame:
    """The transfers in the customers' remittance lists that have an amount, one row each. An
    entry repeated exactly within one customer's list counts once."""
    return (customers.select(F.explode(F.array_distinct("remittances")).alias("t")).select("t.*")
            .where(F.col("amount_usd").isNotNull()))


def remittance_corridors(customers: DataFrame) -> DataFrame:
    """Per sender country, largest total first: number of transfers, total and mean amount in USD,
    total in KES over transfers with a rate, and the mean, lowest and highest fee in percent of
    the amount (unweighted; transfers without a fee or with a zero amount left out)."""
    amount = F.col("amount_usd").cast("double")
    fee_pct = F.when(amount != 0, F.col("transfer_fee_usd").cast("double") / amount * 100)
    return (customer_transfers(customers).groupBy("sender_country")
            .agg(F.count(F.lit(1)).alias("transfers"), money(F.sum("amount_usd")).alias("total_usd"),
                 F.avg(amount).alias("mean_usd"), F.sum(amount * F.col("exchange_rate")).alias("total_kes"),
                 F.avg(fee_pct).alias("mean_fee_pct"), F.min(fee_pct).alias("min_fee_pct"),
                 F.max(fee_pct).alias("max_fee_pct"))
            .orderBy(F.col("total_usd").desc()))


REMITTANCE_CORRIDORS_SQL = """
WITH t AS (
  SELECT DISTINCT customer_id, r.* FROM (SELECT customer_id, unnest(remittances) AS r FROM customer_records)),
p AS (SELECT *, CASE WHEN amount_usd <> 0 THEN transfer_fee_usd::DOUBLE / amount_usd::DOUBLE * 100 END AS pct
      FROM t WHERE amount_usd IS NOT NULL)
SELECT sender_country, count(*) AS transfers, sum(amount_usd) AS total_usd, avg(amount_usd::DOUBLE) AS mean_usd,
  sum(amount_usd::DOUBLE * exchange_rate) AS total_kes, avg(pct) AS mean_fee_pct, min(pct) AS min_fee_pct,
  max(pct) AS max_fee_pct
FROM p GROUP BY sender_country
"""
