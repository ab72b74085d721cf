"""Mobile-banking adoption marts: subscribers and usage per period.

Inputs are two small period tables: ``subscribers`` (period, subscribers) and
``usage`` (period, transaction_count, transaction_volume, insurance_subscribers,
investment_subscribers), plus a segment table for revenue shares. Period tables
have one row per month, so windows over all periods stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.functions.columns import money, pct, ratio, scalars
from pesaflow.operators.payments import STAGED_PAYMENTS_SQL


def _joined(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    return subscribers.join(usage, "period", "left")


def arpu(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Per subscriber period: transaction volume per subscriber (volume, not revenue;
    null with no subscribers or no usage)."""
    j = _joined(subscribers, usage)
    return j.select("period", "subscribers", "transaction_volume",
                    ratio("transaction_volume", "subscribers").alias("arpu_kes"))


def cross_sell_rate(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Insurance and investment subscribers as a percentage of the subscriber base."""
    j = _joined(subscribers, usage)
    return j.select("period", F.col("subscribers").alias("total_base"), "insurance_subscribers",
                    "investment_subscribers",
                    pct("insurance_subscribers", "subscribers").alias("insurance_cross_sell_rate"),
                    pct("investment_subscribers", "subscribers").alias("investment_cross_sell_rate"))


def product_mix(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Subscribers using neither insurance nor investment products (null when either is unknown)."""
    j = _joined(subscribers, usage)
    return j.select("period", F.col("subscribers").alias("total_base"), "insurance_subscribers",
                    "investment_subscribers",
                    (F.col("subscribers") - F.col("insurance_subscribers") - F.col("investment_subscribers"))
                    .alias("pure_mobile_users"))


def adoption_curve(usage: DataFrame) -> DataFrame:
    """Per period: counts and volume, the previous period's count and the growth in
    percent (null on the first period and after a zero count)."""
    w = Window.orderBy("period")
    prev = F.lag("transaction_count").over(w)
    return usage.select("period", "transaction_count", "transaction_volume", prev.alias("prev_month_count"),
                        ((F.col("transaction_count") - prev).cast("double") / F.when(prev != 0, prev) * 100)
                        .alias("growth_rate"))


def segment_contribution(segments: DataFrame) -> DataFrame:
    """Each segment's share of its period's revenue and subscribers in percent (0 when
    the period total is not positive)."""
    w = Window.partitionBy("period")

    def share(c: str) -> F.Column:
        total = F.sum(c).over(w)
        return F.when(total > 0, F.col(c).cast("double") / total * 100).otherwise(F.lit(0.0))

    return segments.select("period", "segment", "revenue", "subscribers",
                           share("revenue").alias("revenue_share_pct"),
                           share("subscribers").alias("subscriber_share_pct"))


def subscriber_months(customers: DataFrame) -> DataFrame:
    """Customers per month and product, as ``month, subscribers, insurance_subscribers,
    investment_subscribers``, for every month from the first to the last start of a subscription.

    A subscription counts in the months at whose end it runs. Each customer's months are made
    distinct within its own row, so only the monthly counts are shuffled.
    """
    subs = F.filter("subscriptions", lambda s: s["started_on"].isNotNull())
    starts = customers.select(F.explode(F.transform(subs, lambda s: s["started_on"])).alias("d"))
    span = scalars(starts.agg(F.trunc(F.min("d"), "month").alias("first"), F.trunc(F.max("d"), "month").alias("last")))

    def months(s: F.Column) -> F.Column:
        first = F.trunc(s["started_on"], "month").cast("date")
        last = F.least(F.add_months(F.trunc(s["ended_on"], "month"), -1), F.col("_last"))
        run = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
        return F.transform(F.coalesce(run, F.array().cast("array<date>")),
                           lambda m: F.struct(m.alias("month"), s["product"].alias("product")))

    held = customers.withColumn("_last", span["last"]).select(
        F.explode(F.array_distinct(F.flatten(F.transform(subs, months)))).alias("h")).select("h.*")
    per = held.groupBy("month").agg(*[F.count_if(F.col("product") == p).alias(name) for p, name in (
        ("mobile", "subscribers"), ("insurance", "insurance_subscribers"), ("investment", "investment_subscribers"))])
    calendar = (customers.sparkSession.range(1)
                .select(F.explode(F.sequence(span["first"], span["last"], F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return calendar.join(per, "month", "left").na.fill(0)


def monthly_subscriber_value(customers: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per month of ``subscriber_months``: the subscriber base, how many also hold insurance
    or investments, all payments of the month with their volume per subscriber, and the growth in
    payments on the month before. Months without payments have null there."""
    paid = (staged.where(F.col("payment_date").isNotNull())
            .groupBy(F.trunc("payment_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("volume")))
    before = paid.select(F.add_months("month", 1).alias("month"), F.col("payments").alias("_before"))
    return (subscriber_months(customers).join(paid, "month", "left").join(before, "month", "left").select(
        "month", "subscribers", "insurance_subscribers", "investment_subscribers",
        (F.col("subscribers") - F.col("insurance_subscribers") - F.col("investment_subscribers")).alias("mobile_only"),
        pct("insurance_subscribers", "subscribers").alias("insurance_pct"),
        pct("investment_subscribers", "subscribers").alias("investment_pct"),
        "payments", "volume", ratio("volume", "subscribers").alias("arpu"),
        pct(F.col("payments") - F.col("_before"), "_before").alias("growth_pct")))


MONTHLY_SUBSCRIBER_VALUE_SQL = STAGED_PAYMENTS_SQL + """
, subs AS (
  SELECT customer_id, s.* FROM (SELECT customer_id, unnest(subscriptions) AS s FROM customer_records)
  WHERE s.started_on IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(started_on)), date_trunc('month', max(started_on)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM subs),
base AS (
  SELECT month, count(DISTINCT customer_id) FILTER (WHERE product = 'mobile') AS subscribers,
    count(DISTINCT customer_id) FILTER (WHERE product = 'insurance') AS insurance_subscribers,
    count(DISTINCT customer_id) FILTER (WHERE product = 'investment') AS investment_subscribers
  FROM months LEFT JOIN subs
    ON started_on <= last_day(month) AND (ended_on IS NULL OR ended_on > last_day(month))
  GROUP BY month),
paid AS (
  SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments, sum(amount) AS volume
  FROM staged WHERE payment_date IS NOT NULL GROUP BY 1)
SELECT b.month, subscribers, insurance_subscribers, investment_subscribers,
  subscribers - insurance_subscribers - investment_subscribers AS mobile_only,
  CASE WHEN subscribers > 0 THEN insurance_subscribers / subscribers * 100 END AS insurance_pct,
  CASE WHEN subscribers > 0 THEN investment_subscribers / subscribers * 100 END AS investment_pct,
  p.payments, p.volume, CASE WHEN subscribers > 0 THEN p.volume::DOUBLE / subscribers END AS arpu,
  (p.payments - q.payments) / q.payments * 100 AS growth_pct
FROM base b LEFT JOIN paid p ON p.month = b.month LEFT JOIN paid q ON q.month = b.month - INTERVAL 1 MONTH
"""
