"""Labelled wallet transfers: cleaning and transfer marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pesaflow.functions.columns import mean6, money, pct, time_bin
from pesaflow.session import new_location
from pesaflow.sources.sinks import written


def clean_transfers(transfers: DataFrame) -> DataFrame:
    """One row per txn_id (repeats are exact copies), positive amounts only,
    a boolean fraud flag (only 1 is fraud) and a UTC time-of-day bin."""
    return (transfers.where(F.col("amount") > 0).dropDuplicates(["txn_id"])
            .select("txn_id", "ts", "sender_id", "receiver_id", "amount", "txn_type", "channel",
                    "county", "sim_swap_days",
                    F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("is_fraud_flag"),
                    F.hour("ts").alias("hour"))
            .withColumn("time_bin", time_bin("hour")))


def _sent_on(transfers: DataFrame, received: DataFrame, days: int) -> DataFrame:
    """Transfers whose sender received money (phone, at) in the ``days`` before.

    Time is cut into spans of ``days``. A transfer needs only the last receipt before it, which
    lies in its own span or is the last one of the span before. So a phone's rows are ordered
    span by span, and no transfer is paired with every receipt.
    """
    width = days * 86_400_000_000
    span = lambda c: F.floor(F.unix_micros(c) / width)
    sent = transfers.join(received.select(F.col("phone").alias("sender_id")).distinct(), "sender_id", "left_semi")
    last = received.groupBy("phone", (span("at") + 1).alias("span")).agg(F.max("at").alias("at"))
    receipts = received.select("phone", span("at").alias("span"), "at").unionByName(last).select(
        F.col("phone").alias("sender_id"), "span", F.col("at").alias("at"), F.col("at").alias("received"))
    before = Window.partitionBy("sender_id", "span").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = sent.withColumn("span", span("ts")).withColumn("at", F.col("ts")).unionByName(receipts, allowMissingColumns=True)
    latest = rows.withColumn("latest", F.max("received").over(before)).where(F.col("txn_id").isNotNull())
    return latest.where(F.unix_micros("ts") - F.unix_micros("latest") <= width).select(*transfers.columns)


def money_trail(clean: DataFrame, days: int = 30) -> DataFrame:
    """Transfers that carried on the money of a known fraud, with ``hop``, the fewest steps from it.

    A transfer follows another if its sender received that one at most ``days`` before. Hop by hop,
    the transfers reached for the first time are written, and only the phones that got them are
    followed on. Money sent in a circle reaches no new transfer, so the search ends.
    """
    spark, at = clean.sparkSession, new_location(clean.sparkSession, "work/money_trail")
    transfers = written(clean.select("txn_id", "ts", "sender_id", "receiver_id", "amount", "is_fraud_flag"), "transfers")
    found, hop = transfers.where("is_fraud_flag"), 0
    schema = StructType([*transfers.schema.fields, StructField("hop", IntegerType())])
    while True:
        found.write.parquet(f"{at}/hop={hop}")
        traced = spark.read.schema(schema).parquet(at)
        newest = traced.where(F.col("hop") == hop).groupBy(F.col("receiver_id").alias("phone"), F.col("ts").alias("at")).agg(F.lit(1))
        if newest.isEmpty():
            return traced
        found = _sent_on(transfers, newest.select("phone", "at"), days).join(traced.select("txn_id"), "txn_id", "left_anti").select(*transfers.columns)
        hop += 1


def fraud_money_trail(clean: DataFrame) -> DataFrame:
    """Every phone that money of a known fraud reached: fewest hops, traced transfers and their value, and the first receipt."""
    return money_trail(clean).groupBy(F.col("receiver_id").alias("phone")).agg(
        F.min("hop").alias("hops"), F.count(F.lit(1)).alias("traced_transfers"), money(F.sum("amount")).alias("traced_value"),
        F.min("ts").alias("first_received_at"))


def volume_trend(clean: DataFrame) -> DataFrame:
    """Daily count, value and fraud count, with zero rows for empty days."""
    daily = clean.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"), money(F.sum("amount")).alias("total"),
        F.count_if("is_fraud_flag").alias("fraud_count"))
    # one row per calendar day between the first and last day: bounded by the date range
    spine = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return (spine.join(daily, "day", "left")
            .select("day", F.coalesce("transfers", F.lit(0)).alias("transfers"),
                    F.coalesce("total", F.lit(0).cast("decimal(18,2)")).alias("total"),
                    F.coalesce("fraud_count", F.lit(0)).alias("fraud_count")))


def county_performance(clean: DataFrame) -> DataFrame:
    return clean.groupBy("county").agg(
        F.count(F.lit(1)).alias("transfers"), money(F.sum("amount")).alias("total"),
        mean6("amount").alias("mean_amount"), F.countDistinct("sender_id").alias("senders"))


def channel_performance(clean: DataFrame) -> DataFrame:
    return clean.groupBy("channel").agg(
        F.count(F.lit(1)).alias("transfers"), money(F.sum("amount")).alias("total"),
        mean6("amount").alias("mean_amount"))


def fraud_by_time_bin(clean: DataFrame) -> DataFrame:
    f = F.col("is_fraud_flag")
    return (clean.groupBy("county", "time_bin").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if(f).alias("fraud_count"),
        money(F.sum("amount")).alias("volume"),
        money(F.coalesce(F.sum(F.when(f, F.col("amount"))), F.lit(0))).alias("fraud_volume"))
        .withColumn("fraud_pct", pct("fraud_count", "transfers")))


def fraud_by_hour_channel(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hour", "channel").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if("is_fraud_flag").alias("fraud_count"),
        mean6("amount").alias("mean_amount"))


def amount_zscores(clean: DataFrame) -> DataFrame:
    """Each transfer's z-score against its sender's mean and sample stddev,
    with the sender's transfer count that day.

    Sender statistics are aggregated (partial aggregation before the shuffle)
    and joined back, so a very active sender is split by adaptive skew-join
    handling rather than sorted in one window task.
    """
    return with_zscores(clean).select("txn_id", "sender_id", "amount", "day_count", "sender_mean",
                                      "sender_stddev", "z")


def with_zscores(clean: DataFrame) -> DataFrame:
    """The cleaned transfers with the sender statistics and z-score of ``amount_zscores``."""
    a = F.col("amount").cast("double")
    stats = clean.groupBy("sender_id").agg(F.avg(a).alias("sender_mean"),
                                           F.stddev_samp(a).alias("sender_stddev"))
    day = F.to_date("ts")
    daily = clean.groupBy("sender_id", day.alias("_day")).agg(F.count(F.lit(1)).alias("day_count"))
    z = F.when(F.col("sender_stddev") != 0,
               (F.col("amount").cast("double") - F.col("sender_mean")) / F.col("sender_stddev"))
    return (clean.withColumn("_day", day).join(stats, "sender_id").join(daily, ["sender_id", "_day"])
            .withColumn("z", z).drop("_day"))


def fraud_by_county(clean: DataFrame) -> DataFrame:
    """Per county: transfers, fraud count, value, mean amount z-score (over transfers
    that have one) and the fraud share in percent."""
    f = F.col("is_fraud_flag")
    return (with_zscores(clean).groupBy("county").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if(f).alias("fraud_count"),
        money(F.sum("amount")).alias("volume"), F.avg("z").alias("mean_z"))
        .withColumn("fraud_pct", pct("fraud_count", "transfers")))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
_CLEAN_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (txn_id) * FROM wallet_transfers) WHERE amount > 0)
"""

COUNTY_PERFORMANCE_SQL = _CLEAN_SQL + """
SELECT county, count(*) AS transfers, sum(amount) AS total, avg(amount) AS mean_amount,
  count(DISTINCT sender_id) AS senders
FROM c GROUP BY county
"""

CHANNEL_PERFORMANCE_SQL = _CLEAN_SQL + """
SELECT channel, count(*) AS transfers, sum(amount) AS total, avg(amount) AS mean_amount FROM c GROUP BY channel
"""

CLEAN_TRANSFERS_SQL = _CLEAN_SQL + """
SELECT txn_id, ts, sender_id, receiver_id, amount, txn_type, channel, county, sim_swap_days,
  coalesce(is_fraud = 1, false) AS is_fraud_flag, CAST(hour(ts) AS INTEGER) AS hour,
  CASE WHEN hour(ts) < 6 THEN 'Night' WHEN hour(ts) < 12 THEN 'Morning' WHEN hour(ts) < 18 THEN 'Afternoon'
       ELSE 'Evening' END AS time_bin
FROM c
"""

VOLUME_TREND_SQL = _CLEAN_SQL + """
, d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS transfers, sum(amount) AS total,
          count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM c GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT days.day, coalesce(transfers, 0) AS transfers, coalesce(total, 0) AS total,
  coalesce(fraud_count, 0) AS fraud_count
FROM days LEFT JOIN d USING (day)
"""

FRAUD_BY_TIME_BIN_SQL = _CLEAN_SQL + """
, b AS (SELECT *, CASE WHEN hour(ts) < 6 THEN 'Night' WHEN hour(ts) < 12 THEN 'Morning'
                       WHEN hour(ts) < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_bin FROM c)
SELECT county, time_bin, count(*) AS transfers, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
  sum(amount) AS volume, coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0) AS fraud_volume,
  count(*) FILTER (WHERE is_fraud = 1) * CAST(100 AS DOUBLE) / count(*) AS fraud_pct
FROM b GROUP BY county, time_bin
"""

FRAUD_BY_HOUR_CHANNEL_SQL = _CLEAN_SQL + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, channel, count(*) AS transfers,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, avg(amount) AS mean_amount
FROM c GROUP BY 1, 2
"""

AMOUNT_ZSCORES_SQL = _CLEAN_SQL + """
, s AS (SELECT sender_id, avg(CAST(amount AS DOUBLE)) AS sender_mean,
          stddev_samp(CAST(amount AS DOUBLE)) AS sender_stddev FROM c GROUP BY sender_id),
dc AS (SELECT sender_id, CAST(ts AS DATE) AS day, count(*) AS day_count FROM c GROUP BY 1, 2)
SELECT txn_id, c.sender_id, amount, day_count, sender_mean, sender_stddev,
  CASE WHEN sender_stddev <> 0 THEN (CAST(amount AS DOUBLE) - sender_mean) / sender_stddev END AS z
FROM c JOIN s USING (sender_id) JOIN dc ON dc.sender_id = c.sender_id AND dc.day = CAST(c.ts AS DATE)
"""

FRAUD_MONEY_TRAIL_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (txn_id) txn_id, ts, sender_id, receiver_id, amount, is_fraud FROM wallet_transfers WHERE amount > 0),
trail AS (
  SELECT 0 AS hop, txn_id, ts, receiver_id FROM c WHERE is_fraud = 1
  UNION
  SELECT t.hop + 1, c.txn_id, c.ts, c.receiver_id FROM trail t JOIN c ON c.sender_id = t.receiver_id AND c.ts > t.ts AND c.ts <= t.ts + INTERVAL 30 DAY
  WHERE t.hop < 200),
first AS (SELECT txn_id, min(hop) AS hop FROM trail GROUP BY txn_id)
SELECT receiver_id AS phone, min(hop) AS hops, count(*) AS traced_transfers, CAST(sum(amount) AS DECIMAL(18, 2)) AS traced_value, min(ts) AS first_received_at
FROM first JOIN c USING (txn_id) GROUP BY receiver_id
"""
