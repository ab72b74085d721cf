"""Payment staging and payment marts.

Landed messages (``payment_events``) are parsed once, redeliveries dropped
(first delivery per transaction id wins), and the confirmations staged with
calendar parts. Every payment mart below starts from that staged table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesaflow.functions.columns import (
    MONEY, amount_category, day_part, iso_weekday, mean6, money, normalize_phone, pct, scalars,
)
from pesaflow.functions.quantiles import exact_quantiles
from pesaflow.functions.windows import sequence_number

# Fields read from a payment payload; every value is kept as its JSON text.
PAYLOAD_FIELDS = (
    "TransactionType", "TransID", "TransTime", "TransAmount", "BusinessShortCode",
    "BillRefNumber", "AccountReference", "InvoiceNumber", "MSISDN", "event_type",
    "ResultType", "ResultCode", "TransactionID", "TransactionAmount", "ReceiverParty",
    "TransCompletedTime",
)
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

DEFAULT_EVENT_TYPE = "c2b_confirmation"
UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 7, 1, tzinfo=UTC)


def ts_lit(value: dt.datetime | str) -> F.Column:
    """A timestamp literal for an instant (naive values are UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def parse_payloads(events: DataFrame) -> DataFrame:
    """Add ``payload_ok`` (payload is a JSON object) and ``p`` (its fields as text,
    null when the payload is unreadable).

    The parser stops after the object. Whether text follows it shows when the payload stands
    before another item in a list. That the list can be read shows that the payload can, so its
    first character is enough to tell an object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "payload", F.lit(",0]"))) == 2
    ok = F.coalesce(F.ltrim("payload", F.lit(" \t\r\n")).startswith("{") & alone, F.lit(False))
    return (events.withColumn("payload_ok", ok)
            .withColumn("p", F.when(F.col("payload_ok"), F.from_json("payload", PAYLOAD_SCHEMA))))


def resolved_event_type(parsed: DataFrame) -> F.Column:
    return F.coalesce(F.col("event_type"), F.col("p.event_type"), F.lit(DEFAULT_EVENT_TYPE))


def ingest_rows(events: DataFrame) -> DataFrame:
    """Per message: the staged columns, before redeliveries are removed."""
    parsed = parse_payloads(events)
    return parsed.select(
        "message_id",
        "transaction_id",
        normalize_phone("phone_number").alias("phone"),
        "amount",
        "transaction_time",
        "received_at",
        "short_code",
        resolved_event_type(parsed).alias("event_type"),
        F.coalesce(F.col("p.BillRefNumber"), F.col("p.AccountReference")).alias("account_reference"),
    )


INGEST_COLUMNS = ("transaction_id", "phone", "amount", "transaction_time", "received_at",
                  "short_code", "event_type", "account_reference")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Keep the first delivery (earliest received_at, then smallest message_id)
    of each non-null transaction id.

    A rank-1 filter lets Spark cut each partition to its local winners before
    the shuffle (window group limit), so redeliveries barely cost network.
    """
    w = Window.partitionBy("transaction_id").orderBy("received_at", "message_id")
    return (rows.where(F.col("transaction_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def ingested_payments(events: DataFrame) -> DataFrame:
    """Batch form of the payment stream's staged table: one row per transaction id."""
    return first_deliveries(ingest_rows(events)).select(*INGEST_COLUMNS)


def stage_payments(ingested: DataFrame) -> DataFrame:
    """Confirmations with phone and amount, plus calendar parts and amount category."""
    t = F.col("transaction_time")
    return (ingested
            .where((F.col("event_type") == DEFAULT_EVENT_TYPE) & F.col("phone").isNotNull()
                   & F.col("amount").isNotNull())
            .select("transaction_id", "phone", "amount", "account_reference", "short_code",
                    "transaction_time",
                    F.to_date(t).alias("payment_date"),
                    F.hour(t).alias("payment_hour"),
                    iso_weekday(t).alias("iso_weekday"),
                    amount_category("amount").alias("amount_category")))


def staged_from_events(events: DataFrame) -> DataFrame:
    return stage_payments(ingested_payments(events))


# ---------------------------------------------------------------- marts

def daily_customer_payments(staged: DataFrame) -> DataFrame:
    """Per date, phone and account reference: counts, amount statistics,
    time-of-day counts and the share of each amount category.

    Staged rows are unique per transaction id, so counting rows counts
    distinct ids without a second, distinct-only aggregation phase.
    """
    h, cat = F.col("payment_hour"), F.col("amount_category")
    n = F.count(F.lit(1))
    return (staged.groupBy("payment_date", "phone", "account_reference").agg(
        F.count("transaction_id").alias("payments"),
        money(F.sum("amount")).alias("total"),
        F.round(F.sum("amount") / F.count("amount"), 2).cast(MONEY).alias("mean"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.round(F.stddev_samp(F.col("amount").cast("double")), 2).alias("stddev"),
        F.count_if(h.between(6, 11)).alias("morning_count"),
        F.count_if(h.between(12, 17)).alias("afternoon_count"),
        F.count_if(~h.between(6, 17) | h.isNull()).alias("other_count"),
        F.round(F.count_if(cat == "low") * 100.0 / n, 2).alias("pct_low"),
        F.round(F.count_if(cat == "medium") * 100.0 / n, 2).alias("pct_medium"),
        F.round(F.count_if(cat == "high") * 100.0 / n, 2).alias("pct_high"),
    ).withColumn("is_weekend", F.weekday("payment_date") >= 5)
     .select("payment_date", "phone", "account_reference", "payments", "total", "mean",
             "min_amount", "max_amount", "stddev", "morning_count", "afternoon_count",
             "other_count", "pct_low", "pct_medium", "pct_high", "is_weekend"))


def hourly_volumes(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("transaction_time").isNotNull())
            .groupBy(F.date_trunc("hour", "transaction_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"),
                 F.countDistinct("phone").alias("customers")))


def account_daily_heatmap(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("payment_date", "account_reference")
            .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total")))


def payment_statistics(staged: DataFrame, start=dt.datetime(2024, 1, 1),
                       end=dt.datetime(2024, 6, 30, 23, 59, 59, 999999)) -> DataFrame:
    t = F.col("transaction_time")
    return (staged.where((t >= ts_lit(start)) & (t <= ts_lit(end)))
            .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"),
                 mean6("amount").alias("mean"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"), F.countDistinct("phone").alias("customers")))


def customer_totals(staged: DataFrame) -> DataFrame:
    return staged.groupBy("phone").agg(F.count(F.lit(1)).alias("payments"),
                                       money(F.sum("amount")).alias("total"))


def customer_concentration(staged: DataFrame) -> DataFrame:
    """Customers, repeat share, interpolated median customer value and the
    largest customer's share of all value (all 0 when there are no payments)."""
    per = customer_totals(staged)
    head = per.agg(F.count(F.lit(1)).alias("customers"),
                   F.count_if(F.col("payments") > 1).alias("repeat"),
                   F.sum("total").cast("double").alias("value"),
                   F.max("total").cast("double").alias("top"))
    median = scalars(exact_quantiles(per, "total", [0.5], ["median_value"]))["median_value"]
    return head.select(
        "customers",
        F.coalesce(pct("repeat", "customers"), F.lit(0.0)).alias("repeat_pct"),
        F.coalesce(median, F.lit(0.0)).alias("median_value"),
        F.coalesce(pct("top", "value"), F.lit(0.0)).alias("top_share"),
    )


def customer_value_bands(staged: DataFrame) -> DataFrame:
    t = F.col("total")
    return customer_totals(staged).withColumn(
        "band", F.when(t >= 100000, "Enterprise").when(t >= 25000, "High Value")
        .when(t >= 5000, "Core").otherwise("Long Tail"))


def payment_mix(staged: DataFrame) -> DataFrame:
    """Six fixed buckets from one pass: counts and values by amount category and by part of day."""
    timed = staged.where(F.col("transaction_time").isNotNull()).withColumn("_part", day_part("payment_hour"))
    buckets = [("amount_category", "amount_category", b) for b in ("low", "medium", "high")] + \
              [("day_part", "_part", b) for b in ("Morning", "Afternoon", "Evening/Night")]
    aggs = []
    for i, (_, c, b) in enumerate(buckets):
        hit = F.col(c) == b
        aggs += [F.count_if(hit).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0)).cast(MONEY).alias(f"v{i}")]
    one = timed.agg(*aggs)
    stack = ", ".join(f"'{d}', '{b}', n{i}, v{i}" for i, (d, _, b) in enumerate(buckets))
    return one.selectExpr(f"stack({len(buckets)}, {stack}) as (dimension, bucket, payments, total)")


HISTOGRAM_BOUNDS = (100, 500, 1000, 5000, 10000, 50000, 100000, 500000)


def amount_histogram(staged: DataFrame, bounds=HISTOGRAM_BOUNDS) -> DataFrame:
    a = F.col("amount")
    one = staged.agg(*[F.count_if(a <= b).alias(f"b{i}") for i, b in enumerate(bounds)],
                     F.count(F.lit(1)).alias("ball"))
    parts = [f"cast({b} as decimal(18,2)), b{i}" for i, b in enumerate(bounds)]
    parts.append("cast(null as decimal(18,2)), ball")
    return one.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (le, payments)")


def _window(staged: DataFrame, as_of, days: int) -> DataFrame:
    t = F.col("transaction_time")
    end = ts_lit(as_of)
    return staged.where((t >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (t < end))


def top_hours(df: DataFrame, hour_col: str, k: int) -> DataFrame:
    """One row: array of up to k hours of day with most rows, ties to the earlier hour."""
    per_hour = df.groupBy(F.col(hour_col).alias("h")).agg(F.count(F.lit(1)).alias("c"))
    ordered = per_hour.agg(F.sort_array(F.collect_list(F.struct(-F.col("c"), F.col("h")))).alias("s"))
    return ordered.select(F.slice(F.transform("s", lambda x: x["h"]), 1, k).alias("top"))


def weekday_patterns(staged: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    win = _window(staged, as_of, days)
    per_day = (win.groupBy(F.weekday("transaction_time").alias("weekday"))
               .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"),
                    F.countDistinct("phone").alias("customers")))
    top = scalars(top_hours(win, "payment_hour", 3))["top"]
    return per_day.select(
        "weekday", "payments", "total", "customers",
        *[F.get(top, F.lit(i)).cast("int").alias(f"hour_rank_{i + 1}") for i in range(3)])


# Phone prefixes (local form) and their regions.
REGION_PREFIXES = {
    "0700": "Nairobi", "0701": "Nairobi", "0702": "Nairobi", "0703": "Nairobi",
    "0704": "Central", "0705": "Coast", "0706": "Coast", "0707": "Rift Valley",
    "0708": "Western", "0709": "Western", "0711": "Eastern", "0712": "Nyanza",
}


def phone_region(phone: str = "phone") -> F.Column:
    """Region of a canonical phone from its local prefix; Unknown otherwise."""
    p = F.col(phone)
    local = F.when(p.startswith("254"), F.concat(F.lit("0"), F.substring(p, 4, 3)))
    mapping = F.create_map(*[x for kv in REGION_PREFIXES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(mapping, local), F.lit("Unknown"))


def regional_shares(staged: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    win = _window(staged, as_of, days).withColumn("region", phone_region())
    per = win.groupBy("region").agg(
        F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.countDistinct("phone").alias("customers"))
    # at most one row per region: a global window over them is bounded
    allw = Window.partitionBy(F.lit(1))
    return per.select(
        "region", "payments", "total", "mean_amount", "customers",
        pct(F.col("payments"), F.sum("payments").over(allw)).alias("pct_count"),
        pct(F.col("total"), F.sum("total").over(allw)).alias("pct_value"),
        F.stddev_samp("mean_amount").over(allw).alias("stddev_of_means"))


def merchant_segments(staged: DataFrame) -> DataFrame:
    per = (staged.where(F.col("payment_date").isNotNull()).groupBy("short_code").agg(
        F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"),
        F.countDistinct(F.trunc("payment_date", "month")).alias("months")))
    mv = F.col("total").cast("double") / F.col("months")
    return per.withColumn("monthly_volume", mv).withColumn(
        "segment", F.when(F.col("monthly_volume") > 10_000_000, "Enterprise")
        .when(F.col("monthly_volume") > 1_000_000, "Key Account").otherwise("SME"))


def _ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """Top k rows by ``order`` (a TakeOrderedAndProject), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(staged: DataFrame, k: int = 50) -> DataFrame:
    per = staged.groupBy("phone").agg(
        money(F.sum("amount")).alias("total"), F.count(F.lit(1)).alias("payments"),
        mean6("amount").alias("mean_ticket"), F.max("transaction_time").alias("latest"))
    return _ranked_top(per, [F.col("total").desc(), F.col("phone").asc()], k).select(
        "rank", "phone", "total", "payments", "mean_ticket", "latest")


def top_merchants(staged: DataFrame, k: int = 10) -> DataFrame:
    per = (staged.where(F.col("account_reference").isNotNull()).groupBy("account_reference")
           .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total")))
    order = [F.col("payments").desc(), F.col("total").desc(), F.col("account_reference").asc()]
    return _ranked_top(per, order, k).select("rank", "account_reference", "payments", "total")


def payment_sequence(staged: DataFrame) -> DataFrame:
    """1-based order of each payment among its phone's payments by time, then id."""
    return sequence_number(staged.select("transaction_id", "phone", "transaction_time"),
                           ["phone"], "transaction_time", "transaction_id").select(
        "transaction_id", "phone", "transaction_time", "seq")


def approx_daily_payers(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact payments and HyperLogLog++ distinct payers per date and short code.

    rsd 0.02 keeps 95% of estimates within about 4%, inside a 5% bound, with a
    fixed-size sketch per group however many payers it has.
    """
    return (staged.where(F.col("payment_date").isNotNull())
            .groupBy("payment_date", "short_code")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.approx_count_distinct("phone", rsd).alias("payers")))


def high_velocity_customers(staged: DataFrame, as_of=None, min_payments: int = 5,
                            hours: int = 1) -> DataFrame:
    """Customers with at least ``min_payments`` payments in the ``hours`` before ``as_of``
    (default: the newest payment time in the data), busiest first.

    The window is (as_of - hours, as_of]. Counting is a plain per-phone
    aggregate, combined on the map side, so a heavy payer costs one partial row
    per task.
    """
    t = F.col("transaction_time")
    timed = staged.where(t.isNotNull())
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    if as_of is None:
        e = scalars(timed.agg(F.max("transaction_time").alias("end")))["end"]
        recent = timed.where((t > e - span) & (t <= e))
    else:
        e = ts_lit(as_of)
        recent = timed.where((t > e - span) & (t <= e))
    per = recent.groupBy("phone").agg(
        F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total"),
        F.min("transaction_time").alias("first_at"), F.max("transaction_time").alias("last_at"))
    return per.where(F.col("payments") >= min_payments)


def latest_payments(staged: DataFrame, k: int = 50) -> DataFrame:
    """The k most recent payments, newest first (ties by transaction id)."""
    order = [F.col("transaction_time").desc_nulls_last(), F.col("transaction_id").asc()]
    return _ranked_top(staged.where(F.col("transaction_time").isNotNull()), order, k).select(
        "rank", "transaction_id", "phone", "amount", "account_reference", "short_code", "transaction_time")


def find_payments(events: DataFrame, transaction_id: str | None = None, phone: str | None = None,
                  first_date: dt.date | str | None = None, last_date: dt.date | str | None = None) -> DataFrame:
    """Payments that meet all the conditions given, newest first. ``phone`` may be in any format
    that ``normalize_phone`` reads; both dates are included, and payments without a time match
    only where no date is given.

    Only the messages of transactions that any message names with this phone or id are staged,
    so a search shuffles what it finds and not the whole table.
    """
    wanted = None if phone is None else normalize_phone(F.lit(phone))
    if transaction_id is not None:
        events = events.where(F.col("transaction_id") == transaction_id)
    if wanted is not None:
        named = events.where(normalize_phone("phone_number") == wanted).select("transaction_id").distinct()
        events = events.join(named, "transaction_id", "left_semi")
    found = staged_from_events(events)
    if wanted is not None:
        found = found.where(F.col("phone") == wanted)
    if first_date is not None:
        found = found.where(F.col("payment_date") >= F.lit(str(first_date)).cast("date"))
    if last_date is not None:
        found = found.where(F.col("payment_date") <= F.lit(str(last_date)).cast("date"))
    return (found.select("transaction_id", "phone", "amount", "account_reference", "short_code", "transaction_time")
            .orderBy(F.col("transaction_time").desc_nulls_last(), "transaction_id"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
STAGED_PAYMENTS_SQL = """
WITH ev AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS ok
  FROM payment_events),
msg AS (
  SELECT message_id, transaction_id,
    regexp_replace(regexp_replace(regexp_replace(phone_number, '[ -]', '', 'g'), '^[+]', ''), '^0', '254') AS phone,
    amount, transaction_time, received_at, short_code,
    coalesce(event_type, json_extract_string(js, '$.event_type'), 'c2b_confirmation') AS event_type,
    coalesce(json_extract_string(js, '$.BillRefNumber'), json_extract_string(js, '$.AccountReference'))
      AS account_reference
  FROM (SELECT *, CASE WHEN ok THEN payload END AS js FROM ev) WHERE transaction_id IS NOT NULL),
firsts AS (
  SELECT * FROM msg QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1),
staged AS (
  SELECT transaction_id, phone, amount, account_reference, short_code, transaction_time,
    CAST(transaction_time AS DATE) AS payment_date, CAST(hour(transaction_time) AS INTEGER) AS payment_hour,
    CAST(isodow(transaction_time) AS INTEGER) AS iso_weekday,
    CASE WHEN amount >= 100000 THEN 'high' WHEN amount >= 10000 THEN 'medium' ELSE 'low' END AS amount_category
  FROM firsts WHERE event_type = 'c2b_confirmation' AND phone IS NOT NULL AND amount IS NOT NULL)
"""

STAGE_PAYMENTS_SQL = STAGED_PAYMENTS_SQL + "SELECT * FROM staged"

# mean rounded half away from zero in exact integer cents
CUSTOMER_PAYMENTS_FOUND_SQL = STAGED_PAYMENTS_SQL + """
SELECT transaction_id, phone, amount, account_reference, short_code, transaction_time FROM staged
WHERE phone = '254700999001' AND payment_date BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
"""

DAILY_CUSTOMER_PAYMENTS_SQL = STAGED_PAYMENTS_SQL + """
, g AS (
  SELECT payment_date, phone, account_reference, count(DISTINCT transaction_id) AS payments,
    sum(amount) AS total, CAST(sum(amount) * 100 AS HUGEINT) AS cents, count(*) AS n,
    min(amount) AS min_amount, max(amount) AS max_amount,
    round(stddev_samp(CAST(amount AS DOUBLE)), 2) AS stddev,
    count(*) FILTER (WHERE payment_hour BETWEEN 6 AND 11) AS morning_count,
    count(*) FILTER (WHERE payment_hour BETWEEN 12 AND 17) AS afternoon_count,
    count(*) FILTER (WHERE payment_hour IS NULL OR NOT payment_hour BETWEEN 6 AND 17) AS other_count,
    round(count(*) FILTER (WHERE amount_category = 'low') * CAST(100 AS DOUBLE) / count(*), 2) AS pct_low,
    round(count(*) FILTER (WHERE amount_category = 'medium') * CAST(100 AS DOUBLE) / count(*), 2) AS pct_medium,
    round(count(*) FILTER (WHERE amount_category = 'high') * CAST(100 AS DOUBLE) / count(*), 2) AS pct_high
  FROM staged GROUP BY payment_date, phone, account_reference)
SELECT payment_date, phone, account_reference, payments, total,
  CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18, 2)) / 100 AS mean,
  min_amount, max_amount, stddev, morning_count, afternoon_count, other_count, pct_low, pct_medium, pct_high,
  isodow(payment_date) >= 6 AS is_weekend
FROM g
"""

HOURLY_VOLUMES_SQL = STAGED_PAYMENTS_SQL + """
SELECT date_trunc('hour', transaction_time) AS hour, count(*) AS payments, sum(amount) AS total,
  count(DISTINCT phone) AS customers
FROM staged WHERE transaction_time IS NOT NULL GROUP BY 1
"""

ACCOUNT_DAILY_HEATMAP_SQL = STAGED_PAYMENTS_SQL + """
SELECT payment_date, account_reference, count(*) AS payments, sum(amount) AS total
FROM staged GROUP BY payment_date, account_reference
"""

PAYMENT_STATISTICS_SQL = STAGED_PAYMENTS_SQL + """
SELECT count(*) AS payments, sum(amount) AS total, avg(amount) AS mean, min(amount) AS min_amount,
  max(amount) AS max_amount, count(DISTINCT phone) AS customers
FROM staged
WHERE transaction_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND transaction_time <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'
"""

CUSTOMER_VALUE_BANDS_SQL = STAGED_PAYMENTS_SQL + """
SELECT phone, count(*) AS payments, sum(amount) AS total,
  CASE WHEN sum(amount) >= 100000 THEN 'Enterprise' WHEN sum(amount) >= 25000 THEN 'High Value'
       WHEN sum(amount) >= 5000 THEN 'Core' ELSE 'Long Tail' END AS band
FROM staged GROUP BY phone
"""

AMOUNT_HISTOGRAM_SQL = STAGED_PAYMENTS_SQL + """
, bounds(le) AS (VALUES (100), (500), (1000), (5000), (10000), (50000), (100000), (500000), (NULL))
SELECT CAST(le AS DECIMAL(18, 2)) AS le,
  (SELECT count(*) FROM staged WHERE le IS NULL OR amount <= le) AS payments
FROM bounds
"""

PAYMENT_MIX_SQL = STAGED_PAYMENTS_SQL + """
, t AS (SELECT *, CASE WHEN payment_hour BETWEEN 6 AND 11 THEN 'Morning'
                       WHEN payment_hour BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening/Night' END AS part
        FROM staged WHERE transaction_time IS NOT NULL),
b(dimension, bucket) AS (VALUES ('amount_category', 'low'), ('amount_category', 'medium'),
  ('amount_category', 'high'), ('day_part', 'Morning'), ('day_part', 'Afternoon'), ('day_part', 'Evening/Night'))
SELECT dimension, bucket,
  (SELECT count(*) FROM t WHERE (CASE WHEN dimension = 'amount_category' THEN amount_category ELSE part END)
     = bucket) AS payments,
  (SELECT coalesce(sum(amount), 0) FROM t WHERE (CASE WHEN dimension = 'amount_category' THEN amount_category
     ELSE part END) = bucket) AS total
FROM b
"""

TOP_CUSTOMERS_SQL = STAGED_PAYMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank, phone, total, payments,
  mean_ticket, latest
FROM (SELECT phone, sum(amount) AS total, count(*) AS payments, avg(amount) AS mean_ticket,
        max(transaction_time) AS latest FROM staged GROUP BY phone)
QUALIFY rank <= 50
"""

TOP_MERCHANTS_SQL = STAGED_PAYMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY payments DESC, total DESC, account_reference) AS INTEGER) AS rank,
  account_reference, payments, total
FROM (SELECT account_reference, count(*) AS payments, sum(amount) AS total FROM staged
      WHERE account_reference IS NOT NULL GROUP BY account_reference)
QUALIFY rank <= 10
"""

CUSTOMER_CONCENTRATION_SQL = STAGED_PAYMENTS_SQL + """
, c AS (SELECT phone, count(*) AS n, sum(amount) AS v FROM staged GROUP BY phone)
SELECT count(*) AS customers,
  coalesce(count(*) FILTER (WHERE n > 1) * 100.0 / nullif(count(*), 0), 0) AS repeat_pct,
  coalesce(quantile_cont(CAST(v AS DOUBLE), 0.5), 0) AS median_value,
  coalesce(CAST(max(v) AS DOUBLE) / nullif(CAST(sum(v) AS DOUBLE), 0) * 100, 0) AS top_share
FROM c
"""

WEEKDAY_PATTERNS_SQL = STAGED_PAYMENTS_SQL + """
, w AS (SELECT * FROM staged WHERE transaction_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY
                               AND transaction_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
h AS (SELECT list(payment_hour ORDER BY c DESC, payment_hour) AS top FROM
        (SELECT payment_hour, count(*) AS c FROM w GROUP BY payment_hour))
SELECT CAST(isodow(transaction_time) - 1 AS INTEGER) AS weekday, count(*) AS payments, sum(amount) AS total,
  count(DISTINCT phone) AS customers, any_value(top[1]) AS hour_rank_1, any_value(top[2]) AS hour_rank_2,
  any_value(top[3]) AS hour_rank_3
FROM w, h GROUP BY 1
"""

REGIONAL_SHARES_SQL = STAGED_PAYMENTS_SQL + """
, w AS (SELECT *, CASE substr('0' || substr(phone, 4), 1, 4)
                    WHEN '0700' THEN 'Nairobi' WHEN '0701' THEN 'Nairobi' WHEN '0702' THEN 'Nairobi'
                    WHEN '0703' THEN 'Nairobi' WHEN '0704' THEN 'Central' WHEN '0705' THEN 'Coast'
                    WHEN '0706' THEN 'Coast' WHEN '0707' THEN 'Rift Valley' WHEN '0708' THEN 'Western'
                    WHEN '0709' THEN 'Western' WHEN '0711' THEN 'Eastern' WHEN '0712' THEN 'Nyanza'
                    ELSE 'Unknown' END AS region
        FROM staged WHERE phone LIKE '254%'
          AND transaction_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 30 DAY
          AND transaction_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
        UNION ALL
        SELECT *, 'Unknown' FROM staged WHERE phone NOT LIKE '254%'
          AND transaction_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 30 DAY
          AND transaction_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
r AS (SELECT region, count(*) AS payments, sum(amount) AS total, avg(CAST(amount AS DOUBLE)) AS mean_amount,
        count(DISTINCT phone) AS customers FROM w GROUP BY region)
SELECT region, payments, total, mean_amount, customers,
  payments * 100.0 / sum(payments) OVER () AS pct_count,
  CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) * 100 AS pct_value,
  stddev_samp(mean_amount) OVER () AS stddev_of_means
FROM r
"""

MERCHANT_SEGMENTS_SQL = STAGED_PAYMENTS_SQL + """
SELECT short_code, payments, total, months, monthly_volume,
  CASE WHEN monthly_volume > 10000000 THEN 'Enterprise' WHEN monthly_volume > 1000000 THEN 'Key Account'
       ELSE 'SME' END AS segment
FROM (SELECT short_code, count(*) AS payments, sum(amount) AS total,
        count(DISTINCT date_trunc('month', payment_date)) AS months,
        CAST(sum(amount) AS DOUBLE) / count(DISTINCT date_trunc('month', payment_date)) AS monthly_volume
      FROM staged WHERE payment_date IS NOT NULL GROUP BY short_code)
"""

PAYMENT_SEQUENCE_SQL = STAGED_PAYMENTS_SQL + """
SELECT transaction_id, phone, transaction_time,
  CAST(row_number() OVER (PARTITION BY phone ORDER BY transaction_time NULLS LAST, transaction_id) AS INTEGER) AS seq
FROM staged
"""


# ---------------------------------------------------------------- payment status register

STATUS_REGISTER_COLUMNS = ("transaction_id", "transaction_type", "phone_number", "amount", "account_reference",
                           "status", "api_response", "created_at", "updated_at")


def status_messages(events: DataFrame) -> DataFrame:
    """Confirmations (type C2B, status confirmed) and payout results (type B2C, status
    completed for result code 0, else failed) with their arrival order."""
    parsed = parse_payloads(events)
    etype = resolved_event_type(parsed)
    kind = F.when(etype == DEFAULT_EVENT_TYPE, "C2B").when(etype == "b2c_result", "B2C")
    code = F.expr("try_cast(p.ResultCode as int)")
    status = F.when(kind == "C2B", "confirmed").when(code == 0, "completed").otherwise("failed")
    return (parsed.where(kind.isNotNull() & F.col("transaction_id").isNotNull())
            .select("transaction_id", kind.alias("transaction_type"), "phone_number", "amount",
                    F.col("p.BillRefNumber").alias("account_reference"), status.alias("status"),
                    F.col("payload").alias("api_response"), "received_at", "message_id"))


def merge_status(current: DataFrame | None, messages: DataFrame) -> DataFrame:
    """Fold newly arrived status messages into the register.

    Per transaction id, the first message ever seen inserts the row. A later
    confirmation updates only status, api_response and updated_at (the latest
    one wins); a later payout result changes nothing, as a second insert of the
    same id is refused. Messages are aggregated per id before the join, so a
    busy id adds one row to the shuffle.
    """
    order = F.struct("received_at", "message_id")
    first_cols = ["transaction_type", "phone_number", "amount", "account_reference", "status", "api_response"]
    per = messages.groupBy("transaction_id").agg(
        F.min_by(F.struct(*first_cols, F.col("received_at").alias("created_at")), order).alias("f"),
        F.max_by(F.struct("status", "api_response", "received_at"), order).alias("l"),
        F.count(F.lit(1)).alias("n"))
    if current is None:
        j = per.select("*", *[F.lit(None).alias(f"o_{c}") for c in STATUS_REGISTER_COLUMNS[1:]])
    else:
        old = current.select("transaction_id", *[F.col(c).alias(f"o_{c}") for c in STATUS_REGISTER_COLUMNS[1:]])
        j = per.join(old, "transaction_id", "left")
    exists = F.col("o_created_at").isNotNull()
    c2b = F.coalesce(F.col("o_transaction_type"), F.col("f.transaction_type")) == "C2B"
    updated = c2b & (exists | (F.col("n") > 1))
    out = j.select(
        "transaction_id",
        *[F.when(exists, F.col(f"o_{c}")).otherwise(F.col(f"f.{c}")).alias(c)
          for c in ("transaction_type", "phone_number", "amount", "account_reference")],
        F.when(updated, F.lit("confirmed")).when(exists, F.col("o_status")).otherwise(F.col("f.status"))
        .alias("status"),
        F.when(updated, F.col("l.api_response")).when(exists, F.col("o_api_response"))
        .otherwise(F.col("f.api_response")).alias("api_response"),
        F.when(exists, F.col("o_created_at")).otherwise(F.col("f.created_at")).alias("created_at"),
        F.when(updated, F.col("l.received_at")).otherwise(F.col("o_updated_at")).cast("timestamp").alias("updated_at"))
    return out
