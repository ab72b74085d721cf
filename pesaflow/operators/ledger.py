"""Bank ledger: account activity, currency conversion, AML rules and cash-flow credit scores."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.columns import MONEY, money
from pesaflow.functions.windows import next_row, sums_before
from pesaflow.operators.payments import AS_OF, ts_lit


def account_activity(ledger: DataFrame) -> DataFrame:
    """Entries and signed net per account and UTC day, plus a roll-up row per
    account (day null), from one grouping-sets aggregation."""
    df = ledger.select("account_id", F.to_date("booked_at").alias("day"), "amount")
    agg = df.groupingSets([["account_id", "day"], ["account_id"]], "account_id", "day").agg(
        F.count(F.lit(1)).alias("entries"), money(F.sum("amount")).alias("net"),
        F.grouping_id().alias("_g"))
    return agg.select("account_id", F.when(F.col("_g") == 0, F.col("day")).alias("day"),
                      "entries", "net")


# Units of each currency per US dollar; shilling amounts use the KES rate.
FX_RATES = {"KES": 130, "UGX": 3800, "TZS": 2600, "CDF": 2800, "RWF": 1280, "SSP": 1100,
            "ETB": 57, "USD": 1}
KES_PER_USD = 130


def converted(rates: dict[str, float] = FX_RATES) -> tuple[F.Column, F.Column]:
    """``amount`` of ``currency`` in USD and in KES at fixed rates; unknown currencies give 0 and 0.
    The rate table is a literal map, so no join is needed."""
    mapping = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(v).cast("decimal(18,6)"))])
    rate = F.try_element_at(mapping, F.upper(F.trim(F.col("currency"))))
    usd = F.col("amount") / rate
    return tuple(F.when(rate.isNull(), F.lit(0).cast(MONEY)).otherwise(F.round(x, 2).cast(MONEY)) for x in (usd, usd * KES_PER_USD))


def fx_normalize(ledger: DataFrame, rates: dict[str, float] = FX_RATES) -> DataFrame:
    usd, kes = converted(rates)
    return ledger.select("entry_id", "currency", "amount", usd.alias("amount_usd"), kes.alias("amount_kes"))


def structuring_count_rule(ledger: DataFrame, low=900_000, high=1_000_000, min_count: int = 3) -> DataFrame:
    """Accounts with at least ``min_count`` deposits in [low, high), at any time."""
    a = F.col("amount")
    band = ledger.where((F.col("txn_type") == "deposit") & (a >= low) & (a < high))
    return (band.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deposits_in_band"), money(F.sum("amount")).alias("total_in_band"),
        F.min("booked_at").alias("first_at"), F.max("booked_at").alias("last_at"))
        .where(F.col("deposits_in_band") >= min_count).withColumn("severity", F.lit("High")))


def pep_high_value_rule(ledger: DataFrame, limit=500_000) -> DataFrame:
    return (ledger.where(F.coalesce(F.col("is_pep"), F.lit(False)) & (F.abs("amount") > limit))
            .select("entry_id", "account_id", "booked_at", "txn_type", "amount",
                    F.lit("Medium").alias("severity")))


def aml_alert_queue(ledger: DataFrame) -> DataFrame:
    """Both rules' alerts in one queue: (account, rule, severity, entry, details)."""
    s = structuring_count_rule(ledger).select(
        "account_id", F.lit("structuring").alias("rule"), "severity",
        F.lit(None).cast("bigint").alias("entry_id"),
        F.format_string("%d deposits in [900,000, 1,000,000) totalling %s between %s and %s",
                        F.col("deposits_in_band"), F.col("total_in_band").cast("string"),
                        F.col("first_at").cast("string"), F.col("last_at").cast("string")).alias("details"))
    p = pep_high_value_rule(ledger).select(
        "account_id", F.lit("pep_high_value").alias("rule"), "severity", "entry_id",
        F.format_string("PEP %s of %s at %s", F.col("txn_type"), F.format_number(F.col("amount").cast("double"), 2),
                        F.col("booked_at").cast("string")).alias("details"))
    return s.unionByName(p)


def _in_window(ts: str, as_of, days: int) -> F.Column:
    end = ts_lit(as_of)
    return (F.col(ts) >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col(ts) <= end)


def structured_deposits(ledger: DataFrame, as_of=AS_OF, days: int = 7, low=950_000,
                        high=1_000_000, min_count: int = 3, min_total=1_000_000) -> DataFrame:
    """Accounts with several deposits in [low, high] inside the window whose deposits exceed ``min_total``."""
    dep = ledger.where((F.col("txn_type") == "deposit") & _in_window("booked_at", as_of, days))
    a = F.col("amount")
    per = dep.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deposits"), F.count_if(a.between(low, high)).alias("band_deposits"),
        money(F.sum("amount")).alias("total"))
    return (per.where((F.col("band_deposits") >= min_count) & (F.col("total") > min_total))
            .withColumn("score", F.col("band_deposits") * 100.0 / F.col("deposits")))


def rapid_cycles(ledger: DataFrame, as_of=AS_OF, days: int = 7, max_gap_hours: int = 24,
                 min_rows: int = 3, min_pairs: int = 2) -> DataFrame:
    """Accounts whose adjacent deposit/withdrawal pairs, 0 < gap <= 24 h, recur."""
    win = ledger.where(_in_window("booked_at", as_of, days)).select("account_id", "entry_id", "booked_at", "txn_type")
    paired = next_row(win, ["account_id"], "booked_at", "entry_id", ["booked_at", "txn_type"])
    gap = F.unix_micros("next_booked_at") - F.unix_micros("booked_at")
    kinds = F.array_sort(F.array(F.col("txn_type"), F.col("next_txn_type")))
    is_pair = ((kinds == F.array(F.lit("deposit"), F.lit("withdrawal")))
               & (gap > 0) & (gap <= max_gap_hours * 3600 * 1_000_000))
    per = paired.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"),
                                           F.count_if(F.coalesce(is_pair, F.lit(False))).alias("pairs"))
    return (per.where((F.col("transactions") >= min_rows) & (F.col("pairs") >= min_pairs))
            .withColumn("score", F.least(F.lit(100.0), F.col("pairs") * 20.0)))


def aml_risk_profile(ledger: DataFrame, as_of=AS_OF, days: int = 90) -> DataFrame:
    """90-day flows and a structuring-based risk level for every account, in one pass."""
    inw = _in_window("booked_at", as_of, days)
    t, a = F.col("txn_type"), F.col("amount")
    zero = F.lit(0).cast(MONEY)
    per = ledger.groupBy("account_id").agg(
        F.count_if(inw).alias("transactions"),
        money(F.coalesce(F.sum(F.when(inw & (t == "deposit"), a)), zero)).alias("deposits"),
        money(F.coalesce(F.sum(F.when(inw & (t == "withdrawal"), F.abs(a))), zero)).alias("withdrawals"),
        F.count_if(inw & (F.abs(a) > 1_000_000)).alias("over_1m"),
        F.count_if(inw & (F.abs(a) >= 900_000) & (F.abs(a) < 1_000_000)).alias("in_band"))
    share = F.when(F.col("transactions") > 0, F.col("in_band") / F.col("transactions"))
    level = (F.when(F.col("transactions") == 0, "unknown")
             .when((F.col("band_share") > 0.5) | (F.col("in_band") > 5), "high")
             .when((F.col("band_share") > 0.2) | (F.col("in_band") > 2), "medium").otherwise("low"))
    return (per.withColumn("net_flow", money(F.col("deposits") - F.col("withdrawals")))
            .withColumn("band_share", share).withColumn("risk_level", level)
            .select("account_id", "transactions", "deposits", "withdrawals", "net_flow", "over_1m",
                    "in_band", "band_share", "risk_level"))


# Monitoring limits; a value at a limit doesn't break it.
DAILY_VALUE, MONTHLY_VALUE, HOURLY_ENTRIES, DAILY_ENTRIES, CASH = 10_000_000, 50_000_000, 20, 100, 500_000


def cash_spikes(entries: DataFrame, days: int = 90, least: int = CASH) -> DataFrame:
    """Entries (account_id, entry_id, booked_at, value) of at least ``least`` that exceed the mean of the
    account's entries in the ``days`` before by more than three sample standard deviations.

    The history is the difference of two running sums, in whole cents and their squares, so it is
    exact and no account's entries are compared with each other.
    """
    cents = (F.col("value") * 100).cast("decimal(18,0)")
    history = entries.select("account_id", F.col("booked_at").alias("at"), F.lit(1).alias("n"), cents.alias("s"), (cents * cents).cast("decimal(38,0)").alias("q"))
    large = entries.where(F.col("value") >= least).select("account_id", "entry_id", "booked_at", "value")
    ends = F.array(F.struct(F.col("booked_at").alias("at"), F.lit(1).alias("sign")),
                   F.struct((F.col("booked_at") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("at"), F.lit(-1).alias("sign")))
    asked = history.unionByName(large.select("*", F.inline(ends)), allowMissingColumns=True)
    summed = sums_before(asked, ["account_id"], "at", ["n", "s", "q"]).where(F.col("sign").isNotNull())
    part = lambda c: F.sum(F.col("sign") * F.coalesce(f"before_{c}", F.lit(0))).cast("decimal(38,0)").alias(c)
    known = summed.groupBy("account_id", "entry_id", "booked_at", "value").agg(part("n"), part("s"), part("q"))
    n, s, q = (F.col(c).cast("double") for c in "nsq")
    deviation = F.sqrt(F.greatest(F.lit(0.0), (q - s * s / n) / (n - 1)))
    return known.where((F.col("n") >= 2) & (F.col("value").cast("double") * 100 > s / n + 3 * deviation)).select("account_id", "entry_id", "booked_at", "value")


def account_limit_alerts(ledger: DataFrame) -> DataFrame:
    """Every account, rule and period in which the account broke a monitoring limit, with what was observed.

    Value and number of entries are summed once per account and hour; days and months follow from that.
    """
    entries = ledger.select("entry_id", "account_id", "booked_at", F.abs(converted()[1]).alias("value"))
    period = lambda unit, c="period_start": F.date_trunc(unit, F.col(c)).alias("period_start")
    totals = lambda rows, unit: rows.groupBy("account_id", period(unit)).agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    hours = entries.groupBy("account_id", period("hour", "booked_at")).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    days = totals(hours, "day")
    spikes = cash_spikes(entries).groupBy("account_id", period("day", "booked_at")).agg(F.max("value").alias("value"))
    rules = (("daily_value", days, "value", DAILY_VALUE), ("monthly_value", totals(days, "month"), "value", MONTHLY_VALUE),
             ("hourly_count", hours, "n", HOURLY_ENTRIES), ("daily_count", days, "n", DAILY_ENTRIES), ("cash_spike", spikes, "value", 0))
    alerts = [rows.where(F.col(c) > limit).select("account_id", F.lit(rule).alias("rule"), "period_start", F.col(c).cast("double").alias("observed"))
              for rule, rows, c, limit in rules]
    return reduce(DataFrame.unionByName, alerts)


DEBT_WORDS = ("loan", "interest", "debt", "penalty")


def cashflow_credit_score(ledger: DataFrame) -> DataFrame:
    """Credit score per account from monthly inflow stability, savings, activity and debt mentions."""
    a = F.col("amount")
    debt = F.lower(F.col("description")).rlike("|".join(DEBT_WORDS))
    monthly = ledger.groupBy("account_id", F.trunc(F.to_date("booked_at"), "month").alias("m")).agg(
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast("double").alias("inflow"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0)).cast("double").alias("outflow"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(debt, F.lit(False))).alias("debts"))
    per = monthly.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("months"), F.avg("inflow").alias("mean_in"),
        F.stddev_samp("inflow").alias("sd_in"), F.sum("inflow").alias("total_in"),
        F.sum("outflow").alias("total_out"), F.sum("rows").alias("rows"),
        F.sum("debts").alias("debts"))
    cv = F.when(F.col("mean_in") == 0, F.lit(1.0)).otherwise(F.col("sd_in") / F.col("mean_in"))
    stability = F.when(F.col("months") == 1, F.lit(150.0)).otherwise(F.greatest(F.lit(0.0), 300.0 * (1 - cv)))
    surplus = F.when(F.col("total_in") == 0, F.lit(0.0)).otherwise(
        (F.col("total_in") - F.abs("total_out")) / F.col("total_in"))
    scored = (per.withColumn("stability", stability).withColumn("surplus", surplus)
              .withColumn("_savings", F.least(F.lit(300.0), F.greatest(F.lit(0.0), 1000.0 * F.col("surplus"))))
              .withColumn("_freq", F.least(F.lit(200.0), 5.0 * F.col("rows")))
              .withColumn("_pen", F.greatest(F.lit(0.0), 200.0 - 20.0 * F.col("debts"))))
    total = F.col("stability") + F.col("_savings") + F.col("_freq") + F.col("_pen")
    score = F.least(F.lit(1000), F.greatest(F.lit(0), F.floor(total).cast("int")))
    s = F.col("score")
    return (scored.withColumn("score", score)
            .withColumn("rating", F.when(s > 800, "Excellent").when(s > 600, "Good")
                        .when(s > 400, "Fair").otherwise("Poor"))
            .select("account_id", "stability", "surplus", F.col("debts").cast("bigint").alias("debts"),
                    "score", "rating"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
STRUCTURING_COUNT_RULE_SQL = """
SELECT account_id, count(*) AS deposits_in_band, sum(amount) AS total_in_band, min(booked_at) AS first_at,
  max(booked_at) AS last_at, 'High' AS severity
FROM bank_ledger WHERE txn_type = 'deposit' AND amount >= 900000 AND amount < 1000000
GROUP BY account_id HAVING count(*) >= 3
"""

PEP_HIGH_VALUE_RULE_SQL = """
SELECT entry_id, account_id, booked_at, txn_type, amount, 'Medium' AS severity
FROM bank_ledger WHERE coalesce(is_pep, false) AND abs(amount) > 500000
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT account_id, CAST(booked_at AS DATE) AS day, count(*) AS entries, sum(amount) AS net
FROM bank_ledger GROUP BY 1, 2
UNION ALL
SELECT account_id, NULL, count(*), sum(amount) FROM bank_ledger GROUP BY 1
"""

_WINDOW_END_SQL = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

STRUCTURED_DEPOSITS_SQL = f"""
SELECT account_id, deposits, band_deposits, total, band_deposits * 100.0 / deposits AS score FROM (
  SELECT account_id, count(*) AS deposits, count(*) FILTER (WHERE amount BETWEEN 950000 AND 1000000) AS band_deposits,
    sum(amount) AS total
  FROM bank_ledger WHERE txn_type = 'deposit'
    AND booked_at BETWEEN {_WINDOW_END_SQL} - INTERVAL 7 DAY AND {_WINDOW_END_SQL}
  GROUP BY account_id)
WHERE band_deposits >= 3 AND total > 1000000
"""

RAPID_CYCLES_SQL = f"""
WITH w AS (SELECT account_id, entry_id, booked_at, txn_type,
             lead(booked_at) OVER (PARTITION BY account_id ORDER BY booked_at, entry_id) AS nb,
             lead(txn_type) OVER (PARTITION BY account_id ORDER BY booked_at, entry_id) AS nt
           FROM bank_ledger WHERE booked_at BETWEEN {_WINDOW_END_SQL} - INTERVAL 7 DAY AND {_WINDOW_END_SQL}),
p AS (SELECT account_id, count(*) AS transactions,
        count(*) FILTER (WHERE ((txn_type = 'deposit' AND nt = 'withdrawal') OR (txn_type = 'withdrawal' AND nt = 'deposit'))
                           AND nb > booked_at AND nb <= booked_at + INTERVAL 24 HOUR) AS pairs
      FROM w GROUP BY account_id)
SELECT account_id, transactions, pairs, least(100.0, 20.0 * pairs) AS score FROM p
WHERE transactions >= 3 AND pairs >= 2
"""

AML_RISK_PROFILE_SQL = f"""
WITH p AS (
  SELECT account_id,
    count(*) FILTER (WHERE inw) AS transactions,
    coalesce(sum(amount) FILTER (WHERE inw AND txn_type = 'deposit'), 0) AS deposits,
    coalesce(sum(abs(amount)) FILTER (WHERE inw AND txn_type = 'withdrawal'), 0) AS withdrawals,
    count(*) FILTER (WHERE inw AND abs(amount) > 1000000) AS over_1m,
    count(*) FILTER (WHERE inw AND abs(amount) >= 900000 AND abs(amount) < 1000000) AS in_band
  FROM (SELECT *, booked_at BETWEEN {_WINDOW_END_SQL} - INTERVAL 90 DAY AND {_WINDOW_END_SQL} AS inw
        FROM bank_ledger)
  GROUP BY account_id)
SELECT account_id, transactions, deposits, withdrawals, deposits - withdrawals AS net_flow, over_1m, in_band,
  CASE WHEN transactions > 0 THEN in_band / transactions END AS band_share,
  CASE WHEN transactions = 0 THEN 'unknown'
       WHEN in_band / transactions > 0.5 OR in_band > 5 THEN 'high'
       WHEN in_band / transactions > 0.2 OR in_band > 2 THEN 'medium' ELSE 'low' END AS risk_level
FROM p
"""

CASHFLOW_CREDIT_SCORE_SQL = """
WITH m AS (
  SELECT account_id, date_trunc('month', booked_at) AS m,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS inflow,
    CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow,
    count(*) AS n,
    count(*) FILTER (WHERE regexp_matches(lower(description), 'loan|interest|debt|penalty')) AS debts
  FROM bank_ledger GROUP BY 1, 2),
a AS (
  SELECT account_id, count(*) AS months, avg(inflow) AS mean_in, stddev_samp(inflow) AS sd_in,
    sum(inflow) AS total_in, sum(outflow) AS total_out, sum(n) AS n, sum(debts) AS debts
  FROM m GROUP BY account_id),
s AS (
  SELECT account_id, debts, n,
    CASE WHEN months = 1 THEN 150.0
         ELSE greatest(0.0, 300.0 * (1 - CASE WHEN mean_in = 0 THEN 1.0 ELSE sd_in / mean_in END)) END AS stability,
    CASE WHEN total_in = 0 THEN 0.0 ELSE (total_in - abs(total_out)) / total_in END AS surplus
  FROM a),
t AS (
  SELECT *, CAST(least(1000, greatest(0, floor(stability + least(300.0, greatest(0.0, 1000.0 * surplus))
    + least(200.0, 5.0 * n) + greatest(0.0, 200.0 - 20.0 * debts)))) AS INTEGER) AS score
  FROM s)
SELECT account_id, stability, surplus, debts, score,
  CASE WHEN score > 800 THEN 'Excellent' WHEN score > 600 THEN 'Good' WHEN score > 400 THEN 'Fair' ELSE 'Poor' END
    AS rating
FROM t
"""

# amounts divided by integer rates and rounded half away from zero in exact integer cents
FX_NORMALIZE_SQL = """
WITH r AS (
  SELECT entry_id, currency, amount, CAST(amount * 100 AS HUGEINT) AS cents,
    CASE upper(trim(currency)) WHEN 'KES' THEN 130 WHEN 'UGX' THEN 3800 WHEN 'TZS' THEN 2600 WHEN 'CDF' THEN 2800
      WHEN 'RWF' THEN 1280 WHEN 'SSP' THEN 1100 WHEN 'ETB' THEN 57 WHEN 'USD' THEN 1 END AS rate
  FROM bank_ledger)
SELECT entry_id, currency, amount,
  CASE WHEN rate IS NULL THEN 0 ELSE CAST(sign(cents) * ((2 * abs(cents) + rate) // (2 * rate)) AS DECIMAL(18, 2)) / 100
  END AS amount_usd,
  CASE WHEN rate IS NULL THEN 0
       ELSE CAST(sign(cents) * ((2 * abs(cents) * 130 + rate) // (2 * rate)) AS DECIMAL(18, 2)) / 100 END AS amount_kes
FROM r
"""

ACCOUNT_LIMIT_ALERTS_SQL = f"""
WITH fx AS ({FX_NORMALIZE_SQL})
, e AS (SELECT l.account_id, l.booked_at, abs(fx.amount_kes) AS v FROM bank_ledger l JOIN fx USING (entry_id)),
h AS (
  SELECT a.account_id, a.booked_at, a.v, count(*) AS n, avg(b.v::DOUBLE) AS mean, stddev_samp(b.v::DOUBLE) AS sd
  FROM e a JOIN e b ON a.account_id = b.account_id AND b.booked_at >= a.booked_at - INTERVAL 90 DAY AND b.booked_at < a.booked_at
  WHERE a.v >= 500000 GROUP BY ALL),
d AS (SELECT account_id, date_trunc('day', booked_at) AS p, count(*) AS n, sum(v) AS v FROM e GROUP BY ALL)
SELECT account_id, 'daily_value' AS rule, p AS period_start, v::DOUBLE AS observed FROM d WHERE v > 10000000
UNION ALL SELECT account_id, 'daily_count', p, n FROM d WHERE n > 100
UNION ALL SELECT account_id, 'monthly_value', date_trunc('month', booked_at), sum(v) FROM e GROUP BY ALL HAVING sum(v) > 50000000
UNION ALL SELECT account_id, 'hourly_count', date_trunc('hour', booked_at), count(*) FROM e GROUP BY ALL HAVING count(*) > 20
UNION ALL SELECT account_id, 'cash_spike', date_trunc('day', booked_at), max(v) FROM h WHERE n >= 2 AND v > mean + 3 * sd GROUP BY ALL
"""
