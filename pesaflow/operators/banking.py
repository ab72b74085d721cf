"""Yearly bank returns: restatement handling, metric pivots and financial ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.functions.columns import MONEY, money, pct, ratio
from pesaflow.sources.sinks import latest_per_key

# Metrics reported in bank returns (amounts in millions KES, two ratios in percent).
METRICS = ("total_assets", "customer_deposits", "gross_loans", "non_performing_loans",
           "profit_after_tax", "shareholders_equity", "net_interest_income", "interest_income",
           "interest_expense", "non_interest_income", "operating_expenses", "total_capital",
           "risk_weighted_assets", "npl_ratio_pct", "capital_ratio_pct")
RATIO_METRICS = ("npl_ratio_pct", "capital_ratio_pct")
CAPITAL_MINIMUM_PCT = 14.5


def latest_returns(returns: DataFrame) -> DataFrame:
    """The latest report per bank, year and metric (restatements resolved)."""
    return latest_per_key(returns, ["bank_id", "year", "metric"], ["reported_date"]).select(
        "bank_id", "year", "metric", "bank_name", "tier", "value", "reported_date")


def metric_pivot(returns: DataFrame, metrics=METRICS, keys=("bank_id", "year")) -> DataFrame:
    """One row per key with one column per metric: the largest value reported.

    The metric list is given, so the pivot needs no extra pass to find values.
    """
    return returns.groupBy(*keys).pivot("metric", list(metrics)).agg(F.max("value"))


def profitability(returns: DataFrame) -> DataFrame:
    per_year = metric_pivot(returns, ["profit_after_tax", "total_assets", "shareholders_equity"]) \
        .groupBy("year").agg(*[money(F.sum(m)).alias(m) for m in
                               ("profit_after_tax", "total_assets", "shareholders_equity")])
    return per_year.select("year", "profit_after_tax", "total_assets", "shareholders_equity",
                           pct("profit_after_tax", "total_assets").alias("roa"),
                           pct("profit_after_tax", "shareholders_equity").alias("roe"))


def asset_quality(returns: DataFrame) -> DataFrame:
    p = metric_pivot(returns, ["non_performing_loans", "gross_loans"])
    return p.select("bank_id", "year", "non_performing_loans", "gross_loans",
                    pct("non_performing_loans", "gross_loans").alias("npl_pct"))


def capital_adequacy(returns: DataFrame, minimum: float = CAPITAL_MINIMUM_PCT) -> DataFrame:
    p = metric_pivot(returns, ["total_capital", "risk_weighted_assets"])
    return (p.select("bank_id", "year", "total_capital", "risk_weighted_assets",
                     pct("total_capital", "risk_weighted_assets").alias("capital_pct"),
                     F.lit(float(minimum)).alias("minimum"))
            .withColumn("meets_minimum", F.col("capital_pct") >= F.col("minimum")))


def efficiency_ratio(returns: DataFrame) -> DataFrame:
    p = metric_pivot(returns, ["operating_expenses", "net_interest_income", "non_interest_income"])
    return p.select("bank_id", "year", "operating_expenses", "net_interest_income", "non_interest_income",
                    pct("operating_expenses", F.col("net_interest_income") + F.col("non_interest_income"))
                    .alias("efficiency_pct"))


def bank_ratios(returns: DataFrame) -> DataFrame:
    p = metric_pivot(returns, ["profit_after_tax", "total_assets", "shareholders_equity",
                               "net_interest_income", "operating_expenses", "npl_ratio_pct"])
    return p.select(
        "bank_id", "year",
        pct("profit_after_tax", "total_assets").alias("roa"),
        pct("profit_after_tax", "shareholders_equity").alias("roe"),
        pct("net_interest_income", "total_assets").alias("nim"),
        pct("operating_expenses", "net_interest_income").alias("cost_to_income"),
        (F.col("npl_ratio_pct").cast("double") / 100.0 * F.col("total_assets").cast("double")).alias("npl_amount"))


def profit_growth(returns: DataFrame) -> DataFrame:
    """Growth of each bank's profit over its previous reported year (signed divisor)."""
    p = (metric_pivot(returns, ["profit_after_tax"]).where(F.col("profit_after_tax").isNotNull())
         .withColumnRenamed("profit_after_tax", "profit"))
    prev = F.lag("profit").over(Window.partitionBy("bank_id").orderBy("year"))
    return (p.withColumn("previous_profit", prev)
            .withColumn("growth_pct", pct(F.col("profit") - F.col("previous_profit"), "previous_profit"))
            .select("bank_id", "year", "profit", "previous_profit", "growth_pct"))


def _ratio_or_zero(num, den):
    n, d = F.col(num).cast("double") if isinstance(num, str) else num.cast("double"), \
        F.col(den).cast("double") if isinstance(den, str) else den.cast("double")
    return F.when(n.isNull(), F.lit(None).cast("double")).when(F.coalesce(d, F.lit(0.0)) <= 0, F.lit(0.0)).otherwise(n / d)


def sector_consolidation(latest: DataFrame) -> DataFrame:
    """Sector totals per year from the latest returns, ratios recomputed from the sums."""
    amounts = [m for m in METRICS if m not in RATIO_METRICS]
    summed = (latest.where(~F.col("metric").isin(*RATIO_METRICS))
              .groupBy("year").pivot("metric", amounts).agg(F.sum("value")))
    banks = latest.groupBy("year").agg(F.countDistinct("bank_id").alias("banks"))
    s = banks.join(summed, "year", "left")
    income = F.coalesce(F.col("net_interest_income"), F.lit(0)) + F.coalesce(F.col("non_interest_income"), F.lit(0))
    return s.select(
        "year", "banks",
        *[money(m).alias(m) for m in ("total_assets", "customer_deposits", "gross_loans",
                                      "profit_after_tax", "shareholders_equity")],
        _ratio_or_zero("gross_loans", "total_assets").alias("loans_to_assets"),
        _ratio_or_zero("customer_deposits", "total_assets").alias("deposits_to_assets"),
        (_ratio_or_zero("profit_after_tax", "total_assets") * 100).alias("roa"),
        (_ratio_or_zero("profit_after_tax", "shareholders_equity") * 100).alias("roe"),
        (_ratio_or_zero("net_interest_income", "total_assets") * 100).alias("nim"),
        (_ratio_or_zero(F.col("operating_expenses"), income) * 100).alias("cost_to_income"))


def bank_contribution(latest: DataFrame) -> DataFrame:
    profit = latest.where(F.col("metric") == "profit_after_tax").select("year", "bank_id", F.col("value").alias("profit"))
    year_w = Window.partitionBy("year")
    total = F.sum("profit").over(year_w).cast("double")
    return profit.select(
        "year", "bank_id", "profit",
        F.when(total > 0, F.col("profit").cast("double") / total * 100).otherwise(F.lit(0.0)).alias("share_pct"),
        F.row_number().over(Window.partitionBy("year").orderBy(F.col("profit").desc(), "bank_id"))
        .cast("int").alias("rank"))


def peer_ranking(latest: DataFrame, year: int = 2024, k: int = 10) -> DataFrame:
    yr = latest.where(F.col("year") == year)
    p = yr.groupBy("bank_id").agg(
        F.max(F.when(F.col("metric") == "total_assets", F.col("value"))).alias("total_assets"),
        F.max(F.when(F.col("metric") == "profit_after_tax", F.col("value"))).alias("profit_after_tax"),
        F.max_by("bank_name", F.col("metric") == "total_assets").alias("bank_name"),
        F.max_by("tier", F.col("metric") == "total_assets").alias("tier"))
    order = [F.col("total_assets").desc(), F.col("bank_id").asc()]
    top = p.where(F.col("total_assets").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "bank_id", "bank_name", "tier", "total_assets", "profit_after_tax")


def bank_sector_kpis(returns: DataFrame) -> DataFrame:
    kpis = ["total_assets", "customer_deposits", "gross_loans", "profit_after_tax", "npl_ratio_pct",
            "capital_ratio_pct"]
    p = metric_pivot(returns, kpis)
    names = returns.groupBy("bank_id", "year").agg(F.max("bank_name").alias("bank_name"), F.max("tier").alias("tier"))
    return names.join(p, ["bank_id", "year"]).select(
        "bank_id", "bank_name", "tier", "year", *[F.col(k).cast(MONEY).alias(k) for k in kpis],
        pct("profit_after_tax", "total_assets").alias("roa"),
        pct("gross_loans", "customer_deposits").alias("loan_to_deposit"))


def latest_year_headline(kpis: DataFrame) -> DataFrame:
    """Dashboard headline of the newest year in the KPI mart: banks reporting, summed
    assets, deposits, loans and profit, mean bank ROA, the sector loan-to-deposit
    ratio from the sums, and the bank with most assets (ties to the smaller id).

    The newest year is found with a one-row aggregate and kept by a semi join,
    so only that year's rows reach the final aggregate.
    """
    newest = kpis.agg(F.max("year").alias("year"))
    year_rows = kpis.join(F.broadcast(newest), "year", "left_semi")
    return year_rows.groupBy("year").agg(
        F.countDistinct("bank_id").alias("banks"),
        money(F.sum("total_assets")).alias("total_assets"),
        money(F.sum("customer_deposits")).alias("customer_deposits"),
        money(F.sum("gross_loans")).alias("gross_loans"),
        money(F.sum("profit_after_tax")).alias("profit_after_tax"),
        F.avg("roa").alias("mean_roa"),
        pct(F.sum("gross_loans"), F.sum("customer_deposits")).alias("loan_to_deposit"),
        F.min_by("bank_id", F.when(F.col("total_assets").isNotNull(),
                                   F.struct((-F.col("total_assets")).alias("a"), F.col("bank_id").alias("b"))))
        .alias("largest_bank"),
    )


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
_PIVOT_SQL = """
WITH p AS (
  SELECT bank_id, year,
    max(value) FILTER (WHERE metric = 'profit_after_tax') AS profit_after_tax,
    max(value) FILTER (WHERE metric = 'total_assets') AS total_assets,
    max(value) FILTER (WHERE metric = 'shareholders_equity') AS shareholders_equity,
    max(value) FILTER (WHERE metric = 'net_interest_income') AS net_interest_income,
    max(value) FILTER (WHERE metric = 'non_interest_income') AS non_interest_income,
    max(value) FILTER (WHERE metric = 'operating_expenses') AS operating_expenses,
    max(value) FILTER (WHERE metric = 'npl_ratio_pct') AS npl_ratio_pct,
    max(value) FILTER (WHERE metric = 'non_performing_loans') AS non_performing_loans,
    max(value) FILTER (WHERE metric = 'gross_loans') AS gross_loans,
    max(value) FILTER (WHERE metric = 'total_capital') AS total_capital,
    max(value) FILTER (WHERE metric = 'risk_weighted_assets') AS risk_weighted_assets
  FROM bank_returns GROUP BY bank_id, year)
"""

LATEST_RETURNS_SQL = """
SELECT bank_id, year, metric, bank_name, tier, value, reported_date FROM (
  SELECT *, row_number() OVER (PARTITION BY bank_id, year, metric ORDER BY reported_date DESC) AS rn
  FROM bank_returns) WHERE rn = 1
"""

ASSET_QUALITY_SQL = _PIVOT_SQL + """
SELECT bank_id, year, non_performing_loans, gross_loans,
  CASE WHEN gross_loans <> 0 THEN non_performing_loans::DOUBLE / gross_loans::DOUBLE * 100 END AS npl_pct
FROM p
"""

CAPITAL_ADEQUACY_SQL = _PIVOT_SQL + """
SELECT bank_id, year, total_capital, risk_weighted_assets,
  CASE WHEN risk_weighted_assets <> 0 THEN total_capital::DOUBLE / risk_weighted_assets::DOUBLE * 100 END AS capital_pct,
  14.5::DOUBLE AS minimum,
  CASE WHEN risk_weighted_assets <> 0 THEN total_capital::DOUBLE / risk_weighted_assets::DOUBLE * 100 >= 14.5 END
    AS meets_minimum
FROM p
"""

BANK_RATIOS_SQL = _PIVOT_SQL + """
SELECT bank_id, year,
  CASE WHEN total_assets <> 0 THEN profit_after_tax::DOUBLE / total_assets::DOUBLE * 100 END AS roa,
  CASE WHEN shareholders_equity <> 0 THEN profit_after_tax::DOUBLE / shareholders_equity::DOUBLE * 100 END AS roe,
  CASE WHEN total_assets <> 0 THEN net_interest_income::DOUBLE / total_assets::DOUBLE * 100 END AS nim,
  CASE WHEN net_interest_income <> 0 THEN operating_expenses::DOUBLE / net_interest_income::DOUBLE * 100 END
    AS cost_to_income,
  npl_ratio_pct::DOUBLE / 100 * total_assets::DOUBLE AS npl_amount
FROM p
"""

PROFITABILITY_SQL = _PIVOT_SQL + """
SELECT year, sum(profit_after_tax) AS profit_after_tax, sum(total_assets) AS total_assets,
  sum(shareholders_equity) AS shareholders_equity,
  CASE WHEN sum(total_assets) <> 0 THEN sum(profit_after_tax)::DOUBLE / sum(total_assets)::DOUBLE * 100 END AS roa,
  CASE WHEN sum(shareholders_equity) <> 0 THEN sum(profit_after_tax)::DOUBLE / sum(shareholders_equity)::DOUBLE * 100
  END AS roe
FROM p GROUP BY year
"""

EFFICIENCY_RATIO_SQL = _PIVOT_SQL + """
SELECT bank_id, year, operating_expenses, net_interest_income, non_interest_income,
  CASE WHEN net_interest_income + non_interest_income <> 0
       THEN CAST(operating_expenses AS DOUBLE) / CAST(net_interest_income + non_interest_income AS DOUBLE) * 100
  END AS efficiency_pct
FROM p
"""

PROFIT_GROWTH_SQL = _PIVOT_SQL + """
SELECT bank_id, year, profit, previous_profit,
  CASE WHEN previous_profit <> 0
       THEN CAST(profit - previous_profit AS DOUBLE) / CAST(previous_profit AS DOUBLE) * 100 END AS growth_pct
FROM (SELECT bank_id, year, profit_after_tax AS profit,
        lag(profit_after_tax) OVER (PARTITION BY bank_id ORDER BY year) AS previous_profit
      FROM p WHERE profit_after_tax IS NOT NULL)
"""

BANK_CONTRIBUTION_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id, year, metric
                                                      ORDER BY reported_date DESC) AS rn FROM bank_returns)
           WHERE rn = 1 AND metric = 'profit_after_tax')
SELECT year, bank_id, value AS profit,
  CASE WHEN sum(value) OVER (PARTITION BY year) > 0
       THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY year) AS DOUBLE) * 100 ELSE 0 END
    AS share_pct,
  CAST(row_number() OVER (PARTITION BY year ORDER BY value DESC, bank_id) AS INTEGER) AS rank
FROM l
"""

_LATEST_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bank_id, year, metric
                                                      ORDER BY reported_date DESC) AS rn FROM bank_returns)
           WHERE rn = 1)
"""

SECTOR_CONSOLIDATION_SQL = _LATEST_SQL + """
, s AS (
  SELECT year, count(DISTINCT bank_id) AS banks,
    sum(value) FILTER (WHERE metric = 'total_assets') AS ta,
    sum(value) FILTER (WHERE metric = 'customer_deposits') AS cd,
    sum(value) FILTER (WHERE metric = 'gross_loans') AS gl,
    sum(value) FILTER (WHERE metric = 'profit_after_tax') AS pat,
    sum(value) FILTER (WHERE metric = 'shareholders_equity') AS se,
    sum(value) FILTER (WHERE metric = 'net_interest_income') AS nii,
    sum(value) FILTER (WHERE metric = 'non_interest_income') AS noi,
    sum(value) FILTER (WHERE metric = 'operating_expenses') AS opex
  FROM l GROUP BY year)
SELECT year, banks, ta AS total_assets, cd AS customer_deposits, gl AS gross_loans, pat AS profit_after_tax,
  se AS shareholders_equity,
  CASE WHEN gl IS NULL THEN NULL WHEN coalesce(ta, 0) <= 0 THEN 0 ELSE gl::DOUBLE / ta::DOUBLE END AS loans_to_assets,
  CASE WHEN cd IS NULL THEN NULL WHEN coalesce(ta, 0) <= 0 THEN 0 ELSE cd::DOUBLE / ta::DOUBLE END
    AS deposits_to_assets,
  CASE WHEN pat IS NULL THEN NULL WHEN coalesce(ta, 0) <= 0 THEN 0 ELSE pat::DOUBLE / ta::DOUBLE * 100 END AS roa,
  CASE WHEN pat IS NULL THEN NULL WHEN coalesce(se, 0) <= 0 THEN 0 ELSE pat::DOUBLE / se::DOUBLE * 100 END AS roe,
  CASE WHEN nii IS NULL THEN NULL WHEN coalesce(ta, 0) <= 0 THEN 0 ELSE nii::DOUBLE / ta::DOUBLE * 100 END AS nim,
  CASE WHEN opex IS NULL THEN NULL WHEN coalesce(nii, 0) + coalesce(noi, 0) <= 0 THEN 0
       ELSE opex::DOUBLE / (coalesce(nii, 0) + coalesce(noi, 0))::DOUBLE * 100 END AS cost_to_income
FROM s
"""

PEER_RANKING_SQL = _LATEST_SQL + """
, y AS (
  SELECT bank_id, max(value) FILTER (WHERE metric = 'total_assets') AS total_assets,
    max(value) FILTER (WHERE metric = 'profit_after_tax') AS profit_after_tax,
    max(bank_name) FILTER (WHERE metric = 'total_assets') AS bank_name,
    max(tier) FILTER (WHERE metric = 'total_assets') AS tier
  FROM l WHERE year = 2024 GROUP BY bank_id)
SELECT CAST(row_number() OVER (ORDER BY total_assets DESC, bank_id) AS INTEGER) AS rank, bank_id, bank_name, tier,
  total_assets, profit_after_tax
FROM y WHERE total_assets IS NOT NULL QUALIFY rank <= 10
"""

BANK_SECTOR_KPIS_SQL = """
WITH p AS (
  SELECT bank_id, year, max(bank_name) AS bank_name, max(tier) AS tier,
    max(value) FILTER (WHERE metric = 'total_assets') AS total_assets,
    max(value) FILTER (WHERE metric = 'customer_deposits') AS customer_deposits,
    max(value) FILTER (WHERE metric = 'gross_loans') AS gross_loans,
    max(value) FILTER (WHERE metric = 'profit_after_tax') AS profit_after_tax,
    max(value) FILTER (WHERE metric = 'npl_ratio_pct') AS npl_ratio_pct,
    max(value) FILTER (WHERE metric = 'capital_ratio_pct') AS capital_ratio_pct
  FROM bank_returns GROUP BY bank_id, year)
SELECT bank_id, bank_name, tier, year, total_assets, customer_deposits, gross_loans, profit_after_tax,
  npl_ratio_pct, capital_ratio_pct,
  CASE WHEN total_assets <> 0 THEN profit_after_tax::DOUBLE / total_assets::DOUBLE * 100 END AS roa,
  CASE WHEN customer_deposits <> 0 THEN gross_loans::DOUBLE / customer_deposits::DOUBLE * 100 END
    AS loan_to_deposit
FROM p
"""


def returned_npl(returns: DataFrame) -> DataFrame:
    """Per bank and year, the first reported amount and ratio of non-performing loans."""
    def first(metric: str) -> F.Column:
        return F.min_by("value", F.when((F.col("metric") == metric) & F.col("value").isNotNull(),
                                        F.col("reported_date"))).cast("double")

    return returns.groupBy("bank_id", "year").agg(first("non_performing_loans").alias("amount"),
                                                  first("npl_ratio_pct").alias("ratio"))


def published_npl(lines: DataFrame) -> DataFrame:
    """Per bank and year, the first published amount and ratio of non-performing loans in tidy
    statement lines, taken from the column of the statement's own year."""
    label = F.lower("label")

    def first(name: str) -> F.Column:
        return F.min_by("value", F.when(label == name, F.struct("published_on", "table_id", "row_no")))

    return (lines.where((F.col("header") == F.col("year").cast("string")) & F.col("value").isNotNull()
                        & label.isin("non-performing loans", "npl ratio (%)"))
            .groupBy("bank_id", "year").agg(first("non-performing loans").alias("amount"),
                                            first("npl ratio (%)").alias("ratio")))


def reconcile_npl(returned: DataFrame, published: DataFrame, tolerance_pct: float = 5.0,
                  ratio_tolerance: float = 1.0) -> DataFrame:
    """Compare non-performing loans in supervisory returns with those in published statements; both
    sides are ``(bank_id, year, amount, ratio)``, one row per bank and year.

    The difference is in percent of the returned amount, 0 where that isn't positive. A pair is
    'reconciled' within both tolerances, a 'minor_variance' within 1.5 times the amount's, else
    'unreconciled', and 'incomplete' if any figure is missing. The agreed amount is the mean of
    both within tolerance, else the returned one.
    """
    pairs = returned.alias("r").join(published.alias("p"), ["bank_id", "year"], "full").where(
        F.col("r.amount").isNotNull() | F.col("p.amount").isNotNull())
    mine, theirs = F.col("r.amount"), F.col("p.amount")
    ratio_gap = F.col("r.ratio") - F.col("p.ratio")
    whole = (mine - theirs + ratio_gap).isNotNull()
    gap = F.when(mine > 0, (mine - theirs) / mine * 100).otherwise(0.0)
    near = F.abs(gap) <= tolerance_pct
    status = (F.when(~whole, "incomplete").when(near & (F.abs(ratio_gap) <= ratio_tolerance), "reconciled")
              .when(F.abs(gap) <= 1.5 * tolerance_pct, "minor_variance").otherwise("unreconciled"))
    return pairs.select(
        "bank_id", "year", mine.alias("returns_npl"), theirs.alias("statement_npl"),
        F.when(whole, mine - theirs).alias("difference"), F.when(whole, gap).alias("difference_pct"),
        F.when(whole, ratio_gap).alias("ratio_gap"), status.alias("status"),
        F.when(whole, F.when(near, (mine + theirs) / 2).otherwise(mine)).alias("agreed_npl"))
