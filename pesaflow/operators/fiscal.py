"""Public-finance marts: tax revenue against targets, and customs duty and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.allocation import share_out
from pesaflow.functions.columns import money, pct, pct_or_zero
from pesaflow.sources.sinks import latest_per_key

# ---------------------------------------------------------------- tax revenue


def latest_collections(tax: DataFrame) -> DataFrame:
    """The latest report of each tax head's month (restatements resolved)."""
    return latest_per_key(tax, ["tax_head", "year", "month"], ["reported_date"])


def revenue_by_tax_head(tax: DataFrame) -> DataFrame:
    per = latest_collections(tax).groupBy("tax_head", "year").agg(
        money(F.sum("actual_m_kes")).alias("actual"), money(F.sum("target_m_kes")).alias("target"))
    return per.withColumn("collection_pct", pct("actual", "target"))


def target_vs_actual(tax: DataFrame) -> DataFrame:
    per = latest_collections(tax).groupBy("year", "month").agg(
        money(F.sum("actual_m_kes")).alias("actual"), money(F.sum("target_m_kes")).alias("target"))
    return per.select("year", "month", "actual", "target",
                      money(F.col("actual") - F.col("target")).alias("gap"),
                      pct("actual", "target").alias("collection_pct"))


def tax_head_summary(tax: DataFrame, year: int = 2023) -> DataFrame:
    """Per head for ``year``: totals, months, mean, collection rate and growth on ``year - 1``."""
    latest = latest_collections(tax).where(F.col("year").isin(year, year - 1))
    y = F.col("year") == year
    per = latest.groupBy("tax_head").agg(
        F.count_if(y).alias("months"),
        F.sum(F.when(y, F.col("actual_m_kes"))).alias("_total"),
        F.avg(F.when(y, F.col("actual_m_kes"))).alias("_mean"),
        F.sum(F.when(y, F.col("target_m_kes"))).alias("_target"),
        F.sum(F.when(~y, F.col("actual_m_kes"))).alias("_prev"))
    prev = F.col("previous_total")
    growth = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        (F.col("total") - prev).cast("double") / F.abs(prev).cast("double") * 100.0)
    return (per.where(F.col("months") > 0)
            .select("tax_head", money("_total").alias("total"), "months",
                    F.col("_mean").cast("decimal(18,6)").alias("mean"),
                    pct_or_zero("_total", "_target").alias("collection_pct"),
                    money("_prev").alias("previous_total"))
            .withColumn("growth_pct", growth)
            .select("tax_head", "total", "months", "mean", "collection_pct", "previous_total", "growth_pct"))


# ---------------------------------------------------------------- customs


def conform_hs_code(c: str = "hs_code") -> F.Column:
    """Six-digit HS code: drop dots and spaces, left-pad with zeros, keep the first six."""
    digits = F.regexp_replace(F.col(c), "[. ]", "")
    return F.when(F.length(digits) >= 6, F.substring(digits, 1, 6)).otherwise(F.lpad(digits, 6, "0"))


def declarations(customs: DataFrame) -> DataFrame:
    """One row per declaration (repeats are copies), HS code conformed."""
    return customs.dropDuplicates(["declaration_id"]).withColumn("hs_code", conform_hs_code())


def duty_collection(customs: DataFrame) -> DataFrame:
    d = declarations(customs)
    return d.groupBy("hs_code", "commodity", "origin_country", F.year("declared_on").alias("year")).agg(
        F.count(F.lit(1)).alias("declarations"),
        (F.sum(F.coalesce(F.col("weight_kg"), F.lit(0.0))) / 1000.0).alias("volume_tons"),
        (F.sum("declared_value_kes").cast("double") / 1e6).alias("value_m_kes"),
        (F.sum("duty_kes").cast("double") / 1e6).alias("duty_m_kes"),
        F.avg("risk_score").alias("mean_risk"))


def trade_by_hs_code(duty: DataFrame) -> DataFrame:
    per = duty.groupBy("hs_code", "commodity", "year").agg(
        F.sum("declarations").cast("bigint").alias("declarations"),
        F.sum("volume_tons").alias("volume_tons"), F.sum("value_m_kes").alias("value_m_kes"),
        F.sum("duty_m_kes").alias("duty_m_kes"), F.countDistinct("origin_country").alias("origins"))
    return per.withColumn("effective_duty_pct", pct("duty_m_kes", "value_m_kes"))


def priced_declarations(customs: DataFrame, k: float = 1.5) -> DataFrame:
    """All declarations with price per ton, its mean and sample stddev over their HS code, and
    ``undervalued``: whether the price lies below the mean by more than k stddevs.

    Per-code statistics are a partial aggregation joined back on the code, so a
    code with a third of all declarations is never sorted in a single task.
    """
    w = F.col("weight_kg")
    priced = declarations(customs).withColumn(
        "unit_price", F.when(w.isNotNull() & (w != 0), F.col("declared_value_kes").cast("double") / (w / 1000.0)))
    stats = (priced.where(F.col("unit_price").isNotNull()).groupBy("hs_code")
             .agg(F.avg("unit_price").alias("code_mean"), F.stddev_samp("unit_price").alias("code_stddev")))
    low = F.col("unit_price") < F.col("code_mean") - k * F.col("code_stddev")
    return priced.join(stats, "hs_code", "left").withColumn("undervalued", F.coalesce(low, F.lit(False)))


def under_valuation(customs: DataFrame, k: float = 1.5) -> DataFrame:
    """Declarations whose price per ton is below their code's mean by more than k sample stddevs."""
    return priced_declarations(customs, k).where("undervalued").select(
        "declaration_id", "hs_code", "unit_price", "code_mean", "code_stddev",
        ((F.col("unit_price") - F.col("code_mean")) / F.col("code_stddev")).alias("z"))


# Smuggling risk of goods by the country they come from, 0 to 100.
ORIGIN_RISK = {
    "Kenya": 35.31, "Uganda": 36.36, "Tanzania": 29.06, "Rwanda": 47.77, "Ethiopia": 41.94, "Nigeria": 35.33,
    "Ghana": 27.81, "South Africa": 28.18, "Egypt": 28.1, "Morocco": 39.31, "Algeria": 31.35, "Botswana": 44.16,
    "Namibia": 25.85, "Zambia": 36.16, "Angola": 37.07, "DR Congo": 33.24, "Cameroon": 42.26, "Senegal": 26.51,
    "Ivory Coast": 33.88, "Mozambique": 37.19, "India": 39.73, "China": 25.84, "Japan": 30.43,
    "United States": 24.31, "Canada": 35.35, "United Kingdom": 28.3, "Germany": 37.78, "France": 43.7,
    "Brazil": 29.8, "Mexico": 33.86,
}


def shipment_risk(customs: DataFrame, origin_risk: dict[str, float] = ORIGIN_RISK) -> DataFrame:
    """Inspection score of every declaration: 0.4 x its origin's risk + 0.4 x its own risk score,
    plus 20 if it is undervalued, at most 100. Null for origins without a known risk."""
    scores = F.create_map(*[F.lit(x) for pair in origin_risk.items() for x in pair])
    total = (0.4 * F.col("country_score") + 0.4 * F.col("risk_score")
             + F.when(F.col("undervalued"), 20.0).otherwise(0.0))
    return (priced_declarations(customs)
            .withColumn("country_score", F.try_element_at(scores, F.col("origin_country")))
            .select("declaration_id", "origin_country", "country_score", "undervalued",
                    F.when(total > 100, 100.0).otherwise(total).alias("risk")))


def origin_risk_matrix(customs: DataFrame) -> DataFrame:
    return customs.dropDuplicates(["declaration_id"]).groupBy("origin_country", "commodity").agg(
        F.count(F.lit(1)).alias("declarations"), F.avg("risk_score").alias("mean_risk"))




# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
_LATEST_TAX_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (
  PARTITION BY tax_head, year, month ORDER BY reported_date DESC) AS rn FROM tax_collections) WHERE rn = 1)
"""

REVENUE_BY_TAX_HEAD_SQL = _LATEST_TAX_SQL + """
SELECT tax_head, year, sum(actual_m_kes) AS actual, sum(target_m_kes) AS target,
  CASE WHEN sum(target_m_kes) <> 0 THEN sum(actual_m_kes)::DOUBLE / sum(target_m_kes)::DOUBLE * 100 END
    AS collection_pct
FROM t GROUP BY tax_head, year
"""

TARGET_VS_ACTUAL_SQL = _LATEST_TAX_SQL + """
SELECT year, month, sum(actual_m_kes) AS actual, sum(target_m_kes) AS target,
  sum(actual_m_kes) - sum(target_m_kes) AS gap,
  CASE WHEN sum(target_m_kes) <> 0 THEN sum(actual_m_kes)::DOUBLE / sum(target_m_kes)::DOUBLE * 100 END
    AS collection_pct
FROM t GROUP BY year, month
"""

_DECLARATIONS_SQL = """
WITH d AS (
  SELECT * REPLACE (
    CASE WHEN length(replace(replace(hs_code, '.', ''), ' ', '')) >= 6
      THEN substr(replace(replace(hs_code, '.', ''), ' ', ''), 1, 6)
      ELSE lpad(replace(replace(hs_code, '.', ''), ' ', ''), 6, '0') END AS hs_code)
  FROM (SELECT DISTINCT ON (declaration_id) * FROM customs_declarations))
"""

DUTY_COLLECTION_SQL = _DECLARATIONS_SQL + """
SELECT hs_code, commodity, origin_country, year(declared_on) AS year, count(*) AS declarations,
  sum(coalesce(weight_kg, 0)) / 1000.0 AS volume_tons, sum(declared_value_kes)::DOUBLE / 1e6 AS value_m_kes,
  sum(duty_kes)::DOUBLE / 1e6 AS duty_m_kes, avg(risk_score) AS mean_risk
FROM d GROUP BY hs_code, commodity, origin_country, year(declared_on)
"""

ORIGIN_RISK_MATRIX_SQL = """
SELECT origin_country, commodity, count(*) AS declarations, avg(risk_score) AS mean_risk
FROM (SELECT DISTINCT ON (declaration_id) * FROM customs_declarations) GROUP BY origin_country, commodity
"""

TAX_HEAD_SUMMARY_SQL = _LATEST_TAX_SQL + """
, y AS (SELECT tax_head, sum(actual_m_kes) AS total, count(*) AS months, avg(actual_m_kes) AS mean,
          sum(target_m_kes) AS target FROM t WHERE year = 2023 GROUP BY tax_head),
p AS (SELECT tax_head, sum(actual_m_kes) AS previous_total FROM t WHERE year = 2022 GROUP BY tax_head)
SELECT tax_head, total, months, CAST(mean AS DECIMAL(18, 6)) AS mean,
  CASE WHEN target > 0 THEN CAST(total AS DOUBLE) / CAST(target AS DOUBLE) * 100 ELSE 0 END AS collection_pct,
  previous_total,
  CASE WHEN previous_total IS NULL OR previous_total = 0 THEN 0
       ELSE CAST(total - previous_total AS DOUBLE) / abs(CAST(previous_total AS DOUBLE)) * 100 END AS growth_pct
FROM y LEFT JOIN p USING (tax_head)
"""

TRADE_BY_HS_CODE_SQL = _DECLARATIONS_SQL + """
, duty AS (
  SELECT hs_code, commodity, origin_country, year(declared_on) AS year, count(*) AS declarations,
    sum(coalesce(weight_kg, 0)) / 1000.0 AS volume_tons, sum(declared_value_kes)::DOUBLE / 1e6 AS value_m_kes,
    sum(duty_kes)::DOUBLE / 1e6 AS duty_m_kes
  FROM d GROUP BY hs_code, commodity, origin_country, year(declared_on))
SELECT hs_code, commodity, CAST(year AS INTEGER) AS year, sum(declarations) AS declarations,
  sum(volume_tons) AS volume_tons, sum(value_m_kes) AS value_m_kes, sum(duty_m_kes) AS duty_m_kes,
  count(DISTINCT origin_country) AS origins,
  CASE WHEN sum(value_m_kes) <> 0 THEN sum(duty_m_kes) / sum(value_m_kes) * 100 END AS effective_duty_pct
FROM duty GROUP BY hs_code, commodity, year
"""

UNDER_VALUATION_SQL = _DECLARATIONS_SQL + """
, p AS (SELECT declaration_id, hs_code,
          CASE WHEN weight_kg IS NOT NULL AND weight_kg <> 0
               THEN CAST(declared_value_kes AS DOUBLE) / (weight_kg / 1000.0) END AS unit_price FROM d),
s AS (SELECT hs_code, avg(unit_price) AS code_mean, stddev_samp(unit_price) AS code_stddev
      FROM p WHERE unit_price IS NOT NULL GROUP BY hs_code)
SELECT declaration_id, hs_code, unit_price, code_mean, code_stddev, (unit_price - code_mean) / code_stddev AS z
FROM p JOIN s USING (hs_code)
WHERE unit_price IS NOT NULL AND code_stddev IS NOT NULL AND unit_price < code_mean - 1.5 * code_stddev
"""

SHIPMENT_RISK_SQL = _DECLARATIONS_SQL + """
, p AS (SELECT *, CASE WHEN weight_kg <> 0 THEN declared_value_kes::DOUBLE / (weight_kg / 1000.0) END AS price FROM d),
s AS (SELECT hs_code, avg(price) AS m, stddev_samp(price) AS sd FROM p GROUP BY hs_code),
c(origin_country, country_score) AS (VALUES """ + ", ".join(f"('{c}', {r}::DOUBLE)" for c, r in ORIGIN_RISK.items()) + """),
j AS (SELECT declaration_id, p.origin_country, country_score, risk_score,
        coalesce(price < m - 1.5 * sd, false) AS undervalued
      FROM p LEFT JOIN s USING (hs_code) LEFT JOIN c ON c.origin_country = p.origin_country)
SELECT declaration_id, origin_country, country_score, undervalued,
  CASE WHEN country_score IS NOT NULL AND risk_score IS NOT NULL
       THEN least(100, 0.4 * country_score + 0.4 * risk_score + CASE WHEN undervalued THEN 20 ELSE 0 END) END AS risk
FROM j
"""


def contraband_score(customs: DataFrame, country_risk: DataFrame) -> DataFrame:
    """Per declaration: 0.4 x the origin country's risk score (0 for an unlisted country)
    + 0.4 x the declaration's own risk score, capped at 100. The country table has one
    row per country."""
    c = country_risk.select(F.col("origin_country"), F.col("risk_score").alias("_country"))
    score = 0.4 * F.coalesce(F.col("_country"), F.lit(0.0)) + 0.4 * F.coalesce(F.col("risk_score"), F.lit(0.0))
    return (declarations(customs).join(c, "origin_country", "left")
            .select("declaration_id", "hs_code", "origin_country", F.least(F.lit(100.0), score).alias("contraband_score")))


def unpivot_years(wide: DataFrame, label_col: str, value_name: str = "value") -> DataFrame:
    """Year columns of a wide statistics table to (label, year, value) rows. Newlines in
    labels become spaces; values lose thousands commas, an en dash reads as a minus
    sign, and text that is still not a number becomes null."""
    years = [c for c in wide.columns if c.strip().isdigit() and len(c.strip()) == 4]
    stacked = wide.select(F.regexp_replace(F.col(label_col), r"[\r\n]+", " ").alias(label_col),
                          F.explode(F.array(*[F.struct(F.lit(int(y.strip())).alias("year"),
                                                       F.col(f"`{y}`").cast("string").alias("raw")) for y in years]))
                          .alias("c"))
    text = F.regexp_replace(F.regexp_replace(F.trim(F.col("c.raw")), ",", ""), "–", "-")
    return stacked.select(label_col, F.col("c.year").alias("year"), text.try_cast("double").alias(value_name))


def union_trade_feeds(feeds: list[DataFrame], usd_rate: float = 130.0) -> DataFrame:
    """Several partner import feeds (hs_code, commodity, year, origin_country, weight_kg,
    value_usd) as one conformed table: exact repeats dropped; tons = weight / 1,000 (0
    when missing), value in million KES, duty = value x 0.25 x 0.95, risk 10."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    value = F.col("value_usd") * usd_rate / 1e6
    return out.distinct().select(
        "hs_code", "commodity", "year", "origin_country",
        (F.coalesce(F.col("weight_kg"), F.lit(0.0)) / 1000.0).alias("volume_tons"), value.alias("value_m_kes"),
        (value * 0.25 * 0.95).alias("duty_m_kes"), F.lit(10.0).alias("risk_score"))


def trade_discrepancy(duty: DataFrame, reported: DataFrame, tolerance_pct: float = 10.0) -> DataFrame:
    """Per year and partner country: declared imports (``duty_collection``) beside the exports that the
    partner reports for the same goods (``union_trade_feeds``), in million KES.

    Both sides are summed per HS code before the join. ``missing`` is what partners report
    beyond the declarations, good by good, so that too much of one doesn't hide too little of
    another; ``undeclared_codes`` counts goods that were reported but never declared. A country is
    ``suspicious`` if more than ``tolerance_pct`` of what it reports is missing: freight and
    insurance put declared values above reported ones, never below.
    """
    keys = ["hs_code", "year", "origin_country"]
    value = F.coalesce(F.sum(F.col("value_m_kes").cast("double")), F.lit(0.0))
    sides = duty.groupBy(*keys).agg(value.alias("declared")).join(reported.groupBy(*keys).agg(value.alias("reported")), keys, "full")
    declared, exported = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("declared", "reported"))
    total = sides.groupBy("year", "origin_country").agg(
        F.sum(declared).alias("declared_m_kes"), F.sum(exported).alias("reported_m_kes"), F.sum(F.greatest(exported - declared, F.lit(0.0))).alias("missing_m_kes"),
        F.count_if((exported > 0) & F.col("declared").isNull()).alias("undeclared_codes"))
    share = pct("missing_m_kes", "reported_m_kes")
    return total.withColumn("missing_pct", share).withColumn("suspicious", F.coalesce(share > tolerance_pct, F.lit(False)))


# Shares of monthly revenue assigned to each tax head when only totals are known.
ALLOCATION_WEIGHTS = (("income_tax", 0.40), ("customs", 0.35), ("vat", 0.15), ("excise", 0.10))


def allocate_by_weight(totals: DataFrame, weights=ALLOCATION_WEIGHTS) -> DataFrame:
    """Split each month's actual and target totals over tax heads by fixed weights; the parts add
    up to the totals exactly. The weights are a literal array exploded per row, so no join is needed."""
    w = F.array(*[F.struct(F.lit(h).alias("tax_head"), F.lit(x).alias("weight")) for h, x in weights])
    rows = totals.select("year", "month", "actual", "target", F.inline(w))
    for amount in ("actual", "target"):
        rows = share_out(rows, ["year", "month"], amount, "weight", ["tax_head"], f"{amount}_m_kes")
    return rows.select("year", "month", "tax_head", "actual_m_kes", "target_m_kes")


TAX_TO_GDP_SQL = _LATEST_TAX_SQL + """
, g(year, gdp) AS (VALUES (2021, 41621226), (2022, 46914777), (2023, 52309268), (2024, 56646868), (2025, 61356874)),
r AS (SELECT year, sum(actual_m_kes) AS revenue FROM t GROUP BY year)
SELECT g.year, CAST(gdp AS DECIMAL(18, 2)) AS gdp_m_kes, revenue AS revenue_m_kes,
  revenue::DOUBLE / gdp * 100 AS tax_to_gdp_pct
FROM g LEFT JOIN r USING (year)
"""
