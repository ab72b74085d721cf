"""Agent register extracts (``agent_updates``): normalization, current state and float marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.functions.columns import MONEY, money, scalars
from pesaflow.functions.quantiles import value_at_rank
from pesaflow.sources.sinks import latest_per_key

REGISTER_COLUMNS = ("agent_id", "agent_name", "latitude", "longitude", "county", "constituency", "ward",
                    "agent_type", "float_balance", "txns_today", "monthly_volume",
                    "last_transaction_date", "status", "is_active", "extracted_at")


def normalize_agents(updates: DataFrame) -> DataFrame:
    """Every extract kept: impossible coordinates nulled (each judged alone), missing
    measures zero-filled, and ``has_point`` when both coordinates survive."""
    lat, lon = F.col("latitude"), F.col("longitude")
    good_lat = F.when(F.abs(lat) <= 90, lat)
    good_lon = F.when(F.abs(lon) <= 180, lon)
    return updates.select(
        "agent_id", "agent_name", good_lat.alias("latitude"), good_lon.alias("longitude"),
        (good_lat.isNotNull() & good_lon.isNotNull()).alias("has_point"),
        "county", "constituency", "ward", "agent_type",
        F.coalesce(F.col("float_balance"), F.lit(0).cast(MONEY)).alias("float_balance"),
        F.coalesce(F.col("txns_today"), F.lit(0)).alias("txns_today"),
        F.coalesce(F.col("monthly_volume"), F.lit(0).cast(MONEY)).alias("monthly_volume"),
        "last_transaction_date", "status", "is_active", "extracted_at")


def register_rows(updates: DataFrame) -> DataFrame:
    """Normalized extracts that can enter the register: an id and a point."""
    return (normalize_agents(updates)
            .where(F.col("agent_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(*REGISTER_COLUMNS))


def current_register(updates: DataFrame) -> DataFrame:
    """The register as a DataFrame: the newest registrable extract per agent."""
    return latest_per_key(register_rows(updates), ["agent_id"], ["extracted_at"])


def current_agents(updates: DataFrame) -> DataFrame:
    """Current state per non-null agent id: its latest extract (raw columns)."""
    return latest_per_key(updates.where(F.col("agent_id").isNotNull()), ["agent_id"], ["extracted_at"])


def stage_agent_flags(updates: DataFrame, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    f = F.col("float_balance")
    stale = F.coalesce(F.datediff(F.lit(as_of), F.col("last_transaction_date")) > 7, F.lit(False))
    return (updates.where(F.col("agent_id").isNotNull() & F.col("status").isin("ACTIVE", "INACTIVE"))
            .select("agent_id", "extracted_at", "status", "float_balance",
                    F.coalesce((f < 0).cast("int"), F.lit(0)).alias("negative_float"),
                    F.coalesce((f > 100000).cast("int"), F.lit(0)).alias("high_float"),
                    stale.cast("int").alias("stale")))


def agents_at_risk(updates: DataFrame, low=20_000, critical=5_000) -> DataFrame:
    cur = current_agents(updates)
    f = F.col("float_balance")
    return (cur.where(F.coalesce(F.col("is_active"), F.lit(False)) & (f < low))
            .select("agent_id", "agent_name", "county", "float_balance",
                    F.when(f < critical, "Critical").otherwise("Low").alias("risk_level")))


def county_float_coverage(updates: DataFrame, active_only: bool = True) -> DataFrame:
    cur = current_agents(updates)
    if active_only:
        cur = cur.where(F.coalesce(F.col("is_active"), F.lit(False)))
    return cur.groupBy("county").agg(
        F.count(F.lit(1)).alias("agents"), money(F.sum("float_balance")).alias("total_float"),
        F.avg(F.col("float_balance").cast("double")).alias("mean_float"),
        F.sum("txns_today").cast("bigint").alias("transactions"))


def agent_geography_counts(updates: DataFrame) -> DataFrame:
    """Counts by county, constituency and agent type, plus the overall count, in one
    grouping-sets aggregation."""
    cur = current_agents(updates).select("county", "constituency", "agent_type")
    agg = cur.groupingSets([["county"], ["constituency"], ["agent_type"], []],
                           "county", "constituency", "agent_type").agg(
        F.count(F.lit(1)).alias("agents"), F.grouping_id().alias("_g"))
    # grouping_id bits: county 4, constituency 2, agent_type 1 (1 = aggregated away)
    level = (F.when(F.col("_g") == 3, "county").when(F.col("_g") == 5, "constituency")
             .when(F.col("_g") == 6, "agent_type").otherwise("overall"))
    value = (F.when(F.col("_g") == 3, F.col("county")).when(F.col("_g") == 5, F.col("constituency"))
             .when(F.col("_g") == 6, F.col("agent_type")))
    return agg.select(level.alias("level"), value.alias("value"), "agents")


OVERALL_VOLUME_FALLBACK = 1.2e12


def float_distribution(updates: DataFrame) -> DataFrame:
    cur = current_agents(updates)
    head = cur.agg(F.count(F.lit(1)).alias("agents"), money(F.sum("float_balance")).alias("total_float"),
                   F.avg(F.col("float_balance").cast("double")).alias("mean_float"),
                   F.count_if(F.col("float_balance") < 50000).alias("below_50k"),
                   F.sum("monthly_volume").cast("double").alias("_vol"))
    upper_median = value_at_rank(cur, "float_balance", lambda n: F.floor(n / 2))
    vol = F.when(F.coalesce(F.col("_vol"), F.lit(0.0)) == 0, F.lit(OVERALL_VOLUME_FALLBACK)).otherwise(F.col("_vol"))
    return head.select(
        "agents", "total_float", "mean_float", scalars(upper_median)["v"].cast(MONEY).alias("median_float"),
        "below_50k",
        (F.col("total_float").cast("double") / vol).alias("coverage"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
STAGE_AGENT_FLAGS_SQL = """
SELECT agent_id, extracted_at, status, float_balance,
  CASE WHEN float_balance < 0 THEN 1 ELSE 0 END AS negative_float,
  CASE WHEN float_balance > 100000 THEN 1 ELSE 0 END AS high_float,
  CASE WHEN DATE '2024-07-01' - last_transaction_date > 7 THEN 1 ELSE 0 END AS stale
FROM agent_updates WHERE agent_id IS NOT NULL AND status IN ('ACTIVE', 'INACTIVE')
"""

NORMALIZE_AGENTS_SQL = """
SELECT agent_id, agent_name, CASE WHEN abs(latitude) <= 90 THEN latitude END AS latitude,
  CASE WHEN abs(longitude) <= 180 THEN longitude END AS longitude,
  coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS has_point,
  county, constituency, ward, agent_type, coalesce(float_balance, 0) AS float_balance,
  coalesce(txns_today, 0) AS txns_today, coalesce(monthly_volume, 0) AS monthly_volume, last_transaction_date,
  status, is_active, extracted_at
FROM agent_updates
"""

# agents' current state: the newest extract of every non-null id (the tables hold no ties)
_CURRENT_SQL = """
WITH cur AS (SELECT * FROM agent_updates WHERE agent_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY extracted_at DESC) = 1)
"""

AGENTS_AT_RISK_SQL = _CURRENT_SQL + """
SELECT agent_id, agent_name, county, float_balance,
  CASE WHEN float_balance < 5000 THEN 'Critical' ELSE 'Low' END AS risk_level
FROM cur WHERE is_active AND float_balance < 20000
"""

COUNTY_FLOAT_COVERAGE_SQL = _CURRENT_SQL + """
SELECT county, count(*) AS agents, sum(float_balance) AS total_float, avg(CAST(float_balance AS DOUBLE)) AS mean_float,
  sum(txns_today) AS transactions
FROM cur WHERE is_active GROUP BY county
"""

AGENT_GEOGRAPHY_COUNTS_SQL = _CURRENT_SQL + """
SELECT 'county' AS level, county AS value, count(*) AS agents FROM cur GROUP BY county
UNION ALL SELECT 'constituency', constituency, count(*) FROM cur GROUP BY constituency
UNION ALL SELECT 'agent_type', agent_type, count(*) FROM cur GROUP BY agent_type
UNION ALL SELECT 'overall', NULL, count(*) FROM cur
"""

FLOAT_DISTRIBUTION_SQL = _CURRENT_SQL + """
, o AS (SELECT float_balance, row_number() OVER (ORDER BY float_balance) - 1 AS r, count(*) OVER () AS n FROM cur)
SELECT count(*) AS agents, sum(float_balance) AS total_float, avg(CAST(float_balance AS DOUBLE)) AS mean_float,
  (SELECT float_balance FROM o WHERE r = n // 2) AS median_float,
  count(*) FILTER (WHERE float_balance < 50000) AS below_50k,
  CAST(sum(float_balance) AS DOUBLE) / CASE WHEN coalesce(sum(monthly_volume), 0) = 0 THEN 1.2e12
                                             ELSE CAST(sum(monthly_volume) AS DOUBLE) END AS coverage
FROM cur
"""

AGENT_REGISTER_UPSERT_SQL = """
WITH n AS (
  SELECT agent_id, agent_name, CASE WHEN abs(latitude) <= 90 THEN latitude END AS latitude,
    CASE WHEN abs(longitude) <= 180 THEN longitude END AS longitude, county, constituency, ward, agent_type,
    coalesce(float_balance, 0) AS float_balance, coalesce(txns_today, 0) AS txns_today,
    coalesce(monthly_volume, 0) AS monthly_volume, last_transaction_date, status, is_active, extracted_at
  FROM agent_updates)
SELECT * FROM n WHERE agent_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY extracted_at DESC) = 1
"""


def merchant_density(merchants: DataFrame) -> DataFrame:
    """Per county and category: merchants and their monthly volume."""
    return merchants.groupBy("county", "category").agg(
        F.countDistinct("merchant_id").alias("merchants"), F.sum("monthly_volume").alias("volume"))


def agents_from_transactions(rows: DataFrame, order_col: str = "transaction_time") -> DataFrame:
    """Agents from transaction-level rows: per agent the first non-null name, county,
    ward and coordinates in ``order_col`` order, the number and sum of transactions,
    and a float of 0 (transactions do not carry it)."""
    def first(c: str) -> F.Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(order_col, "transaction_id"))).alias(c)

    return rows.groupBy("agent_id").agg(
        first("agent_name"), first("county"), first("ward"), first("latitude"), first("longitude"),
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("transaction_value"),
        F.lit(0.0).alias("float_balance"))


def stage_flow_summary(flows: DataFrame) -> DataFrame:
    """Daily agent flow summaries with a date: the mean transaction value, amount over
    count, null when the count is 0."""
    return flows.where(F.col("date").isNotNull()).withColumn(
        "avg_transaction_value", F.try_divide(F.col("amount"), F.when(F.col("count") != 0, F.col("count"))))


AGENT_FILE_COLUMNS = ["agent_id", "transaction_id", "transaction_amount", "float_balance"]
# A file whose header has one of these holds single transactions; any other holds whole agents.
TRANSACTION_HEADERS = ("transaction_amount", "transaction_id", "transaction_type")


def agent_file_totals(rows: DataFrame) -> DataFrame:
    """Per layout ('transactions' or 'agents') and agent of headed files: rows, transactions, their
    amount and the largest float. Rows without an agent are left out, and amounts that are not
    numbers count as missing.

    ``rows`` has AGENT_FILE_COLUMNS as text and ``file_header``, as ``read_headed_files`` gives them.
    """
    single = F.arrays_overlap("file_header", F.array(*map(F.lit, TRANSACTION_HEADERS)))
    number = lambda c: F.coalesce(F.col(c).try_cast(MONEY), F.lit(0).cast(MONEY))
    return (rows.where(F.col("agent_id").isNotNull() & (F.col("agent_id") != ""))
            .groupBy(F.when(single, "transactions").otherwise("agents").alias("layout"), "agent_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count("transaction_id").alias("transactions"),
                 money(F.sum(number("transaction_amount"))).alias("amount"), F.max(number("float_balance")).alias("float_balance")))
