"""Agent-network jobs over ``agent_updates`` and ``wards``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.operators import agents as A
from pesaflow.operators import geo as G
from pesaflow.sources.sinks import upsert_by_key
from pesaflow.sources.tables import read_table


def updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "agent_updates")


def wards(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wards")


def register(spark: SparkSession, base: str) -> DataFrame:
    return A.current_register(updates(spark, base))


def normalize_agents(spark, base):
    return A.normalize_agents(updates(spark, base))


def stage_agent_flags(spark, base):
    return A.stage_agent_flags(updates(spark, base))


def agents_at_risk(spark, base):
    return A.agents_at_risk(updates(spark, base))


def county_float_coverage(spark, base):
    return A.county_float_coverage(updates(spark, base))


def agent_geography_counts(spark, base):
    return A.agent_geography_counts(updates(spark, base))


def float_distribution(spark, base):
    return A.float_distribution(updates(spark, base))


def agent_register_upsert(spark, base, register_path: str | None = None):
    """Merge the extracts into the keyed agent register (a new version of it) and return it."""
    path = upsert_by_key(spark, register_path, A.register_rows(updates(spark, base)),
                         ["agent_id"], ["extracted_at"], name="agent_register")
    return spark.read.parquet(path).select(*A.REGISTER_COLUMNS)


def assign_wards(spark, base):
    return G.assign_wards(wards(spark, base), register(spark, base))


def ward_aggregates(spark, base):
    reg = register(spark, base)
    return G.ward_aggregates(G.assign_wards(wards(spark, base), reg), reg)


def ward_float_coverage(spark, base):
    reg = register(spark, base)
    return G.ward_float_coverage(G.assign_wards(wards(spark, base), reg), reg)


def ward_agent_density(spark, base):
    return G.ward_agent_density(wards(spark, base), ward_aggregates(spark, base))


def ward_centroids(spark, base):
    return G.ward_centroids(wards(spark, base))


def density_grid(spark, base):
    return G.density_grid(register(spark, base))


def coverage_gaps(spark, base):
    return G.coverage_gaps(register(spark, base))


def suggest_sites(spark, base):
    """Sites for new agents where most demand of the wards is out of every agent's reach."""
    return G.suggest_sites(wards(spark, base), ward_demand_weights(spark, base), register(spark, base))


def ward_demand_weights(spark, base):
    return G.ward_demand_weights(ward_aggregates(spark, base))


def export_geojson(spark, base):
    return G.export_geojson(wards(spark, base))


def ward_hulls(spark, base):
    return G.ward_hulls(wards(spark, base), register(spark, base))


def fill_agent_coordinates(spark, base):
    """Current agents (newest extract each), with missing points filled from ward and county centres."""
    current = A.normalize_agents(A.current_agents(updates(spark, base)))
    return G.fill_coordinates(current, wards(spark, base))
