"""Agent-network geography: wards, placement of agents in wards, grids, hulls and sites.

Agents are matched to ward polygons with a grid-cell equi-join: each ward is
listed once per grid cell its bounding box touches, each agent carries the
cell of its point, and only same-cell pairs run the exact point-in-polygon
test. The work per agent is bounded by the wards that overlap its cell, never
by the number of wards or agents overall.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pesaflow.functions.columns import money, scalars
from pesaflow.functions.geometry import (
    EARTH_RADIUS_KM, convex_hull, haversine_km, polygon_area_km2, representative_point, ring_bbox, strictly_inside,
)
from pesaflow.sources.sinks import written

CELL_DEGREES = 0.05


def _norm_name(c: str) -> F.Column:
    n = F.lower(F.trim(F.col(c)))
    return F.when(n != "", n)


def assign_wards(wards: DataFrame, register: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """(ward, agent) pairs: polygon containment for wards with a polygon, ward-name match
    for wards without; one row with a null agent for each ward left without agents."""
    poly = wards.where(F.col("geom").isNotNull() & (F.size("geom") > 0))
    boxed = poly.select("ward_code", "geom", *ring_bbox("geom"))
    ward_cells = boxed.select(
        "ward_code", "geom",
        F.explode(F.sequence(F.floor(F.col("min_x") / cell), F.floor(F.col("max_x") / cell))).alias("cx"),
        "min_y", "max_y").select(
        "ward_code", "geom", "cx",
        F.explode(F.sequence(F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell))).alias("cy"))
    pts = register.select("agent_id", F.col("longitude").alias("px"), F.col("latitude").alias("py"),
                          F.floor(F.col("longitude") / cell).alias("cx"),
                          F.floor(F.col("latitude") / cell).alias("cy"))
    by_polygon = (ward_cells.join(pts, ["cx", "cy"]).where(strictly_inside("geom", "px", "py"))
                  .select("ward_code", "agent_id", F.lit("polygon").alias("matched_by")))
    nameless = wards.where(F.col("geom").isNull() | (F.size("geom") == 0)).select(
        "ward_code", _norm_name("ward_name").alias("_name")).where(F.col("_name").isNotNull())
    by_name = (nameless.join(register.select("agent_id", _norm_name("ward").alias("_name")), "_name")
               .select("ward_code", "agent_id", F.lit("name").alias("matched_by")))
    pairs = by_polygon.unionByName(by_name)
    empty = (wards.select("ward_code").join(pairs.select("ward_code").distinct(), "ward_code", "left_anti")
             .select("ward_code", F.lit(None).cast("bigint").alias("agent_id"),
                     F.lit(None).cast("string").alias("matched_by")))
    return (pairs.unionByName(empty).join(wards.select("ward_code", "county", "ward_name"), "ward_code")
            .select("ward_code", "county", "ward_name", "agent_id", "matched_by"))


def _ward_agents(assigned: DataFrame, register: DataFrame) -> DataFrame:
    return assigned.select("ward_code", "agent_id").join(
        register.select("agent_id", "float_balance", "txns_today", "monthly_volume"), "agent_id", "left")


def _ward_sums(assigned: DataFrame, register: DataFrame) -> DataFrame:
    f = F.col("float_balance")
    return _ward_agents(assigned, register).groupBy("ward_code").agg(
        F.countDistinct("agent_id").alias("agents"),
        F.coalesce(F.sum("txns_today"), F.lit(0)).cast("bigint").alias("transactions"),
        money(F.coalesce(F.sum("float_balance"), F.lit(0))).alias("total_float"),
        F.avg(f.cast("double")).alias("mean_float"),
        F.count_if(f < 50000).alias("low_float"),
        money(F.coalesce(F.sum("monthly_volume"), F.lit(0))).alias("total_volume"))


def ward_aggregates(assigned: DataFrame, register: DataFrame) -> DataFrame:
    s = _ward_sums(assigned, register)
    t = F.col("transactions")
    per_txn = F.when(t > 0, F.round(F.col("total_float") / t, 6).cast("double")).otherwise(F.lit(0.0))
    return s.select("ward_code", "agents", "transactions", "total_float", "mean_float",
                    per_txn.alias("float_per_txn"), "low_float")


def ward_float_coverage(assigned: DataFrame, register: DataFrame) -> DataFrame:
    s = _ward_sums(assigned, register)
    ratio = F.when((F.col("total_volume") != 0) & (F.col("agents") > 0),
                   F.round(F.col("total_float") / F.col("total_volume"), 4).cast("double"))
    return s.select("ward_code", "total_float", "mean_float", "low_float", "total_volume",
                    ratio.alias("float_to_volume"))


@F.pandas_udf(T.DoubleType())
def _area_udf(geoms: pd.Series) -> pd.Series:
    return geoms.apply(lambda g: polygon_area_km2(_as_rings(g)))


def _as_rings(g):
    """Rings from the JSON text of a geometry column (see ``_geom_json``)."""
    if g is None:
        return None
    return json.loads(g)


def _geom_json(c: str = "geom") -> F.Column:
    # Rings of different lengths do not fit one rectangular array, so polygons enter
    # pandas as JSON text rather than as nested Arrow lists.
    return F.to_json(F.col(c))


def ward_areas(wards: DataFrame) -> DataFrame:
    """Ward area in km2 on the sphere (outer ring minus holes); null without a polygon."""
    return wards.select("ward_code", _area_udf(_geom_json()).alias("area_km2"))


def ward_agent_density(wards: DataFrame, aggregates: DataFrame) -> DataFrame:
    a = ward_areas(wards).join(aggregates.select("ward_code", "agents", "transactions"), "ward_code")
    return a.select(
        "ward_code", "area_km2", "agents",
        F.when(F.col("area_km2") != 0, F.col("agents") / F.col("area_km2")).alias("agents_per_km2"),
        F.when(F.col("agents") > 0, F.col("transactions") / F.col("agents")).otherwise(F.lit(0.0))
        .alias("txns_per_agent"))


_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                       T.StructField("is_centroid", T.BooleanType())])


@F.pandas_udf(_POINT)
def _point_udf(geoms: pd.Series) -> pd.DataFrame:
    rows = [representative_point(_as_rings(g)) for g in geoms]
    return pd.DataFrame(rows, columns=["x", "y", "is_centroid"])


def ward_centroids(wards: DataFrame) -> DataFrame:
    return wards.select("ward_code", _point_udf(_geom_json()).alias("p")).select(
        "ward_code", "p.x", "p.y", "p.is_centroid")


def density_grid(register: DataFrame, cell: float = 0.02) -> DataFrame:
    cx = F.floor(F.col("longitude") / cell).cast("bigint")
    cy = F.floor(F.col("latitude") / cell).cast("bigint")
    per = register.groupBy(cx.alias("cell_x"), cy.alias("cell_y")).agg(
        F.count(F.lit(1)).alias("agents"), F.sum("txns_today").cast("bigint").alias("transactions"),
        money(F.sum("float_balance")).alias("total_float"),
        F.avg(F.col("float_balance").cast("double")).alias("mean_float"))
    return per.select("cell_x", "cell_y", (F.col("cell_x") * cell).alias("min_lon"),
                      (F.col("cell_y") * cell).alias("min_lat"), ((F.col("cell_x") + 1) * cell).alias("max_lon"),
                      ((F.col("cell_y") + 1) * cell).alias("max_lat"), "agents", "transactions",
                      "total_float", "mean_float")


KM_PER_DEG_LAT = 110.574
KM_PER_DEG_LON = 111.320
# So many pairs of points are compared, roughly, in the time it takes to shuffle one row.
PAIRS_PER_ROW = 50


def coverage_gaps(register: DataFrame, km: float = 2.0) -> DataFrame:
    """Per agent: how many other points lie farther than ``km`` and their mean position.

    Far points are everything minus the near ones. The L1 ball is a diamond; in rotated
    coordinates u = a + b, v = a - b (a, b the km offsets north and east) it is the square
    |du| <= km, |dv| <= km. Of a grid whose cells are a whole part of ``km`` wide, the cells less
    than ``km`` away lie in the square wholly, wherever in its cell an agent is. So they count as
    sums, and only the points of the ring of cells around them are compared with the agent.
    The denser the points, the narrower the cells, and with them the ring.
    """
    # Read five times below.
    pts = written(register.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0))).select("agent_id", "latitude", "longitude"), "gap_points")
    tot = scalars(pts.agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("mlat"),
                          F.sum("latitude").alias("slat"), F.sum("longitude").alias("slon")))
    a, b = F.col("latitude") * KM_PER_DEG_LAT, F.col("longitude") * KM_PER_DEG_LON * F.cos(F.radians(tot["mlat"]))
    scaled = pts.select("*", a.alias("a"), b.alias("b"), ((a + b) / km).alias("u"), ((a - b) / km).alias("v"))
    # How many points share a square of ``km`` with the average point.
    crowd = scaled.groupBy(F.floor("u"), F.floor("v")).count().agg((F.sum(F.col("count") ** 2) / F.sum("count")).alias("points"))
    # With m cells a radius, each point is sent to 4 m cells and compared with about 4 / m times as many points as share its square.
    # Half of the ring will do: two points meet once, and each counts for the other.
    m, around = F.col("m"), F.sequence(-F.col("m"), F.col("m"))
    half = F.filter(F.flatten(F.transform(around, lambda x: F.transform(around, lambda y: F.struct(x.alias("x"), y.alias("y"))))),
                    lambda cell: (F.greatest(F.abs(cell["x"]), F.abs(cell["y"])) == m) & ((cell["x"] > 0) | ((cell["x"] == 0) & (cell["y"] > 0))))
    grid = scalars(crowd.select(F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("points") / PAIRS_PER_ROW))).cast("int").alias("m")).select("m", half.alias("half_ring")))
    placed = (scaled.withColumn("m", grid["m"]).withColumn("i", F.floor(F.col("u") * F.col("m"))).withColumn("j", F.floor(F.col("v") * F.col("m")))
              .drop("u", "v"))

    inner = placed.groupBy("i", "j", "m").agg(F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
    for side, other in (("i", "j"), ("j", "i")):
        reach = F.col("m") - 1
        inner = (inner.withColumn(side, F.explode(F.sequence(F.col(side) - reach, F.col(side) + reach)))
                 .groupBy(side, other, "m").agg(*(F.sum(c).alias(c) for c in ("n", "lat", "lon"))))

    point = F.struct("agent_id", "a", "b", "latitude", "longitude")
    probes = placed.select(point.alias("p"), "i", "j", F.inline(grid["half_ring"])).select("p", (F.col("i") + F.col("x")).alias("i"), (F.col("j") + F.col("y")).alias("j"))
    pairs = (probes.join(placed.select("i", "j", point.alias("q")), ["i", "j"])
             .where(F.abs(F.col("p.a") - F.col("q.a")) + F.abs(F.col("p.b") - F.col("q.b")) <= km))
    met = lambda one, other: F.struct(F.col(f"{one}.agent_id").alias("near_id"), F.col(f"{other}.latitude"), F.col(f"{other}.longitude"))
    border = (pairs.select(F.inline(F.array(met("p", "q"), met("q", "p"))))
              .groupBy("near_id").agg(F.count(F.lit(1)).alias("bn"), F.sum("latitude").alias("blat"), F.sum("longitude").alias("blon")))

    out = placed.join(inner.drop("m"), ["i", "j"]).join(border, F.col("agent_id") == F.col("near_id"), "left").where(tot["n"] >= 3)
    near = lambda inside, edge: F.col(inside) + F.coalesce(F.col(edge), F.lit(0))
    far = tot["n"] - near("n", "bn")
    return out.select("agent_id", far.cast("bigint").alias("far_count"),
                      F.when(far > 0, (tot["slat"] - near("lat", "blat")) / far).alias("gap_lat"),
                      F.when(far > 0, (tot["slon"] - near("lon", "blon")) / far).alias("gap_lon"))


def ward_demand_weights(aggregates: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Average-tie rank of ward transactions over the number of wards with agents, clipped.
    The input has one row per ward, so ordering it whole is bounded by the ward count."""
    a = aggregates.where(F.col("agents") > 0).select("ward_code", "transactions")
    allw = Window.partitionBy(F.lit(1))
    ranked = a.select(
        "ward_code", "transactions",
        F.rank().over(Window.orderBy("transactions")).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy("transactions")).alias("_ties"),
        F.count(F.lit(1)).over(allw).alias("_n"))
    avg_rank = F.col("_r") + (F.col("_ties") - 1) / 2.0
    return ranked.select("ward_code", "transactions",
                         F.least(F.lit(high), F.greatest(F.lit(low), avg_rank / F.col("_n"))).alias("weight"))


def export_geojson(wards: DataFrame) -> DataFrame:
    coords = F.transform("geom", lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"])))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct("ward_code", "county", "constituency", "ward_name").alias("properties"))
    return (wards.where(F.col("geom").isNotNull())
            .select("ward_code", F.to_json(feature).alias("feature")))


_HULL = "array<struct<x:double,y:double>>"


def ward_hulls(wards: DataFrame, register: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Convex hull of the agents matched to each ward by county and ward name.

    A hull of a union is the hull of the parts' hulls, so points are first
    reduced to partial hulls per (ward, salt) and only those vertices meet in
    the final per-ward step; a ward holding a third of all agents is still
    spread over ``salt_buckets`` tasks.
    """
    w = wards.select("ward_code", F.col("county").alias("w_county"), _norm_name("ward_name").alias("wn")) \
        .where(F.col("wn").isNotNull())
    a = register.select("agent_id", "county", _norm_name("ward").alias("an"),
                        F.col("longitude").alias("x"), F.col("latitude").alias("y")).where(F.col("an").isNotNull())
    matched = w.join(a, (F.col("w_county") == F.col("county"))
                     & ((F.col("wn") == F.col("an")) | F.col("wn").contains(F.col("an"))
                        | F.col("an").contains(F.col("wn"))))
    counts = matched.groupBy("ward_code").agg(F.countDistinct("agent_id").alias("agents"))

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        pts = list(zip(pdf["x"].astype(float), pdf["y"].astype(float)))
        hull = convex_hull(pts)
        keep = hull if hull else sorted(set(pts))
        # without area, the two extreme points carry every later hull
        if not hull and len(keep) > 2:
            keep = [keep[0], keep[-1]]
        return pd.DataFrame({"ward_code": pdf["ward_code"].iloc[0], "x": [p[0] for p in keep],
                             "y": [p[1] for p in keep]})

    salted = matched.select("ward_code", "x", "y", (F.abs(F.xxhash64("agent_id")) % salt_buckets).alias("_s"))
    parts = salted.groupBy("ward_code", "_s").applyInPandas(partial, "ward_code string, x double, y double")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        hull = convex_hull(list(zip(pdf["x"].astype(float), pdf["y"].astype(float))))
        return pd.DataFrame({"ward_code": [pdf["ward_code"].iloc[0]],
                             "hull": [[{"x": p[0], "y": p[1]} for p in hull] if hull else None]})

    hulls = parts.groupBy("ward_code").applyInPandas(final, f"ward_code string, hull {_HULL}")
    return counts.join(hulls, "ward_code", "left").select("ward_code", "agents", "hull")


def demand_cells(wards: DataFrame, weights: DataFrame, cell: float = 0.02, least: float = 0.05) -> DataFrame:
    """The demand of every ward (``ward_code``, ``weight``; ``least`` if it has none), spread evenly over the
    grid cells whose centre lies in its polygon: ward_code, cx, cy, latitude, longitude, demand."""
    boxes = wards.where(F.size("geom") > 0).select("ward_code", "geom", *ring_bbox("geom"))
    side = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))
    centre = lambda c: (F.col(c) + 0.5) * cell
    cells = (boxes.withColumn("cx", side("min_x", "max_x")).withColumn("cy", side("min_y", "max_y"))
             .withColumn("longitude", centre("cx")).withColumn("latitude", centre("cy")).where(strictly_inside("geom", "longitude", "latitude")))
    return (cells.join(weights.select("ward_code", "weight"), "ward_code", "left")
            .withColumn("demand", F.coalesce("weight", F.lit(least)) / F.count("*").over(Window.partitionBy("ward_code")))
            .select("ward_code", "cx", "cy", "latitude", "longitude", "demand"))


def unserved_cells(cells: DataFrame, register: DataFrame, reach_km: float, cell: float = 0.02) -> DataFrame:
    """The cells whose centre no agent is within ``reach_km`` of. Only agents in cells nearby are compared.

    The cells are listed once for each cell nearby, not the agents: there are as many cells as the
    wards' area holds, however many agents there are.
    """
    steps = [F.lit(int(math.ceil(reach_km / km / cell)) + 1) for km in (KM_PER_DEG_LON * 0.9, KM_PER_DEG_LAT)]
    spots = register.select(F.col("latitude").alias("alat"), F.col("longitude").alias("alon")).distinct()
    spots = spots.select("alat", "alon", *(F.floor(F.col(c) / cell).alias(n) for c, n in (("alon", "ax"), ("alat", "ay"))))
    around = cells.select("cx", "cy", "latitude", "longitude").distinct()
    for near, name, step in zip(("nx", "ny"), ("cx", "cy"), steps):
        around = around.withColumn(near, F.explode(F.sequence(F.col(name) - step, F.col(name) + step)))
    close = haversine_km(F.col("latitude"), F.col("longitude"), F.col("alat"), F.col("alon")) <= reach_km
    served = around.join(spots, (F.col("nx") == F.col("ax")) & (F.col("ny") == F.col("ay")) & close, "left_semi").select("cx", "cy").distinct()
    return cells.join(served, ["cx", "cy"], "left_anti")


def suggest_sites(wards: DataFrame, weights: DataFrame, register: DataFrame, k: int = 20, reach_km: float = 3.0, cell: float = 0.02) -> DataFrame:
    """Up to ``k`` sites for new agents that together reach most of the demand no agent reaches yet.

    Demand is that of the wards, spread over grid cells. One site after the other is put in the
    cell from which it reaches most of what is left (greedy maximum coverage, at least 63% of
    the best choice). As reached cells drop out, sites lie farther than ``reach_km`` from every agent and
    from each other. The cells that come to the driver are bounded by the wards' area, whatever
    the number of agents.
    """
    cells = unserved_cells(demand_cells(wards, weights, cell), register, reach_km, cell)
    # Where wards overlap, a cell has the demand of both.
    found = cells.groupBy("cx", "cy").agg(F.sum("demand").alias("demand"), F.min("ward_code").alias("ward_code")).orderBy("cx", "cy").toPandas()
    sites, columns = [], "site_id int, ward_code string, latitude double, longitude double, demand double"
    if len(found):
        x, y = found["cx"].to_numpy(), found["cy"].to_numpy()
        grid = np.zeros((y.max() - y.min() + 1, x.max() - x.min() + 1))
        places = y - y.min(), x - x.min()
        grid[places] = found["demand"]
        disk = _disk((np.arange(len(grid)) + y.min() + 0.5) * cell, reach_km, cell)
        while len(sites) < k:
            gain = _within(grid, disk)[places]
            best = int(gain.argmax())
            if gain[best] <= 0:
                break
            row, column = places[0][best], places[1][best]
            sites.append((len(sites) + 1, found["ward_code"][best], float((y[best] + 0.5) * cell), float((x[best] + 0.5) * cell), float(gain[best])))
            for (i, j), near in disk.items():
                if near[row] and 0 <= row + i < grid.shape[0] and 0 <= column + j < grid.shape[1]:
                    grid[row + i, column + j] = 0
    return register.sparkSession.createDataFrame(sites, columns)


def _disk(latitudes: np.ndarray, reach_km: float, cell: float) -> dict[tuple[int, int], np.ndarray]:
    """Steps (rows, columns) to cells around, with whether they are within reach from a cell of each grid row."""
    most = int(reach_km / KM_PER_DEG_LAT / cell / np.cos(np.radians(np.abs(latitudes).max() + 1))) + 1
    steps = range(-most, most + 1)
    lat = np.radians(latitudes)

    def away(i: int, j: int) -> np.ndarray:
        up, right = np.radians(i * cell), np.radians(j * cell)
        h = np.sin(up / 2) ** 2 + np.cos(lat) * np.cos(lat + up) * np.sin(right / 2) ** 2
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(h))

    near = {(i, j): away(i, j) <= reach_km for i in steps for j in steps}
    return {step: rows for step, rows in near.items() if rows.any()}


def _within(grid: np.ndarray, disk: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """For each cell the sum of the cells within reach."""
    most = max(max(map(abs, step)) for step in disk)
    wide = np.pad(grid, most)
    total = np.zeros_like(grid)
    for (i, j), near in disk.items():
        total += near[:, None] * wide[most + i:most + i + grid.shape[0], most + j:most + j + grid.shape[1]]
    return total


def ward_gazetteer(wards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Place lookups from the ward table: (county, ward name) -> the ward's representative
    point, and county -> the mean of its ward points. Names are matched trimmed and
    lower-cased."""
    pts = ward_centroids(wards).where(F.col("x").isNotNull())
    named = wards.select("ward_code", _norm_name("county").alias("_county"), _norm_name("ward_name").alias("_ward"))
    by_ward = (named.join(pts, "ward_code")
               .groupBy("_county", "_ward").agg(F.avg("y").alias("_ward_lat"), F.avg("x").alias("_ward_lon")))
    by_county = (named.join(pts, "ward_code")
                 .groupBy("_county").agg(F.avg("y").alias("_county_lat"), F.avg("x").alias("_county_lon")))
    return by_ward, by_county


def fill_coordinates(agents: DataFrame, wards: DataFrame) -> DataFrame:
    """Give agents without a usable point a stand-in: their ward's point when the ward
    (within the county) is known, else their county's centre. Agents with a point keep
    it; ``coordinate_source`` says which was used (null when none could be found).
    """
    by_ward, by_county = ward_gazetteer(wards)
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    keyed = agents.withColumn("_county", _norm_name("county")).withColumn("_ward", _norm_name("ward"))
    j = (keyed.join(by_ward, ["_county", "_ward"], "left")
         .join(by_county, ["_county"], "left"))
    ward_ok = F.col("_ward_lat").isNotNull()
    county_ok = F.col("_county_lat").isNotNull()
    lat = F.when(has, F.col("latitude")).when(ward_ok, F.col("_ward_lat")).otherwise(F.col("_county_lat"))
    lon = F.when(has, F.col("longitude")).when(ward_ok, F.col("_ward_lon")).otherwise(F.col("_county_lon"))
    source = (F.when(has, F.lit("reported")).when(ward_ok, F.lit("ward")).when(county_ok, F.lit("county")))
    return j.select("agent_id", "agent_name", "county", "ward", lat.alias("latitude"), lon.alias("longitude"),
                    source.alias("coordinate_source"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
DENSITY_GRID_SQL = """
WITH reg AS (
  SELECT * FROM (
    SELECT agent_id, CASE WHEN abs(latitude) <= 90 THEN latitude END AS latitude,
      CASE WHEN abs(longitude) <= 180 THEN longitude END AS longitude, coalesce(float_balance, 0) AS float_balance,
      coalesce(txns_today, 0) AS txns_today, extracted_at
    FROM agent_updates)
  WHERE agent_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY extracted_at DESC) = 1),
c AS (SELECT *, CAST(floor(longitude / 0.02) AS BIGINT) AS cell_x, CAST(floor(latitude / 0.02) AS BIGINT) AS cell_y
      FROM reg)
SELECT cell_x, cell_y, cell_x * 0.02 AS min_lon, cell_y * 0.02 AS min_lat, (cell_x + 1) * 0.02 AS max_lon,
  (cell_y + 1) * 0.02 AS max_lat, count(*) AS agents, sum(txns_today) AS transactions, sum(float_balance) AS total_float,
  avg(CAST(float_balance AS DOUBLE)) AS mean_float
FROM c GROUP BY cell_x, cell_y
"""

# register rows (agent_register_upsert) and ward matches by ray casting, the same arithmetic as strictly_inside
_ASSIGN_SQL = """
WITH reg AS (
  SELECT * FROM (
    SELECT agent_id, CASE WHEN abs(latitude) <= 90 THEN latitude END AS latitude,
      CASE WHEN abs(longitude) <= 180 THEN longitude END AS longitude, ward,
      coalesce(float_balance, 0) AS float_balance, coalesce(txns_today, 0) AS txns_today,
      coalesce(monthly_volume, 0) AS monthly_volume, extracted_at
    FROM agent_updates)
  WHERE agent_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY extracted_at DESC) = 1),
rings AS (SELECT ward_code, generate_subscripts(geom, 1) AS ring_no, unnest(geom) AS ring
          FROM wards WHERE geom IS NOT NULL AND len(geom) > 0),
edges AS (SELECT ward_code, ring_no, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS by
          FROM rings, range(1, len(ring)) t(i)),
pairs AS (SELECT e.ward_code, a.agent_id, e.ring_no,
            sum(CASE WHEN ((e.ay > a.latitude) <> (e.by > a.latitude))
                      AND (a.longitude < (e.bx - e.ax) * (a.latitude - e.ay) / (e.by - e.ay) + e.ax) THEN 1 ELSE 0 END)
              AS crossings,
            bool_or((e.bx - e.ax) * (a.latitude - e.ay) - (e.by - e.ay) * (a.longitude - e.ax) = 0
                    AND a.longitude BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                    AND a.latitude BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS on_edge
          FROM edges e, reg a GROUP BY 1, 2, 3),
by_polygon AS (SELECT ward_code, agent_id, 'polygon' AS matched_by FROM pairs GROUP BY ward_code, agent_id
               HAVING bool_or(ring_no = 1 AND crossings % 2 = 1 AND NOT on_edge)
                  AND NOT bool_or(ring_no > 1 AND (crossings % 2 = 1 OR on_edge))),
by_name AS (SELECT w.ward_code, a.agent_id, 'name' AS matched_by
            FROM wards w JOIN reg a ON nullif(lower(trim(w.ward_name)), '') = nullif(lower(trim(a.ward)), '')
            WHERE w.geom IS NULL OR len(w.geom) = 0),
matched AS (SELECT * FROM by_polygon UNION ALL SELECT * FROM by_name),
assigned AS (
  SELECT w.ward_code, w.county, w.ward_name, m.agent_id, m.matched_by
  FROM wards w LEFT JOIN matched m USING (ward_code))
"""

ASSIGN_WARDS_SQL = _ASSIGN_SQL + "SELECT * FROM assigned"

_WARD_SUMS_SQL = _ASSIGN_SQL + """
, s AS (SELECT x.ward_code, count(DISTINCT x.agent_id) AS agents, coalesce(sum(r.txns_today), 0) AS transactions,
          coalesce(sum(r.float_balance), 0) AS total_float, avg(CAST(r.float_balance AS DOUBLE)) AS mean_float,
          count(*) FILTER (WHERE r.float_balance < 50000) AS low_float,
          coalesce(sum(r.monthly_volume), 0) AS total_volume
        FROM assigned x LEFT JOIN reg r USING (agent_id) GROUP BY x.ward_code)
"""

# ratios rounded half away from zero in exact integers
WARD_AGGREGATES_SQL = _WARD_SUMS_SQL + """
SELECT ward_code, agents, transactions, total_float, mean_float,
  CASE WHEN transactions > 0 THEN CAST(sign(total_float) * ((2 * abs(CAST(total_float * 100 AS HUGEINT)) * 10000
       + transactions) // (2 * transactions)) AS DOUBLE) / 1e6 ELSE 0 END AS float_per_txn,
  low_float
FROM s
"""

WARD_FLOAT_COVERAGE_SQL = _WARD_SUMS_SQL + """
SELECT ward_code, total_float, mean_float, low_float, total_volume,
  CASE WHEN total_volume <> 0 AND agents > 0
       THEN CAST(sign(total_float) * sign(total_volume)
                 * ((2 * abs(CAST(total_float * 100 AS HUGEINT)) * 10000 + abs(CAST(total_volume * 100 AS HUGEINT)))
                    // (2 * abs(CAST(total_volume * 100 AS HUGEINT)))) AS DOUBLE) / 1e4 END AS float_to_volume
FROM s
"""

# average rank of ties: (first rank + last rank) / 2
WARD_DEMAND_WEIGHTS_SQL = _WARD_SUMS_SQL + """
, a AS (SELECT ward_code, transactions FROM s WHERE agents > 0),
r AS (SELECT ward_code, transactions,
        (2 * rank() OVER (ORDER BY transactions) + count(*) OVER (PARTITION BY transactions) - 1) / 2.0 AS avg_rank,
        count(*) OVER () AS n FROM a)
SELECT ward_code, transactions, least(0.95, greatest(0.05, avg_rank / n)) AS weight FROM r
"""

# every pair of register points, by brute force (fine at test sizes; the job itself only forms near pairs)
COVERAGE_GAPS_SQL = _ASSIGN_SQL + """
, pts AS (SELECT agent_id, latitude, longitude FROM reg WHERE NOT (latitude = 0 AND longitude = 0)),
m AS (SELECT avg(latitude) AS mlat, count(*) AS n FROM pts),
d AS (SELECT a.agent_id, b.latitude, b.longitude,
        abs(a.latitude - b.latitude) * 110.574 + abs(a.longitude - b.longitude) * 111.320 * cos(radians(m.mlat)) AS km
      FROM pts a JOIN pts b ON a.agent_id <> b.agent_id, m WHERE m.n >= 3)
SELECT p.agent_id, count(d.km) FILTER (WHERE d.km > 2) AS far_count,
  avg(d.latitude) FILTER (WHERE d.km > 2) AS gap_lat, avg(d.longitude) FILTER (WHERE d.km > 2) AS gap_lon
FROM pts p JOIN d USING (agent_id) GROUP BY p.agent_id
"""

# ring areas on the sphere as a fan of spherical triangles from each ring's first vertex
WARD_AGENT_DENSITY_SQL = _WARD_SUMS_SQL + """
, v AS (SELECT ward_code, ring_no, i, len(ring) AS l,
          cos(radians(ring[i].y)) * cos(radians(ring[i].x)) AS x, cos(radians(ring[i].y)) * sin(radians(ring[i].x)) AS y,
          sin(radians(ring[i].y)) AS z
        FROM rings, range(1, len(ring)) t(i)),
tri AS (SELECT b.ward_code, b.ring_no,
          2 * atan2(a.x * (b.y * c.z - b.z * c.y) + a.y * (b.z * c.x - b.x * c.z) + a.z * (b.x * c.y - b.y * c.x),
                    1 + (a.x * b.x + a.y * b.y + a.z * b.z) + (b.x * c.x + b.y * c.y + b.z * c.z)
                      + (c.x * a.x + c.y * a.y + c.z * a.z)) AS e
        FROM v a JOIN v b ON a.ward_code = b.ward_code AND a.ring_no = b.ring_no AND a.i = 1 AND b.i >= 2
          JOIN v c ON c.ward_code = b.ward_code AND c.ring_no = b.ring_no AND c.i = b.i + 1
        WHERE b.l >= 4),
ra AS (SELECT r.ward_code, r.ring_no, coalesce(abs(sum(t.e)), 0) * 6371.0088 * 6371.0088 AS area
       FROM rings r LEFT JOIN tri t USING (ward_code, ring_no) GROUP BY 1, 2),
wa AS (SELECT ward_code, sum(CASE WHEN ring_no = 1 THEN area ELSE -area END) AS area_km2 FROM ra GROUP BY 1)
SELECT s.ward_code, wa.area_km2, s.agents,
  CASE WHEN wa.area_km2 <> 0 THEN s.agents / wa.area_km2 END AS agents_per_km2,
  CASE WHEN s.agents > 0 THEN s.transactions / s.agents ELSE 0 END AS txns_per_agent
FROM s LEFT JOIN wa USING (ward_code)
"""
