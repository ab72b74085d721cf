"""Ward placement, distances, centroids and hulls against brute-force computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pesaflow.functions.geometry import _inside, convex_hull
from pesaflow.operators import geo as G
from pesaflow.operators.agents import current_register
from pesaflow.plans import agents as jobs
from pesaflow.sources.tables import SCHEMAS


def _rings(geom):
    return [[{"x": p["x"], "y": p["y"]} for p in ring] for ring in geom]


def test_assign_wards_matches_brute_force(spark, sf_small):
    wards = jobs.wards(spark, sf_small).collect()
    reg = jobs.register(spark, sf_small).collect()
    expected = set()
    for w in wards:
        if w.geom:
            g = _rings(w.geom)
            for a in reg:
                if _inside(a.longitude, a.latitude, g):
                    expected.add((w.ward_code, a.agent_id, "polygon"))
        else:
            name = (w.ward_name or "").strip().lower()
            for a in reg:
                if name and (a.ward or "").strip().lower() == name:
                    expected.add((w.ward_code, a.agent_id, "name"))
    matched = {w for w, _, _ in expected}
    expected |= {(w.ward_code, None, None) for w in wards if w.ward_code not in matched}
    got = {(r.ward_code, r.agent_id, r.matched_by) for r in jobs.assign_wards(spark, sf_small).collect()}
    assert got == expected


def test_point_in_polygon_edges_and_holes(spark):
    square = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
              [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]]
    geom = [[{"x": x, "y": y} for x, y in ring] for ring in square]
    wards = spark.createDataFrame([("W1", "C", "K", "w", geom)], G_SCHEMA())
    pts = [(1, 3.0, 3.0), (2, 0.0, 2.0), (3, 1.5, 1.5), (4, 1.0, 1.5), (5, 5.0, 5.0)]
    reg = spark.createDataFrame([(i, y, x, "w") for i, x, y in pts],
                                "agent_id bigint, latitude double, longitude double, ward string")
    got = {r.agent_id for r in G.assign_wards(wards, reg).collect()}
    assert got == {1}


def G_SCHEMA():
    from pesaflow.sources.tables import SCHEMAS
    return SCHEMAS["wards"]


def test_coverage_gaps_matches_brute_force(spark, sf_small):
    reg = jobs.register(spark, sf_small).where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    pdf = reg.select("agent_id", "latitude", "longitude").toPandas()
    lat, lon = pdf["latitude"].to_numpy(), pdf["longitude"].to_numpy()
    c = math.cos(math.radians(lat.mean()))
    got = {r.agent_id: r for r in G.coverage_gaps(reg).collect()}
    assert len(got) == len(pdf)
    for i, aid in enumerate(pdf["agent_id"]):
        d = np.abs(lat - lat[i]) * 110.574 + np.abs(lon - lon[i]) * 111.320 * c
        far = d > 2.0
        r = got[aid]
        assert r.far_count == int(far.sum())
        if far.any():
            assert math.isclose(r.gap_lat, lat[far].mean(), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.gap_lon, lon[far].mean(), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r.gap_lat is None


def test_every_centroid_lies_inside_its_ward(spark, odd_dir):
    wards = {w.ward_code: w for w in jobs.wards(spark, odd_dir).collect()}
    for r in jobs.ward_centroids(spark, odd_dir).collect():
        w = wards[r.ward_code]
        if not w.geom:
            assert r.x is None and r.is_centroid is None
        else:
            assert r.x is not None and _inside(r.x, r.y, _rings(w.geom))


def test_convex_hull_drops_inner_and_collinear_points():
    pts = [(0, 0), (2, 0), (1, 0), (2, 2), (0, 2), (1, 1)]
    hull = convex_hull(pts)
    assert set(hull) == {(0, 0), (2, 0), (2, 2), (0, 2)}
    assert convex_hull([(0, 0), (1, 1), (2, 2)]) is None


def test_demand_weights_average_ties(spark):
    agg = spark.createDataFrame([("a", 1, 10), ("b", 1, 20), ("c", 1, 20), ("d", 1, 30)],
                                "ward_code string, agents bigint, transactions bigint")
    got = {r.ward_code: r.weight for r in G.ward_demand_weights(agg).collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 0.95}


@pytest.mark.parametrize("pairs_per_row", [1, G.PAIRS_PER_ROW])
def test_coverage_gaps_equal_all_pairs_where_agents_crowd(spark, monkeypatch, pairs_per_row):
    """A town, some villages and agents in one spot; the grid gets several cells a radius here."""
    monkeypatch.setattr(G, "PAIRS_PER_ROW", pairs_per_row)
    rng = np.random.default_rng(6)
    towns = [rng.normal((-1.28, 36.82), 0.01, (500, 2)), rng.normal((-0.1, 34.75), 0.03, (60, 2)), np.full((40, 2), (-4.05, 39.66)), [[0, 0], [-3.0, 38.0]]]
    at = np.concatenate(towns)
    df = spark.createDataFrame([(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(at)], "agent_id bigint, latitude double, longitude double")
    real = at[(at != 0).all(1)]
    scale = np.array([G.KM_PER_DEG_LAT, G.KM_PER_DEG_LON * np.cos(np.radians(real[:, 0].mean()))])
    rows = {r.agent_id: r for r in G.coverage_gaps(df).collect()}
    assert len(rows) == len(real) and 600 not in rows
    for i, row in rows.items():
        far = real[np.abs((real - at[i]) * scale).sum(1) > 2]
        assert row.far_count == len(far) and np.allclose([row.gap_lat, row.gap_lon], far.mean(0))


def test_coverage_gaps_of_repeated_and_missing_ids(spark):
    """Of a repeated agent the newest extract counts, and rows without an id or a point count nowhere."""
    rows = [(1, -1.28, 36.82, 1), (1, 0.5, 35.0, 2), (2, -1.285, 36.825, 1), (3, -1.28, 36.82, 1), (None, -1.29, 36.815, 1), (4, None, 36.8, 1), (5, 0.0, 0.0, 1)]
    columns = [f.name for f in SCHEMAS["agent_updates"]]
    of = lambda i, lat, lon, day: {"agent_id": i, "latitude": lat, "longitude": lon, "extracted_at": dt.datetime(2024, 3, day)}
    updates = spark.createDataFrame([tuple(of(*r).get(c) for c in columns) for r in rows], SCHEMAS["agent_updates"])
    got = {r.agent_id: (r.far_count, r.gap_lat, r.gap_lon) for r in G.coverage_gaps(current_register(updates)).collect()}
    want = {1: (2, -1.2825, 36.8225), 2: (1, 0.5, 35.0), 3: (1, 0.5, 35.0)}
    assert got.keys() == want.keys() and all(np.allclose(got[i], want[i]) for i in want)


def test_coverage_gaps_list_the_cells_around_once(spark, sf_small):
    """The steps to the cells around are the same for every agent, so no agent's row may work them out again."""
    plan = G.coverage_gaps(jobs.register(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline(" in plan and "Generate inline(filter(" not in plan


def test_sites_reach_more_demand_than_cluster_centres(spark, data_root):
    base = f"{data_root}/sf0.01"
    register, wards, weights = jobs.register(spark, base), jobs.wards(spark, base), jobs.ward_demand_weights(spark, base)
    cells = G.demand_cells(wards, weights).toPandas()
    polygons = wards.where("size(geom) > 0").join(weights, "ward_code", "left").agg(F.sum(F.coalesce("weight", F.lit(0.05)))).first()[0]
    assert math.isclose(cells["demand"].sum(), polygons, rel_tol=0.02)  # A ward smaller than a cell may hold no centre.
    at = lambda rows: np.array([(r.latitude, r.longitude) for r in rows])
    km = lambda lat, lon, points: np.array([[G.EARTH_RADIUS_KM * math.acos(min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)))
                                             for c, d in np.radians(points)] for a, b in np.radians(np.stack([lat, lon], 1))])
    agents = at(register.collect())
    sites = jobs.suggest_sites(spark, base).orderBy("site_id").collect()
    places = at(sites)
    assert len(sites) == 20 and km(*places.T, agents).min() > 3
    apart = km(*places.T, places)
    assert apart[~np.eye(20, dtype=bool)].min() > 3

    open_cells = G.unserved_cells(G.demand_cells(wards, weights), register, 3.0).toPandas()
    lat, lon, demand = (open_cells[c].to_numpy() for c in ("latitude", "longitude", "demand"))
    reached = lambda points: demand[(km(lat, lon, points) <= 3).any(1)].sum()
    assert math.isclose(reached(places), sum(r.demand for r in sites), rel_tol=1e-6)
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(register.where("latitude != 0"))
    centres = np.array(KMeans(k=20, seed=1).fit(features).clusterCenters())
    assert reached(places) > reached(centres)


def test_unserved_cells_do_not_copy_the_agents(spark):
    """Many agents on a small grid: what is sent to every executor is bounded, and the cells left equal a plain comparison."""
    agents = spark.range(20_000).selectExpr("id agent_id", "-1.5D + floor(id / 200) * 1e-3D latitude", "36.5D + id % 200 * 5e-4D longitude")
    places = [(x, y, (y + 0.5) * 0.02, (x + 0.5) * 0.02) for x in range(1815, 1840) for y in range(-85, -60)]
    cells = spark.createDataFrame([("W1", *place, 1.0) for place in places],
                                  "ward_code string, cx bigint, cy bigint, latitude double, longitude double, demand double")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "16m")
    try:
        left = {(r.cx, r.cy) for r in G.unserved_cells(cells, agents, 3.0).collect()}
    finally:
        spark.conf.set(limit, before)
    lat, lon = np.radians(np.array([tuple(r) for r in agents.select("latitude", "longitude").collect()])).T
    for x, y, *centre in places:
        a, b = np.radians(centre)
        h = np.sin((lat - a) / 2) ** 2 + np.cos(lat) * np.cos(a) * np.sin((lon - b) / 2) ** 2
        assert ((x, y) in left) == (2 * G.EARTH_RADIUS_KM * np.arcsin(np.sqrt(h.min())) > 3.0)
