"""Planar and spherical geometry on ring arrays (``array<struct<x, y>>``, closed rings).

Point-in-polygon tests are Spark SQL higher-order expressions, so they run in
the JVM next to the join that pairs points with candidate polygons. Per-polygon
measures (area on the sphere, centroid, interior point) are numpy functions
over one polygon at a time, used through vectorized pandas UDFs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _ring_sql(ring: str, px: str, py: str) -> tuple[str, str]:
    """SQL for (odd number of ray crossings, point lies on an edge) of one closed ring."""
    seg = f"sequence(0, size({ring}) - 2)"
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    crossings = (f"size(filter({seg}, i -> (({a}.y > {py}) != ({b}.y > {py})) AND "
                 f"({px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x))) % 2 = 1")
    on_edge = (f"exists({seg}, i -> ({b}.x - {a}.x) * ({py} - {a}.y) - ({b}.y - {a}.y) * ({px} - {a}.x) = 0 "
               f"AND {px} BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) "
               f"AND {py} BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))")
    return crossings, on_edge


def strictly_inside(geom: str, px: str, py: str) -> Column:
    """True when (px, py) is strictly inside the first ring and strictly outside every
    later ring (hole); edges and holes do not count. Ring direction is irrelevant."""
    odd, edge = _ring_sql(f"{geom}[0]", px, py)
    hodd, hedge = _ring_sql("h", px, py)
    holes = f"slice({geom}, 2, greatest(size({geom}) - 1, 0))"
    return F.expr(f"({geom} IS NOT NULL AND size({geom}) > 0 AND ({odd}) AND NOT ({edge}) AND "
                  f"NOT exists({holes}, h -> ({hodd}) OR ({hedge})))")


def ring_bbox(geom: str) -> list[Column]:
    """min_x, max_x, min_y, max_y of the outer ring."""
    r = F.col(geom)[0]
    xs, ys = F.transform(r, lambda p: p["x"]), F.transform(r, lambda p: p["y"])
    return [F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
            F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y")]


# ---------------------------------------------------------------- numpy, one polygon at a time

def _xy(ring) -> tuple[np.ndarray, np.ndarray]:
    pts = [(p["x"], p["y"]) if isinstance(p, dict) else (p[0], p[1]) for p in ring]
    a = np.asarray(pts, dtype=float).reshape(-1, 2)
    return a[:, 0], a[:, 1]


def _unit(lon_deg: np.ndarray, lat_deg: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon_deg), np.radians(lat_deg)
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def spherical_ring_area(ring, radius: float = EARTH_RADIUS_KM) -> float:
    """Area enclosed by a closed ring with great-circle edges, by a triangle fan of
    exact spherical excesses (Van Oosterom-Strackee), in squared units of radius."""
    x, y = _xy(ring)
    if len(x) < 4:
        return 0.0
    v = _unit(x[:-1], y[:-1])
    a = v[0]
    total = 0.0
    for i in range(1, len(v) - 1):
        b, c = v[i], v[i + 1]
        triple = float(np.dot(a, np.cross(b, c)))
        den = 1.0 + float(np.dot(a, b) + np.dot(b, c) + np.dot(c, a))
        total += 2.0 * math.atan2(triple, den)
    return abs(total) * radius * radius


def polygon_area_km2(geom) -> float | None:
    if geom is None or len(geom) == 0:
        return None
    outer = spherical_ring_area(geom[0])
    return outer - sum(spherical_ring_area(h) for h in geom[1:])


def _planar_signed(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Signed area and area-weighted centroid sums of a closed ring."""
    cross = x[:-1] * y[1:] - x[1:] * y[:-1]
    area = cross.sum() / 2.0
    cx = ((x[:-1] + x[1:]) * cross).sum() / 6.0
    cy = ((y[:-1] + y[1:]) * cross).sum() / 6.0
    return area, cx, cy


def _inside(px: float, py: float, geom) -> bool:
    def ring_test(ring):
        x, y = _xy(ring)
        odd, edge = False, False
        for i in range(len(x) - 1):
            ax, ay, bx, by = x[i], y[i], x[i + 1], y[i + 1]
            if ((bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0
                    and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)):
                edge = True
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                odd = not odd
        return odd, edge
    odd, edge = ring_test(geom[0])
    if not odd or edge:
        return False
    for hole in geom[1:]:
        hodd, hedge = ring_test(hole)
        if hodd or hedge:
            return False
    return True


def _scanline_point(geom, tries: int = 64) -> tuple[float, float] | None:
    """A point strictly inside: the middle of the widest inside run of a horizontal line."""
    x0, y0 = _xy(geom[0])
    lo, hi = float(y0.min()), float(y0.max())
    for k in range(1, tries + 1):
        frac = (k * 0.6180339887498949) % 1.0
        yl = lo + (hi - lo) * frac
        xs = []
        for ring in geom:
            x, y = _xy(ring)
            for i in range(len(x) - 1):
                ay, by = y[i], y[i + 1]
                if (ay > yl) != (by > yl):
                    xs.append(x[i] + (x[i + 1] - x[i]) * (yl - ay) / (by - ay))
        xs.sort()
        best = None
        for i in range(0, len(xs) - 1, 2):
            if best is None or xs[i + 1] - xs[i] > best[1] - best[0]:
                best = (xs[i], xs[i + 1])
        if best and best[1] > best[0]:
            cand = ((best[0] + best[1]) / 2.0, yl)
            if _inside(cand[0], cand[1], geom):
                return cand
    return None


def representative_point(geom) -> tuple[float | None, float | None, bool | None]:
    """Planar area centroid of the polygon (outer ring minus holes) when strictly
    inside, else another strictly interior point; (None, None, None) without a polygon."""
    if geom is None or len(geom) == 0:
        return None, None, None
    a_sum = cx_sum = cy_sum = 0.0
    for i, ring in enumerate(geom):
        x, y = _xy(ring)
        a, cx, cy = _planar_signed(x, y)
        sign = 1.0 if i == 0 else -1.0
        s = 1.0 if a >= 0 else -1.0
        a_sum += sign * abs(a)
        cx_sum += sign * s * cx
        cy_sum += sign * s * cy
    if a_sum != 0:
        c = (cx_sum / a_sum, cy_sum / a_sum)
        if _inside(c[0], c[1], geom):
            return c[0], c[1], True
    p = _scanline_point(geom)
    if p is None:
        return None, None, False
    return p[0], p[1], False


def convex_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]] | None:
    """Counter-clockwise hull vertices (Andrew's monotone chain), collinear points
    dropped; None when the points span no area."""
    pts = sorted(set(points))
    if len(pts) < 3:
        return None

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    return hull if len(hull) >= 3 else None


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
