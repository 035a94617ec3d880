"""Distances and point tests as plain column expressions (JVM-side, codegen'd)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# Mean earth radius (IUGG) used for great-circle ordering.
MEAN_EARTH_RADIUS_M = 6371008.8


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def central_angle(lat1, lng1, lat2, lng2) -> Column:
    """Haversine central angle in radians between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def sphere_distance_m(lat1, lng1, lat2, lng2, radius_m: float = MEAN_EARTH_RADIUS_M) -> Column:
    """Great-circle (haversine) distance in metres on a sphere of ``radius_m``."""
    return F.lit(radius_m) * central_angle(lat1, lng1, lat2, lng2)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def ellipsoid_distance_m(lat1, lng1, lat2, lng2, steps: int = 10) -> Column:
    """Geodesic distance in metres on the WGS84 ellipsoid (Vincenty's inverse formula).

    ``steps`` rounds find the difference in longitude on the auxiliary sphere, which is more than enough
    for a result within a millimetre unless the points are nearly opposite each other on the globe.
    Identical points give exactly 0.
    """
    f = WGS84_F

    def reduced(lat) -> Column:
        return F.atan(F.lit(1 - f) * F.tan(F.radians(_c(lat))))

    def on_sphere(p: Column, lng: Column) -> Column:
        """Sine and cosine of the angle between the points, sine of the azimuth, and the middle term."""
        across = F.cos(p["u2"]) * F.sin(lng)
        along = F.cos(p["u1"]) * F.sin(p["u2"]) - F.sin(p["u1"]) * F.cos(p["u2"]) * F.cos(lng)
        sin_cos = F.struct(F.sqrt(across * across + along * along).alias("sin"),
                           (F.sin(p["u1"]) * F.sin(p["u2"]) + F.cos(p["u1"]) * F.cos(p["u2"]) * F.cos(lng)).alias("cos"))
        with_azimuth = _let(sin_cos, lambda t: F.struct(t["sin"].alias("sin"), t["cos"].alias("cos"), F.when(
            t["sin"] > 0, F.cos(p["u1"]) * F.cos(p["u2"]) * F.sin(lng) / t["sin"]).otherwise(0.0).alias("azimuth")))
        return _let(with_azimuth, lambda t: _let(1 - t["azimuth"] * t["azimuth"], lambda c2: F.struct(
            t["sin"].alias("sin"), t["cos"].alias("cos"), t["azimuth"].alias("azimuth"), c2.alias("c2"),
            F.when(c2 > 1e-15, t["cos"] - 2 * F.sin(p["u1"]) * F.sin(p["u2"]) / c2).otherwise(0.0).alias("middle"))))

    def next_lng(p: Column, t: Column) -> Column:
        c = f / 16 * t["c2"] * (4 + f * (4 - 3 * t["c2"]))
        return p["lng"] + (1 - c) * f * t["azimuth"] * (F.atan2(t["sin"], t["cos"]) + c * t["sin"] * (
            t["middle"] + c * t["cos"] * (2 * t["middle"] * t["middle"] - 1)))

    def distance(t: Column) -> Column:
        u = t["c2"] * ((1 - (1 - f) ** 2) / (1 - f) ** 2)
        a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
        b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
        m = t["middle"]
        change = b * t["sin"] * (m + b / 4 * (t["cos"] * (2 * m * m - 1) - b / 6 * m * (4 * t["sin"] * t["sin"] - 3) * (4 * m * m - 3)))
        return F.lit(WGS84_A * (1 - f)) * a * (F.atan2(t["sin"], t["cos"]) - change)

    points = F.struct(reduced(lat1).alias("u1"), reduced(lat2).alias("u2"),
                      (F.radians(_c(lng2)) - F.radians(_c(lng1))).alias("lng"))
    return _let(points, lambda p: _let(
        F.aggregate(F.sequence(F.lit(1), F.lit(steps)), p["lng"], lambda lng, _: _let(on_sphere(p, lng), lambda t: next_lng(p, t))),
        lambda lng: _let(on_sphere(p, lng), distance)))


def geodesic_sql(lat1: str, lng1: str, lat2: str, lng2: str, let: Callable[[str, str, str], str],
                 repeat: Callable[[str, str, str], str]) -> str:
    """:func:`ellipsoid_distance_m` as SQL text for four SQL expressions.

    ``let(name, value, body)`` binds a value in a SQL dialect, and ``repeat(name, first, next)`` applies
    ``next`` to a value ten times.
    """
    f, up = repr(WGS84_F), repr((1 - (1 - WGS84_F) ** 2) / (1 - WGS84_F) ** 2)

    def on_sphere(body: str) -> str:
        return let("ss", "sqrt(pow(cos(u2) * sin(x), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(x), 2))", let(
            "cs", "sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(x)", let(
                "az", "CASE WHEN ss > 0 THEN cos(u1) * cos(u2) * sin(x) / ss ELSE 0e0 END", let(
                    "c2", "1 - az * az", let(
                        "m", "CASE WHEN c2 > 1e-15 THEN cs - 2 * sin(u1) * sin(u2) / c2 ELSE 0e0 END", body)))))

    following = on_sphere(let("c", f"{f} / 16 * c2 * (4 + {f} * (4 - 3 * c2))",
                              f"lng + (1 - c) * {f} * az * (atan2(ss, cs) + c * ss * (m + c * cs * (2 * m * m - 1)))"))
    change = "b * ss * (m + b / 4 * (cs * (2 * m * m - 1) - b / 6 * m * (4 * ss * ss - 3) * (4 * m * m - 3)))"
    metres = on_sphere(let("u", f"c2 * {up}", let("b", "u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))", (
        f"{WGS84_A * (1 - WGS84_F)!r} * (1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))) * (atan2(ss, cs) - {change})"))))
    return let("u1", f"atan((1 - {f}) * tan(radians({lat1})))", let("u2", f"atan((1 - {f}) * tan(radians({lat2})))", let(
        "lng", f"radians({lng2}) - radians({lng1})", let("x", repeat("x", "lng", following), metres))))


def degree_box(lat: float, lng: float, radius_m: float) -> tuple[float, float, float, float]:
    """A lat/lng box that contains every point within ``radius_m`` of (lat, lng).

    Used as a cheap pre-filter (it pushes down to Parquet min/max statistics)
    before the exact distance predicate.
    """
    dlat = math.degrees(radius_m / 6_356_000.0) * 1.01
    c = max(math.cos(math.radians(min(89.0, abs(lat) + dlat))), 1e-6)
    dlng = min(180.0, dlat / c)
    return lat - dlat, lat + dlat, lng - dlng, lng + dlng


def point_in_polygon(x: Column, y: Column, vertices: Sequence[tuple[float, float]]) -> Column:
    """Planar ray-casting test of (x, y) against a closed polygon of (x, y) vertices.

    The polygon is a small parameter, so the test unrolls into one boolean
    expression; a bounding-box test in front lets most rows exit early.
    """
    n = len(vertices)
    crossings = F.lit(0)
    for i in range(n):
        xi, yi = vertices[i]
        xj, yj = vertices[(i + 1) % n]
        if yi == yj:
            continue
        straddles = (y < F.lit(max(yi, yj))) & (y >= F.lit(min(yi, yj)))
        x_cross = F.lit(xi) + (y - F.lit(yi)) * F.lit((xj - xi) / (yj - yi))
        crossings = crossings + F.when(straddles & (x < x_cross), 1).otherwise(0)
    xs = [v[0] for v in vertices]
    ys = [v[1] for v in vertices]
    in_box = x.between(min(xs), max(xs)) & y.between(min(ys), max(ys))
    return in_box & (crossings % 2 == 1)


def plain_decimal_text(x: Column) -> Column:
    """Shortest plain decimal text of a double, without exponent: -46.6333 -> '-46.6333', 5.0 -> '5'."""
    s = x.cast("string")
    via_decimal = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""),
                                   "\\.$", "")
    s = F.when(s.contains("E"), via_decimal).otherwise(s)
    return F.regexp_replace(s, "\\.0$", "")
