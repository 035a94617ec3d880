"""Nearest sites and sites within a radius equal a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from vitrine.functions.geo import ellipsoid_distance_m, sphere_distance_m
from vitrine.operators import geo as G


def _pairs(points, sites):
    """All pairs, with their distances on the sphere and on the ellipsoid."""
    sites = sites.select("warehouse_id", F.col("location.lat").alias("b"), F.col("location.lng").alias("c"))
    ends = F.col("lat"), F.col("lng"), F.col("b"), F.col("c")
    return points.crossJoin(sites).select("zip_code_prefix", "warehouse_id", sphere_distance_m(*ends).alias("round"),
                                          ellipsoid_distance_m(*ends).alias("exact"))


def test_grid_search_with_many_random_sites(spark):
    rnd = random.Random(9)
    # Made-up sites: a dense cluster, a sparse spread, and points near a pole and the antimeridian.
    sites = [(f"w{i:04d}", "x", rnd.uniform(-30, -20), rnd.uniform(-50, -40), True) for i in range(150)]
    sites += [(f"v{i:04d}", "y", rnd.uniform(-80, 80), rnd.uniform(-180, 180), True) for i in range(30)]
    sdf = spark.createDataFrame(sites, "warehouse_id string, name string, lat double, lng double, active boolean") \
        .select("warehouse_id", "name", F.struct(F.col("lng"), F.col("lat")).alias("location"), "active")
    pts = [(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(60)]
    pts += [(1000, 89.9, 179.9), (1001, -25.0, -45.0), (1002, 0.0, -179.99)]
    pdf = spark.createDataFrame(pts, "zip_code_prefix int, lat double, lng double")
    best = _pairs(pdf, sdf).groupBy("zip_code_prefix").agg(F.min(F.struct("round", "warehouse_id", "exact")).alias("n"))
    expected = best.select("zip_code_prefix", "n.warehouse_id", F.round(F.col("n.exact") / 1000, 2))
    got = G.nearest_by_zip(pdf, sdf).select("zip_code_prefix", "warehouse_id", "distance_km")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    for few in (sdf.where("warehouse_id = 'v0003'"), sdf.limit(0)):
        assert G.nearest_by_zip(pdf, few).count() == 63 * few.count()


def test_pairs_within_a_radius_near_poles_and_the_antimeridian(spark):
    rnd = random.Random(3)

    def places(n):
        spots = [(89.95, 0), (-90, 0), (0, 180), (60, -180), (-25, -45), (4.5, 10)]
        return [(max(-90.0, min(90.0, la + rnd.gauss(0, 1))), (lo + rnd.gauss(0, 2) + 180) % 360 - 180) for la, lo in spots for _ in range(n)]
    points = spark.createDataFrame([(i, *x) for i, x in enumerate(places(25))], "zip_code_prefix int, lat double, lng double")
    sites = spark.createDataFrame([(f"w{i}", (lo, la)) for i, (la, lo) in enumerate(places(8) + [(90.0, 0.0), (0.0, 180.0)])],
                                  "warehouse_id string, location struct<lng:double,lat:double>")
    pairs = _pairs(points, sites).cache()
    for radius in (500, 50_000, 300_000, 9_000_000, 21_000_000):
        got = G.sites_within(points, sites, radius).select("zip_code_prefix", "warehouse_id")
        expected = pairs.where(F.col("exact") <= radius).select("zip_code_prefix", "warehouse_id")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
