"""Geographic jobs over the customers, survey points and warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import geo as G
from vitrine.plans.common import tables
from vitrine.session import run_dir
from vitrine.sources.snapshots import read_snapshot, write_snapshot

# Region searched by points_within: (lng, lat) vertices, closed back to the first.
REGION = [(-53.1, -22.7), (-49.0, -25.3), (-44.2, -23.4), (-44.8, -21.0), (-51.0, -19.8)]
# Centre (lng, lat) of points_near.
CENTRE = (-46.64, -23.55)


def filter_bounding_box(spark: SparkSession, root: str) -> DataFrame:
    return G.filter_bounding_box(tables(spark, root).geo)


def build_geo_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One point document per zip, written as a JSON collection that keeps explicit nulls."""
    docs = G.build_geo_documents(tables(spark, root).geo)
    target = target or run_dir(spark, "geolocation_documents")
    write_snapshot(docs, target, fmt="json")
    return read_snapshot(spark, target, docs.schema, fmt="json")


def warehouse_distances(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return G.warehouse_distances(t.customers, G.zip_points(t.geo), t.warehouses)


def nearest_warehouse(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return G.nearest_warehouse(t.customers, G.zip_points(t.geo), t.warehouses)


def coverage_count(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return G.coverage_count(t.customers, G.zip_points(t.geo), t.warehouses, "Centro Logístico Paulista")


def customers_within_radius(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return G.customers_within_radius(t.customers, G.zip_points(t.geo), t.warehouses, "Armazém Baía Serena")


def points_near(spark: SparkSession, root: str) -> DataFrame:
    return G.points_near(G.zip_points(tables(spark, root).geo), CENTRE[0], CENTRE[1])


def site_distance_report(spark: SparkSession, root: str) -> DataFrame:
    return G.site_distance_report(tables(spark, root).warehouses, "Depósito Serra Alta")


def points_within(spark: SparkSession, root: str) -> DataFrame:
    return G.points_within(G.zip_points(tables(spark, root).geo), REGION)
