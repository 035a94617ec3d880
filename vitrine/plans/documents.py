"""Document jobs: order summaries, product catalogue, seller points and document queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import documents as D
from vitrine.operators.geo import zip_points
from vitrine.plans.common import AS_OF, bought_between, orders_one, tables
from vitrine.session import run_dir
from vitrine.sources.collections import read_collection, replace_collection, upsert_collection
from vitrine.sources.snapshots import read_snapshot, write_snapshot
from vitrine.sources.tables import RawTables

# Specification fragments searched by filter_by_specification: name -> JSON fragment.
SPEC_FRAGMENTS = {
    "voltage_220": {"voltagem": ["220V"]},
    "removable_battery": {"bateria": {"removivel": True}},
    "warranty_12": {"garantia_meses": 12},
}
# Tag queries of filter_by_tags: name -> (mode, tags).
TAG_QUERIES = {
    "all_books_tech": ("all", ["livros_tecnicos"]),
    "any_books": ("any", ["livros_tecnicos", "livros_romance"]),
}


def orders_summary(spark: SparkSession, root: str) -> DataFrame:
    return _order_documents(tables(spark, root))


def _order_documents(t: RawTables) -> DataFrame:
    orders = orders_one(t, "customer_id", "order_status", "order_purchase_timestamp")
    return D.build_orders_summary(orders, t.customers, t.items, t.payments, AS_OF)


def build_orders_summary(spark: SparkSession, root: str) -> DataFrame:
    return orders_summary(spark, root)


def build_products_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return D.build_products_catalog(t.products, t.categories, AS_OF)


def build_sellers_geo(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return D.build_sellers_geo(t.sellers, zip_points(t.geo))


def attach_review_scores(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the order documents, then update their review score from each order's latest review."""
    t = tables(spark, root)
    target = target or run_dir(spark, "orders_summary")
    replace_collection(orders_summary(spark, root), target, "_id")
    stored = read_collection(spark, target, D.ORDER_SUMMARY)
    scored = D.attach_review_scores(stored, t.reviews)
    upsert_collection(spark, target, D.ORDER_SUMMARY, scored, None, "_id")
    return read_collection(spark, target, D.ORDER_SUMMARY).select("_id", "review_score")


def find_documents(spark: SparkSession, root: str) -> DataFrame:
    return D.find_documents(orders_summary(spark, root), {"status": "delivered", "customer.state": "SP"},
                            ["_id", "purchase_date"])


def document_state_dashboard(spark: SparkSession, root: str) -> DataFrame:
    since = dt.datetime(2018, 1, 1)
    return D.document_state_dashboard(_order_documents(bought_between(tables(spark, root), since)), "SP", since)


def document_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    year = dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1)
    return D.document_sales_by_state(_order_documents(bought_between(tables(spark, root), *year)), *year)


def enrich_products(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return D.enrich_products(t.products, t.categories)


def filter_by_specification(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_by_specification(enrich_products(spark, root), SPEC_FRAGMENTS)


def filter_by_tags(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_by_tags(enrich_products(spark, root), TAG_QUERIES)


def write_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the order document collection (JSON lines, explicit nulls) and read it back."""
    target = target or run_dir(spark, "orders_summary")
    write_snapshot(orders_summary(spark, root), target, fmt="json")
    return read_snapshot(spark, target, D.ORDER_SUMMARY, fmt="json")
