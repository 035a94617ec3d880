"""Profiling jobs over the raw exports (every order status, repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import profile as E
from vitrine.plans.common import tables
from vitrine.session import run_dir
from vitrine.sources.snapshots import write_snapshot
from vitrine.sources.tables import LOAD_ORDER


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = tables(spark, root)
    return {name: t[name] for name in LOAD_ORDER}


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return E.profile_tables(_raw(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return E.null_profile(_raw(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.describe_numeric({
        ("order_items", "price"): t.items.select("price"),
        ("order_items", "freight_value"): t.items.select("freight_value"),
        ("order_payments", "payment_value"): t.payments.select("payment_value"),
        ("order_payments", "payment_installments"): t.payments.select("payment_installments"),
        ("order_reviews", "review_score"): t.reviews.select("review_score"),
    })


def _cardinalities(spark: SparkSession, root: str, approximate: bool) -> DataFrame:
    t = tables(spark, root)
    return E.entity_cardinalities(t.items, t.payments, t.reviews, t.customers, t.sellers, t.products,
                                  approximate=approximate)


def entity_cardinalities(spark: SparkSession, root: str) -> DataFrame:
    return _cardinalities(spark, root, False)


def approx_entity_cardinalities(spark: SparkSession, root: str) -> DataFrame:
    return _cardinalities(spark, root, True)


def children_per_order(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.children_per_order({"items": t.items, "payments": t.payments})


def order_calendar(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Calendar attributes of every raw order row; the first and last purchase and the row total
    are stored next to them as a one-row report."""
    orders = tables(spark, root).orders
    target = target or run_dir(spark, "order_calendar")
    write_snapshot(E.calendar_span(orders), f"{target}/span")
    return E.order_calendar(orders)


def monthly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    return E.monthly_order_volume(tables(spark, root).orders)


def orders_by_weekday_and_hour(spark: SparkSession, root: str) -> DataFrame:
    return E.orders_by_weekday_and_hour(tables(spark, root).orders)


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.weekday_hour_matrix(tables(spark, root).orders)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return E.status_distribution(tables(spark, root).orders)


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.state_distribution(t.customers, t.sellers)


def top_categories_by_items(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.top_categories_by_items(t.items, t.products, t.categories, 20)


def clipped_histogram(spark: SparkSession, root: str) -> DataFrame:
    items = tables(spark, root).items
    return (E.clipped_histogram(items.select("price"), "price", 0, 1000, 60)
            .unionByName(E.clipped_histogram(items.select("freight_value"), "freight_value", 0, 150, 50)))


def median_price_top_categories(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.median_price_top_categories(t.items, t.products, t.categories, 10)


def payment_distributions(spark: SparkSession, root: str) -> DataFrame:
    return E.payment_distributions(tables(spark, root).payments, 15)


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return E.review_score_distribution(tables(spark, root).reviews)


def category_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.category_satisfaction(t.items, t.products, t.categories, t.reviews, 100)


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return E.delivery_performance(tables(spark, root).orders)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return E.kpi_summary(t.payments, t.orders, t.customers, t.sellers, t.products, t.reviews)




def delivery_histograms(spark: SparkSession, root: str) -> DataFrame:
    return E.delivery_histograms(tables(spark, root).orders)
