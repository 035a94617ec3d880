"""Constraint-check and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import quality as C
from vitrine.operators.changes import update_rows
from vitrine.operators.curation import latest_change_per_order, one_row_per_order
from vitrine.operators.documents import build_orders_summary, build_products_catalog
from vitrine.operators.geo import LOADER_BOX, in_box
from vitrine.plans.common import AS_OF, orders_one, tables
from vitrine.session import run_dir
from vitrine.sources.snapshots import read_snapshot, write_snapshot


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    names = ["customers", "sellers", "geo_points", "order_headers", "order_items", "order_payments",
             "order_reviews", "promotions"]
    return C.check_rows({n: t[n] for n in names})


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return C.check_unique([
        ("customers", t.customers, ["customer_id"]),
        ("customers", t.customers, ["customer_unique_id"]),
        ("sellers", t.sellers, ["seller_id"]),
        ("products", t.products, ["product_id"]),
        ("order_headers", t.orders, ["order_id", "order_purchase_timestamp"]),
        ("order_items", t.items, ["order_id", "order_item_id"]),
        ("order_payments", t.payments, ["order_id", "payment_sequential"]),
        ("order_reviews", t.reviews, ["review_id"]),
        ("promotions", t.promotions, ["promotion_id"]),
    ])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return C.check_foreign_keys([
        ("orders_customers", t.orders, "customer_id", t.customers, "customer_id"),
        ("items_orders", t.items, "order_id", t.orders, "order_id"),
        ("items_products", t.items, "product_id", t.products, "product_id"),
        ("items_sellers", t.items, "seller_id", t.sellers, "seller_id"),
        ("payments_orders", t.payments, "order_id", t.orders, "order_id"),
        ("reviews_orders", t.reviews, "order_id", t.orders, "order_id"),
    ])


def apply_delete_policy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Delete every uncategorised product (restricted by items, cascading to promotions)
    and write the remaining products and promotions as new snapshots."""
    t = tables(spark, root)
    target = target or run_dir(spark, "delete_policy")
    outcome, products, promotions = C.apply_delete_policy(t.products, t.items, t.promotions,
                                                          F.col("product_category_name").isNull())
    write_snapshot(products, f"{target}/products")
    write_snapshot(promotions, f"{target}/promotions")
    return outcome


def find_promotion_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return C.find_promotion_overlaps(tables(spark, root).promotions)


def validate_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate built order documents, writing passing ones and a quarantine with the broken rules."""
    t = tables(spark, root)
    target = target or run_dir(spark, "validated_orders")
    docs = build_orders_summary(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.customers, t.items, t.payments, AS_OF)
    good, bad = C.validate_documents(docs)
    write_snapshot(good, f"{target}/orders_summary")
    write_snapshot(bad, f"{target}/quarantine")
    return bad.select("_id", "failed_rules")


def _feed_state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(orders restricted to ids in the feed, live orders implied by the feed's latest changes)."""
    t = tables(spark, root)
    latest = latest_change_per_order(t.changes)
    ids = latest.select("order_id")
    source = one_row_per_order(t.orders, ["order_id", "order_status"]).join(ids, "order_id", "left_semi")
    target = latest.where(~F.col("is_delete"))
    return source, target


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    source, target = _feed_state(spark, root)
    return C.reconcile_counts(source.select(F.col("order_status").alias("status")),
                              target.select(F.col("order_status").alias("status")))


def sync_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of source orders that the change-feed-driven document collection holds.

    The streamed collection equals one batch pass over the whole feed, so the
    documents counted are those of orders whose latest change is not a delete
    and for which an order document can be built.
    """
    t = tables(spark, root)
    _, live = _feed_state(spark, root)
    docs = build_orders_summary(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.customers, t.items, t.payments, AS_OF).select(
        F.col("_id").alias("order_id"))
    documented = live.select("order_id").join(docs, "order_id", "left_semi")
    return C.sync_coverage(t.orders.select("order_id"), documented)


def repair_master_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair state codes and category names that break their rules; write the tables with update times.

    Returns every updated row's old and new value and whether the new one keeps the rule.
    """
    t = tables(spark, root)
    target = target or run_dir(spark, "master_tables")
    products, category = C.repair_categories(t.products, t.categories)
    jobs = [("customers", t.customers, "customer_id", "customer_state", C.repair_states(t.customers, "customer_state")),
            ("sellers", t.sellers, "seller_id", "seller_state", C.repair_states(t.sellers, "seller_state")),
            ("products", products, "product_id", "product_category_name", category)]
    report = None
    for name, table, key, column, (broken, fixed, valid) in jobs:
        write_snapshot(update_rows(table, broken, {column: fixed}, AS_OF).select(*t[name].columns, "updated_at"), f"{target}/{name}")
        part = table.where(broken).select(
            F.lit(name).alias("table_name"), F.col(key).alias("record_id"), F.col(column).alias("old_value"),
            fixed.alias("new_value"), valid.alias("valid"), F.lit(AS_OF).cast("timestamp").alias("updated_at"))
        report = part if report is None else report.unionByName(part)
    return report


def retire_categories(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Delete every category without specifications; write the categories left and the products without them."""
    t = tables(spark, root)
    target = target or run_dir(spark, "retired_categories")
    cleared, categories, products = C.retire_categories(t.categories, t.products, F.col("specifications").isNull())
    write_snapshot(categories, f"{target}/category_names")
    write_snapshot(products, f"{target}/products")
    return cleared


def validate_collections(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the geolocation, review and product collections through their validators.

    Invalid geolocation documents are quarantined with the rules they break, invalid reviews are written all
    the same, and product documents need only their declared types. Returns one row per invalid document.
    """
    t = tables(spark, root)
    target = target or run_dir(spark, "collections")
    points = t.geo.where(in_box(F.col("geolocation_lat"), F.col("geolocation_lng"), LOADER_BOX)).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"), F.struct(F.lit("Point").alias("type"), F.array(
            "geolocation_lng", "geolocation_lat").alias("coordinates")).alias("location"))

    def store(docs: DataFrame, name: str) -> DataFrame:
        write_snapshot(docs, f"{target}/{name}")
        return read_snapshot(spark, f"{target}/{name}")

    places = store(C.one_document_per_key(points, "zip_code_prefix", C.geolocation_rules()), "geolocation_checked")
    reviews = store(C.one_document_per_key(t.reviews, "review_id", C.review_rules()), "reviews_checked")
    valid = F.size("failed_rules") == 0
    store(places.where(valid).drop("failed_rules"), "geolocation")
    rejected = store(places.where(~valid), "geolocation_quarantine")
    store(reviews.drop("failed_rules"), "reviews")
    store(build_products_catalog(t.products, t.categories, AS_OF).dropDuplicates(["_id"]), "products_catalog")

    def report(docs: DataFrame, name: str, key: str, action: str) -> DataFrame:
        return docs.select(F.lit(name).alias("collection"), F.col(key).cast("string").alias("document_id"),
                           F.lit(action).alias("action"), "failed_rules")

    return report(rejected, "geolocation", "zip_code_prefix", "rejected").unionByName(
        report(reviews.where(~valid), "reviews", "review_id", "warned"))
