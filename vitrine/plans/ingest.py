"""Ingestion jobs: validate and load the raw exports into curated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ids import normalize_hex_id, surrogate_uuid

from vitrine.operators import loading as L
from vitrine.operators.documents import enrich_products as _enrich
from vitrine.operators.geo import zip_points
from vitrine.operators.marts import backfill_categories as _backfill
from vitrine.plans.common import tables
from vitrine.session import run_dir
from vitrine.operators.curation import one_row_per_order
from vitrine.sources.partitions import write_partitions
from vitrine.sources.snapshots import read_snapshot, write_snapshot
from vitrine.sources.tables import RawTables


def _mapping(t: RawTables) -> tuple[DataFrame, DataFrame]:
    return L.load_customers(t.customers, zip_points(t.geo))


def _orders(t: RawTables) -> DataFrame:
    return L.load_orders(t.orders, _mapping(t)[1])


def _store(df: DataFrame, target: str, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` under ``target`` and read it back."""
    spark = df.sparkSession
    write_snapshot(df, f"{target}/{name}", partition_by=partition_by)
    return read_snapshot(spark, f"{target}/{name}")


def _target(spark: SparkSession, target: str | None) -> str:
    return target or run_dir(spark, "curated")


def load_geolocation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One located row per zip, stored with a point column built from lng and lat."""
    geo = zip_points(tables(spark, root).geo).withColumn("location", F.struct(F.col("lng"), F.col("lat")))
    return _store(geo, _target(spark, target), "geolocation").drop("location")


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.assign_surrogate_keys({"customer": t.customers.select("customer_id"),
                                    "seller": t.sellers.select("seller_id"),
                                    "product": t.products.select("product_id"),
                                    "order": t.orders.select("order_id")})


def load_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Customers with a known zip, one per person; the id mapping of repeat customers is stored too."""
    target = _target(spark, target)
    customers, mapping = _mapping(tables(spark, root))
    _store(mapping, target, "customer_id_mapping")
    return _store(customers, target, "customers")


def load_sellers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _store(L.load_sellers(tables(spark, root).sellers), _target(spark, target), "sellers")


def backfill_categories(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return _store(_backfill(t.categories, t.products), _target(spark, target), "product_category_name_translation")


def load_products(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _store(L.load_products(tables(spark, root).products), _target(spark, target), "products")


def _reject_report(tagged: DataFrame, table: str, target: str) -> None:
    _store(L.reject_waterfall({table: tagged}), target, f"rejects_{table}")


def load_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid orders re-pointed to the kept customer, stored by purchase year (plus a default
    partition), with the rejected rows counted by reason."""
    t = tables(spark, root)
    target = _target(spark, target)
    mapping = _mapping(t)[1]
    _reject_report(L.order_rules(t.orders, mapping), "orders", target)
    return _store(L.load_orders(t.orders, mapping), target, "orders", ["purchase_year"]).select(
        *L.ORDER_OUTPUT_COLUMNS)


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("purchase_year", L.purchase_year(F.col("order_purchase_timestamp")))


def load_order_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid items of loaded orders, stored partitioned like the orders, rejects counted by first failing rule."""
    t = tables(spark, root)
    target = _target(spark, target)
    orders = _orders(t)
    _reject_report(L.item_rules(t.items, orders, t.products, t.sellers), "order_items", target)
    items = L.load_order_items(t.items, orders, t.products, t.sellers).select(*L.ITEM_COLUMNS)
    return _store(with_year(items), target, "order_items", ["purchase_year"]).select(*L.ITEM_COLUMNS)


def load_order_payments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid payments of loaded orders, stored partitioned like the orders, rejects counted by first failing rule."""
    t = tables(spark, root)
    target = _target(spark, target)
    orders = _orders(t)
    _reject_report(L.payment_rules(t.payments, orders), "order_payments", target)
    pays = L.load_order_payments(t.payments, orders).select(*L.PAYMENT_COLUMNS)
    return _store(with_year(pays), target, "order_payments", ["purchase_year"]).select(*L.PAYMENT_COLUMNS)


def load_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reviews as a document collection with explicit nulls, plus the share without a message."""
    target = _target(spark, target)
    reviews = L.load_reviews(tables(spark, root).reviews)
    write_snapshot(reviews, f"{target}/reviews", fmt="json")
    stored = read_snapshot(spark, f"{target}/reviews", reviews.schema, fmt="json")
    _store(L.missing_message_share(stored), target, "reviews_missing_message")
    return stored


def reject_waterfall(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    mapping = _mapping(t)[1]
    orders = L.load_orders(t.orders, mapping)
    return L.reject_waterfall({
        "orders": L.order_rules(t.orders, mapping),
        "order_items": L.item_rules(t.items, orders, t.products, t.sellers),
        "order_payments": L.payment_rules(t.payments, orders),
    })


def staging_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return L.staging_violation_counts(t.items, t.orders, t.products, t.sellers)


# Curated table name -> raw table it is loaded from.
CURATED_SOURCES = {
    "geolocation": "geo_points", "product_category_name_translation": "category_names",
    "customers": "customers", "sellers": "sellers", "products": "products", "orders": "order_headers",
    "order_items": "order_items", "order_payments": "order_payments", "reviews": "order_reviews",
}


def entity_key(entity: str, column: str) -> Column:
    """Surrogate key of a natural id: the same in every table, run and slice, so no lookup table is needed."""
    return surrogate_uuid(entity, normalize_hex_id(F.col(column))).alias(f"{entity}_uuid")


def keyed_orders(orders: DataFrame) -> DataFrame:
    return orders.select("*", entity_key("order", "order_id"), entity_key("customer", "customer_id"))


def keyed_items(items: DataFrame) -> DataFrame:
    return with_year(items.select(*L.ITEM_COLUMNS, entity_key("order", "order_id"), entity_key("product", "product_id"),
                              entity_key("seller", "seller_id")))


def keyed_payments(payments: DataFrame) -> DataFrame:
    return with_year(payments.select(*L.PAYMENT_COLUMNS, entity_key("order", "order_id")))


def load_parents(t: RawTables, target: str) -> dict[str, DataFrame]:
    """Write the tables that orders refer to, each read back from storage."""
    geo = _store(zip_points(t.geo).withColumn("location", F.struct(F.col("lng"), F.col("lat"))), target, "geolocation")
    categories = _store(_backfill(t.categories, t.products), target, "product_category_name_translation")
    customers, mapping = L.load_customers(t.customers, geo)
    mapping = _store(mapping, target, "customer_id_mapping")
    customers = _store(customers.select("*", entity_key("customer", "customer_id")), target, "customers")
    sellers = _store(L.load_sellers(t.sellers).select("*", entity_key("seller", "seller_id")), target, "sellers")
    extras = _enrich(t.products, t.categories).select("product_id", "specifications", "tags", "photos")
    products = _store(L.load_products(t.products).join(extras, "product_id", "left")
                      .select("*", entity_key("product", "product_id")), target, "products")
    return {"geolocation": geo, "product_category_name_translation": categories, "customer_id_mapping": mapping,
            "customers": customers, "sellers": sellers, "products": products}


def run_full_load(spark: SparkSession, root: str, target: str) -> None:
    """Load every raw export under ``root`` into curated tables under ``target``.

    Parents are written before children, and children are validated against the
    *written* parents read back from storage (which also cuts the lineage, so a
    lost executor recomputes at most one step). Rejected rows are counted by the
    first rule they fail in the table ``rejects``. Keys are natural ids or
    deterministic hashes, so a rerun writes identical tables.
    """
    t = tables(spark, root)
    parents = load_parents(t, target)
    mapping, products, sellers = (parents[n] for n in ("customer_id_mapping", "products", "sellers"))
    orders = _store(keyed_orders(L.load_orders(t.orders, mapping)), target, "orders", ["purchase_year"])
    _store(keyed_items(L.load_order_items(t.items, orders, products, sellers)), target, "order_items", ["purchase_year"])
    _store(keyed_payments(L.load_order_payments(t.payments, orders)), target, "order_payments", ["purchase_year"])
    _store(L.load_reviews(t.reviews).select("*", entity_key("order", "order_id")), target, "reviews")
    _store(L.reject_waterfall({"orders": L.order_rules(t.orders, mapping),
                               "order_items": L.item_rules(t.items, orders, products, sellers),
                               "order_payments": L.payment_rules(t.payments, orders)}), target, "rejects")


def full_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the whole load and report rows read, added, loaded and rejected per curated table."""
    target = target or run_dir(spark, "full_load")
    run_full_load(spark, root, target)
    t = tables(spark, root)
    rows = []
    for name, raw in CURATED_SOURCES.items():
        read = t[raw].count()
        loaded = read_snapshot(spark, f"{target}/{name}").count()
        added = 0
        if name == "product_category_name_translation":
            added = loaded - read
        rows.append((name, read, added, loaded, read + added - loaded))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_added bigint, "
                                       "rows_loaded bigint, rows_rejected bigint")


def load_count_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Row count of every curated table next to its raw input count, marked OK or EMPTY."""
    target = target or run_dir(spark, "full_load")
    run_full_load(spark, root, target)
    t = tables(spark, root)
    rows = []
    for name, raw in CURATED_SOURCES.items():
        n = read_snapshot(spark, f"{target}/{name}").count()
        e = t[raw].count()
        rows.append((name, n, e, n - e, "OK" if n > 0 else "EMPTY"))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, expected bigint, difference bigint, "
                                       "status string")


def write_year_partitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one-row-per-order orders into yearly partitions plus a default one; count orders per partition."""
    target = target or run_dir(spark, "orders_by_year")
    orders = one_row_per_order(tables(spark, root).orders)
    batch = orders.withColumn("purchase_year", L.purchase_year(F.col("order_purchase_timestamp")))
    stored = write_partitions(batch, target, "purchase_year")
    present = batch.select("purchase_year").distinct()
    return (stored.join(present, stored["purchase_year"].eqNullSafe(present["purchase_year"]), "left_semi")
            .groupBy("purchase_year").agg(F.count(F.lit(1)).alias("orders")))
