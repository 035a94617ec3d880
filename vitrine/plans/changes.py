"""Change-capture, sync and streaming jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import changes as X
from vitrine.operators import marts as M
from vitrine.operators.curation import latest_change_per_order, one_row_per_order
from vitrine.operators.documents import ORDER_SUMMARY, build_orders_summary, build_products_catalog
from vitrine.operators.quality import reconcile_counts, validate_documents
from vitrine.plans.common import AS_OF, orders_one, tables
from vitrine.session import materialize, run_dir
from vitrine.sources.collections import BUCKET_ROWS, read_collection, replace_collection, upsert_collection
from vitrine.sources.snapshots import read_snapshot, write_snapshot, write_together
from vitrine.sources.tables import RawTables, table_path
from vitrine.streaming import order_feed as S

EPOCH = dt.datetime(1970, 1, 1)


def _status_table(t: RawTables) -> DataFrame:
    return one_row_per_order(t.orders, ["order_id", "order_status", "updated_at"])


def apply_updates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the latest status update per order, stamping ``updated_at``; written as a new snapshot."""
    t = tables(spark, root)
    target = target or run_dir(spark, "orders_updated")
    write_snapshot(X.apply_updates(_status_table(t), t.changes, AS_OF), target)
    return read_snapshot(spark, target)


def _before_after(t: RawTables) -> tuple[DataFrame, DataFrame]:
    before = one_row_per_order(t.orders, ["order_id", "order_status"])
    return before, X.apply_latest_changes(before, t.changes)


def audit_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Audit rows between the order table and its state after the change feed, appended to the audit log."""
    t = tables(spark, root)
    target = target or run_dir(spark, "audit_logs")
    before, after = _before_after(t)
    X.audit_changes(before, after, "order_id", "orders", AS_OF).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def order_change_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the notification stream over the whole feed and return what it emitted."""
    target = target or run_dir(spark, "order_notifications")
    q = S.stream_notifications(S.read_change_stream(spark, table_path(root, "order_changes")),
                               f"{target}/out", f"{target}/checkpoint")
    q.awaitTermination()
    return S.read_notifications(spark, f"{target}/out")


def run_orders_sync(t: RawTables, target: str, mode: str, as_of: dt.datetime,
                    bucket_rows: int = BUCKET_ROWS) -> dict[str, int]:
    """One sync of the order document collection at ``target``.

    ``full`` rebuilds every document; ``incremental`` rebuilds only orders whose
    (one-row-per-order) ``updated_at`` is strictly after the collection's
    high-water mark (its greatest ``etl_updated_at``; 1970 when empty) and
    upserts them. ``as_of`` is taken before reading, so changes made during a
    run are picked up by the next one.
    """
    spark = t.spark
    if mode == "full":
        docs = build_orders_summary(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.customers, t.items, t.payments, as_of)
        n = replace_collection(docs, target, "_id", bucket_rows)
        return {"inserted": n, "modified": 0, "total": n}
    if mode != "incremental":
        raise ValueError(mode)
    current = read_collection(spark, target, ORDER_SUMMARY)
    mark = current.agg(F.coalesce(F.max("etl_updated_at"), F.lit(EPOCH).cast("timestamp"))).scalar()
    candidates = t.orders.where(F.col("updated_at") > mark).select("order_id").distinct()
    chosen = one_row_per_order(t.orders.join(candidates, "order_id", "left_semi"), ["order_id", "updated_at"]) \
        .where(F.col("updated_at") > mark).select("order_id")
    docs = S.documents_for(t, chosen, as_of)
    return upsert_collection(spark, target, ORDER_SUMMARY, docs, None, "_id", bucket_rows)


def _report_counts(spark: SparkSession, target: str, mode: str, as_of: dt.datetime, counts: dict[str, int]) -> None:
    """Append one row (mode, as_of, inserted, modified, total) to the sync report next to the collection."""
    row = [(mode, as_of, counts.get("inserted", 0), counts.get("modified", 0), counts.get("total", 0))]
    spark.createDataFrame(row, "mode string, as_of timestamp, inserted bigint, modified bigint, total bigint") \
        .write.mode("append").parquet(f"{target}_sync_report")


def sync_orders_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """A full sync at mid-2018, then an incremental sync at the reference time; the collection after both.
    Each run's inserted, modified and total counts are appended to the sync report."""
    t = tables(spark, root)
    target = target or run_dir(spark, "orders_summary")
    for mode, as_of in (("full", dt.datetime(2018, 7, 1)), ("incremental", AS_OF)):
        _report_counts(spark, target, mode, as_of, run_orders_sync(t, target, mode, as_of))
    return read_collection(spark, target, ORDER_SUMMARY)


def run_products_sync(t: RawTables, target: str, mode: str, as_of: dt.datetime,
                      bucket_rows: int = BUCKET_ROWS) -> dict[str, int]:
    """Full rebuild, or incremental upsert of catalogue documents whose content changed.

    Products carry no change timestamp, so the incremental mode compares each
    rebuilt document (all fields but ``etl_updated_at``) with the stored one; new or changed documents are upserted
    and vanished products removed. The run's counts are appended to the sync report next to the collection.
    """
    spark = t.spark
    docs = build_products_catalog(t.products, t.categories, as_of)
    if mode == "full":
        n = replace_collection(docs, target, "_id", bucket_rows)
        counts = {"inserted": n, "modified": 0, "total": n}
    elif mode == "incremental":
        content = F.struct(*[F.col(c) for c in docs.columns if c != "etl_updated_at"])
        current = read_collection(spark, target, docs.schema)
        old = current.select("_id", content.alias("_old"))
        # A document without a stored version has a null ``_old``, which no document equals.
        changed = docs.join(old, "_id", "left").where(~content.eqNullSafe(F.col("_old"))).select(*docs.columns)
        gone = current.select("_id").join(docs.select("_id"), "_id", "left_anti")
        counts = upsert_collection(spark, target, docs.schema, changed, gone, "_id", bucket_rows)
    else:
        raise ValueError(mode)
    _report_counts(spark, target, mode, as_of, counts)
    return counts


def stream_orders_summary(spark: SparkSession, root: str, target: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole change feed into the order documents (from empty) and return them."""
    t = tables(spark, root)
    target = target or run_dir(spark, "orders_summary_stream")
    changes = S.read_change_stream(spark, table_path(root, "order_changes"), max_files_per_trigger)
    q = S.stream_orders_summary(t, changes, f"{target}/store", f"{target}/checkpoint")
    q.awaitTermination()
    return S.read_documents(spark, f"{target}/store")


def upsert_by_key(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the feed's latest non-delete statuses into the order table; counts of the merge."""
    t = tables(spark, root)
    target = target or run_dir(spark, "orders_status")
    write_snapshot(_status_table(t), target)
    current = read_snapshot(spark, target)
    batch = latest_change_per_order(t.changes).where(~F.col("is_delete")) \
        .select("order_id", "order_status", "updated_at")
    merged, counts = X.upsert_by_key(current, batch, ["order_id"])
    counts = counts.collect()[0]
    write_snapshot(merged, target)
    return spark.createDataFrame([tuple(counts)], "inserted bigint, modified bigint, total bigint")


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    before, after = _before_after(t)
    audit = X.audit_changes(before, after, "order_id", "orders", AS_OF)
    return X.audit_history(audit, "orders", "canceled", 20)


def _marts(t: RawTables) -> list[tuple[str, DataFrame]]:
    o = orders_one(t, "customer_id", "order_status", "order_purchase_timestamp")
    return [("sales_by_category_monthly", M.sales_by_category_monthly(o, t.items, t.products, t.categories)),
            ("customer_segments", M.customer_segments(o, t.payments, AS_OF)),
            ("seller_performance", M.seller_performance(t.sellers, t.items, o, AS_OF))]


def table_activity(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    before, after = _before_after(t)
    audit = X.audit_changes(before, after, "order_id", "orders", AS_OF)
    return X.table_activity("orders", after, audit, _marts(t))


def refresh_marts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Recompute the three marts and replace them as one unit."""
    marts = dict(_marts(tables(spark, root)))
    path = write_together(marts, target or run_dir(spark, "marts"))
    rows = [(name, spark.read.parquet(f"{path}/{name}").count()) for name in marts]
    return spark.createDataFrame(rows, "mart_name string, rows bigint")


def nightly_full_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild both collections in full, quarantine invalid order documents and reconcile."""
    t = tables(spark, root)
    target = target or run_dir(spark, "nightly")
    docs = build_orders_summary(orders_one(t, "customer_id", "order_status", "order_purchase_timestamp"), t.customers, t.items, t.payments, AS_OF)
    docs = materialize(docs, "order_documents")
    _, bad = validate_documents(docs)
    write_snapshot(bad, f"{target}/orders_summary_quarantine")
    quarantined = read_snapshot(spark, f"{target}/orders_summary_quarantine")
    replace_collection(docs.join(quarantined, "_id", "left_anti"), f"{target}/orders_summary", "_id")
    catalog = build_products_catalog(t.products, t.categories, AS_OF)
    replace_collection(catalog, f"{target}/products_catalog", "_id")
    written = read_collection(spark, f"{target}/orders_summary", ORDER_SUMMARY)
    products = read_collection(spark, f"{target}/products_catalog", catalog.schema)
    source = orders_one(t, "order_status").join(written.select(F.col("_id").alias("order_id")), "order_id", "left_semi")
    recon = reconcile_counts(source.select(F.col("order_status").alias("status")), written.select("status"))
    write_snapshot(recon, f"{target}/reconciliation")
    mismatches = read_snapshot(spark, f"{target}/reconciliation").agg(F.count_if(~F.col("matches"))).scalar()
    n_docs, n_orders = written.agg(F.count(F.lit(1))).scalar(), t.orders.agg(F.countDistinct("order_id")).scalar()
    n_prod, n_src = products.agg(F.count(F.lit(1))).scalar(), t.products.agg(F.countDistinct("product_id")).scalar()
    one = spark.range(1)
    a = one.select(F.lit("orders_summary").alias("collection"), n_docs.cast("bigint").alias("documents"),
                   n_orders.cast("bigint").alias("source_rows"),
                   (n_docs * 100.0 / F.when(n_orders > 0, n_orders)).alias("coverage_pct"),
                   mismatches.cast("bigint").alias("status_mismatches"))
    b = one.select(F.lit("products_catalog").alias("collection"), n_prod.cast("bigint").alias("documents"),
                   n_src.cast("bigint").alias("source_rows"),
                   (n_prod * 100.0 / F.when(n_src > 0, n_src)).alias("coverage_pct"),
                   F.lit(None).cast("bigint").alias("status_mismatches"))
    return a.unionByName(b)


def order_status_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Which status each order had from when to when, written as a table."""
    target = target or run_dir(spark, "order_status_history")
    write_snapshot(X.order_status_history(tables(spark, root).changes), target)
    return read_snapshot(spark, target)
