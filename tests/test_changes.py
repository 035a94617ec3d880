"""Change capture: update stamping, audit images, sync boundary, streaming equals batch."""

import datetime as dt
import json
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from vitrine.operators.reports import mean_rounded
from vitrine.plans import changes as plan
from vitrine.operators import changes as X
from vitrine.operators.curation import latest_change_per_order
from vitrine.plans import changes as plans
from vitrine.operators.quality import validate_documents
from vitrine.sources.collections import read_collection
from vitrine.sources.snapshots import read_snapshot
from vitrine.sources.tables import RawTables, read_table
from vitrine.operators.documents import ORDER_SUMMARY
from vitrine.streaming import order_feed as S

from tests._frames import frame

D = dt.datetime


def _strip(df):
    return sorted(map(str, df.drop("etl_updated_at").collect()))


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id bigint, order_id string, operation string, order_status string, "
                                       "updated_at timestamp, received_at timestamp")


def test_latest_change_wins_whatever_the_arrival_order(spark):
    ch = _changes(spark, [(2, "o1", "UPDATE", "shipped", D(2018, 1, 2), D(2018, 1, 9)),
                          (1, "o1", "INSERT", "created", D(2018, 1, 1), D(2018, 1, 1)),
                          (3, "o2", "update", "a", D(2018, 1, 5), D(2018, 1, 5)),
                          (4, "o2", "UPDATE", "b", D(2018, 1, 5), D(2018, 1, 5)),
                          (5, "o3", "delete", None, D(2018, 2, 1), D(2018, 2, 1))])
    got = {r["order_id"]: r for r in latest_change_per_order(ch).collect()}
    assert got["o1"]["order_status"] == "shipped" and got["o2"]["order_status"] == "b" and got["o3"]["is_delete"]


def test_apply_updates_stamps_even_unchanged(spark):
    table = spark.createDataFrame([("o1", "shipped", D(2018, 1, 1)), ("o2", "created", D(2018, 1, 1))],
                                  "order_id string, order_status string, updated_at timestamp")
    ch = _changes(spark, [(1, "o1", "Update", "shipped", D(2018, 1, 3), D(2018, 1, 3)),
                          (2, "o9", "UPDATE", "x", D(2018, 1, 3), D(2018, 1, 3)),
                          (3, "o2", "INSERT", "approved", D(2018, 1, 3), D(2018, 1, 3))])
    got = sorted(map(tuple, X.apply_updates(table, ch, D(2021, 6, 30)).collect()))
    assert got == [("o1", "shipped", D(2021, 6, 30)), ("o2", "created", D(2018, 1, 1))]


def test_audit_rows_and_json_images(spark):
    before = spark.createDataFrame([("o1", "a"), ("o2", "b"), ("o3", None)], "order_id string, order_status string")
    after = spark.createDataFrame([("o1", "a"), ("o2", "c"), ("o3", None), ("o4", "d")], "order_id string, order_status string")
    before = before.unionByName(spark.createDataFrame([("o5", "e")], "order_id string, order_status string"))
    rows = {r["record_pk"]: r for r in X.audit_changes(before, after, "order_id", "orders", D(2021, 6, 30)).collect()}
    assert {k: r["operation"] for k, r in rows.items()} == {"o2": "U", "o4": "I", "o5": "D"}
    assert json.loads(rows["o2"]["changes"]) == {"before": {"order_id": "o2", "order_status": "b"},
                                                 "after": {"order_id": "o2", "order_status": "c"}}
    assert json.loads(rows["o4"]["changes"]) == {"inserted_row": {"order_id": "o4", "order_status": "d"}}
    assert len({r["audit_id"] for r in rows.values()}) == 3


def test_upsert_counts(spark):
    target = spark.createDataFrame([("o1", "a", D(2018, 1, 1)), ("o2", "b", D(2018, 1, 1))],
                                   "order_id string, order_status string, updated_at timestamp")
    batch = spark.createDataFrame([("o1", "a", D(2018, 1, 1)), ("o2", "c", D(2018, 1, 2)), ("o3", None, None)],
                                  "order_id string, order_status string, updated_at timestamp")
    merged, counts = X.upsert_by_key(target, batch, ["order_id"])
    assert tuple(counts.first()) == (1, 1, 3)
    assert sorted(map(tuple, merged.collect()))[1] == ("o2", "c", D(2018, 1, 2))


def test_incremental_sync_equals_full_rebuild_and_skips_the_mark(spark, small, workdir):
    t = RawTables(spark, small)
    target = os.path.join(workdir, "docs")
    plans.run_orders_sync(t, target, "full", D(2018, 7, 1), bucket_rows=50)
    counts = plans.run_orders_sync(t, target, "incremental", D(2021, 6, 30), bucket_rows=50)
    docs = read_collection(spark, target, ORDER_SUMMARY)
    full = plans.build_orders_summary(plans.orders_one(t), t.customers, t.items, t.payments, D(2021, 6, 30))
    assert _strip(docs) == _strip(full)
    orders = plans.orders_one(t)
    changed = orders.where(F.col("updated_at") > F.lit(D(2018, 7, 1))).count()
    assert counts["inserted"] + counts["modified"] == changed
    # A third run whose mark equals the newest stamp selects nothing stamped exactly at the mark.
    again = plans.run_orders_sync(t, target, "incremental", D(2021, 7, 1), bucket_rows=50)
    newest = orders.agg(F.max("updated_at")).first()[0]
    assert again["inserted"] + again["modified"] == orders.where(F.col("updated_at") > F.lit(D(2021, 6, 30))).count()
    assert newest is not None


def test_stream_equals_batch_with_replays_and_many_files(spark, small, workdir):
    changes = read_table(spark, small, "order_changes")
    feed_dir = os.path.join(workdir, "feed")
    # The feed split into several files, arriving in received order, with every 7th change replayed at the end.
    ordered = changes.orderBy("received_at", "change_id").coalesce(1)
    n = ordered.count()
    parts = 4
    indexed = ordered.withColumn("_i", F.monotonically_increasing_id())
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        indexed.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i").coalesce(1) \
            .write.parquet(os.path.join(feed_dir, f"tmp{p}"))
    replays = indexed.where(F.col("_i") % 7 == 0).drop("_i").coalesce(1)
    replays.write.parquet(os.path.join(feed_dir, "tmp_replay"))
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(feed_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for k, name in enumerate([f"tmp{p}" for p in range(parts)] + ["tmp_replay"]):
        src = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(feed_dir, name)))
               if s.getPath().getName().endswith(".parquet")][0]
        fs.rename(src, jvm.org.apache.hadoop.fs.Path(os.path.join(feed_dir, f"order_changes_{k}.parquet")))
    t = RawTables(spark, small)
    store, ckpt = os.path.join(workdir, "store"), os.path.join(workdir, "ckpt")
    stream = S.read_change_stream(spark, os.path.join(feed_dir, "order_changes_*.parquet"), max_files_per_trigger=1)
    S.stream_orders_summary(t, stream, store, ckpt, bucket_rows=50).awaitTermination()
    # A restart with nothing new leaves the result unchanged.
    S.stream_orders_summary(t, S.read_change_stream(spark, os.path.join(feed_dir, "order_changes_*.parquet")), store, ckpt,
                            bucket_rows=50).awaitTermination()
    streamed = S.read_documents(spark, store)
    live = latest_change_per_order(changes).where(~F.col("is_delete")).select(F.col("order_id"))
    batch = plans.build_orders_summary(plans.orders_one(t), t.customers, t.items, t.payments, D(2021, 6, 30)) \
        .join(live.withColumnRenamed("order_id", "_id"), "_id", "left_semi")
    assert _strip(streamed) == _strip(batch)
    notes = os.path.join(workdir, "notes")
    S.stream_notifications(S.read_change_stream(spark, os.path.join(feed_dir, "order_changes_*.parquet"), 1),
                           notes, os.path.join(workdir, "nckpt")).awaitTermination()
    emitted = S.read_notifications(spark, notes)
    assert emitted.count() == X.order_change_feed(changes).count()
    assert emitted.select("change_id").distinct().count() == emitted.count()


def test_feed_is_the_same_for_a_file_and_a_folder(spark, small, workdir):
    folder = os.path.join(workdir, "order_changes.parquet")
    spark.read.parquet(os.path.join(small, "order_changes.parquet")).repartition(3).write.parquet(folder)
    emitted = [{r["change_id"] for r in plan.order_change_feed(spark, root).collect()} for root in (small, workdir)]
    assert emitted[0] == emitted[1] and len(emitted[0]) > 100


def test_audit_rows_keep_nulls_and_ids_differ_between_runs(spark):
    before = spark.createDataFrame([("a", None), ("b", "new")], "order_id string, order_status string")
    after = spark.createDataFrame([("a", "paid"), ("c", None)], "order_id string, order_status string")
    runs = [X.audit_changes(before, after, "order_id", "orders", D(2021, 6, 30)).collect() for _ in range(2)]
    assert '"order_status":null' in next(r["changes"] for r in runs[0] if r["record_pk"] == "c")
    assert len({r["audit_id"] for run in runs for r in run}) == 6


def test_means_are_rounded_once(spark):
    amounts = spark.range(20_001).selectExpr("CAST(if(id = 0, 300.01, 0) AS DECIMAL(10,2)) AS v")
    assert str(amounts.agg(mean_rounded(amounts["v"], 2, "decimal(18,2)")).first()[0]) == "0.01"


def test_catalogue_sync_stamps_only_changed_products(spark, workdir):
    def product(pid, length, category="livros"):
        return {"product_id": pid, "product_category_name": category, "product_length_cm": length and float(length)}
    names = frame(spark, "category_names", [{"product_category_name": "livros", "product_category_name_english": "books"}])
    old, new = (SimpleNamespace(spark=spark, categories=names, products=frame(spark, "products", rows)) for rows in (
        [product("same", 1), product("none", None, None), product("longer", 2), product("gone", 3)],
        [product("same", 1), product("none", None, None), product("longer", 4), product("new", None)]))
    target = os.path.join(workdir, "catalogue")
    assert plan.run_products_sync(old, target, "full", D(2018, 7, 1)) == {"inserted": 4, "modified": 0, "total": 4}
    assert plan.run_products_sync(new, target, "incremental", D(2021, 6, 30)) == {
        "inserted": 1, "modified": 1, "deleted": 1, "total": 4}
    docs = read_collection(spark, target, plan.build_products_catalog(old.products, names, D(2018, 7, 1)).schema)
    assert {r["_id"]: (r["length_cm"], r["etl_updated_at"].year) for r in docs.collect()} == {
        "same": (1, 2018), "none": (None, 2018), "longer": (4, 2021), "new": (None, 2021)}


def test_nightly_sync_quarantines_invalid_documents(spark, small, workdir):
    report = {r["collection"]: r for r in plan.nightly_full_sync(spark, small, workdir).collect()}
    stored = read_collection(spark, os.path.join(workdir, "orders_summary"), ORDER_SUMMARY)
    quarantined = read_snapshot(spark, os.path.join(workdir, "orders_summary_quarantine"))
    assert validate_documents(stored)[1].isEmpty() and quarantined.count() > 0
    assert report["orders_summary"]["documents"] == stored.count()
    t = RawTables(spark, small)
    every = plans.build_orders_summary(plans.orders_one(t), t.customers, t.items, t.payments, D(2021, 6, 30))
    assert stored.count() + quarantined.count() == every.count()


def test_notifications_are_sent_once_however_often_changes_return(spark, workdir):
    feed, sink = os.path.join(workdir, "feed"), os.path.join(workdir, "sink")
    at = D(2018, 3, 1, 10, 0, 0, 250)

    def deliver(ids):
        rows = [{"change_id": i, "order_id": f"o{i}", "operation": "delete" if i == 5 else "Update", "updated_at": at} for i in ids]
        frame(spark, "order_changes", rows).coalesce(1).write.mode("append").parquet(feed)
        S.stream_notifications(S.read_change_stream(spark, feed), sink, os.path.join(workdir, "progress")).awaitTermination()
    deliver([1, 2, 2, 5, 9000, None])
    deliver([2, 3, 1, 9000, -1, None])
    deliver([3, 4])
    sent = spark.read.parquet(sink).collect()
    assert sorted((r["change_id"] is None, r["change_id"]) for r in sent if r["change_id"] is not None) == [
        (False, i) for i in (-1, 1, 2, 3, 4, 9000)] and len(sent) == 7
    assert {r["change_id"]: r["message"] for r in sent}[3] == (
        '{"order_id":"o3","operation":"UPDATE","updated_at":"2018-03-01T10:00:00.000250"}')
    assert {r["updated_at"] for r in S.read_notifications(spark, sink).collect()} == {at}


def test_audit_history_finds_a_status_in_either_image(spark):
    states = "order_id string, order_status string, updated_at timestamp"
    before = spark.createDataFrame([("a", "shipped", None), ("b", "canceled", None), ("c", "shipped", None)], states)
    after = spark.createDataFrame([("a", "canceled", None), ("b", "shipped", None), ("d", "canceled", None)], states)
    audit = X.audit_changes(before, after, "order_id", "orders", D(2021, 6, 30))
    other = audit.withColumn("table_name", F.lit("products"))
    found = X.audit_history(audit.unionByName(other), "orders", "canceled", 5).collect()
    assert [tuple(r) for r in found] == [("a", "U", D(2021, 6, 30)), ("d", "I", D(2021, 6, 30))]
    assert len(X.audit_history(audit, "orders", "canceled", 1).collect()) == 1
