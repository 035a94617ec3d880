"""Hand-worked cases of the reports on trade, status history, repairs and retired categories; all rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.operators.reports import sample_rows
from vitrine.operators import changes, profile, quality, trade
from vitrine.operators.curation import one_row_per_order
from vitrine.plans import ingest, marts
from vitrine.plans.changes import refresh_marts
from vitrine.sources.snapshots import current_path, read_snapshot

from tests._frames import frame, item, order, payment


def day(n):
    return dt.datetime(2018, 3, n)


def test_payments_that_differ_by_a_cent(spark):
    orders = frame(spark, "order_headers", [order("a"), order("b"), order("c"), order("d")])
    items = frame(spark, "order_items", [item("a", 1, "10.00", "2.00"), item("b", 1, "5.00", None), item("c", 1, "1.00", "1.00"),
                                         item("c", 2, "1.00", "1.00"), item("x", 1, "9.00", "1.00")])
    payments = frame(spark, "order_payments", [payment("a", 1, "boleto", "12.00"), payment("b", 1, "boleto", "5.01"),
                                               payment("c", 1, "voucher", "1.00"), payment("c", 2, "voucher", "1.00")])
    found = trade.reconcile_payments(one_row_per_order(orders, ["order_id", "order_status"]), items, payments)
    assert sorted((r["order_id"], r["item_rows"], r["payment_rows"], r["difference"]) for r in found.collect()) == [
        ("b", 1, 1, Decimal("0.01")), ("c", 2, 2, Decimal("-2.00"))]


def test_sales_inside_overlapping_promotions_count_once(spark):
    orders = frame(spark, "order_headers", [order(f"o{n}", ts=day(n)) for n in (1, 3, 5, 11)])
    items = frame(spark, "order_items", [item(f"o{n}", 1, f"{n}.00", "0.00") for n in (1, 3, 5, 11)])
    promotions = frame(spark, "promotions", [
        {"promotion_id": str(i), "product_id": p, "period": period} for i, (p, period) in enumerate([
            ("p1", (day(2), day(4))), ("p1", (day(3), day(5))), ("p1", (day(9), day(8))), ("p1", (day(10), None)), ("p2", (None, day(2)))])])
    one = one_row_per_order(orders, ["order_id", "order_status", "order_purchase_timestamp"])
    found = {r["product_id"]: tuple(r)[1:7] for r in trade.promotion_effect(promotions, one, items).collect()}
    assert found == {"p1": (2, 2, 7.0, 3.0, 4.0, 6.0), "p2": (0, 0, None, None, 1.0, 9.0)}


def test_status_history_merges_periods_and_ends_them_on_delete(spark):
    rows = [(3, "DELETE", None, 4), (1, "INSERT", "created", 1), (2, "update", "created", 2), (2, "update", "created", 2),
            (4, "INSERT", "created", 6), (6, "UPDATE", "shipped", 7), (5, "UPDATE", "approved", 7)]
    feed = frame(spark, "order_changes", [{"change_id": i, "order_id": "o", "operation": op, "order_status": s, "updated_at": day(d)}
                                          for i, op, s, d in rows])
    found = sorted(map(tuple, changes.order_status_history(feed).collect()), key=lambda r: r[2])
    assert found == [("o", "created", day(1), day(4), False), ("o", "created", day(6), day(7), False), ("o", "shipped", day(7), None, True)]


def test_updates_stamp_only_the_rows_they_touch(spark):
    sellers = frame(spark, "sellers", [{"seller_id": s, "seller_state": v} for s, v in
                                       [("a", " sp"), ("b", "S.P"), ("c", "RJ"), ("d", None), ("e", "SP\n")]])
    broken, fixed, valid = quality.repair_states(sellers, "seller_state")
    first = changes.update_rows(sellers, broken, {"seller_state": fixed}, day(1))
    assert {r["seller_id"]: (r["seller_state"], r["updated_at"]) for r in first.collect()} == {
        "a": ("SP", day(1)), "b": ("S.P", day(1)), "c": ("RJ", None), "d": (None, None), "e": ("SP\n", day(1))}
    again = changes.update_rows(first, F.col("seller_id") == "c", {}, day(2))
    assert {r["seller_id"]: r["updated_at"] for r in again.collect()} == {"a": day(1), "b": day(1), "c": day(2), "d": None, "e": day(1)}


def test_retired_categories_leave_their_products(spark):
    categories = frame(spark, "category_names", [{"product_category_name": "x"}, {"product_category_name": "y", "specifications": "{}"},
                                                 {"product_category_name": "z"}])
    products = frame(spark, "products", [{"product_id": i, "product_category_name": c} for i, c in
                                         [("1", "x"), ("2", "x "), ("3", "y"), ("4", None), ("5", "x")]])
    cleared, left, kept = quality.retire_categories(categories, products, F.col("specifications").isNull())
    assert sorted(map(tuple, cleared.collect())) == [("x", 2), ("z", 0)]
    assert [r["product_category_name"] for r in left.collect()] == ["y"]
    assert {r["product_id"]: r["product_category_name"] for r in kept.collect()} == {"1": None, "2": "x ", "3": "y", "4": None, "5": None}


def test_whole_numbers_on_an_edge_belong_to_the_upper_bin(spark):
    def counts(*values):
        numbers = spark.createDataFrame([(v,) for v in values], "v long")
        return {r["bin"]: r["count"] for r in profile.whole_number_histogram(numbers, "s", 0, 10, 5).collect() if r["count"]}

    assert counts(-3, 2, 4, 9, 99, None) == {0: 1, 1: 1, 2: 1, 4: 2}
    assert counts(7, 7) == {2: 2} and counts(None) == {}


def test_a_passing_candidate_represents_its_key(spark):
    reviews = frame(spark, "order_reviews", [{"review_id": r, "review_score": s} for r, s in [("a", 0), ("a", 4), ("b", 6), ("b", None)]])
    docs = quality.one_document_per_key(reviews, "review_id", quality.review_rules()).collect()
    assert {r["review_id"]: r["failed_rules"] for r in docs} == {"a": [], "b": ["score_range"]}
    assert {r["review_id"]: r["review_score"] for r in docs}["a"] == 4


def test_marts_are_replaced_as_one_unit(spark, small, workdir):
    counts = {r["mart_name"]: r["rows"] for r in refresh_marts(spark, small, workdir).collect()}
    assert len(counts) == 3 and min(counts.values()) > 0
    assert all(spark.read.parquet(f"{current_path(spark, workdir)}/{name}").count() == n for name, n in counts.items())


def test_full_load_stores_reject_counts(spark, small, workdir):
    ingest.run_full_load(spark, small, workdir)
    stored = sorted(map(tuple, read_snapshot(spark, f"{workdir}/rejects").collect()))
    assert stored == sorted(map(tuple, ingest.reject_waterfall(spark, small).collect())) and sum(r[2] for r in stored) > 0


def test_periods_reach_the_order_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    plan = marts.order_payment_totals(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.split("\n") if "order_headers" in x and "FileScan" in x]
    assert any("GreaterThanOrEqual(order_purchase_timestamp,2018-06-01" in x for x in scans)


def test_sample_of_keys_is_uniform_and_ignores_repeats(spark):
    keys = spark.range(3000).select(F.concat(F.lit("o"), "id").alias("order_id"))
    sample = {r[0] for r in sample_rows(keys.unionByName(keys.limit(900)), n=500).collect()}
    assert len(sample) == 500 and sample == {r[0] for r in sample_rows(keys.repartition(7), n=500).collect()}
    assert sample != {r[0] for r in sample_rows(keys, n=500, seed=1).collect()}
    assert 190 < sum(int(k[1:]) < 1500 for k in sample) < 310
