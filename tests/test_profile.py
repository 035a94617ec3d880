"""Profiling: delivery performance with missing dates, histograms, entity counts."""

import datetime as dt

from vitrine.operators import profile as E
from vitrine.operators import reports as R
from vitrine.operators.curation import one_row_per_order

from tests._frames import customer, frame, order

D = dt.datetime


def test_missing_delivery_is_late_and_left_out_of_delivery_times(spark):
    orders = frame(spark, "order_headers", [
        order("o1", ts=D(2018, 1, 1, 12), order_delivered_customer_date=D(2018, 1, 3, 11),
              order_estimated_delivery_date=D(2018, 1, 5)),
        order("o2", ts=D(2018, 1, 1), order_estimated_delivery_date=D(2018, 1, 5)),
        order("o3", status="shipped")])
    perf = E.delivery_performance(orders).first()
    assert perf["orders"] == 2 and perf["on_time_rate"] == 0.5 and perf["avg_delivery_days"] == 1.0
    by_state = R.delivery_time_by_state(one_row_per_order(orders), frame(spark, "customers", [customer("c1")])).first()
    assert by_state["orders"] == 1
    assert abs(by_state["avg_delivery_days"] - 47 / 24) < 1e-12


def test_clipped_histogram_bins_cover_the_clipped_range(spark):
    values = spark.createDataFrame([(-5.0,), (0.0,), (10.0,), (2000.0,), (None,)], "v double")
    rows = E.clipped_histogram(values, "price", 0, 1000, 4).collect()
    assert [r["count"] for r in rows] == [3, 0, 0, 1]
    assert rows[0]["bin_start"] == 0.0 and rows[-1]["bin_end"] == 1000.0
    same = E.clipped_histogram(spark.createDataFrame([(7.0,), (7.0,)], "v double"), "x", 0, 10, 2).collect()
    assert [(r["bin_start"], r["bin_end"], r["count"]) for r in same] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]


def test_category_satisfaction_counts_item_review_pairs(spark):
    items = spark.createDataFrame([("o1", "p1"), ("o1", "p1"), ("o2", "p1")], "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "pt")], "product_id string, product_category_name string")
    tr = spark.createDataFrame([("pt", "en")], "product_category_name string, product_category_name_english string")
    reviews = spark.createDataFrame([("o1", 5), ("o1", 3), ("o2", 1)], "order_id string, review_score int")
    r = E.category_satisfaction(items, products, tr, reviews, 1).first()
    assert (r["pairs"], r["avg_score"]) == (5, (5 + 3 + 5 + 3 + 1) / 5)
