"""Loaders: median before box, first-failing-rule accounting, person mapping, raw CSV reading."""

import datetime as dt
import os
from decimal import Decimal

from vitrine.operators import loading as L
from vitrine.operators.geo import zip_points

from tests._frames import customer, frame, item, order, payment


def test_median_is_taken_before_the_box(spark):
    pts = [{"geolocation_zip_code_prefix": 1000, "geolocation_lat": lat, "geolocation_lng": -46.6,
            "geolocation_city": "x", "geolocation_state": "SP"} for lat in (-23.5, -23.6, 40.0)]
    pts += [{"geolocation_zip_code_prefix": 2000, "geolocation_lat": 40.0, "geolocation_lng": -46.6}] * 2
    got = {r["zip_code_prefix"]: r for r in zip_points(frame(spark, "geo_points", pts)).collect()}
    assert set(got) == {1000}
    assert got[1000]["lat"] == -23.5 and got[1000]["city"] == "x"


def test_two_faults_count_once_in_the_waterfall_and_twice_independently(spark):
    zips = spark.createDataFrame([(1000,)], "zip_code_prefix int")
    _, mapping = L.load_customers(frame(spark, "customers", [customer("c1")]), zips)
    orders = L.load_orders(frame(spark, "order_headers", [order("o1")]), mapping)
    products = spark.createDataFrame([("p1",)], "product_id string")
    sellers = spark.createDataFrame([("s1",)], "seller_id string")
    raw_items = frame(spark, "order_items", [item("ghost", 1, "-5.00", "1.00"), item("o1", 1, "10.00", None),
                                             item("o1", 2, "10.00", "1.00")])
    tagged = L.item_rules(raw_items, orders, products, sellers)
    counts = {r["reason"]: r["rows"] for r in L.reject_waterfall({"order_items": tagged}).collect()}
    assert counts == {"unknown_order": 1, "unknown_product": 0, "unknown_seller": 0, "invalid_values": 1}
    loaded = L.load_order_items(raw_items, orders, products, sellers)
    assert [(r["order_id"], r["order_item_id"]) for r in loaded.collect()] == [("o1", 2)]
    indep = {r["rule"]: r["rows"] for r in L.staging_violation_counts(
        raw_items, frame(spark, "order_headers", [order("o1")]), products, sellers).collect()}
    assert indep["missing_order"] == 1 and indep["negative_price"] == 1 and indep["bad_freight"] == 0


def test_repeat_customers_map_to_the_kept_row(spark):
    zips = spark.createDataFrame([(1000,)], "zip_code_prefix int")
    raw = frame(spark, "customers", [customer("c1", unique="u1"), customer("c2", unique="u1"),
                                     customer("c3", unique="u3", zip_code=999), customer("c4", unique="u4", city="x" * 70)])
    kept, mapping = L.load_customers(raw, zips)
    kept = {r["customer_unique_id"]: r for r in kept.collect()}
    assert set(kept) == {"u1", "u4"} and len(kept["u4"]["customer_city"]) == 60
    m = dict(mapping.collect())
    assert m["c1"] == m["c2"] == kept["u1"]["customer_id"] and "c3" not in m
    orders = L.load_orders(frame(spark, "order_headers", [
        order("o1", cid="c2"), order("o2", cid="c3"), order("o3", cid="c1", status="DELIVERED"),
        order("o4", cid="c1", ts=dt.datetime(2015, 12, 1))]), mapping)
    got = {r["order_id"]: r for r in orders.collect()}
    assert set(got) == {"o1", "o4"} and got["o1"]["customer_id"] == kept["u1"]["customer_id"]
    assert got["o1"]["purchase_year"] == 2018 and got["o4"]["purchase_year"] is None


def test_payments_rules(spark):
    orders = spark.createDataFrame([("o1", dt.datetime(2018, 1, 1))], "order_id string, order_purchase_timestamp timestamp")
    raw = frame(spark, "order_payments", [payment("o1", 1, "credit_card", "10.00"), payment("o1", 2, "pix", "5.00"),
                                          payment("o1", 3, "voucher", "0.00"), payment("o9", 1, "boleto", "1.00")])
    loaded = L.load_order_payments(raw, orders)
    assert [r["payment_sequential"] for r in loaded.collect()] == [1]
    assert loaded.first()["payment_value"] == Decimal("10.00")
