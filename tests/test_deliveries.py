"""Loading by deliveries; all rows are made up for the tests."""

import datetime as dt
import os
from pathlib import Path

import pytest

from _frames import T0, customer, frame, item, order, payment
from vitrine.plans.common import tables
from vitrine.plans.deliveries import Delivery, load_delivery
from vitrine.plans.ingest import load_parents, run_full_load
from vitrine.sources.tables import RAW_SCHEMAS

DAY = dt.timedelta(days=1)


@pytest.fixture()
def shop(spark, workdir):
    """A small shop: raw tables in files, and its deliveries."""
    raw = {n: [] for n in RAW_SCHEMAS}
    raw["geo_points"] = [{"geolocation_zip_code_prefix": 1000, "geolocation_lat": -23.5, "geolocation_lng": -46.6}]
    raw["customers"] = [customer("c1"), customer("c2", unique="u-c1"), customer("c3", zip_code=7)]
    raw["sellers"] = [{"seller_id": "s1"}]
    raw["products"] = [{"product_id": "p1"}]
    first = {
        "order_headers": [order("a"), order("b", status="returned"), order("late", "c3"), order("old", ts=dt.datetime(2012, 1, 1))],
        # The items of "b" and "c" come before a valid row of their order does.
        "order_items": [item("a", 1, "5.00", "1.00"), item("a", 1, "5.00", "1.00"), item("b", 1, "7.00", "1.00"), item("c", 1, "9.00", "1.00"),
                        item("c", 2, "9.00", None), item("late", 1, "9.00", "1.00"), item(None, 1, "9.00", "1.00")],
        "order_payments": [payment("a", 1, "boleto", "6.00"), payment("b", 1, "boleto", "8.00"), payment("a", 0, "boleto", "6.00")]}
    second = {
        "order_headers": [order("a", status="shipped", updated=T0 + 9 * DAY), order("b", updated=T0 + 9 * DAY), order("c", "c2", updated=T0 + 9 * DAY)],
        "order_items": [item("a", 1, "99.00", "1.00"), item("a", 2, "5.00", "1.00"), item("c", 1, "9.00", "1.00")],
        "order_payments": [payment("c", 1, "voucher", "10.00")]}
    for part in (first, second):
        for name, rows in part.items():
            raw[name] = raw[name] + rows
    root = f"{workdir}/raw"
    for name, rows in raw.items():
        frame(spark, name, rows).write.parquet(f"{root}/{name}.parquet")
    return root, [Delivery(n, *(frame(spark, t, part[t]) for t in part)) for n, part in ((1, first), (2, second))]


def table(spark, target, name, *columns):
    return sorted(map(tuple, spark.read.parquet(f"{target}/{name}").select(*columns).collect()), key=repr)


def files(target):
    return {p: p.stat().st_mtime_ns for t in ("orders", "order_items", "order_payments") for p in Path(target, t).rglob("*.parquet")}


ORDER = ["order_id", "customer_id", "order_status", "updated_at", "order_uuid", "customer_uuid", "purchase_year"]
ITEM = ["order_id", "order_item_id", "product_uuid", "order_purchase_timestamp", "purchase_year"]


def test_deliveries_add_up_to_the_full_load(spark, shop, workdir):
    root, deliveries = shop
    target, whole = f"{workdir}/parts", f"{workdir}/whole"
    run_full_load(spark, root, whole)
    load_parents(tables(spark, root), target)
    first = load_delivery(spark, target, deliveries[0]).collect()
    assert [tuple(r) for r in first] == [(1, "orders", 4, 2, 2), (1, "order_items", 7, 1, 1), (1, "order_payments", 3, 1, 1)]
    stored = files(target)
    second = load_delivery(spark, target, deliveries[1]).collect()
    assert [tuple(r) for r in second] == [(2, "orders", 3, 2, 4), (2, "order_items", 3, 3, 4), (2, "order_payments", 1, 2, 3)]
    assert stored.items() <= files(target).items()
    current = {n: f"{n}/v=00000001" for n in ("orders", "order_items", "order_payments")}
    assert table(spark, target, "orders", *ORDER) == table(spark, whole, current["orders"], *ORDER)
    assert table(spark, target, "order_items", *ITEM) == table(spark, whole, current["order_items"], *ITEM)
    keys = ["order_id", "payment_sequential", "payment_value"]
    assert table(spark, target, "order_payments", *keys) == table(spark, whole, current["order_payments"], *keys)
    assert os.path.isdir(f"{target}/orders/purchase_year=2018")


def test_a_delivery_loads_once(spark, shop, workdir):
    root, deliveries = shop
    target = f"{workdir}/parts"
    load_parents(tables(spark, root), target)
    for d in deliveries:
        load_delivery(spark, target, d)
    stored = files(target)
    again = load_delivery(spark, target, deliveries[0]).collect()
    assert [(r["rows_read"], r["rows_added"], r["rows_total"]) for r in again] == [(4, 0, 4), (7, 0, 4), (3, 0, 3)]
    # Rows that come again under another number, as after a run that broke off before its record, add nothing either.
    d = deliveries[1]
    repeated = load_delivery(spark, target, Delivery(3, d.orders, d.items, d.payments)).collect()
    assert {r["rows_added"] for r in repeated} == {0} and stored == files(target)
