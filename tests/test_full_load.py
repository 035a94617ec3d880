"""The whole load: parents before children, deterministic keys, reruns write identical tables."""

import os

from vitrine.plans import ingest
from vitrine.sources.snapshots import read_snapshot

# (child table, key column, parent table); the parent holds the same key column.
PARENTS = [("orders", "customer_uuid", "customers"), ("order_items", "order_uuid", "orders"),
           ("order_items", "product_uuid", "products"), ("order_items", "seller_uuid", "sellers"),
           ("order_payments", "order_uuid", "orders")]


def test_full_load_laws(spark, small, workdir):
    a, b = os.path.join(workdir, "a"), os.path.join(workdir, "b")
    report = {r["table_name"]: r for r in ingest.full_load(spark, small, a).collect()}
    ingest.full_load(spark, small, b)
    for name in ingest.CURATED_SOURCES:
        r = report[name]
        assert r["rows_rejected"] == r["rows_read"] + r["rows_added"] - r["rows_loaded"] >= 0
        first = read_snapshot(spark, os.path.join(a, name))
        second = read_snapshot(spark, os.path.join(b, name))
        assert sorted(map(str, first.collect())) == sorted(map(str, second.collect())), name
    for child, column, parent in PARENTS:
        c = read_snapshot(spark, os.path.join(a, child))
        p = read_snapshot(spark, os.path.join(a, parent))
        assert c.join(p.select(column), column, "left_anti").count() == 0, (child, column)
    customers = read_snapshot(spark, os.path.join(a, "customers"))
    assert customers.select("customer_unique_id").distinct().count() == customers.count()
