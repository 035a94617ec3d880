"""Loads orders, items and payments as they are delivered, adding only what is new.

Under ``target``, beside the tables that orders refer to:

- ``orders``, ``order_items``, ``order_payments``: partitioned by purchase year. Each delivery adds files;
  stored rows are never rewritten.
- ``waiting/order_items``, ``waiting/order_payments``: delivered rows whose order has not come yet. They are
  tried again with every delivery.
- ``deliveries``: a record of finished deliveries, written last.

A delivery that broke off can be loaded again: rows whose key is stored are passed over, and the waiting rows of
the delivery before stay in place until all tables are complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import loading as L
from vitrine.plans.ingest import keyed_items, keyed_orders, keyed_payments, with_year
from vitrine.session import materialize
from vitrine.sources.partitions import append_new
from vitrine.sources.snapshots import read_or_empty, read_snapshot, write_snapshot

REPORT = "delivery int, table_name string, rows_read bigint, rows_added bigint, rows_total bigint"


@dataclass(frozen=True)
class Delivery:
    """Raw rows of the three order tables, under a number that no other delivery has."""

    number: int
    orders: DataFrame
    items: DataFrame
    payments: DataFrame


def _add_children(raw: DataFrame, orders: DataFrame, target: str, name: str, key: list[str],
                  load: Callable[[DataFrame, DataFrame], DataFrame],
                  keyed: Callable[[DataFrame], DataFrame]) -> tuple[int, int, int, DataFrame]:
    """Store new children of loaded orders; returns the rows read, added and stored, and those that have to wait."""
    waiting = read_or_empty(raw.sparkSession, f"{target}/waiting/{name}", raw.schema)
    raw = materialize(raw, "delivered_rows")
    rows = raw.where("order_id is not null").unionByName(waiting)
    # The few ids of a delivery pick their orders from the whole table, not the other way round.
    parents = materialize(orders.join(rows.select("order_id").distinct(), "order_id", "left_semi"), "delivered_orders")
    added = append_new(with_year(load(rows, parents)), f"{target}/{name}", key, "purchase_year", keyed)
    return raw.count(), *added, rows.join(parents, "order_id", "left_anti").distinct()


def load_delivery(spark: SparkSession, target: str, delivery: Delivery) -> DataFrame:
    """Add what is new in ``delivery`` to the order tables under ``target``; report the rows of each table.

    ``target`` holds the written parents (``ingest.load_parents``). Rows are checked by the rules of the full
    load; of rows with one key the first delivered stays. A delivery in the record adds nothing.
    """
    record = read_or_empty(spark, f"{target}/deliveries", spark.createDataFrame([], REPORT).schema)
    known = record.where(F.col("delivery") == delivery.number)
    if not known.isEmpty():
        totals = {r["table_name"]: r["rows_total"] for r in record.groupBy("table_name").agg(F.max("rows_total").alias("rows_total")).collect()}
        rows = [(delivery.number, r["table_name"], r["rows_read"], 0, totals[r["table_name"]]) for r in known.collect()]
        return spark.createDataFrame(rows, REPORT)

    mapping, products, sellers = (read_snapshot(spark, f"{target}/{n}") for n in ("customer_id_mapping", "products", "sellers"))
    new = L.load_orders(delivery.orders, mapping)
    counts = {"orders": (delivery.orders.count(), *append_new(new, f"{target}/orders", ["order_id"], "purchase_year", keyed_orders))}
    orders = spark.read.parquet(f"{target}/orders").select("order_id", "order_purchase_timestamp")
    *counts["order_items"], items = _add_children(
        delivery.items, orders, target, "order_items", ["order_id", "order_item_id"],
        lambda raw, parents: L.load_order_items(raw, parents, products, sellers), keyed_items)
    *counts["order_payments"], payments = _add_children(
        delivery.payments, orders, target, "order_payments", ["order_id", "payment_sequential"],
        L.load_order_payments, keyed_payments)
    write_snapshot(items, f"{target}/waiting/order_items")
    write_snapshot(payments, f"{target}/waiting/order_payments")

    report = spark.createDataFrame([(delivery.number, n, *c) for n, c in counts.items()], REPORT)
    write_snapshot(record.unionByName(report).coalesce(1), f"{target}/deliveries")
    return report
