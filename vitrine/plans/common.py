"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.curation import one_row_per_order
from vitrine.sources.tables import RawTables

# Reference time of mart, document and audit jobs (taken as a parameter, never the clock).
AS_OF = dt.datetime(2021, 6, 30)


def tables(spark: SparkSession, root: str) -> RawTables:
    """The raw exports under ``root``.

    Their timestamps are UTC wall-clock values without a zone, so the session
    zone is pinned to UTC: hours, weekdays and month buckets then mean the same
    in every session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return RawTables(spark, root)


def orders_one(t: RawTables, *columns: str) -> DataFrame:
    """Orders reduced to one row per order id (earliest ``updated_at``), with only
    ``columns`` (plus the id) when given, so the scan reads only those."""
    cols = ["order_id", *[c for c in columns if c != "order_id"]] if columns else None
    return one_row_per_order(t.orders, cols)


def bought_between(t: RawTables, start: dt.datetime, end: dt.datetime | None = None) -> RawTables:
    """``t`` with only the orders of which some version was bought from ``start`` to before ``end``.

    The period filters the order scan. All versions of these orders stay, as the one that counts may lie
    outside the period; jobs still compare its time themselves. Items and payments of other orders drop out
    where they are joined to the orders.
    """
    ts = F.col("order_purchase_timestamp")
    inside = ts >= F.lit(start).cast("timestamp")
    if end:
        inside &= ts < F.lit(end).cast("timestamp")
    ids = t.orders.where(inside).select("order_id")
    return t.replace(orders=t.orders.join(ids, "order_id", "left_semi"))
