"""Reductions every job applies to the raw exports before using them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ["delivered", "shipped", "canceled", "approved", "processing", "unavailable",
                  "invoiced", "created"]
PAYMENT_TYPES = ["credit_card", "debit_card", "boleto", "voucher", "not_defined"]

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                 "order_estimated_delivery_date", "updated_at"]


def one_row_per_order(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: the version with the earliest ``updated_at``,
    ties broken by the smaller ``order_status``.

    Expressed as ``min(struct(...))`` per key: an aggregate with a map-side
    partial step rather than a window over every version. ``columns`` names the
    output columns (``order_id`` included); ask only for what the job uses.
    """
    cols = list(columns or ORDER_COLUMNS)
    # Only the requested columns enter the struct, so the scan reads only those
    # (fields inside an aggregate are not pruned by the optimizer).
    rest = [c for c in ORDER_COLUMNS if c in cols and c not in ("order_id", "updated_at", "order_status")]
    picked = orders.groupBy("order_id").agg(
        F.min(F.struct("updated_at", "order_status", *rest)).alias("_r"))
    return picked.select(*[F.col("order_id") if c == "order_id" else F.col(f"_r.{c}").alias(c)
                           for c in cols])


def unique_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse exact repeated rows (all columns equal), then keep ``columns``.

    The de-duplication is keyed on every column, with a map-side partial step,
    so the rows of one very large order are spread over many tasks; the join
    on ``order_id`` that follows is a sort-merge join whose skewed partitions
    adaptive execution splits. (Partitioning on ``order_id`` first would save a
    shuffle but would put all rows of a hot order into one task.)
    """
    d = df.distinct()
    return d.select(*columns) if columns else d


def latest_change_per_order(changes: DataFrame) -> DataFrame:
    """Latest change of each order in a change feed: greatest ``updated_at``,
    then greatest ``change_id``, whatever the arrival order. Replayed copies
    share a ``change_id`` and collapse. Adds ``is_delete``."""
    latest = changes.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "change_id", "operation", "order_status")).alias("_c"))
    return latest.select("order_id", F.col("_c.updated_at").alias("updated_at"),
                         F.col("_c.change_id").alias("change_id"),
                         F.col("_c.operation").alias("operation"),
                         F.col("_c.order_status").alias("order_status"),
                         (F.upper(F.col("_c.operation")) == "DELETE").alias("is_delete"))
