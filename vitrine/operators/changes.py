"""Change capture: applying updates, audit logs between snapshots, the order
notification feed and incremental document syncs.

The same functions serve batch reads and Structured Streaming micro-batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.curation import latest_change_per_order
from vitrine.sources.snapshots import JSON_TS


def _ts(x) -> Column:
    return F.lit(x).cast("timestamp")


def apply_updates(table: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply each order's latest UPDATE (any case) and stamp ``updated_at = as_of``
    on every updated order, even when its status is unchanged. Updates for ids
    not in the table are ignored."""
    upd = latest_change_per_order(changes.where(F.upper("operation") == "UPDATE")) \
        .select("order_id", F.col("order_status").alias("_new"))
    matched = F.coalesce(F.col("_m"), F.lit(False))
    j = table.join(upd.withColumn("_m", F.lit(True)), "order_id", "left")
    return j.select("order_id",
                    F.when(matched, F.col("_new")).otherwise(F.col("order_status")).alias("order_status"),
                    F.when(matched, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


def apply_latest_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """State after each order's latest change: a DELETE removes the order, any
    other operation sets its status (adding the order when absent)."""
    latest = latest_change_per_order(changes).select("order_id", "is_delete", F.col("order_status").alias("_s"))
    j = before.join(latest, "order_id", "full_outer")
    return (j.where(~F.coalesce(F.col("is_delete"), F.lit(False)))
            .select("order_id", F.when(F.col("is_delete").isNotNull(), F.col("_s"))
                    .otherwise(F.col("order_status")).alias("order_status")))


def audit_changes(before: DataFrame, after: DataFrame, key: str, table_name: str, as_of: dt.datetime) -> DataFrame:
    """One audit row per differing key between two snapshots with JSON row images:
    ``I`` {"inserted_row"}, ``U`` {"before", "after"} (null-safe difference) or ``D`` {"deleted_row"}.
    Images keep null fields. Ids differ between the rows of a run and between runs."""
    def image(*parts: Column) -> Column:
        return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})

    run = uuid.uuid4().hex
    cols = [c for c in before.columns]
    b = before.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_b"))
    a = after.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_a"))
    j = b.join(a, "_k", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
    op = (F.when(F.col("_b").isNull(), "I").when(F.col("_a").isNull(), "D").when(differs, "U"))
    changes = (F.when(op == "I", image(F.col("_a").alias("inserted_row")))
               .when(op == "D", image(F.col("_b").alias("deleted_row")))
               .otherwise(image(F.col("_b").alias("before"), F.col("_a").alias("after"))))
    rows = j.withColumn("operation", op).where(F.col("operation").isNotNull())
    return rows.select(F.xxhash64(F.lit(run), F.col("_k")).alias("audit_id"), F.lit(table_name).alias("table_name"),
                       F.col("_k").alias("record_pk"), "operation", changes.alias("changes"),
                       _ts(as_of).alias("changed_at"))


def notifications(changes: DataFrame) -> DataFrame:
    """The feed's inserts and updates (never deletes), replayed copies included."""
    op = F.upper(F.col("operation"))
    return changes.where(op.isin("INSERT", "UPDATE")).select("change_id", "order_id", op.alias("operation"), "updated_at")


def order_change_feed(changes: DataFrame) -> DataFrame:
    """Insert and update notifications, one per change id."""
    return notifications(changes).dropDuplicates(["change_id"])


def notification_json(feed: DataFrame) -> DataFrame:
    """The feed as messages {order_id, operation, updated_at}, each beside its change id."""
    options = {"timestampFormat": JSON_TS, "ignoreNullFields": "false"}
    return feed.select("change_id", F.to_json(F.struct("order_id", "operation", "updated_at"), options).alias("message"))


def audit_history(audit: DataFrame, table_name: str, status: str, k: int = 20) -> DataFrame:
    """Latest audit entries of a table whose JSON payload holds the string ``status``
    at ``after.order_status`` or ``inserted_row.order_status``."""
    doc = F.try_parse_json(F.col("changes"))

    def status_at(path: str) -> Column:
        v = F.try_variant_get(doc, path, "variant")
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    hit = F.coalesce((status_at("$.after.order_status") == status)
                     | (status_at("$.inserted_row.order_status") == status), F.lit(False))
    return (audit.where((F.col("table_name") == table_name) & hit)
            .orderBy(F.desc("changed_at"), "record_pk").limit(k)
            .select("record_pk", "operation", "changed_at"))


def table_activity(table_name: str, table_rows: DataFrame, audit: DataFrame,
                   marts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, inserts, updates and deletes of a table (from its audit rows) and
    whether each mart holds rows."""
    spark = audit.sparkSession
    a = audit.where(F.col("table_name") == table_name)
    n = table_rows.agg(F.count(F.lit(1))).scalar()
    parts = [spark.range(1).select(
        F.lit(table_name).alias("object_name"), n.cast("bigint").alias("row_count"),
        a.agg(F.count_if(F.col("operation") == "I")).scalar().cast("bigint").alias("inserts"),
        a.agg(F.count_if(F.col("operation") == "U")).scalar().cast("bigint").alias("updates"),
        a.agg(F.count_if(F.col("operation") == "D")).scalar().cast("bigint").alias("deletes"),
        (n > 0).alias("populated"))]
    for name, df in marts:
        m = df.agg(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(
            F.lit(name).alias("object_name"), m.cast("bigint").alias("row_count"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("inserts", "updates", "deletes")],
            (m > 0).alias("populated")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``target``: new keys are inserted, present keys take
    the batch's values for the batch's columns.

    Returns (merged table, one-row counts of inserted, modified and total),
    where modified counts present keys whose values changed (null-safe).
    """
    key = list(key)
    fields = [c for c in batch.columns if c not in key]
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in key]) \
              .withColumn("_in_t", F.lit(True))
    b = batch.select(*key, *[F.col(c).alias(f"_b_{c}") for c in fields]).withColumn("_in_b", F.lit(True))
    j = t.join(b, key, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    out_cols = []
    for c in target.columns:
        if c in key:
            out_cols.append(F.col(c))
        elif c in fields:
            out_cols.append(F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out_cols.append(F.col(f"_t_{c}").alias(c))
    changed = F.lit(False)
    for c in fields:
        changed = changed | ~F.col(f"_t_{c}").eqNullSafe(F.col(f"_b_{c}"))
    counts = j.agg(F.count_if(in_b & ~in_t).alias("inserted"), F.count_if(in_b & in_t & changed).alias("modified"),
                   F.count(F.lit(1)).alias("total"))
    return j.select(*out_cols), counts


def order_status_history(changes: DataFrame) -> DataFrame:
    """The periods in which each order had a status, from its changes in order of ``updated_at``.

    Of changes at one time the one with the greatest ``change_id`` counts. Replayed copies and late arrivals
    change nothing. A delete ends a period and starts none; neighbouring periods of one status are one.
    """
    last = F.max(F.struct("change_id", (F.upper("operation") == "DELETE").alias("gone"), "order_status"))
    steps = changes.groupBy("order_id", "updated_at").agg(last.alias("c")).select("order_id", "updated_at", "c.gone", "c.order_status")
    order = Window.partitionBy("order_id").orderBy("updated_at")
    same = F.lag("order_status").over(order).eqNullSafe(F.col("order_status"))
    goes_on = same & ~F.coalesce(F.lag("gone").over(order), F.lit(True))
    edges = steps.withColumn("goes_on", goes_on).where(F.col("gone") | ~F.col("goes_on"))
    periods = edges.withColumn("valid_to", F.lead("updated_at").over(order)).where(~F.col("gone"))
    return periods.select("order_id", "order_status", F.col("updated_at").alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def update_rows(table: DataFrame, where: Column, values: dict[str, Column], as_of: dt.datetime) -> DataFrame:
    """``table`` with ``values`` set and ``updated_at`` stamped on the rows that ``where`` holds for.

    The stamp is set even if no value changes. Other rows keep their values and their stamp, null if they had none.
    """
    hit = F.coalesce(where, F.lit(False))
    stamp = F.col("updated_at") if "updated_at" in table.columns else F.lit(None).cast("timestamp")
    return table.withColumns({**{c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()},
                              "updated_at": F.when(hit, _ts(as_of)).otherwise(stamp)})
