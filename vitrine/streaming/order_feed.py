"""Streaming jobs fed by the order change feed.

Both jobs read the feed with a declared schema as a file stream, keep all
progress in a checkpoint folder, and can run continuously or as
``availableNow`` catch-up runs. Neither uses an event-time watermark: a late
change must never be dropped, because "latest change wins" is decided by the
change's own ``updated_at``, not by arrival order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.operators.changes import notification_json, notifications
from vitrine.operators.curation import latest_change_per_order, one_row_per_order
from vitrine.operators.documents import ORDER_SUMMARY, build_orders_summary
from vitrine.sources.collections import BUCKET_ROWS, read_collection, upsert_collection
from vitrine.sources.snapshots import JSON_TS
from vitrine.sources.tables import RAW_SCHEMAS, RawTables

CHANGE_STATE = RAW_SCHEMAS["order_changes"]
LATEST_SCHEMA = "order_id string, updated_at timestamp, change_id bigint, operation string, order_status string"


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` as a stream: one Parquet file, or a folder of part files.

    A path that holds no Parquet file is an error, not an empty feed.
    """
    if not spark.read.schema(CHANGE_STATE).parquet(path).inputFiles():
        raise ValueError(f"no change feed at {path}")
    r = spark.readStream.schema(CHANGE_STATE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream's plain path must be a folder; a pattern that only ``path`` matches may also be a file.
    return r.parquet(path if set("*?[{") & set(path) else f"{path[:-1]}[{path[-1]}]")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


ID_BLOCK = 4096


def _first_copies(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one block of change ids that were not seen before. The seen ones are kept as the places where runs of
    consecutive ids start and end: two numbers for a block that is complete."""
    edges = np.asarray(state.get[0] if state.exists else [], dtype="int64")
    seen = np.zeros(ID_BLOCK, dtype=bool)
    for start, end in edges.reshape(-1, 2):
        seen[start:end] = True
    for rows in batches:
        place = rows["place"].to_numpy()
        new = ~seen[place] & ~rows.duplicated("place").to_numpy()
        seen[place] = True
        yield rows[new].drop(columns=["place", "block"])
    state.update((np.flatnonzero(np.diff(seen, prepend=False, append=False)).tolist(),))


def once_per_change(feed: DataFrame) -> DataFrame:
    """Streaming counterpart of dropping repeated change ids, for a feed that may replay any of its changes at any time."""
    place = F.pmod(F.coalesce("change_id", F.lit(0)), F.lit(ID_BLOCK)).cast("int")
    return (feed.withColumns({"place": place, "block": F.col("change_id") - place}).groupBy("block")
            .applyInPandasWithState(_first_copies, feed.schema, "edges array<int>", "append", GroupStateTimeout.NoTimeout))


def stream_notifications(changes: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit one notification per insert or update change id to ``sink``: the id and a JSON message.

    The file sink and the checkpoint together give exactly-once output: a
    restart resumes after the last committed micro-batch, and the change ids
    seen are remembered across restarts.
    """
    w = (notification_json(once_per_change(notifications(changes))).writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def documents_for(tables: RawTables, ids: DataFrame, as_of) -> DataFrame:
    """Order documents of the orders in ``ids`` only: every input is narrowed to
    those orders before any shuffle, so a micro-batch costs in proportion to the orders it touches."""
    keys = ids.select("order_id").distinct()
    orders = one_row_per_order(tables.orders.join(keys, "order_id", "left_semi"),
                               ["order_id", "customer_id", "order_status", "order_purchase_timestamp"])
    items = tables.items.join(keys, "order_id", "left_semi")
    payments = tables.payments.join(keys, "order_id", "left_semi")
    return build_orders_summary(orders, tables.customers, items, payments, as_of)


class OrderSummaryUpdater:
    """``foreachBatch`` function that keeps the order documents current.

    Per micro-batch: the latest change per order in the batch is merged with
    the stored latest change per order (greatest ``updated_at``, then
    ``change_id``), so replays and late arrivals cannot override newer
    changes; orders whose latest change is a delete lose their document, the
    others get their document rebuilt from the current tables. Both stores are
    bucketed collections updated only in the buckets the batch touches, and
    every step is idempotent, so re-running a micro-batch after a failure
    leaves the same result.
    """

    def __init__(self, tables: RawTables, target: str, bucket_rows: int = BUCKET_ROWS):
        self.tables = tables
        self.target = target.rstrip("/")
        self.bucket_rows = bucket_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_change_per_order(batch).select("order_id", "updated_at", "change_id", "operation",
                                                       "order_status")
        if latest.isEmpty():
            return
        state_root, docs_root = f"{self.target}/latest_changes", f"{self.target}/documents"
        schema = spark.createDataFrame([], LATEST_SCHEMA).schema
        keys = latest.select("order_id")
        known = read_collection(spark, state_root, schema).join(keys, "order_id", "left_semi")
        merged = latest_change_per_order(known.unionByName(latest))
        # Materialise the merged changes once: a written table cuts the lineage, and
        # later steps must not re-read the state store they are about to replace.
        stage = f"{self.target}/_staging/merged-{batch_id}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(stage)
        merged = spark.read.parquet(stage)
        upsert_collection(spark, state_root, schema, merged.select(*schema.fieldNames()), None, "order_id",
                          self.bucket_rows)
        live = merged.where(~F.col("is_delete")).select("order_id")
        batch_time = batch.agg(F.max("received_at")).scalar()
        docs = documents_for(self.tables, live, batch_time)
        upsert_collection(spark, docs_root, ORDER_SUMMARY, docs, merged.select(F.col("order_id").alias("_id")),
                          "_id", self.bucket_rows)


def stream_orders_summary(tables: RawTables, changes: DataFrame, target: str, checkpoint: str,
                          bucket_rows: int = BUCKET_ROWS, available_now: bool = True) -> StreamingQuery:
    """Start the streaming job that keeps the order documents under ``target`` current."""
    w = (changes.writeStream.foreachBatch(OrderSummaryUpdater(tables, target, bucket_rows))
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()


def read_notifications(spark: SparkSession, sink: str) -> DataFrame:
    """Notifications written by :func:`stream_notifications`, their messages unpacked."""
    message = F.from_json("message", "order_id string, operation string, updated_at timestamp", {"timestampFormat": JSON_TS})
    return spark.read.schema("change_id bigint, message string").parquet(sink).select("change_id", message.alias("m")).select("change_id", "m.*")


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    return read_collection(spark, f"{target.rstrip('/')}/documents", ORDER_SUMMARY)


__all__ = ["read_change_stream", "stream_notifications", "stream_orders_summary", "read_documents",
           "OrderSummaryUpdater", "documents_for"]
