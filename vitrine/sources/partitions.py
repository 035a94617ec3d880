"""Partitioned fact tables: dynamic partition overwrite and insert-if-new appends."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import materialize
from vitrine.sources.snapshots import exists


def write_partitions(batch: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``batch``; others stay as they were.

    A null partition value lands in Spark's default partition folder. Returns
    the whole stored table read back.
    """
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))
    return batch.sparkSession.read.parquet(path)


def insert_ignore(spark: SparkSession, path: str, batch: DataFrame, key: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Append to the table at ``path`` only batch rows whose key is new.

    Existing rows always win and are never rewritten; among batch rows sharing
    a new key the first under ``order`` is taken (exact repeats collapse).
    Returns the whole table after the append.
    """
    key = list(key)
    existing = spark.read.parquet(path).select(*key)
    cols = batch.columns
    rest = [c for c in cols if c not in key]
    ranked = batch.distinct().withColumn("_o", F.struct(*order, *[F.col(c) for c in rest]))
    first = ranked.groupBy(*key).agg(F.min(F.struct("_o", *[F.col(c) for c in rest])).alias("_r")) \
                  .select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)
    new = first.join(existing, key, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The partitioned table at ``path``; empty if nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, key: Sequence[str], partition_column: str,
               finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[int, int]:
    """Add the ``rows`` whose key the partitioned table at ``path`` lacks, as new files.

    Returns how many rows were added and how many the table has then. ``rows`` have each key once. If there is a
    table, they are stored first and read twice: their keys pick the stored ones among them, so that a small batch
    needs no shuffle of the stored keys. ``finish`` adds columns that follow from the others; as it comes last,
    they are never shuffled.
    """
    spark, key, schema, before = rows.sparkSession, list(key), finish(rows).schema, 0
    if exists(spark, path):
        rows, stored = materialize(rows, "new_rows"), read_partitions(spark, path, schema)
        before = stored.count()
        rows = rows.join(stored.select(*key).join(rows.select(*key), key, "left_semi"), key, "left_anti")
    finish(rows.hint("rebalance", partition_column)).write.mode("append").partitionBy(partition_column).parquet(path)
    after = read_partitions(spark, path, schema).count()
    return after - before, after
