"""Keyed document collections that support whole replacement and bucket-local upserts.

A document lies in the bucket whose number matches the last bits of its key's hash. How many bits count is up to
each bucket: one that would outgrow ``bucket_rows`` is split, and only its own documents move. A bucket's number
holds these bits behind a leading one, so bucket 1 is the whole collection, and 2 and 3 are its halves.

A version of the collection (see :mod:`vitrine.sources.snapshots`) is a small table of the buckets with their
number of documents and their folder. An upsert writes the buckets that hold affected keys to new folders, and
then a new version that lists these and the untouched ones. Nothing that readers see is ever overwritten: they
switch from the old complete contents to the new, and a failed write leaves the old ones. Re-running an upsert with
the same input gives the same contents, which makes micro-batch replays harmless.
"""

from __future__ import annotations

import math
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import materialize
from vitrine.sources.snapshots import read_snapshot, write_snapshot

BUCKET = "_bucket"
BUCKET_ROWS = 100_000


class Bucket(NamedTuple):
    documents: int = 0
    folder: str | None = None


def _bits_of(bucket: int) -> int:
    return bucket.bit_length() - 1


def _extra_bits(documents: int, bucket_rows: int) -> int:
    return (max(math.ceil(documents / bucket_rows), 1) - 1).bit_length()


def read_buckets(spark: SparkSession, root: str) -> dict[int, Bucket]:
    """The buckets of the current version; an absent collection is one empty bucket."""
    listed = read_snapshot(spark, root)
    return {r["bucket"]: Bucket(r["documents"], r["folder"]) for r in listed.collect()} if listed is not None else {1: Bucket()}


def _with_bucket(rows: DataFrame, key: str, bits: dict[int, int]) -> DataFrame:
    """Add to each row of the buckets in ``bits`` its bucket once these are split to that many bits."""
    def at(n: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), n)
        return one.bitwiseOR(F.xxhash64(key).bitwiseAND(one - 1))
    table = rows.sparkSession.createDataFrame(sorted(bits.items()), "_old long, _bits int")
    lengths = sorted({_bits_of(b) for b in bits})
    return (rows.withColumn("_old", F.explode(F.array(*[at(F.lit(n)) for n in lengths]))).join(table, "_old")
            .withColumn(BUCKET, at(F.col("_bits"))).drop("_old", "_bits"))


def _write_buckets(docs: DataFrame, root: str, key: str, bits: dict[int, int]) -> dict[int, Bucket]:
    """Write ``docs`` to new folders, one per bucket, with the buckets in ``bits`` split to that many bits."""
    data = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
    placed = _with_bucket(docs, key, bits)
    placed.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(data)
    schema = T.StructType([*docs.schema.fields, T.StructField(BUCKET, T.LongType())])
    counts = docs.sparkSession.read.schema(schema).parquet(data).groupBy(BUCKET).count().collect()
    # Buckets without documents are listed too, so that every key has its bucket.
    empty = {(1 << n) | (i << _bits_of(b)) | (b - (1 << _bits_of(b))): Bucket()
             for b, n in bits.items() for i in range(1 << (n - _bits_of(b)))}
    return empty | {r[0]: Bucket(r[1], f"{data}/{BUCKET}={r[0]}") for r in counts}


def _write_version(spark: SparkSession, root: str, buckets: dict[int, Bucket]) -> None:
    rows = [(b, *x) for b, x in sorted(buckets.items())]
    write_snapshot(spark.createDataFrame(rows, "bucket long, documents long, folder string").coalesce(1), root)


def replace_collection(docs: DataFrame, root: str, key: str, bucket_rows: int = BUCKET_ROWS) -> int:
    """Write ``docs`` as the new complete version of the collection; returns their number."""
    docs = materialize(docs, "documents")
    n = docs.count()
    _write_version(docs.sparkSession, root, _write_buckets(docs, root, key, {1: _extra_bits(n, bucket_rows)}))
    return n


def _read_folders(spark: SparkSession, buckets: dict[int, Bucket], schema: T.StructType) -> DataFrame:
    folders = [x.folder for _, x in sorted(buckets.items()) if x.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_collection(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Current contents of the collection (empty with ``schema`` when none exists)."""
    return _read_folders(spark, read_buckets(spark, root), schema)


def upsert_collection(spark: SparkSession, root: str, schema: T.StructType, new_docs: DataFrame,
                      remove_keys: DataFrame | None, key: str, bucket_rows: int = BUCKET_ROWS) -> dict[str, int]:
    """Insert or replace ``new_docs`` and delete ``remove_keys`` by ``key``, as a new version.

    Only buckets holding an affected key are read and written; those that would hold more than about
    ``bucket_rows`` documents are split. The limit may change from call to call. Returns the numbers of
    inserted, modified (replaced) and deleted documents, and the new total.
    """
    # Stored, as the documents are needed several times and may be costly to build.
    new_docs = materialize(new_docs.select(*schema.fieldNames()), "documents")
    touched = new_docs.select(key, F.lit(1).alias("_new"))
    if remove_keys is not None:
        touched = touched.unionByName(remove_keys.select(key, F.lit(0).alias("_new")))
    buckets = read_buckets(spark, root)
    incoming = dict(map(tuple, _with_bucket(touched, key, {b: _bits_of(b) for b in buckets})
                        .groupBy(BUCKET).agg(F.sum("_new")).collect()))
    affected = {b: x for b, x in buckets.items() if b in incoming}
    current = _read_folders(spark, affected, schema)
    bits = {b: _bits_of(b) + _extra_bits(x.documents + incoming[b], bucket_rows) for b, x in affected.items()}
    written = _write_buckets(current.join(touched, key, "left_anti").unionByName(new_docs), root, key, bits) if bits else {}
    before = current.select(key).join(touched, key, "left_semi")
    n_new, n_before = new_docs.count(), before.count()
    modified = new_docs.select(key).join(before, key, "left_semi").count()
    buckets = {b: x for b, x in buckets.items() if b not in affected} | written
    _write_version(spark, root, buckets)
    return {"inserted": n_new - modified, "modified": modified, "deleted": n_before - modified,
            "total": sum(x.documents for x in buckets.values())}
