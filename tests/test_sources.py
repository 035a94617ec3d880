"""Sinks and stores: partition overwrite, insert-if-new, snapshots, bucketed collections, exports."""

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from vitrine.session import is_local, work_dir
from vitrine.sources import collections as K
from vitrine.sources.partitions import append_new, insert_ignore, write_partitions
from vitrine.sources.snapshots import read_snapshot, versions, write_snapshot


def test_dynamic_partition_overwrite_keeps_other_partitions(spark, workdir):
    path = os.path.join(workdir, "t")
    write_partitions(spark.createDataFrame([(1, 2016), (2, 2017), (3, None)], "id int, y int"), path, "y")
    again = write_partitions(spark.createDataFrame([(9, 2017)], "id int, y int"), path, "y")
    assert sorted(map(tuple, again.collect())) == [(1, 2016), (3, None), (9, 2017)]
    same = write_partitions(spark.createDataFrame([(9, 2017)], "id int, y int"), path, "y")
    assert sorted(map(tuple, same.collect())) == [(1, 2016), (3, None), (9, 2017)]


def test_insert_ignore_keeps_existing_rows(spark, workdir):
    path = os.path.join(workdir, "orders")
    spark.createDataFrame([("o1", "old", 1)], "id string, s string, u int").write.parquet(path)
    batch = spark.createDataFrame([("o1", "new", 0), ("o2", "b", 5), ("o2", "a", 5), ("o2", "z", 3), ("o3", "x", 1),
                                   ("o3", "x", 1)], "id string, s string, u int")
    out = insert_ignore(spark, path, batch, ["id"], [F.col("u"), F.col("s")])
    assert sorted(map(tuple, out.collect())) == [("o1", "old", 1), ("o2", "z", 3), ("o3", "x", 1)]


def test_derived_columns_are_added_last(spark, workdir):
    path = os.path.join(workdir, "t")
    copies = Path(work_dir(spark), "vitrine", "new_rows")

    def add(*rows):
        batch = spark.createDataFrame(rows, "id int, y int")
        return append_new(batch, path, ["id"], "y", lambda df: df.withColumn("long_key", F.repeat(F.col("id").cast("string"), F.lit(9))))
    assert add((1, 2016), (2, 2017)) == (2, 2)
    before = set(copies.glob("*"))
    assert add((2, 2018), (3, 2018)) == (1, 3)
    assert sorted(map(tuple, spark.read.parquet(path).select("id", "y", "long_key").collect())) == [
        (1, 2016, "1" * 9), (2, 2017, "2" * 9), (3, 2018, "3" * 9)]
    stored, = set(copies.glob("*")) - before
    assert spark.read.parquet(str(stored)).columns == ["id", "y"]


def test_snapshots_switch_versions_as_units(spark, workdir):
    root = os.path.join(workdir, "mart")
    write_snapshot(spark.range(3), root)
    write_snapshot(spark.range(5), root)
    os.makedirs(os.path.join(root, "v=00000003"))  # an unfinished write has no _SUCCESS marker
    assert versions(spark, root) == [1, 2]
    assert read_snapshot(spark, root).count() == 5


def test_bucketed_upsert_is_idempotent(spark, workdir):
    schema = spark.createDataFrame([], "_id string, v int").schema
    root = os.path.join(workdir, "docs")
    K.replace_collection(spark.createDataFrame([(f"k{i}", i) for i in range(20)], schema), root, "_id", 4)
    new = spark.createDataFrame([("k1", 100), ("k99", 99)], schema)
    gone = spark.createDataFrame([("k2",), ("nope",)], "_id string")
    first = K.upsert_collection(spark, root, schema, new, gone, "_id", 4)
    assert first == {"inserted": 1, "modified": 1, "deleted": 1, "total": 20}
    after = sorted(map(tuple, K.read_collection(spark, root, schema).collect()))
    K.upsert_collection(spark, root, schema, new, gone, "_id", 4)
    assert sorted(map(tuple, K.read_collection(spark, root, schema).collect())) == after
    assert len(after) == 20 and ("k1", 100) in after and ("k99", 99) in after


def test_deleting_a_buckets_last_document_removes_it(spark, workdir):
    schema = spark.createDataFrame([], "_id string, v int").schema
    root = os.path.join(workdir, "docs")
    docs = spark.createDataFrame([(f"k{i}", i) for i in range(6)], schema)
    K.upsert_collection(spark, root, schema, docs, None, "_id", 1)
    before = K.read_collection(spark, root, schema)
    counts = K.upsert_collection(spark, root, schema, docs.limit(0), docs.select("_id"), "_id", 1)
    assert counts == {"inserted": 0, "modified": 0, "deleted": 6, "total": 0}
    assert K.read_collection(spark, root, schema).count() == 0
    assert before.count() == 6  # whoever still reads the old version sees it whole


def test_buckets_split_as_a_collection_grows(spark, workdir):
    schema = spark.createDataFrame([], "_id string, v int").schema
    root = os.path.join(workdir, "docs")

    def put(ids, version, bucket_rows):
        docs = spark.createDataFrame([(f"k{i}", version) for i in ids], schema)
        return K.upsert_collection(spark, root, schema, docs, None, "_id", bucket_rows)
    assert put(range(40), 0, 100)["total"] == 40 and len(K.read_buckets(spark, root)) == 1
    # The limit may change from one update to the next: there is still one document for each id.
    for version, (first, end, rows, total) in enumerate([(0, 300, 50, 300), (250, 600, 20, 600), (7, 8, 1000, 600)], 1):
        put(range(first, end), version, rows)
        docs = K.read_collection(spark, root, schema).collect()
        assert len(docs) == len({r["_id"] for r in docs}) == total
    assert {r["_id"]: r["v"] for r in docs} == {
        f"k{i}": 3 if i == 7 else 2 if i >= 250 else 1 for i in range(600)}
    before = K.read_buckets(spark, root)
    assert max(x.documents for x in before.values()) < 60 and sum(x.documents for x in before.values()) == 600
    put([7], 4, 20)
    after = K.read_buckets(spark, root)
    assert sum(after.get(b) != x for b, x in before.items()) == 1  # only the bucket of the one document was written


def test_a_cluster_needs_a_shared_work_folder():
    assert is_local("local[4]") and is_local("local")
    assert not any(map(is_local, ["local-cluster[2,1,1024]", "yarn", "spark://host:7077"]))
