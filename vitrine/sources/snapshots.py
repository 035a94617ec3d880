"""Versioned snapshot tables: replace a table as a unit, readers never see a partial write.

A table lives in a folder of versions ``v=00000001``, ``v=00000002``, ... Each
write goes to a new version folder; Spark's commit protocol writes the
``_SUCCESS`` marker only after every task has committed, so a reader that picks
the newest version *with* a marker sees either the old or the new complete
contents. Nothing is overwritten in place, so a job may read the current
version while it writes the next one (merges, upserts, incremental syncs).
Works on any Hadoop-compatible file system (local, HDFS, object stores).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d{8})$")

JSON_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root``; only committed ones (with ``_SUCCESS``) by default."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if not m or not st.isDirectory():
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def next_path(spark: SparkSession, root: str) -> str:
    existing = versions(spark, root, committed=False)
    return version_path(root, (existing[-1] if existing else 0) + 1)


def write_together(tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one version at ``root``, each in a folder of its name; returns the version's folder.

    The version is complete only once all of them are, so readers see all new tables or all old ones.
    """
    spark = next(iter(tables.values())).sparkSession
    path = next_path(spark, root)
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    fs, marker, _ = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()
    return path


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                   options: dict | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its folder."""
    path = next_path(df.sparkSession, root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if fmt == "json":
        w.option("ignoreNullFields", "false").option("timestampFormat", JSON_TS).json(path)
    else:
        w.format(fmt).save(path)
    return path


def current_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return version_path(root, v[-1]) if v else None


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType | None = None,
                  fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of the table at ``root`` (``None`` when there is none)."""
    path = current_path(spark, root)
    if path is None:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if fmt == "json":
        return r.option("timestampFormat", JSON_TS).json(path)
    return r.format(fmt).load(path)


def read_or_empty(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    df = read_snapshot(spark, root, schema, fmt)
    return df if df is not None else spark.createDataFrame([], schema)
