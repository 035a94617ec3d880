"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (the change-id de-duplication of the notification feed) can grow
    # with the feed; RocksDB keeps it on local disk with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps in the marketplace exports carry no zone and are read as UTC, so
    the session zone is pinned to UTC. AQE stays on so that join strategies,
    partition counts and skewed partitions are re-planned at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Whether driver and executors are one process, so that a local folder reaches them all."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (shared
    storage every executor can reach). Only when nothing is configured -- a
    local session, as in tests -- a fresh local folder is made and registered.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d and not is_local(spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="vitrine-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/vitrine/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str, batch_rows: int | None = None):
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Used where a plan would otherwise be computed several times (a size probe,
    a sampling pass, several rankings): the stored copy cuts the lineage, so a
    lost executor recomputes from the stored files rather than from the raw tables.
    ``batch_rows`` limits the rows that a Python function of ``df`` gets at a time, where rows are large.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, before = run_dir(df.sparkSession, job), conf.get(setting)
    conf.set(setting, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with local file APIs."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["build_session", "work_dir", "run_dir", "materialize", "local_path"]
