"""Session settings and storage locations.

Jobs write their layers (Bronze, Silver, Gold, models) under a *lake root*. It is
read from the session setting ``staylake.lake.root``; when that is unset it
defaults to a folder inside the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage. Lineage is
cut with reliable checkpoints in that same directory.
"""

from __future__ import annotations

import hashlib
import uuid
import weakref

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "staylake.lake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "staylake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and shuffle sizes at run time (broadcast when a side turns
    out small, split skewed partitions, coalesce small ones); ANSI mode is kept,
    so the jobs use ``try_*`` functions where bad input is expected.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory; registers it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder on shared storage; jobs cut lineage there.")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root folder of the Bronze, Silver and Gold layers and the stored models."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        raise RuntimeError(f"Set {LAKE_ROOT_CONF} or {CHECKPOINT_CONF} to a folder on shared storage.")
    return base.rstrip("/") + "/staylake-lake"


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """A lake root of its own for one input folder, so runs over different inputs never mix."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark)}/{tag}"


def materialize(df):
    """Writes a frame once as a Parquet table in the checkpoint directory and reads it back.

    Used where one job reads the same expensive intermediate several times: the
    lineage is cut, later passes read only the columns they need, and a lost
    executor re-reads the table instead of recomputing joins. The table lives until
    ``release`` is called on the returned frame, or else until the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staylake-tables/{uuid.uuid4().hex}"
    # The written table replaces the shuffle files behind it, which can go at once.
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    target, fs = _hadoop_path(spark, path)
    fs.deleteOnExit(target)
    table = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED[table] = path
    return table


def is_stored(table) -> bool:
    """Whether the files of a table that ``materialize`` returned are still there."""
    path = _MATERIALIZED.get(table)
    if path is None:
        return False
    target, fs = _hadoop_path(table.sparkSession, path)
    return fs.exists(target)


def release(*tables) -> None:
    """Deletes tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        path = _MATERIALIZED.pop(table, None)
        if path is not None:
            target, fs = _hadoop_path(table.sparkSession, path)
            fs.delete(target, True)


# Frames returned by materialize in this process, with the folder written for each.
_MATERIALIZED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _hadoop_path(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())
