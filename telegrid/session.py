"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError, Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC times, adaptive execution with skew
# handling, Arrow for the few pandas steps, RocksDB for streaming state.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "telegrid", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings above (plus ``extra_conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage; it is read from the session
    and never replaced, and a cluster session without it is an error.  Only a
    local session (a test or a laptop run) without it gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (HDFS, object store)")
    local = tempfile.mkdtemp(prefix="telegrid-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh work folder and continue from there.

    Cuts the lineage like a checkpoint, computes the plan once, and keeps the
    columns prunable.  The folder is removed when this Python process ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def remove() -> None:
        try:
            fs.delete(jpath, True)
        except (Py4JError, Py4JNetworkError, OSError):
            pass  # the JVM has gone; the folder stays in the checkpoint folder

    atexit.register(remove)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from there.

    Cuts the lineage (a lost executor re-reads the checkpoint instead of
    recomputing the upstream shuffles) and lets several branches of a plan
    share one computation.  The partitioning of ``df`` is kept.  The rows are
    persisted on disk while the checkpoint is written, so the plan runs once
    (an eager checkpoint alone computes it twice: once to count, once to write).
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    staged = df.persist(StorageLevel.DISK_ONLY)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (old state versions).

    Goes through Hadoop's FileSystem so it works on any storage Spark writes to.
    Callers pass only paths they created themselves during this run.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)
