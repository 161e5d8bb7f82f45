"""Session helpers: a configured SparkSession and the shared scratch folder.

Jobs that keep state (streaming checkpoints, changelogs, lineage cuts) write
below the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "furrow",
                  driver_memory: str = "8g") -> SparkSession:
    """Return a session tuned for these jobs (UTC clock, AQE, no web UI).

    Streaming state lives in RocksDB, off the JVM heap, so large keyed state
    (windows, de-duplication keys, sessions) spills to local disk instead of
    filling executor memory.  Each commit uploads only the changed keys
    (changelog checkpointing), with periodic snapshots, so its cost follows
    the batch rather than the size of the state.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; truncation to minute, hour and day must be in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  When unset, only a local-mode session may fall back to a
    temporary folder of its own; on a cluster that would be machine-local, so
    the setting is required.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf_dir)
    root = conf_dir or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="furrow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    # setCheckpointDir adds a random sub-folder; use the one the context reports.
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: its checkpoint, sinks and side tables."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    For inputs used by more than one branch of a plan: the source is read,
    parsed and de-duplicated once, and the reliable checkpoint cuts lineage,
    so a lost executor recomputes from the checkpoint, not from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
