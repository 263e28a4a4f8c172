"""Spark session settings and the shared working folder of a job.

Jobs write their intermediate and result tables below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), so a lost executor never takes a materialised step with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; the cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication and per-key state grow with distinct keys;
    # RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Bytes that one task reads from files or from a shuffle while a step is
# written, about.  Columns of few values take many times more in memory, where
# a task holds its rows to sort or shuffle them.
TASK_BYTES = 16 << 20
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")

# Parts that a shuffle is cut into before Spark joins small ones up to
# ``TASK_BYTES``.  It never cuts large ones, so few parts would grow with the tables.
SHUFFLE_PARTS = 500
FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, app_name: str = "cinestat", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir``.  Only a session without
    one (a local test session) gets a fresh folder of its own here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="cinestat-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Tasks of the jobs run inside get ``TASK_BYTES`` each, or less if the session says so."""
    before = {name: spark.conf.get(name) for name in TASK_SIZES}
    parts = spark.conf.get(FIRST_PARTS, None)
    try:
        spark.conf.set(FIRST_PARTS, str(max(int(parts or 0), int(spark.conf.get("spark.sql.shuffle.partitions")), SHUFFLE_PARTS)))
        for name, size in before.items():
            spark.conf.set(name, str(min(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size), TASK_BYTES)))
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
        if parts is None:
            spark.conf.unset(FIRST_PARTS)
        else:
            spark.conf.set(FIRST_PARTS, parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the session's checkpoint folder (lineage cut)."""
    checkpoint_root(df.sparkSession)
    with small_tasks(df.sparkSession):
        return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/cinestat/{name}-{uuid.uuid4().hex[:12]}"
