"""Session settings and the shared working folder.

The pipelines read wall-clock times and epoch values as UTC, so every entry
point pins the session time zone.  Lineage is cut with reliable checkpoints in
the folder the cluster names in ``spark.checkpoint.dir``; a local session with
no such folder gets a fresh one under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def builder(app_name: str = "scrubjay", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Streaming deduplication keeps one state row per distinct row: keep it on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                ROCKSDB)
        .config("spark.ui.enabled", "false")
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on and make sure checkpoints work."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    On a cluster this must be configured (``spark.checkpoint.dir``); only a
    local session without one gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scrubjay-checkpoints-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for tables a job writes, beside the checkpoints.

    Each call returns a new, not yet existing path, so runs never share or
    clean up each other's files.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
