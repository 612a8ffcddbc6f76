"""Session-level helpers: shared work folders and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; callers building their own session
# can pass these to the builder.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (such as the ids of every post already scored) kept in
    # RocksDB on executor disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  In
    local mode, when it is unset, a fresh folder is made and registered so
    that checkpoints and written tables have a home.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that all executors can reach"
        )
    path = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder where a named product table is written.

    ``marketlens.output.dir`` chooses the root; otherwise tables live under
    the shared checkpoint folder.
    """
    root = spark.conf.get("marketlens.output.dir", None)
    if not root:
        root = os.path.join(_strip_scheme(shared_dir(spark)), "tables")
    return os.path.join(root, name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job (staging, streams)."""
    root = spark.conf.get("marketlens.output.dir", None)
    if not root:
        root = os.path.join(_strip_scheme(shared_dir(spark)), "runs")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
