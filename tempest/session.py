"""Session settings the operators rely on, and where durable scratch data goes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library expects. Times are compared as UTC epoch
# seconds, adaptive execution handles skewed joins and small shuffles, and the
# RocksDB state store keeps large keyed state off the JVM heap.
BASE_CONF = {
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


def cluster_conf(total_cores: int, executor_memory_gb: int = 16) -> dict[str, str]:
    """Settings sized for a cluster with ``total_cores`` task slots.

    Shuffle partitions start at three per core and adaptive execution coalesces
    them towards 256 MB; scans split files into 256 MB pieces. Skewed join
    partitions are split at runtime. The values are a starting point: larger
    executors hold bigger partitions before spilling.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.executor.memory": f"{executor_memory_gb}g",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "tempest",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. Jobs that need durable
    intermediate data (stream checkpoints, lineage cuts) write below it, so the
    data survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession, default_dir: str) -> str:
    """Use the session's checkpoint folder, or set ``default_dir`` where none is set.

    Meant for tests and single-machine runs; on a cluster the folder is configured.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", default_dir)
    spark.sparkContext.setCheckpointDir(default_dir)
    return default_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run below the shared checkpoint folder; where none is set, below the warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")
    return scratch_path(spark, name)
