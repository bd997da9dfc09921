"""Session helpers: a UTC session for standalone runs and the shared output folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "changeflow", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True,
                  advisory_partition_bytes: str = "256m") -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    Times are reported in UTC, adaptive query execution coalesces small shuffle
    partitions (towards ``advisory_partition_bytes``) and splits skewed join partitions,
    stream state lives in RocksDB (large keyed state spills to local disk instead of the
    heap), and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
               .config("spark.ui.enabled", "false"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their published tables, stream checkpoints and lineage cuts below it.
    On a local master with no setting, a fresh folder under the system temp dir is used
    and recorded in the session; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile
    path = tempfile.mkdtemp(prefix="changeflow-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/changeflow/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed by Python."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    """Create a local folder if the path is local; other file systems create on write."""
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
