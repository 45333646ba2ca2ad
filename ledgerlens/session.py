"""Spark session settings and the shared working folder for stateful jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every ledgerlens session wants: adaptive execution (runtime
# coalescing and skew-join splitting), UTC wall clock, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster (hundreds of executors) reading the lake at tens
# of terabytes and up: many shuffle partitions that adaptive execution
# coalesces to ~256 MB each, 256 MB scan splits, skew splitting for hot keys,
# and RocksDB for streaming state that outgrows executor memory (one entry per
# intervention or payload). A streaming aggregate keeps one state store per
# shuffle partition, fixed when its checkpoint is created, so these values
# are not meant for a single local JVM.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``.

    Pass ``conf=LARGE_CLUSTER_CONF`` (or merge it into your own settings) on a
    large cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or a directory already set
    on the context). Only when neither is set in a local session, a fresh
    temporary folder is created and registered; on a cluster the machines
    would not see each other's, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlens-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict):
    """Apply SQL settings for the duration of a block, then restore the previous values.

    A streaming query copies the session's settings when it starts, so
    starting it inside the block gives it these settings for its whole life.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new streaming aggregation.

    The session's ``spark.sql.shuffle.partitions`` where it is set, or else twice
    the cluster's cores. The query's checkpoint keeps the number for good.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", None) or 2 * spark.sparkContext.defaultParallelism)
