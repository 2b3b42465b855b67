"""SparkSession setup and the default configuration that the jobs rely on."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # The streams accept arbitrarily late events, so keep their state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A shuffled rating is only about 16 bytes, so local mode needs small partitions to use all cores.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default configuration without overriding values already set on the session."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS
        # Spark's default would create 200 state stores per stream on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(2 * core_count(spark))
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # The jobs run many small, similar queries; these settings reduce per-query overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.explainMode": "simple",
    }
    if master and master.startswith("local") and sys.platform == "linux":
        # Avoid TCP latency in Python tasks. On other platforms the socket path may be too long.
        settings["spark.python.unix.domain.socket.enabled"] = "true"
    builder = SparkSession.builder.appName("reelwise").config(
        map=settings | (conf or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless already configured.

    Training shuffles its vectors dozens of times, which would otherwise fill the executors' disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key)


def set_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size so that large rows are sent to Python one at a time.

    An explicitly configured size is left unchanged. By default Spark buffers 64 MB per batch, and
    a worker holds one batch in memory while reading the next.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(8 * 2**20))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
