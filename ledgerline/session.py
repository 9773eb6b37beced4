"""Spark session defaults and the shared work folder.

All timestamps are handled in UTC.  Adaptive query execution is on so that join
strategies, shuffle partition counts and skewed partitions are re-planned from
runtime sizes rather than from estimates.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (de-duplication keys, window sums) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults.

    ``master`` is left to the launcher (spark-submit, a cluster manager) when
    None.  ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL defaults on an existing session (UTC, AQE, skew joins)."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and intermediate tables go below it, so it
    must be on storage that every executor reaches (HDFS, object storage).  The
    SparkContext checkpoint directory is pointed at it when not yet set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold ``values`` in the session's configuration; earlier settings return at the end."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def many_small_folders(spark: SparkSession) -> AbstractContextManager[None]:
    """Settings for writing or listing thousands of folders that hold little data each.

    Such work grows with the folders, not with their bytes.  By default adaptive execution
    merges small partitions by bytes, which leaves one or two tasks to create all folders, and
    listing starts a task for nearly every folder.  Here both use a few tasks for each core.
    """
    return settings(spark, {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * spark.sparkContext.defaultParallelism)})


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Settings for jobs of several large steps that each store their result.

    By default the shuffle files of a step stay on disk until the driver happens to collect
    its garbage, so the steps' files add up.  Here they go when the step has ended.
    """
    return settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
