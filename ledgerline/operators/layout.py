"""Partitioning and caching: rebalancing, per-partition profiles and a shared
input kept for several results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, partitions: int | None = None, keys: list[str] | None = None,
              shuffle: bool = True) -> DataFrame:
    """Change the partitioning without changing any row.

    With keys, rows are hash-partitioned on them (equal keys share a partition);
    without, spread round-robin.  ``shuffle=False`` only merges partitions
    (``coalesce``) and needs ``partitions``.
    """
    if not shuffle:
        if partitions is None:
            raise ValueError("coalescing needs a partition count")
        return df.coalesce(partitions)
    cols = keys or []
    if partitions is None:
        return df.repartition(*cols)
    return df.repartition(partitions, *cols)


def partition_profile(df: DataFrame, sample: int = 5) -> tuple[DataFrame, DataFrame]:
    """Per partition: its row count, and its first ``sample`` rows.

    Both are computed where the data lives: the row number within a partition is
    the low part of ``monotonically_increasing_id``, so the first rows are a
    filter, and the counts a small aggregate with one row per partition.
    """
    tagged = df.select("*", F.spark_partition_id().alias("partition"),
                       F.monotonically_increasing_id().alias("_mid"))
    position = F.col("_mid") - F.shiftleft(F.col("partition").cast("long"), 33)
    first_rows = (tagged.withColumn("position", position).where(F.col("position") < sample)
                  .drop("_mid"))
    counts = tagged.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    return counts, first_rows


@contextmanager
def shared_input(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
                 ) -> Iterator[DataFrame]:
    """Keep ``df`` for several results computed inside the block, then free it."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
