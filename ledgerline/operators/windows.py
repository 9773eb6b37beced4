"""Window-style operators that stay distributed, however many rows one key has.

``with_row_index`` numbers rows 0..n-1 in a global order without the single-task
window that ``row_number()`` over an unpartitioned window needs: the data is
range-partitioned and sorted, the sorted result is checkpointed to the shared
checkpoint folder (so partition contents and order are fixed even if tasks are
retried), each partition counts its rows, and a prefix sum over the per-partition
counts (one row per partition, a bounded table) gives every partition its first
index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_PID = "__pid"
_MID = "__mid"
_START = "__start"

# Aggregates that can be computed in parts, and how two parts combine.
_COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
}


def sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` globally sorted by ``order`` and checkpointed (lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def with_row_index(df: DataFrame, order: list[Column], name: str = "idx",
                   first: int = 0) -> DataFrame:
    """Add a gap-free ``name`` column numbering rows in ``order`` from ``first``.

    Ties in ``order`` are numbered in an arbitrary but fixed order; pass a
    complete order for a reproducible numbering.
    """
    ordered = sorted_checkpoint(df, order)
    tagged = ordered.select("*", F.spark_partition_id().alias(_PID),
                            F.monotonically_increasing_id().alias(_MID))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(_PID, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_START))
    # One row per partition: a table bounded by the partition count, safe to broadcast.
    index = (F.col(_START) + F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
             + F.lit(first))
    return (tagged.join(F.broadcast(starts), _PID)
            .select(*[F.col(c) for c in df.columns], index.cast("long").alias(name)))


def running(df: DataFrame, keys: list[str], order: list[Column],
            totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running aggregates: each covers the key's rows in ``order`` up to the row itself.

    ``totals`` maps a new column to 'sum' or 'max' and the values it takes.  Keys must not
    be null.  The rows of one key are spread over range partitions, and each partition
    starts from what the earlier ones add up to.
    """
    tagged = sorted_checkpoint(df, [*map(F.col, keys), *order]).select(
        "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID))
    parts = tagged.groupBy(_PID, *keys).agg(
        *[_COMBINE[how][0](value).alias(name) for name, (how, value) in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # Only a key that continues from an earlier partition has a carry, and a partition
    # boundary is crossed by one key at most: one row per partition, safe to broadcast.
    carried = parts.select(
        _PID, *keys, F.count(F.lit(1)).over(earlier).alias("__parts"),
        *[_COMBINE[how][0](name).over(earlier).alias(f"__{name}") for name, (how, _) in totals.items()]
    ).where("__parts > 0")
    here = Window.partitionBy(_PID, *keys).orderBy(_MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tagged.join(F.broadcast(carried), [_PID, *keys], "left").select(
        *df.columns, *[_COMBINE[how][1](F.col(f"__{name}"), _COMBINE[how][0](value).over(here)).alias(name)
                       for name, (how, value) in totals.items()])
