"""Replay a stored table as keyed JSON messages at a fixed rate.

The table is numbered once with a gap-free index (distributed, see
:func:`ledgerline.operators.windows.with_row_index`) and written sorted by that
index, so Parquet row-group statistics let each micro-batch read only its index
range.  A ``rate-micro-batch`` source supplies the next indexes to publish, the same
number in every batch, so a replay that was stopped does not catch up in a burst.  Its
offsets are checkpointed: a restarted replay continues where it stopped without
repeating rows, and once the index passes the last row the stream stays silent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.windows import with_row_index
from ledgerline.plans.messages import encode_messages


def replay_order() -> list[Column]:
    """Ratings replay order: user, time, movie, rating, nulls first."""
    return [F.asc_nulls_first(c) for c in ("userId", "timestamp", "movieId", "rating")]


def replay_messages(ratings: DataFrame) -> DataFrame:
    """Every rating row as (idx, key, value): gap-free idx in replay order, the user
    id as key, and a JSON object of the row with null fields omitted."""
    indexed = with_row_index(ratings, replay_order(), "idx")
    return encode_messages(indexed, F.col("userId"), ["userId", "movieId", "rating", "timestamp"], keep=["idx"])


def write_replay_table(messages: DataFrame, path: str) -> None:
    """Store the indexed messages sorted by idx (tight per-file idx ranges)."""
    messages.repartitionByRange("idx").sortWithinPartitions("idx").write.mode("overwrite").parquet(path)


def replay_job(spark: SparkSession, table_path: str, publish: Callable[[DataFrame, int], None],
               checkpoint: str, rows_per_batch: int = 1, every: str = "1 second") -> StreamingQuery:
    """Publish the stored messages in idx order, ``rows_per_batch`` of them ``every`` interval.

    ``publish(rows, batch_id)`` receives each micro-batch's messages sorted by idx; it should
    write idempotently per batch id (or to a Kafka sink via
    :func:`ledgerline.streaming.sources.write_topic` semantics).
    """
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
             .load())

    def handle(batch: DataFrame, batch_id: int) -> None:
        bounds = batch.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
        if bounds is None or bounds.lo is None:
            return
        rows = (spark.read.parquet(table_path)
                .where(F.col("idx").between(bounds.lo, bounds.hi)).orderBy("idx"))
        publish(rows, batch_id)

    return (ticks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def replay_to_end(spark: SparkSession, table_path: str, out_dir: str, checkpoint: str, rows_per_batch: int,
                  every: str = "1 second") -> DataFrame:
    """Replay the stored messages into ``<out_dir>/batch_id=<id>`` folders until the last one is out.

    A stopped replay goes on where it was.  Returns the published messages.
    """
    last = spark.read.parquet(table_path).agg(F.max("idx")).first()[0]
    finished = threading.Event()

    def publish(rows: DataFrame, batch_id: int) -> None:
        # Written even when no rows are left, so that the folder exists for an empty table.
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        if last is None or rows.where(F.col("idx") == last).count() or rows.isEmpty():
            finished.set()

    query = replay_job(spark, table_path, publish, checkpoint, rows_per_batch, every)
    while not finished.wait(0.2) and query.isActive:
        pass
    if query.exception():
        raise query.exception()
    query.stop()
    return spark.read.schema(spark.read.parquet(table_path).schema).parquet(out_dir)
