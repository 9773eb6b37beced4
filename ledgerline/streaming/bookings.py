"""Meeting-room requests admitted as they arrive, and their notices sent when due.

Accepted reservations are a table that every micro-batch adds to and checks its requests
against.  Notices that are not due yet wait in a snapshot.  The clock is the latest request
time so far; whatever has fallen due by then moves to the outbox, once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import meetings
from ledgerline.sources import files
from ledgerline.streaming import jobs as J
from ledgerline.streaming.versions import advance_clock, current_state, live_rows, publish

ACCEPTED = "id long, roomId long, employeeId long, requestedAt timestamp, start_time timestamp, end_time timestamp"
NOTICE = "reservation_id long, kind string, due_at timestamp, roomId long, employeeId long"


def notice_stream_job(requests: DataFrame, rooms: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Admit requests and fill the outbox; ``rooms`` gives the existing rooms (roomId).

    Requests must arrive in order of ``requestedAt``, then ``id``, but for the order within
    a micro-batch.
    """
    versions = f"{out_dir}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = J._next_state(spark, versions, batch_id)
        if after is None:
            return
        arrived = meetings.with_times(batch).persist()
        try:
            _, clock = advance_clock(arrived.select("requestedAt"), f"{out_dir}/clock", before, after)
            stored = None
            if before.batch_id >= 0:
                # Reservations that end before all new ones start cannot be in their way.
                first = F.lit(arrived.agg(F.min("start_time")).first()[0]).cast("timestamp")
                stored = accepted_so_far(spark, out_dir).where(F.col("end_time") > first)
            accepted = files.store(
                meetings.accepted_reservations(arrived.drop("start_time", "end_time"), rooms(), stored)
                .select("id", "roomId", "employeeId", "requestedAt", "start_time", "end_time"),
                f"{out_dir}/accepted/batch_id={batch_id}")
        finally:
            arrived.unpersist()
        notices = meetings.reservation_notices(accepted, F.col("requestedAt")).drop("start_time")
        if before.batch_id >= 0:
            notices = notices.unionByName(spark.read.schema(NOTICE).parquet(f"{out_dir}/waiting/batch_id={before.metrics}"))
        due = F.unix_micros("due_at") <= F.lit(clock)
        J._write_batch(notices.where(due), f"{out_dir}/outbox", batch_id)
        J._write_batch(notices.where(~due), f"{out_dir}/waiting", after.metrics)
        publish(spark, after, versions)

    return J._start(requests, handle, checkpoint, trigger or {"processingTime": "60 seconds"})


def accepted_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted reservations of all published micro-batches."""
    return live_rows(spark, current_state(spark, f"{out_dir}/versions"), f"{out_dir}/accepted",
                     f"{out_dir}/merged/accepted", ACCEPTED)


def sent_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outbox: every notice that has fallen due, once."""
    return live_rows(spark, current_state(spark, f"{out_dir}/versions"), f"{out_dir}/outbox",
                     f"{out_dir}/merged/outbox", NOTICE)
