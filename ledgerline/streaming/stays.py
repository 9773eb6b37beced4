"""Hotel stays: each guest's check-in matched with the check-out that ends the stay.

Broker records arrive up to a bound late, and which allocation wins depends on their order.
So records are held until the clock, the latest broker time so far, has passed them by that
bound.  Settled records are decided against the rooms as they stood, and stays that are
still open wait for a later check-out.  A report decides the held records as well, for the
time being.

A room's check-outs are numbered, and a stay ends with the first one after it: an equal-key
join, however busy the room.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.windows import running
from ledgerline.plans import hotel_desk
from ledgerline.schemas import TABLE_SCHEMAS, TOPIC_MESSAGES
from ledgerline.session import fresh_folder
from ledgerline.sources import files
from ledgerline.streaming import jobs as J
from ledgerline.streaming.versions import advance_clock, current_state, live_rows, publish

DESK_TOPICS = ["room-allocations", "room-checkouts"]
LATENESS_MICROS = 10 * 60 * 1_000_000
STAY = ("partition int, offset long, position int, roomNo int, name string, email string, "
        "checked_in_at timestamp, checked_out_at timestamp, stay_seconds double")


def match_stays(records: DataFrame, rooms: DataFrame, open_stays: DataFrame | None = None) -> DataFrame:
    """One row per guest of an accepted allocation or an open stay, with the check-out that
    ends the stay; null when none does.  All ``open_stays`` began before the records."""
    accepted = hotel_desk.decide_desk(records, rooms).where("verdict = 'accepted'")
    leaving = hotel_desk.desk_checkouts(records).select("roomNo", "at", F.lit(1).alias("leaves"))
    events = running(accepted.select("roomNo", "at", F.lit(0).alias("leaves")).unionByName(leaving), ["roomNo"],
                     [F.col("at")], {"passed": ("sum", F.col("leaves"))})
    begun = events.where("leaves = 0").select("roomNo", "at", (F.col("passed") + 1).alias("end"))
    ends = events.where("leaves = 1").select("roomNo", F.col("passed").alias("end"), F.col("at.timestamp").alias("checked_out_at"))
    stays = accepted.join(begun, ["roomNo", "at"]).select(
        "partition", "offset", "roomNo", F.col("timestamp").alias("checked_in_at"), "end", F.posexplode("guests")
    ).select("partition", "offset", F.col("pos").alias("position"), "roomNo", "col.name", "col.email", "checked_in_at", "end")
    if open_stays is not None:
        stays = stays.unionByName(open_stays.drop("checked_out_at", "stay_seconds").withColumn("end", F.lit(1).cast("long")))
    seconds = (F.unix_micros("checked_out_at") - F.unix_micros("checked_in_at")) / 1_000_000
    return stays.join(ends, ["roomNo", "end"], "left").withColumn("stay_seconds", seconds).select(
        *[field.split()[0] for field in STAY.split(", ")])


def stay_job(records: DataFrame, rooms: Callable[[], DataFrame], out_dir: str, checkpoint: str,
             trigger: dict | None = None, lateness_micros: int = LATENESS_MICROS) -> StreamingQuery:
    """Keep the stays current; ``rooms`` gives the room snapshot that the stream starts from.

    Records later than the bound are left out.
    """
    versions = f"{out_dir}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = J._next_state(spark, versions, batch_id)
        if after is None:
            return
        fresh = J.new_records(batch.where(F.col("topic").isin(DESK_TOPICS)), None, f"{out_dir}/seen", batch_id)
        earlier, clock = advance_clock(fresh.select("timestamp"), f"{out_dir}/clock", before, after)
        at, held, now, waiting = F.unix_micros("timestamp"), None, rooms(), None
        if before.batch_id >= 0:
            fresh = fresh.where(at > F.lit((earlier or 0) - lateness_micros))
            held, now, waiting = _snapshots(spark, out_dir, before.metrics)
            fresh = fresh.unionByName(held)
        arrived = files.store(fresh, f"{out_dir}/arrived/batch_id={after.metrics}")
        past = at <= F.lit((clock or 0) - lateness_micros)
        settled = arrived.where(past)
        stays = files.store(match_stays(settled, now, waiting), f"{out_dir}/matched/batch_id={after.metrics}")
        left = hotel_desk.desk_checkouts(settled).groupBy("roomNo").agg(F.max("at").alias("left"))
        J._write_batch(hotel_desk.next_rooms(hotel_desk.decide_desk(settled, now), left, now), f"{out_dir}/rooms", after.metrics)
        J._write_batch(stays.where("checked_out_at IS NOT NULL"), f"{out_dir}/ended", batch_id)
        J._write_batch(stays.where("checked_out_at IS NULL"), f"{out_dir}/open", after.metrics)
        J._write_batch(arrived.where(~past), f"{out_dir}/held", after.metrics)
        publish(spark, after, versions)

    return J._start(records, handle, checkpoint, trigger or {"processingTime": "60 seconds"})


def _snapshots(spark: SparkSession, out_dir: str, version: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Held records, rooms and open stays after a published batch."""
    kinds = {"held": TOPIC_MESSAGES, "rooms": TABLE_SCHEMAS["hotel_rooms"], "open": STAY}
    return tuple(spark.read.schema(schema).parquet(f"{out_dir}/{name}/batch_id={version}") for name, schema in kinds.items())


def stay_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stays so far, those of held records as they look now."""
    state = current_state(spark, f"{out_dir}/versions")
    ended = live_rows(spark, state, f"{out_dir}/ended", f"{out_dir}/merged/ended", STAY)
    return ended.unionByName(match_stays(*_snapshots(spark, out_dir, state.metrics)))


def run_hotel_stay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    work, rooms = fresh_folder(spark, "hotel-stays"), J._tables(spark, base_dir, "hotel_rooms")
    stay_job(J._landed(spark, base_dir), lambda: rooms()[0], f"{work}/out", f"{work}/checkpoint", J._ONCE).awaitTermination()
    return stay_report(spark, f"{work}/out")
