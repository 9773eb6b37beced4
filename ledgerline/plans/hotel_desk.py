"""The hotel desk: allocations and check-outs handled together, so that a vacated room can
be let again.

Between two check-outs of a room only the first valid allocation can win, because it takes
the room.  A running count of check-outs numbers these stays, and the winner of each is a
plain minimum; no room's records are folded one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.windows import running
from ledgerline.plans import hotel
from ledgerline.plans.messages import record_body, topic_records
from ledgerline.session import fresh_folder
from ledgerline.sources import files
from ledgerline.sources.tables import read_table
from ledgerline.sources.topics import Publish, topic_folder

CHECKIN_TOPIC = "guest-checkins"


def _arrival(topic: str) -> Column:
    """Order of desk records: broker time, then topic, partition and offset."""
    return F.struct("timestamp", F.lit(topic).alias("topic"), "partition", "offset").alias("at")


def desk_checkouts(messages: DataFrame) -> DataFrame:
    """Room number and arrival of every valid 'room-checkouts' record."""
    room = record_body(hotel.CHECKOUT_REQUEST)["roomNo"].alias("roomNo")
    return (topic_records(messages, "room-checkouts").select(room, _arrival("room-checkouts"))
            .where(F.col("roomNo").isNotNull()))


def decide_desk(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Allocation requests with their ``verdict`` and arrival ``at``.

    Rooms of equal number count as one, free while any of them is available.
    """
    numbered = rooms.groupBy("roomNo").agg(
        F.min("roomID").alias("roomID"),
        F.max(F.when(F.col("roomStatus") == "AVAILABLE", F.col("roomStatus"))).alias("roomStatus"))
    requests = hotel.allocation_requests(messages, numbered).withColumn("at", _arrival("room-allocations"))
    valid = requests.where(F.col("rule").isNull()).select(
        "roomNo", "at", F.col("roomStatus").isNotNull().alias("free"), F.lit(0).alias("leaves"))
    leaving = desk_checkouts(messages).select("roomNo", "at", F.lit(False).alias("free"), F.lit(1).alias("leaves"))
    stays = running(valid.unionByName(leaving), ["roomNo"], [F.col("at")], {"stay": ("sum", F.col("leaves"))})
    winners = (stays.where((F.col("leaves") == 0) & (F.col("free") | (F.col("stay") > 0)))
               .groupBy("roomNo", "stay").agg(F.min("at").alias("at")).select("roomNo", "at", F.lit(True).alias("won")))
    verdict = F.coalesce("rule", F.when(F.col("won"), "accepted").otherwise("room_unavailable"))
    return requests.join(winners, ["roomNo", "at"], "left").withColumn("verdict", verdict).drop("rule", "won")


def next_rooms(decided: DataFrame, left: DataFrame, rooms: DataFrame) -> DataFrame:
    """The room snapshot after the decisions; ``left`` has each room's latest check-out."""
    last = (decided.where("verdict = 'accepted'").groupBy("roomNo").agg(F.max("at").alias("taken"))
            .join(left, "roomNo", "full_outer"))
    status = (F.when(F.col("taken").isNotNull() & (F.col("left").isNull() | (F.col("taken") > F.col("left"))), "OCCUPIED")
              .when(F.col("left").isNotNull(), "AVAILABLE").otherwise(F.col("roomStatus")))
    return rooms.join(last, "roomNo", "left").withColumn("roomStatus", status).select(*rooms.columns)


def checkin_messages(checkins: DataFrame) -> DataFrame:
    """Check-in events in broker form, keyed by the request's partition and offset."""
    return checkins.select(F.lit(CHECKIN_TOPIC).alias("topic"), F.concat_ws("-", "partition", "offset").alias("key"),
                           F.to_json(F.struct("position", "name", "email")).alias("value"))


def desk_job(messages: DataFrame, rooms: DataFrame, guests: DataFrame, out_dir: str,
             publish: Publish | None = None) -> DataFrame:
    """Decide all requests, store the final room and guest snapshots and the bookings, and
    publish a check-in event per accepted guest; returns the verdicts.

    Without a publisher the events are left in ``<out_dir>/checkin_messages``.
    """
    decided = files.store(decide_desk(messages, rooms), f"{out_dir}/decisions")
    left = desk_checkouts(messages).groupBy("roomNo").agg(F.max("at").alias("left"))
    stays = F.when(F.col("left").isNull() | (F.col("at") > F.col("left")), "ACTIVE").otherwise("INACTIVE")
    made = hotel.allocation_changes(decided.join(left, "roomNo", "left"), rooms, F.to_date("timestamp"), stays)
    files.store(next_rooms(decided, left, rooms), f"{out_dir}/rooms")

    _, before = hotel.check_out(left, rooms, guests)
    files.store(before.unionByName(made.new_guests), f"{out_dir}/guests")
    files.store(made.bookings, f"{out_dir}/bookings")
    (publish or topic_folder(f"{out_dir}/checkin_messages"))(checkin_messages(made.checkins))
    return decided.select("partition", "offset", "roomNo", "verdict")


def run_hotel_desk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return desk_job(read_table(spark, base_dir, "topic_messages"), read_table(spark, base_dir, "hotel_rooms"),
                    read_table(spark, base_dir, "hotel_guests"), fresh_folder(spark, "hotel-desk"))
