"""Compare two snapshots of the hotel's rooms and write what changed as change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.hotel import apply_room_changes
from ledgerline.session import fresh_folder
from ledgerline.sources.tables import read_table
from ledgerline.sources.topics import Publish, topic_folder

FIELDS = ["roomNo", "floorNo", "roomType", "roomStatus", "price"]


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that turn ``old`` into ``new``: at most one row per ``roomID``.

    A 'delete' carries no fields, a 'status' only the status, 'insert' and 'update' all of
    them.  Nulls equal each other.  Both snapshots must have each room once.
    """
    both = (old.select("roomID", F.struct(FIELDS).alias("old")).join(new.select("roomID", F.struct(FIELDS).alias("new")),
                                                                   "roomID", "full_outer"))
    same = {name: F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in FIELDS}
    others = F.lit(True)
    for name in FIELDS:
        others = others if name == "roomStatus" else others & same[name]
    op = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
          .when(others & same["roomStatus"], None).when(others, "status").otherwise("update"))
    return both.withColumn("op", op).where("op IS NOT NULL").select(
        "op", "roomID", *[(F.col("new")[name] if name == "roomStatus" else F.when(F.col("op") != "status", F.col("new")[name]))
                          .alias(name) for name in FIELDS])


def change_messages(changes: DataFrame) -> DataFrame:
    """Changes in broker form, as ``apply_room_changes`` reads them."""
    return changes.select(F.lit("room-changes").alias("topic"), F.col("roomID").cast("string").alias("key"),
                          F.to_json(F.struct("op", "roomID", *FIELDS)).alias("value"))


def snapshot_changes_job(old: DataFrame, new: DataFrame, out_dir: str, publish: Publish | None = None) -> DataFrame:
    """Publish the change records, by default to ``<out_dir>/changes``; returns the changes."""
    changes = snapshot_changes(old, new)
    (publish or topic_folder(f"{out_dir}/changes"))(change_messages(changes))
    return changes


def run_room_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the stored change records made of the rooms."""
    rooms = read_table(spark, base_dir, "hotel_rooms")
    new = apply_room_changes(rooms, read_table(spark, base_dir, "topic_messages"))
    return snapshot_changes_job(rooms, new, fresh_folder(spark, "room-changes"))
