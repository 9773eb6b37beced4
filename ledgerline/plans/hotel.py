"""Hotel rooms and guests: availability, allocation, check-out, expiry, room
changes and guest notices, all as set-based jobs producing verdicts and the next
snapshots of the room and guest tables.

Requests come from broker records in arrival order (broker time, partition,
offset).  Decisions that depend on order within a key ("first valid request for a
room wins", "apply changes to a room in order") are computed with aggregates
(``min_by``/``max_by`` over an order key) instead of a per-key sequential loop:
aggregates combine partially in every task, so one room holding a large share
of all requests never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.messages import record_body, topic_records
from ledgerline.session import fresh_folder
from ledgerline.sources import files
from ledgerline.sources.tables import read_table

ROOM_COLUMNS = ["roomID", "roomNo", "floorNo", "roomType", "roomStatus", "price"]

GUEST_REQUEST = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("idProof", T.StringType()),
    T.StructField("guestStatus", T.StringType())])
ALLOCATION_REQUEST = T.StructType([
    T.StructField("roomNo", T.IntegerType()),
    T.StructField("guests", T.ArrayType(GUEST_REQUEST)),
    T.StructField("endDate", T.StringType())])
CHECKOUT_REQUEST = T.StructType([T.StructField("roomNo", T.IntegerType())])
ROOM_CHANGE = T.StructType([
    T.StructField("op", T.StringType()), T.StructField("roomID", T.LongType()),
    T.StructField("roomNo", T.IntegerType()), T.StructField("floorNo", T.IntegerType()),
    T.StructField("roomType", T.StringType()), T.StructField("roomStatus", T.StringType()),
    T.StructField("price", T.DoubleType())])

# Base64 as java.util.Base64's basic decoder accepts it: the standard alphabet,
# optional padding, and no final unit of a single character.
BASE64_TEXT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"

MAX_GUESTS = 3


def arrival_order() -> Column:
    """Order key of broker records: broker time, then partition and offset."""
    return F.struct("timestamp", "partition", "offset")


def available_rooms(rooms: DataFrame, room_type: str) -> DataFrame:
    """Rooms of exactly ``room_type`` whose status is exactly 'AVAILABLE'."""
    return rooms.where((F.col("roomType") == room_type) & (F.col("roomStatus") == "AVAILABLE"))


def active_guests(guests: DataFrame) -> DataFrame:
    return guests.where(F.col("guestStatus") == "ACTIVE").select("guestId", "name", "email")


# --- allocation -------------------------------------------------------------------

@dataclass(frozen=True)
class Allocation:
    """Verdict per request and the changes that accepted requests make."""

    verdicts: DataFrame
    rooms: DataFrame
    new_guests: DataFrame
    bookings: DataFrame
    checkins: DataFrame


def allocation_requests(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """'room-allocations' requests with their room and the first ``rule`` that they break:
    invalid, bad_guest_count, bad_id_proof or unknown_room."""
    records = topic_records(messages, "room-allocations")
    body = record_body(ALLOCATION_REQUEST)
    requests = records.select(
        "timestamp", "partition", "offset", body["roomNo"].alias("roomNo"), body["guests"].alias("guests"),
        body["endDate"].alias("endDate"))
    bad_proof = F.exists("guests", lambda g: ~F.coalesce(g["idProof"].rlike(BASE64_TEXT),
                                                         F.lit(False)))
    rule = (F.when(F.col("roomNo").isNull() | F.col("guests").isNull()
                   | F.col("endDate").isNull(), F.lit("invalid"))
            .when(~F.size("guests").between(1, MAX_GUESTS), F.lit("bad_guest_count"))
            .when(bad_proof, F.lit("bad_id_proof"))
            .when(F.col("roomID").isNull(), F.lit("unknown_room")))
    return (requests.join(rooms.select("roomNo", "roomID", "roomStatus"), "roomNo", "left")
            .withColumn("rule", rule))


def decide_allocations(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Requests with their ``verdict``, in arrival order: the first rule broken, or
    room_unavailable; among the remaining requests for a room the earliest is accepted
    and the later ones are superseded."""
    taken = F.when(F.col("roomStatus") != "AVAILABLE", F.lit("room_unavailable"))
    ruled = (allocation_requests(messages, rooms).withColumn("ord", arrival_order())
             .withColumn("rule", F.coalesce("rule", taken)))
    winners = (ruled.where(F.col("rule").isNull()).groupBy("roomNo")
               .agg(F.min("ord").alias("winner")))
    verdict = F.coalesce("rule", F.when(F.col("ord") == F.col("winner"), "accepted").otherwise("superseded"))
    return ruled.join(winners, "roomNo", "left").withColumn("verdict", verdict).drop("ord", "winner", "rule")


def allocation_changes(decided: DataFrame, rooms: DataFrame, start: Column, status: Column | None = None
                       ) -> Allocation:
    """What accepted requests change; ``start`` is the first day of their bookings and
    ``status`` that of their guests, ACTIVE unless given."""
    status = F.lit("ACTIVE") if status is None else status
    verdicts = decided.select("partition", "offset", "roomNo",
                              F.when(F.col("guests").isNotNull(), F.size("guests")).cast("int")
                              .alias("guest_count"), "verdict")
    accepted = decided.where(F.col("verdict") == "accepted")
    guests = accepted.select("partition", "offset", "roomNo", "roomID", "endDate", start.alias("startDate"),
                             status.alias("guestStatus"),
                             F.posexplode("guests").alias("position", "g"))
    guest_id = F.abs(F.xxhash64(F.lit("guest"), "partition", "offset", "position"))
    new_guests = guests.select(
        guest_id.alias("guestId"), F.col("g.name").alias("name"), F.col("g.email").alias("email"),
        F.col("g.address").alias("address"), "roomNo",
        F.unbase64(F.col("g.idProof")).alias("idProof"), "guestStatus")
    bookings = guests.where(F.col("position") == 0).select(
        F.abs(F.xxhash64(F.lit("booking"), "partition", "offset")).alias("bookingId"),
        guest_id.alias("guestId"), "roomID", "roomNo", "startDate",
        F.col("endDate").try_cast("date").alias("endDate"))
    checkins = guests.select("partition", "offset", F.col("position").cast("int"),
                             F.col("g.name").alias("name"), F.col("g.email").alias("email"))
    taken = accepted.select("roomNo").distinct().withColumn("taken", F.lit(True))
    new_rooms = (rooms.join(taken, "roomNo", "left")
                 .withColumn("roomStatus", F.when(F.col("taken"), F.lit("OCCUPIED"))
                             .otherwise(F.col("roomStatus")))
                 .select(*ROOM_COLUMNS))
    return Allocation(verdicts, new_rooms, new_guests, bookings, checkins)


def allocate_rooms(messages: DataFrame, rooms: DataFrame, as_of: dt.date) -> Allocation:
    """Decide the requests in arrival order; bookings start ``as_of``."""
    return allocation_changes(decide_allocations(messages, rooms), rooms, F.lit(as_of))


def store_allocation(made: Allocation, out_dir: str) -> Allocation:
    """Store each table below ``out_dir`` and return the stored ones."""
    return Allocation(**{f.name: files.store(getattr(made, f.name), f"{out_dir}/{f.name}") for f in fields(made)})


def allocation_job(messages: DataFrame, rooms: DataFrame, as_of: dt.date, out_dir: str) -> Allocation:
    """Decide once, then store the verdicts, the next room snapshot, the new guests, their
    bookings and the check-in events."""
    decided = files.store(decide_allocations(messages, rooms), f"{out_dir}/decisions")
    return store_allocation(allocation_changes(decided, rooms, F.lit(as_of)), out_dir)


# --- check-out and expiry ------------------------------------------------------------

def check_out(room_numbers: DataFrame, rooms: DataFrame, guests: DataFrame
              ) -> tuple[DataFrame, DataFrame]:
    """Every guest of the given rooms becomes INACTIVE and those rooms AVAILABLE.

    Returns the next (rooms, guests) snapshots; bookings are not touched.
    """
    targets = room_numbers.select("roomNo").where(F.col("roomNo").isNotNull()).distinct() \
        .withColumn("hit", F.lit(True))
    new_guests = (guests.join(targets, "roomNo", "left")
                  .withColumn("guestStatus", F.when(F.col("hit"), F.lit("INACTIVE"))
                              .otherwise(F.col("guestStatus")))
                  .select(*guests.columns))
    new_rooms = (rooms.join(targets, "roomNo", "left")
                 .withColumn("roomStatus", F.when(F.col("hit"), F.lit("AVAILABLE"))
                             .otherwise(F.col("roomStatus")))
                 .select(*rooms.columns))
    return new_rooms, new_guests


def check_out_job(room_numbers: DataFrame, rooms: DataFrame, guests: DataFrame, out_dir: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Check out and store the next (rooms, guests) snapshots."""
    new_rooms, new_guests = check_out(room_numbers, rooms, guests)
    return files.store(new_rooms, f"{out_dir}/rooms"), files.store(new_guests, f"{out_dir}/guests")


def checkout_requests(messages: DataFrame) -> DataFrame:
    """Room numbers named by valid 'room-checkouts' records."""
    records = topic_records(messages, "room-checkouts")
    return records.select(record_body(CHECKOUT_REQUEST)["roomNo"].alias("roomNo")) \
        .where(F.col("roomNo").isNotNull())


def bookings_ending(bookings: DataFrame, today: dt.date) -> DataFrame:
    """Per room: the number of bookings whose end date is exactly ``today``."""
    return (bookings.where(F.col("endDate") == F.lit(today)).groupBy("roomNo")
            .agg(F.count(F.lit(1)).alias("bookings_ending")))


def expire_bookings(bookings: DataFrame, rooms: DataFrame, guests: DataFrame, today: dt.date
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Release rooms whose booking ends today: (ending report, rooms, guests)."""
    ending = bookings_ending(bookings, today)
    new_rooms, new_guests = check_out(ending.select("roomNo"), rooms, guests)
    return ending, new_rooms, new_guests


def expiry_job(bookings: DataFrame, rooms: DataFrame, guests: DataFrame, today: dt.date, out_dir: str
               ) -> DataFrame:
    """Store the report of bookings that end today, then check out their rooms; returns the report."""
    ending = files.store(bookings_ending(bookings, today), f"{out_dir}/ending")
    check_out_job(ending.select("roomNo"), rooms, guests, out_dir)
    return ending


# --- room changes ---------------------------------------------------------------------

def apply_room_changes(rooms: DataFrame, messages: DataFrame) -> DataFrame:
    """Next room snapshot after keyed insert, update, status and delete changes
    applied in arrival order.

    The fold over each room's changes is expressed with aggregates: after the
    room's last delete, the first insert creates it (or, with no delete, the
    snapshot row stands); the last later update replaces its fields and the
    latest update-or-status sets its status.  Updating a missing room does not
    create it.
    """
    records = topic_records(messages, "room-changes")
    body = record_body(ROOM_CHANGE)
    changes = (records.select(arrival_order().alias("ord"), body.alias("c"))
               .select("ord", "c.*")
               .where(F.col("op").isNotNull() & F.col("roomID").isNotNull()))
    values = F.struct("roomNo", "floorNo", "roomType", "roomStatus", "price")
    last_delete = (changes.where(F.col("op") == "delete").groupBy("roomID")
                   .agg(F.max("ord").alias("deleted_at")))
    after = (changes.join(last_delete, "roomID", "left")
             .where(F.col("deleted_at").isNull() | (F.col("ord") > F.col("deleted_at"))))

    def first_of(op: str) -> Column:
        return F.min_by(F.struct("ord", values.alias("f")), F.when(F.col("op") == op, F.col("ord")))

    def last_of(op: str) -> Column:
        return F.max_by(F.struct("ord", values.alias("f")), F.when(F.col("op") == op, F.col("ord")))

    folded = after.groupBy("roomID").agg(
        F.max("deleted_at").alias("deleted_at"),
        first_of("insert").alias("ins"), last_of("update").alias("upd"),
        last_of("status").alias("sts"))
    snapshot = rooms.select("roomID", F.struct("roomNo", "floorNo", "roomType", "roomStatus",
                                               "price").alias("snap"))
    merged = snapshot.join(folded, "roomID", "full_outer").join(
        last_delete.select("roomID", F.col("deleted_at").alias("any_delete")), "roomID", "left")
    from_snapshot = F.col("any_delete").isNull() & F.col("snap").isNotNull()
    base = F.when(from_snapshot, F.col("snap")).otherwise(F.col("ins.f"))
    base_at = F.when(from_snapshot, F.lit(None)).otherwise(F.col("ins.ord"))

    def applies(change: str) -> Column:
        return F.col(change).isNotNull() & (base_at.isNull() | (F.col(f"{change}.ord") > base_at))

    upd_ok, sts_ok = applies("upd"), applies("sts")
    current = F.when(upd_ok, F.col("upd.f")).otherwise(base)
    status = (F.when(sts_ok & (~upd_ok | (F.col("sts.ord") > F.col("upd.ord"))), F.col("sts.f.roomStatus"))
              .otherwise(current["roomStatus"]))
    return (merged.where(base.isNotNull())
            .select("roomID", current["roomNo"].alias("roomNo"), current["floorNo"].alias("floorNo"),
                    current["roomType"].alias("roomType"), status.alias("roomStatus"),
                    current["price"].alias("price")))


# --- notices ----------------------------------------------------------------------------

def menu_text(menu: DataFrame) -> DataFrame:
    """One row: the number of menu items and a text listing each item with its
    category and price, in id order.  The menu is a short list, so the text is
    assembled once and attached to every recipient."""
    items = F.sort_array(F.collect_list(F.struct("id", "foodItem", "foodType", "price")))
    listed = menu.agg(items.alias("items")).select(
        F.size("items").cast("int").alias("item_count"),
        F.array_join(F.transform("items", lambda m: F.format_string(
            "%s (%s) %.2f", m["foodItem"], m["foodType"], m["price"])), "; ").alias("menu_text"))
    return listed


def menu_digest(guests: DataFrame, menu: DataFrame) -> DataFrame:
    """One message per ACTIVE guest with an email, listing the whole menu."""
    recipients = guests.where((F.col("guestStatus") == "ACTIVE") & F.col("email").isNotNull())
    text = menu_text(menu)
    return recipients.crossJoin(F.broadcast(text)).select(
        "guestId", F.col("email").alias("recipient"), "item_count",
        F.concat(F.lit("Dear "), F.coalesce(F.col("name"), F.lit("guest")),
                 F.lit(", today's menu: "), F.col("menu_text"), F.lit(".")).alias("body"))


def checkin_notices(checkins: DataFrame, menu: DataFrame) -> DataFrame:
    """Welcome, Wi-Fi and menu notices for every guest check-in event."""
    text = menu_text(menu)
    name = F.coalesce(F.col("name"), F.lit("guest"))
    notices = F.array(
        F.struct(F.lit("welcome").alias("kind"), F.lit("Welcome to your stay").alias("subject"),
                 F.concat(F.lit("Hello "), name, F.lit(", your room is ready. We hope you enjoy your stay."))
                 .alias("body")),
        F.struct(F.lit("wifi").alias("kind"), F.lit("Wi-Fi access").alias("subject"),
                 F.concat(F.lit("Hello "), name,
                          F.lit(", Wi-Fi details are available from the front desk on request."))
                 .alias("body")),
        F.struct(F.lit("menu").alias("kind"), F.lit("Restaurant menu").alias("subject"),
                 F.concat(F.lit("Hello "), name, F.lit(", our menu: "), F.col("menu_text"), F.lit("."))
                 .alias("body")))
    return (checkins.crossJoin(F.broadcast(text))
            .select("partition", "offset", "position", F.col("email").alias("recipient"),
                    F.inline(notices)))


def menu_digest_job(guests: DataFrame, menu: DataFrame, outbox: str) -> DataFrame:
    """Put the menu messages into an outbox table; sending them is left to others."""
    return files.store(menu_digest(guests, menu), outbox)


def checkin_notice_job(checkins: DataFrame, menu: DataFrame, outbox: str) -> DataFrame:
    """Put the check-in notices into an outbox table."""
    return files.store(checkin_notices(checkins, menu), outbox)


# --- jobs over the named tables ------------------------------------------------------------

ALLOCATION_AS_OF = dt.date(2024, 3, 4)
EXPIRY_DAY = dt.date(2024, 3, 12)


def run_available_rooms_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return available_rooms(read_table(spark, base_dir, "hotel_rooms"), "Double")


def run_active_guest_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_guests(read_table(spark, base_dir, "hotel_guests"))


def stored_allocation(spark: SparkSession, base_dir: str) -> Allocation:
    """Run the allocation job into a fresh folder."""
    return allocation_job(read_table(spark, base_dir, "topic_messages"), read_table(spark, base_dir, "hotel_rooms"),
                          ALLOCATION_AS_OF, fresh_folder(spark, "room-allocation"))


def run_room_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_allocation(spark, base_dir).verdicts


def run_guest_check_out(spark: SparkSession, base_dir: str) -> DataFrame:
    _, guests = check_out_job(checkout_requests(read_table(spark, base_dir, "topic_messages")),
                              read_table(spark, base_dir, "hotel_rooms"),
                              read_table(spark, base_dir, "hotel_guests"), fresh_folder(spark, "check-out"))
    return guests.select("guestId", "roomNo", "guestStatus")


def run_booking_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    made = stored_allocation(spark, base_dir)
    return expiry_job(made.bookings, made.rooms, made.new_guests, EXPIRY_DAY, fresh_folder(spark, "expiry"))


def run_room_changes_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_room_changes(read_table(spark, base_dir, "hotel_rooms"),
                              read_table(spark, base_dir, "topic_messages"))


# Reference SQL (DuckDB dialect) over the raw tables, used to test the plans above.
AVAILABLE_ROOMS_BY_TYPE_SQL = """
SELECT roomID, roomNo, floorNo, roomType, roomStatus, price FROM hotel_rooms
WHERE roomType = 'Double' AND roomStatus = 'AVAILABLE'"""

ACTIVE_GUEST_LIST_SQL = "SELECT guestId, name, email FROM hotel_guests WHERE guestStatus = 'ACTIVE'"

_BASE64_SQL = "(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?"

ROOM_ALLOCATION_SQL = f"""
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp",
                  CASE WHEN json_valid(value) THEN value END AS j
           FROM topic_messages WHERE topic = 'room-allocations'),
q AS (SELECT "partition", "offset", "timestamp", j,
             CASE WHEN json_type(j, '$.roomNo') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(j, '$.roomNo') AS INTEGER) END AS roomNo,
             CASE WHEN json_type(j, '$.guests') = 'ARRAY' THEN json_extract(j, '$.guests') END AS guests,
             CASE WHEN json_type(j, '$.endDate') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                  THEN json_extract_string(j, '$.endDate') END AS endDate
      FROM r),
g AS (SELECT q.*, CAST(json_array_length(guests) AS INTEGER) AS n,
             len(list_filter(json_extract_string(guests, '$[*].idProof'),
                             lambda x: regexp_full_match(x, '{_BASE64_SQL}'))) AS good_proofs
      FROM q),
v AS (SELECT g.*, h.roomID, h.roomStatus,
             CASE WHEN j IS NULL OR g.roomNo IS NULL OR guests IS NULL OR endDate IS NULL THEN 'invalid'
                  WHEN n < 1 OR n > 3 THEN 'bad_guest_count'
                  WHEN good_proofs <> n THEN 'bad_id_proof'
                  WHEN h.roomID IS NULL THEN 'unknown_room'
                  WHEN h.roomStatus <> 'AVAILABLE' THEN 'room_unavailable' END AS rule
      FROM g LEFT JOIN hotel_rooms h ON g.roomNo = h.roomNo),
w AS (SELECT v.*, CASE WHEN rule IS NULL THEN row_number() OVER (
                         PARTITION BY roomNo, rule IS NULL ORDER BY "timestamp", "partition", "offset") END AS rn
      FROM v)
SELECT "partition", "offset", roomNo, n AS guest_count,
       coalesce(rule, CASE WHEN rn = 1 THEN 'accepted' ELSE 'superseded' END) AS verdict
FROM w"""

BOOKING_EXPIRY_SQL = f"""
WITH a AS ({ROOM_ALLOCATION_SQL}),
b AS (SELECT a.roomNo,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(m.value) THEN m.value END, '$.endDate')
                      AS DATE) AS endDate
      FROM a JOIN (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
                   FROM topic_messages WHERE topic = 'room-allocations') m
        ON a."partition" = m."partition" AND a."offset" = m."offset"
      WHERE a.verdict = 'accepted')
SELECT roomNo, count(*) AS bookings_ending FROM b WHERE endDate = DATE '2024-03-12' GROUP BY roomNo"""

GUEST_CHECK_OUT_SQL = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") CASE WHEN json_valid(value) THEN value END AS j
           FROM topic_messages WHERE topic = 'room-checkouts'),
t AS (SELECT DISTINCT TRY_CAST(json_extract_string(j, '$.roomNo') AS INTEGER) AS roomNo FROM r
      WHERE json_type(j, '$.roomNo') IN ('BIGINT', 'UBIGINT'))
SELECT g.guestId, g.roomNo,
       CASE WHEN g.roomNo IN (SELECT roomNo FROM t WHERE roomNo IS NOT NULL) THEN 'INACTIVE'
            ELSE g.guestStatus END AS guestStatus
FROM hotel_guests g"""
