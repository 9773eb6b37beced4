import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import hotel as H
from ledgerline.plans import hotel_desk as D
from ledgerline.schemas import TABLE_SCHEMAS, TOPIC_MESSAGES
from ledgerline.sources.tables import read_table

CASES = [
    (H.run_available_rooms_by_type, H.AVAILABLE_ROOMS_BY_TYPE_SQL),
    (H.run_active_guest_list, H.ACTIVE_GUEST_LIST_SQL),
    (H.run_room_allocation, H.ROOM_ALLOCATION_SQL),
    (H.run_booking_expiry, H.BOOKING_EXPIRY_SQL),
    (H.run_guest_check_out, H.GUEST_CHECK_OUT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, check_sql, request, run, sql, folder):
    base = request.getfixturevalue(folder)
    check_sql(run(spark, base), sql, base)


def _fold_room_changes(rooms, changes):
    """Brute force: apply each change in order to a dict snapshot."""
    table = {r["roomID"]: dict(r) for r in rooms}
    for c in changes:
        op, rid = c.get("op"), c.get("roomID")
        if op is None or rid is None:
            continue
        fields = {k: c.get(k) for k in ("roomNo", "floorNo", "roomType", "roomStatus", "price")}
        if op == "insert" and rid not in table:
            table[rid] = {"roomID": rid, **fields}
        elif op == "update" and rid in table:
            table[rid].update(fields)
        elif op == "status" and rid in table:
            table[rid]["roomStatus"] = c.get("roomStatus")
        elif op == "delete":
            table.pop(rid, None)
    return table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_room_changes_equal_sequential_fold(spark, request, folder):
    base = request.getfixturevalue(folder)
    rooms = [r.asDict() for r in read_table(spark, base, "hotel_rooms").collect()]
    msgs = (read_table(spark, base, "topic_messages").where("topic = 'room-changes'")
            .dropDuplicates(["partition", "offset"]).orderBy("timestamp", "partition", "offset")
            .collect())
    changes = []
    for m in msgs:
        try:
            value = json.loads(m.value)
        except (TypeError, ValueError):
            continue
        changes.append(value if isinstance(value, dict) else {})
    expected = _fold_room_changes(rooms, changes)
    got = {r.roomID: r.asDict() for r in H.run_room_changes_apply(spark, base).collect()}
    assert set(got) == set(expected)
    for rid, row in expected.items():
        for k, v in row.items():
            g = got[rid][k]
            assert g == v or (isinstance(v, float) and abs(g - v) < 1e-9), (rid, k, g, v)


def test_room_changes_update_of_missing_room_does_nothing(spark):
    # Room changes made up for this test.
    t = dt.datetime(2024, 3, 4)
    rows = [(f'{{"op":"update","roomID":7,"roomNo":107,"roomStatus":"AVAILABLE"}}', 0),
            (f'{{"op":"insert","roomID":8,"roomNo":108,"roomType":"Suite"}}', 1),
            (f'{{"op":"insert","roomID":8,"roomNo":999}}', 2),
            (f'{{"op":"status","roomID":8,"roomStatus":"OCCUPIED"}}', 3),
            (f'{{"op":"delete","roomID":1}}', 4),
            (f'{{"op":"insert","roomID":1,"roomNo":101,"floorNo":1}}', 5),
            (f'{{"op":"update","roomID":2,"roomNo":202,"floorNo":2,"roomType":"Single","roomStatus":"OCCUPIED","price":9.5}}', 6),
            (f'{{"op":"status","roomID":2,"roomStatus":"AVAILABLE"}}', 7)]
    msgs = spark.createDataFrame([("room-changes", 0, off, t + dt.timedelta(seconds=off), None, v)
                                  for v, off in rows],
                                 "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    rooms = spark.createDataFrame([(1, 101, 1, "Single", "OCCUPIED", 5.0), (2, 201, 2, "Double", "AVAILABLE", 6.0)],
                                  "roomID long, roomNo int, floorNo int, roomType string, roomStatus string, price double")
    got = {r.roomID: tuple(r) for r in H.apply_room_changes(rooms, msgs).collect()}
    assert got == {1: (1, 101, 1, None, None, None), 2: (2, 202, 2, "Single", "AVAILABLE", 9.5),
                   8: (8, 108, None, "Suite", "OCCUPIED", None)}


def test_allocation_outputs(spark, small_dir):
    alloc = H.stored_allocation(spark, small_dir)
    accepted = alloc.verdicts.where("verdict = 'accepted'")
    assert accepted.groupBy("roomNo").count().where("count > 1").count() == 0
    n_guests = accepted.agg(F.sum("guest_count")).first()[0] or 0
    assert alloc.new_guests.count() == n_guests == alloc.checkins.count()
    assert alloc.bookings.count() == accepted.count()
    occupied = alloc.rooms.join(accepted.select("roomNo").distinct(), "roomNo")
    assert occupied.where("roomStatus <> 'OCCUPIED'").count() == 0
    assert alloc.new_guests.where("guestStatus <> 'ACTIVE'").count() == 0


def test_base64_rule_matches_java_decoder(spark):
    import base64
    samples = ["YWJj", "YWI=", "YWI", "YQ==", "YQ", "Y", "", "YW=", "YW Jj", "!!!!", "YWJjZA"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = {r.s: r.ok for r in df.select("s", F.col("s").rlike(H.BASE64_TEXT).alias("ok")).collect()}

    def java_like(s):
        if any(c not in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=" for c in s):
            return False
        core = s.rstrip("=")
        pad = len(s) - len(core)
        if "=" in core or len(core) % 4 == 1 or pad > 2:
            return False
        if pad and (len(s) % 4 != 0):
            return False
        try:
            base64.b64decode(core + "=" * (-len(core) % 4))
            return True
        except ValueError:
            return False

    assert got == {s: java_like(s) for s in samples}


def test_expiry_checks_out_rooms_ending_today(spark):
    # Rooms, guests and bookings made up for this test.
    rooms = spark.createDataFrame([(1, 101, 1, "Single", "OCCUPIED", 5.0), (2, 102, 1, "Suite", "OCCUPIED", 7.0)],
                                  "roomID long, roomNo int, floorNo int, roomType string, roomStatus string, price double")
    guests = spark.createDataFrame(
        [(1, "a", "a@x", "s", 101, None, "ACTIVE"), (2, "b", "b@x", "s", 101, None, "ACTIVE"),
         (3, "c", "c@x", "s", 102, None, "ACTIVE")],
        "guestId long, name string, email string, address string, roomNo int, idProof binary, guestStatus string")
    bookings = spark.createDataFrame(
        [(101, dt.date(2024, 3, 12)), (101, dt.date(2024, 3, 12)), (102, dt.date(2024, 3, 11))],
        "roomNo int, endDate date")
    ending, new_rooms, new_guests = H.expire_bookings(bookings, rooms, guests, dt.date(2024, 3, 12))
    assert [tuple(r) for r in ending.collect()] == [(101, 2)]
    assert {r.roomNo: r.roomStatus for r in new_rooms.collect()} == {101: "AVAILABLE", 102: "OCCUPIED"}
    assert {r.guestId: r.guestStatus for r in new_guests.collect()} == {1: "INACTIVE", 2: "INACTIVE", 3: "ACTIVE"}
    assert new_guests.columns == guests.columns and new_rooms.columns == rooms.columns


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_desk_equals_handling_records_one_by_one(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    messages, rooms, guests = (read_table(spark, base, t) for t in ("topic_messages", "hotel_rooms", "hotel_guests"))
    got = {(r.partition, r.offset): r.verdict
           for r in D.desk_job(messages, rooms, guests, str(tmp_path)).collect()}
    # The rules that need no order are those of the plain allocation.
    rules = {(r.partition, r.offset): r for r in H.allocation_requests(messages, rooms).collect()}
    free = {}
    for r in rooms.collect():
        free[r.roomNo] = free.get(r.roomNo, False) or r.roomStatus == "AVAILABLE"
    leaving = {(r["at"].partition, r["at"].offset): r.roomNo for r in D.desk_checkouts(messages).collect()}
    records = (messages.where("topic IN ('room-allocations', 'room-checkouts')")
               .dropDuplicates(["topic", "partition", "offset"]).orderBy("timestamp", "topic", "partition", "offset"))
    touched, expected, staying = {}, {}, {}
    for m in records.collect():
        key = (m.partition, m.offset)
        if m.topic == "room-checkouts":
            if key in leaving:
                free[leaving[key]], staying[leaving[key]] = True, 0
                touched[leaving[key]] = "AVAILABLE"
            continue
        rule, room = rules[key].rule, rules[key].roomNo
        if rule is None:
            rule = "accepted" if free[room] else "room_unavailable"
            if free[room]:
                free[room], staying[room], touched[room] = False, len(rules[key].guests), "OCCUPIED"
        expected[key] = rule
    assert got == expected and "accepted" in got.values()
    for r in spark.read.parquet(f"{tmp_path}/rooms").collect():
        assert touched.get(r.roomNo, r.roomStatus) == r.roomStatus
    after = spark.read.parquet(f"{tmp_path}/guests")
    new = after.join(guests.select("guestId"), "guestId", "left_anti").where("guestStatus = 'ACTIVE'")
    assert ({r.roomNo: r["count"] for r in new.groupBy("roomNo").count().collect()}
            == {room: n for room, n in staying.items() if n})
    accepted = sum(v == "accepted" for v in got.values())
    assert spark.read.parquet(f"{tmp_path}/bookings").count() == accepted
    assert after.count() == guests.count() + spark.read.parquet(f"{tmp_path}/checkin_messages").count()


@pytest.mark.parametrize("broken", ["{'roomNo':5}", '{"roomNo":5}]', '{"roomNo":5} please'])
def test_requests_that_are_not_json_change_nothing(spark, broken):
    # Broken requests made up for this test.
    at = dt.datetime(2024, 3, 4)
    change = broken.replace("roomNo", "roomID").replace(":5", ":5,'op':'delete'" if "'" in broken else ':5,"op":"delete"')
    records = spark.createDataFrame(
        [("room-checkouts", 0, 0, at, None, broken), ("room-changes", 0, 0, at, None, change)], TOPIC_MESSAGES)
    rooms = spark.createDataFrame([(5, 5, 1, "Single", "OCCUPIED", 9.0)], TABLE_SCHEMAS["hotel_rooms"])
    assert H.checkout_requests(records).count() == D.desk_checkouts(records).count() == 0
    assert H.apply_room_changes(rooms, records).count() == 1
