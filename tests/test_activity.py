"""Streams that keep activity figures current, against plain versions over all records at
once: cut into micro-batches with late records, stopped and started again."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerline.sources.tables import read_table
from ledgerline.streaming import activity, bookings

ONCE = {"availableNow": True}
MINUTE = dt.timedelta(minutes=1)


def jitter(minutes):
    """A delay of up to so many minutes, fixed by the offset."""
    return F.make_dt_interval(mins=F.col("offset") * 7 % minutes)


def records(spark, base, *topics):
    rows = read_table(spark, base, "topic_messages").where(F.col("topic").isin(*topics))
    return rows, {(r.topic, r.partition, r.offset): r for r in rows.collect()}.values()


def body(record):
    try:
        found = json.loads(record.value)
        return found if isinstance(found, dict) else {}
    except (TypeError, ValueError):
        return {}


def valid_ratings(found):
    number = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    return [b for b in map(body, found) if number(b.get("rating")) and 0.5 <= b["rating"] <= 5 and b.get("userId") is not None]


def test_sessions_end_after_exactly_the_gap(spark):
    parts = spark.createDataFrame([(1, t, t, 1) for t in (0, 99, 199, 298, 298)], activity.SESSION)
    got = activity.merge_sessions(parts, 100, ["userId"]).collect()
    assert sorted((r.first, r.last, r.n) for r in got) == [(0, 99, 2), (199, 298, 3)]
