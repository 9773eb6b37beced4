"""Corrections, room snapshots, store conditions and room demand against plain versions."""

import datetime as dt
from collections import Counter

import pytest

from ledgerline.plans import corrections, hotel, room_snapshots, sales_reports
from ledgerline.schemas import TOPIC_MESSAGES
from ledgerline.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sales_take_the_latest_conditions(spark, check_sql, request, folder):
    base = request.getfixturevalue(folder)
    check_sql(sales_reports.run_sales_latest_conditions(spark, base), sales_reports.SALES_LATEST_CONDITIONS_SQL, base)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_changes_turn_the_old_snapshot_into_the_new(spark, request, folder):
    base = request.getfixturevalue(folder)
    old, sent = read_table(spark, base, "hotel_rooms"), []
    new = hotel.apply_room_changes(old, read_table(spark, base, "topic_messages"))
    changes = room_snapshots.snapshot_changes_job(old, new, "", lambda rows: sent.extend(rows.collect()))
    assert 0 < changes.count() == len(sent)
    records = spark.createDataFrame([(m.topic, 0, i, dt.datetime(2024, 5, 1), m.key, m.value) for i, m in enumerate(sent)],
                                    TOPIC_MESSAGES)
    rows = lambda df: Counter(map(tuple, df.select("roomID", *room_snapshots.FIELDS).collect()))
    assert rows(hotel.apply_room_changes(old, records)) == rows(new)
    assert room_snapshots.snapshot_changes(new, new).count() == 0


def test_newest_figures_replace_stored_ones(spark, odd_dir, tmp_path):
    sales, messages = (read_table(spark, odd_dir, t) for t in ("weekly_sales", "topic_messages"))
    newest = {}
    for r in sorted(corrections.quarantine_sales(messages, "timestamp").where("status = 'valid'").collect(),
                    key=lambda r: (r.timestamp, r.partition, r.offset)):
        newest[r.Store, r.Dept, r.Date] = r.Weekly_Sales, r.IsHoliday
    stored = [tuple(r) for r in sales.collect()]
    expected = Counter([r for r in stored if r[:3] not in newest] + [(*k, *v) for k, v in newest.items()])
    merged = corrections.corrections_job(sales, messages, str(tmp_path))
    assert Counter(map(tuple, merged.collect())) == expected
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.rows_replaced == sum(r[:3] in newest for r in stored)
    assert report.new_figures == len(newest.keys() - {r[:3] for r in stored})
    again = corrections.merge_corrections(merged, corrections.latest_figures(messages.unionAll(messages)))
    assert Counter(map(tuple, again.collect())) == expected
