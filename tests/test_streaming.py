"""Streaming jobs: final results equal the batch answer, whatever the batch cuts,
and survive a stop and restart."""

import pytest
from pyspark.sql import functions as F
from ledgerline.sources.tables import read_table


def _land_in_pieces(spark, base, folder, topic, pieces):
    """Copy one topic's stored records into ``pieces`` files ordered by offset."""
    records = read_table(spark, base, "topic_messages").where(F.col("topic") == topic)
    ranked = records.withColumn("piece", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("offset", "partition")))
    for i in range(1, pieces + 1):
        (ranked.where(F.col("piece") == i).drop("piece").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/piece={i:03d}"))


def test_replay_publishes_each_row_once_in_order(spark, small_dir, tmp_path):
    import time
    from ledgerline.streaming.replay import replay_job, replay_messages, write_replay_table

    ratings = read_table(spark, small_dir, "movie_ratings").limit(60)
    table, published = str(tmp_path / "replay"), {}
    write_replay_table(replay_messages(ratings), table)

    def publish(rows, batch_id):
        published[batch_id] = [r.idx for r in rows.collect()]

    def run_for(seconds):
        q = replay_job(spark, table, publish, str(tmp_path / "ckpt"), rows_per_batch=7, every="500 milliseconds")
        time.sleep(seconds)
        q.stop()

    run_for(3)
    time.sleep(2)
    run_for(6)                                         # resumes from the checkpoint, without a burst
    assert [i for batch in sorted(published) for i in published[batch]] == list(range(60))
    assert max(map(len, published.values())) == 7


def _stored(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))
