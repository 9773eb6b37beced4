"""How active people are: rating sessions, the reach of movies and recent spending.

Each job keeps small results that can be added up: sessions, sketches of user ids, sums per
five minutes.  A micro-batch adds its own and never reads earlier records again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import messages as M
from ledgerline.plans import ratings as R
from ledgerline.session import fresh_folder
from ledgerline.streaming import jobs as J
from ledgerline.streaming.versions import advance_clock, current_state, live_rows, publish

# --- rating sessions -------------------------------------------------------------------

HOUR = 3_600_000
SESSION = "userId long, first long, last long, n long"


def merge_sessions(parts: DataFrame, gap: int, keys: list[str]) -> DataFrame:
    """Parts of sessions (``first``, ``last``, ``n``) joined where less than ``gap`` lies between."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") >= reached + gap, F.lit(True)).cast("int")
    return (parts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
            .groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
            .drop("session"))


def sessions_job(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                 gap: int = 24 * HOUR, lateness: int = HOUR) -> StreamingQuery:
    """Group each user's ratings into sessions that end after ``gap`` milliseconds without one.

    A session is closed once no record within ``lateness`` can extend it; later ones are
    left out.  Only open sessions are rewritten by a micro-batch.
    """
    versions = f"{out_dir}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = J._next_state(spark, versions, batch_id)
        if after is None:
            return
        ratings = R.in_range_ratings(M.decode_messages(
            J.new_records(batch, "movie-ratings", f"{out_dir}/seen", batch_id), M.RATING_RECORD))
        times = ratings.select("userId", F.col("timestamp").alias("first")).dropna().persist()
        try:
            earlier, clock = advance_clock(times.select(F.timestamp_millis("first")), f"{out_dir}/clock", before, after)
            if earlier is not None:
                times = times.where(F.col("first") >= earlier // 1000 - lateness)
            # Sessions form within a month first, so a busy user is not one task's work.
            parts = merge_sessions(times.select("userId", F.floor(F.col("first") / (720 * HOUR)).alias("month"), "first",
                                                F.col("first").alias("last"), F.lit(1).cast("long").alias("n")),
                                   gap, ["userId", "month"]).drop("month")
            if before.batch_id >= 0:
                parts = parts.unionByName(spark.read.schema(SESSION).parquet(f"{out_dir}/open/batch_id={before.metrics}"))
            J._write_batch(merge_sessions(parts, gap, ["userId"]), f"{out_dir}/merged_sessions", after.metrics)
        finally:
            times.unpersist()
        sessions = spark.read.schema(SESSION).parquet(f"{out_dir}/merged_sessions/batch_id={after.metrics}")
        closed = F.col("last") + gap <= (clock or 0) // 1000 - lateness
        J._write_batch(sessions.where(closed), f"{out_dir}/closed", batch_id)
        J._write_batch(sessions.where(~closed), f"{out_dir}/open", after.metrics)
        publish(spark, after, versions)

    return J._start(records, handle, checkpoint, trigger or {"processingTime": "60 seconds"})


def rating_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far, closed or open."""
    state = current_state(spark, f"{out_dir}/versions")
    closed = live_rows(spark, state, f"{out_dir}/closed", f"{out_dir}/merged/closed", SESSION)
    still_open = spark.read.schema(SESSION).parquet(f"{out_dir}/open/batch_id={state.metrics}")
    return closed.unionByName(still_open).select(
        "userId", F.timestamp_millis("first").alias("session_start"), F.timestamp_millis("last").alias("session_end"),
        F.col("n").alias("n_ratings"))


def run_rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "rating-sessions")
    sessions_job(J._landed(spark, base_dir), f"{work}/out", f"{work}/checkpoint", J._ONCE).awaitTermination()
    return rating_sessions(spark, f"{work}/out")


# --- reach of movies ----------------------------------------------------------------------

# Sketches of 2^13 cells: a standard error of about 1 % of the raters.
CELLS_LOG2 = 13


def movie_sketches(ratings: DataFrame) -> DataFrame:
    """Per movie: the number of in-range ratings and a sketch of who gave them."""
    known = R.in_range_ratings(ratings).where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    return known.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("userId", CELLS_LOG2).alias("users"))


def movie_reach_job(records: DataFrame, history: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the number of ratings and of different raters per movie current.

    ``history`` gives the ratings before the stream; it is read once, by the first batch.
    """
    versions = f"{out_dir}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = J._next_state(spark, versions, batch_id)
        if after is None:
            return
        fresh = J.new_records(batch, "movie-ratings", f"{out_dir}/seen", batch_id)
        earlier = (movie_sketches(history()) if before.batch_id < 0
                   else spark.read.parquet(f"{out_dir}/sketches/batch_id={before.metrics}"))
        both = movie_sketches(M.decode_messages(fresh, M.RATING_RECORD)).unionByName(earlier)
        J._write_batch(both.groupBy("movieId").agg(F.sum("n").alias("n"), F.hll_union_agg("users").alias("users")),
                       f"{out_dir}/sketches", after.metrics)
        publish(spark, after, versions)

    return J._start(records, handle, checkpoint, trigger or {"processingTime": "60 seconds"})


def movie_reach(spark: SparkSession, out_dir: str) -> DataFrame:
    state = current_state(spark, f"{out_dir}/versions")
    return spark.read.parquet(f"{out_dir}/sketches/batch_id={state.metrics}").select(
        "movieId", F.col("n").alias("total_ratings"), F.hll_sketch_estimate("users").alias("raters"))


def run_movie_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    work, history = fresh_folder(spark, "movie-reach"), J._tables(spark, base_dir, "movie_ratings")
    movie_reach_job(J._landed(spark, base_dir), lambda: history()[0], f"{work}/out", f"{work}/checkpoint",
                    J._ONCE).awaitTermination()
    return movie_reach(spark, f"{work}/out")


# --- spending over the last hour --------------------------------------------------------------

PANE_MINUTES, PANES = 5, 12


def spending_panes(records: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Sum and number of each user's transactions per five minutes of broker time."""
    body = M.record_body(M.TRANSACTION_RECORD)
    rows = (records.where(F.col("topic") == "transactions").withWatermark("timestamp", lateness)
            .select(F.window("timestamp", f"{PANE_MINUTES} minutes").alias("pane"), *M.RECORD_ID,
                    body["userId"].alias("userId"), body["amount"].alias("amount"))
            .where(F.col("userId").isNotNull() & (F.abs("amount") < float("inf")))
            .dropDuplicates(["pane", *M.RECORD_ID]))
    return rows.groupBy("userId", "pane").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))


def spending_job(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the panes that changed, batch by batch."""
    return (spending_panes(records).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: J._write_batch(batch, out_dir, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def spending_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """Spending per user in every hour that begins on a pane: each pane counts in twelve."""
    latest = (spark.read.parquet(out_dir).groupBy("userId", "pane")
              .agg(F.max_by(F.struct("total", "n"), "batch_id").alias("sums")))
    starts = F.explode(F.sequence(F.col("pane.start") - F.expr(f"INTERVAL {PANE_MINUTES * (PANES - 1)} MINUTES"),
                                  F.col("pane.start"), F.expr(f"INTERVAL {PANE_MINUTES} MINUTES")))
    return (latest.select("userId", starts.alias("window_start"), "sums.*").groupBy("userId", "window_start")
            .agg(F.sum("total").alias("total_amount"), F.sum("n").alias("n_transactions"))
            .select("userId", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "total_amount", "n_transactions"))


def run_user_spend_last_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_folder(spark, "spending")
    spending_job(J._landed(spark, base_dir), f"{work}/out", f"{work}/checkpoint", J._ONCE).awaitTermination()
    return spending_by_hour(spark, f"{work}/out")
