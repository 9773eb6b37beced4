import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ratings as R


def test_dedupe_by_key_law(spark, odd_dir):
    from ledgerline.sources.tables import read_table
    catalog = read_table(spark, odd_dir, "movie_catalog")
    once = R.dedupe_by_key(catalog)
    assert once.count() == catalog.select("movieId").distinct().count()
    assert once.exceptAll(catalog).count() == 0
    twice = R.dedupe_by_key(once)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_half_up_rounding_is_exact(spark):
    # 4.015 is below 4.015 as a double; exact decimal rounding still gives 4.02.
    rows = [(1, 1, 4.01, 0), (1, 1, 4.02, 0), (2, 2, 2.5, 0), (2, 2, 2.25, 0), (2, 2, 2.25, 0)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    enriched = ratings.withColumn("k", F.col("movieId"))
    got = {r.k: r.average_rating for r in R.metrics_from_enriched(enriched, ["k"]).collect()}
    assert got == {1: 4.02, 2: 2.33}


def test_genre_recoding_and_empty_tokens(spark):
    catalog = spark.createDataFrame(
        [(1, "a", "Sci-Fi|sci-fi|IMAX|Drama |"), (2, "b", None)], "movieId long, title string, genres string")
    tokens = sorted(r.genre for r in R.genre_tokens(catalog, recode=True).collect())
    assert tokens == ["", "Drama ", "None", "Science Fiction", "sci-fi"]
