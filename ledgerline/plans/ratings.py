"""Movie ratings: catalog cleanup, title years, rating enrichment and metrics.

Plan shape at scale: ``movie_ratings`` is the largest table and one movie holds
about a tenth of it.  The metric plans therefore aggregate ratings *before*
joining the catalog or the profiles: ratings are reduced to per-movie (or
per-user) exact sums and counts with map-side partial aggregation, which absorbs
the hot movie, and only those partials meet the dimensions.  A repeated catalog
or profile row must repeat every pairing, so the dimensions contribute a row
multiplicity that weights the partials; the result equals grouping the full
enriched join while shuffling the big table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import exact_decimal, half_up_mean
from ledgerline.functions.text import (NON_SPACE_CHAR, YEAR_SUFFIX, first_year,
                                       has_year_suffix, split_keep_empty, whole_number)
from ledgerline.operators.windows import with_row_index
from ledgerline.sources.tables import read_table

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
PROFILE_COLUMNS = ["firstName", "lastName", "age", "location", "gender"]

# Genre spellings recoded by exact match before averaging; other tokens stay as written.
GENRE_RECODING = {
    "Sci-Fi": "Science Fiction",
    "Sci Fi": "Science Fiction",
    "Science-Fiction": "Science Fiction",
    "IMAX": "None",
    "(no genres listed)": "None",
}

MIN_RATING, MAX_RATING = 0.5, 5.0


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_date_of_millis(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / 86_400_000).cast("int"))


def in_range_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings from 0.5 to 5.0 inclusive; nulls and values outside go."""
    return ratings.where(F.col("rating").between(MIN_RATING, MAX_RATING))


def genre_tokens(catalog: DataFrame, recode: bool) -> DataFrame:
    """One row per pipe-separated genre token of each catalog row (empty tokens
    kept, null genres give none), optionally recoded."""
    token = F.explode(split_keep_empty(F.col("genres"), r"\|")).alias("genre")
    tokens = catalog.where(F.col("genres").isNotNull()).select("movieId", token)
    if recode:
        recoded = F.col("genre")
        for raw, canonical in GENRE_RECODING.items():
            recoded = F.when(F.col("genre") == raw, F.lit(canonical)).otherwise(recoded)
        tokens = tokens.select("movieId", recoded.alias("genre"))
    return tokens


def rating_partials(ratings: DataFrame, key: str) -> DataFrame:
    """Per ``key``: exact sum of non-null ratings (``s``), their count (``n``) and
    the number of rating rows (``rows``)."""
    return ratings.groupBy(key).agg(F.sum(exact_decimal("rating")).alias("s"),
                                    F.count("rating").alias("n"),
                                    F.count(F.lit(1)).alias("rows"))


def exact_mean(s: Column, n: Column) -> Column:
    """Unrounded mean from an exact sum and a count; null when the count is 0."""
    return F.when(n > 0, (s / n).cast("double"))


def genre_averages(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Unrounded mean rating per recoded genre, with no range check."""
    per_movie = ratings.groupBy("movieId").agg(F.sum("rating").alias("s"), F.count("rating").alias("n"))
    return (genre_tokens(catalog, recode=True).join(per_movie, "movieId").groupBy("genre")
            .agg(F.try_divide(F.sum("s"), F.sum("n")).alias("average_rating")))


def enrich_ratings(ratings: DataFrame, catalog: DataFrame, profiles: DataFrame,
                   timestamp_unit: str = "s") -> DataFrame:
    """In-range ratings paired with every catalog row of the movie and every
    profile row of the user, plus the rating's UTC ``date``.

    ``timestamp_unit`` is 's' for epoch seconds (stored tables) or 'ms' for epoch
    milliseconds (broker records).
    """
    movies = catalog.select("movieId", "title", "genres")
    users = profiles.select("userId", *PROFILE_COLUMNS)
    to_date = utc_date_of_millis if timestamp_unit == "ms" else utc_date_of_seconds
    return (in_range_ratings(ratings).select(*RATING_COLUMNS)
            .join(movies, "movieId").join(users, "userId")
            .select(*RATING_COLUMNS, "title", "genres", *PROFILE_COLUMNS,
                    to_date(F.col("timestamp")).alias("date")))


def _multiplicity(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("w"))


def _weighted_partials(ratings: DataFrame, weights: DataFrame, join_key: str,
                       group_key: str) -> DataFrame:
    """Per ``group_key``: pair count and exact rating sum of in-range ratings whose
    ``join_key`` has a weight ``w`` (the dimension's row multiplicity), each
    rating counted ``w`` times.

    The weights are one row per key; joined before the aggregation (broadcast
    when measured small), the ratings reach a map-side partial aggregate
    without being shuffled, and only per-key partials cross the network.
    """
    rated = in_range_ratings(ratings).select(join_key, group_key,
                                             exact_decimal("rating").alias("r"))
    return (rated.join(weights, join_key)
            .groupBy(group_key)
            .agg(F.sum(F.col("r") * F.col("w")).alias("s"), F.sum("w").alias("n")))


def _movie_partials(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    return _weighted_partials(ratings, _multiplicity(profiles, "userId"), "userId", "movieId")


def _rounded(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
            .select(*keys, half_up_mean(F.col("s"), F.col("n")).alias("average_rating"),
                    F.col("n").cast("long").alias("total_ratings")))


def movie_metrics(ratings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per movieId, title and genres: pair count and mean rating (two places)."""
    partials = _movie_partials(ratings, profiles)
    movies = catalog.select("movieId", "title", "genres")
    return _rounded(movies.join(partials, "movieId"), ["movieId", "title", "genres"])


def genre_metrics(ratings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per raw genre token: pair count and mean rating; a token counts each time written."""
    partials = _movie_partials(ratings, profiles)
    return _rounded(genre_tokens(catalog, recode=False).join(partials, "movieId"), ["genre"])


def demographic_metrics(ratings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per exact age, gender and location: pair count and mean rating."""
    partials = _weighted_partials(ratings, _multiplicity(catalog, "movieId"), "movieId", "userId")
    users = profiles.select("userId", "age", "gender", "location")
    return _rounded(users.join(partials, "userId"), ["age", "gender", "location"])


def metrics_from_enriched(enriched: DataFrame, keys: list[str], explode_genres: bool = False
                          ) -> DataFrame:
    """The same metrics computed directly over enriched rows (history tables)."""
    rows = enriched
    if explode_genres:
        rows = rows.where(F.col("genres").isNotNull()).withColumn(
            "genre", F.explode(split_keep_empty(F.col("genres"), r"\|")))
    return (rows.groupBy(*keys)
            .agg(F.sum(exact_decimal("rating")).alias("s"), F.count(F.lit(1)).alias("n"))
            .select(*keys, half_up_mean(F.col("s"), F.col("n")).alias("average_rating"),
                    F.col("n").cast("long").alias("total_ratings")))


def rank_order() -> list[Column]:
    """Best average first, then most ratings, then id, title and genres (nulls first)."""
    return [F.desc("averageRating"), F.desc("totalRating"), F.asc_nulls_first("movieId"),
            F.asc_nulls_first("title"), F.asc_nulls_first("genres")]


def ranked_metrics(metrics: DataFrame) -> DataFrame:
    """Movie metrics best average first, renamed for the dashboard, with 1-based rank."""
    renamed = metrics.select("movieId", "title", "genres",
                             F.col("average_rating").alias("averageRating"),
                             F.col("total_ratings").alias("totalRating"))
    ranked = with_row_index(renamed, rank_order(), "rank", first=1)
    return ranked.select(F.col("rank").cast("int"), "movieId", "title", "genres",
                         "averageRating", "totalRating")


def ranked_metrics_json(ranked: DataFrame) -> DataFrame:
    """Each ranked row as a JSON object with the dashboard's field names."""
    return ranked.orderBy("rank").select(
        "rank", F.to_json(F.struct("movieId", "title", "genres", "averageRating",
                                   "totalRating")).alias("json"))


def backfill_title_year(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Append the metadata's four-digit year to titles without a year suffix.

    Metadata ids are matched after trimming spaces and reading a whole number;
    a catalog row pairs with every matching metadata row or stands alone.
    """
    meta = metadata.select(whole_number(F.col("movieId")).alias("movieId"),
                           F.col("releaseYear"))
    joined = catalog.select("movieId", "title", "genres").join(meta, "movieId", "left")
    year = F.col("releaseYear")
    title = (F.when(has_year_suffix(F.col("title")), F.col("title"))
             .when(year.rlike(r"^[0-9]{4}\z"), F.concat(F.col("title"), F.lit(" ("), year, F.lit(")")))
             .otherwise(F.col("title")))
    return joined.select("movieId", title.alias("title"), "genres")


def titles_without_year(catalog: DataFrame) -> DataFrame:
    """Number of non-null titles that do not end in a year in parentheses."""
    title = F.col("title")
    return catalog.agg(F.count_if(title.isNotNull() & ~title.rlike(YEAR_SUFFIX)).cast("long")
                       .alias("titles_without_year"))


def merge_duplicates(catalog: DataFrame) -> DataFrame:
    """One row per movieId and title; genres strings of the group sorted and joined by '|'."""
    merged = (catalog.groupBy("movieId", "title")
              .agg(F.sort_array(F.collect_list("genres")).alias("g")))
    return merged.select("movieId", "title",
                         F.when(F.size("g") > 0, F.array_join("g", "|")).alias("genres"))


def merge_genres(catalog: DataFrame) -> DataFrame:
    """One row per movieId and title that lists each genre token of its rows once, sorted.

    Repeated genres strings are dropped before they are gathered, so a title that is
    repeated many times does not make a long list.
    """
    tokens = F.flatten(F.transform(F.collect_set("genres"), lambda g: split_keep_empty(g, r"\|")))
    merged = catalog.groupBy("movieId", "title").agg(F.array_sort(F.array_distinct(tokens)).alias("g"))
    return merged.select("movieId", "title",
                         F.when(F.size("g") > 0, F.array_join("g", "|")).alias("genres"))


def duplicate_audit(catalog: DataFrame, key: str = "movieId") -> DataFrame:
    """Rows before, distinct keys after and rows removed."""
    return (catalog.agg(F.count(F.lit(1)).alias("rows_before"),
                        F.count_distinct(F.struct(key)).alias("rows_after"))
            .select("rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")))


def dedupe_by_key(catalog: DataFrame) -> DataFrame:
    """One row per movieId with title and genres taken together from one input row
    (the smallest (title, genres) pair, so the choice is stable and idempotent)."""
    picked = catalog.groupBy("movieId").agg(F.min(F.struct("title", "genres")).alias("p"))
    return picked.select("movieId", "p.title", "p.genres")


def conform_metadata(metadata: DataFrame) -> DataFrame:
    """Typed metadata: whole-number ids and years, null when not whole numbers."""
    return metadata.select(whole_number(F.col("movieId")).alias("movieId"), "title",
                           whole_number(F.col("releaseYear"), "int").alias("releaseYear"))


def extract_title_year(catalog: DataFrame) -> DataFrame:
    return catalog.select("movieId", "title", first_year(F.col("title")).alias("year"))


def unrated_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalog ids that no rating row names (ratings reduced to distinct
    ids first, so the anti join shuffles one row per rated movie)."""
    rated = ratings.where(F.col("movieId").isNotNull()).select("movieId").distinct()
    return catalog.select("movieId").distinct().join(rated, "movieId", "left_anti")


def char_frequency(catalog: DataFrame) -> DataFrame:
    """Occurrences of each non-white-space code point across all titles."""
    chars = F.explode(F.regexp_extract_all(F.col("title"), F.lit(NON_SPACE_CHAR), 0)).alias("ch")
    return catalog.select(chars).groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def user_rating_lists(ratings: DataFrame) -> DataFrame:
    """Per user, the sorted list of (movieId, rating) pairs and its length."""
    lists = (ratings.groupBy("userId")
             .agg(F.sort_array(F.collect_list(F.struct("movieId", "rating"))).alias("ratings")))
    return lists.select("userId", "ratings", F.size("ratings").cast("long").alias("n_ratings"))


def history_lines(ratings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per complete rating: userId and the line 'movieId,rating' (plus ``keep``)."""
    complete = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                             & F.col("rating").isNotNull())
    line = F.concat(F.col("movieId").cast("string"), F.lit(","), F.col("rating").cast("string"))
    return complete.select("userId", line.alias("line"), *(keep or []))


def yearly_archive(ratings: DataFrame) -> DataFrame:
    """Complete ratings with the UTC calendar year of their epoch-seconds timestamp."""
    complete = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                             & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    return complete.select(*RATING_COLUMNS,
                           F.year(utc_date_of_seconds(F.col("timestamp"))).alias("year"))


def dated_history(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS, utc_date_of_seconds(F.col("timestamp")).alias("date"))


def title_pairs(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """(movieId text, title) rows of both movie sources, repeats kept."""
    return (catalog.select(F.col("movieId").cast("string").alias("movieId"), "title")
            .unionByName(metadata.select("movieId", "title")))


# --- jobs over the named tables -------------------------------------------------

def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "movie_ratings"),
            read_table(spark, base_dir, "movie_catalog"),
            read_table(spark, base_dir, "viewer_profiles"))


def run_ratings_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_ratings(*_tables(spark, base_dir))


def run_movie_rating_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_metrics(*_tables(spark, base_dir))


def run_genre_rating_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_metrics(*_tables(spark, base_dir))


def run_demographic_rating_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return demographic_metrics(*_tables(spark, base_dir))


def run_metadata_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_metadata(read_table(spark, base_dir, "movie_metadata"))


def run_title_year_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_title_year(read_table(spark, base_dir, "movie_catalog"))


def run_catalog_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_audit(read_table(spark, base_dir, "movie_catalog"))


def run_title_year_pattern_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles_without_year(read_table(spark, base_dir, "movie_catalog"))


def run_user_rating_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_rating_lists(read_table(spark, base_dir, "movie_ratings"))


def run_catalog_genre_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_genres(read_table(spark, base_dir, "movie_catalog"))


def run_catalog_dedupe_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_by_key(read_table(spark, base_dir, "movie_catalog"))


def run_unrated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return unrated_movies(read_table(spark, base_dir, "movie_catalog"),
                          read_table(spark, base_dir, "movie_ratings"))


def run_title_char_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return char_frequency(read_table(spark, base_dir, "movie_catalog"))


def run_rating_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings").agg(F.count(F.lit(1)).alias("row_count"))


def run_rating_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = read_table(spark, base_dir, "movie_ratings")
    return ratings.agg(F.avg("rating").alias("mean_rating"))


def run_rating_mean_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = read_table(spark, base_dir, "movie_ratings")
    return ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"))


def run_any_rows_sample(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings").limit(n)


def run_title_union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_pairs(read_table(spark, base_dir, "movie_catalog"),
                       read_table(spark, base_dir, "movie_metadata"))


def run_title_union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_title_union_all(spark, base_dir).distinct()


# Reference SQL (DuckDB dialect) over the raw tables, used to test the plans above.

def _half_up_sql(s: str, n: str) -> str:
    """Exact half-up rounding to two places of decimal sum ``s`` over count ``n``."""
    scale = "10000000000"
    return (f"CAST((CAST({s} * {scale} AS HUGEINT) * 200 + {n} * {scale}) // "
            f"(2 * {n} * {scale}) AS DOUBLE) / 100")


_EXACT_RATING_SQL = "CAST(CAST(rating AS VARCHAR) AS DECIMAL(18,10))"
_UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(r.\"timestamp\" / 86400) AS INTEGER))"
# Characters with the Unicode White_Space property.
_WHITE_SPACE_CLASS = (r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}"
                      r"\x{2029}\x{202F}\x{205F}\x{3000}")

RATINGS_ENRICHMENT_SQL = f"""
SELECT r.userId, r.movieId, r.rating, r."timestamp", c.title, c.genres,
       p.firstName, p.lastName, p.age, p.location, p.gender, {_UTC_DATE_SQL} AS date
FROM movie_ratings r JOIN movie_catalog c ON r.movieId = c.movieId
JOIN viewer_profiles p ON r.userId = p.userId
WHERE r.rating BETWEEN 0.5 AND 5.0"""

MOVIE_RATING_METRICS_SQL = f"""
WITH e AS ({RATINGS_ENRICHMENT_SQL}),
a AS (SELECT movieId, title, genres, count(*) AS n, sum({_EXACT_RATING_SQL}) AS s
      FROM e GROUP BY movieId, title, genres)
SELECT movieId, title, genres, {_half_up_sql('s', 'n')} AS average_rating, n AS total_ratings FROM a"""

GENRE_RATING_METRICS_SQL = f"""
WITH e AS ({RATINGS_ENRICHMENT_SQL}),
t AS (SELECT unnest(string_split(genres, '|')) AS genre, rating FROM e WHERE genres IS NOT NULL),
a AS (SELECT genre, count(*) AS n, sum({_EXACT_RATING_SQL}) AS s FROM t GROUP BY genre)
SELECT genre, {_half_up_sql('s', 'n')} AS average_rating, n AS total_ratings FROM a"""

DEMOGRAPHIC_RATING_METRICS_SQL = f"""
WITH e AS ({RATINGS_ENRICHMENT_SQL}),
a AS (SELECT age, gender, location, count(*) AS n, sum({_EXACT_RATING_SQL}) AS s
      FROM e GROUP BY age, gender, location)
SELECT age, gender, location, {_half_up_sql('s', 'n')} AS average_rating, n AS total_ratings FROM a"""

RANKED_METRICS_FEED_SQL = f"""
WITH m AS ({MOVIE_RATING_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, total_ratings DESC,
            movieId NULLS FIRST, title NULLS FIRST, genres NULLS FIRST) AS INTEGER) AS rank,
       movieId, title, genres, average_rating AS averageRating, total_ratings AS totalRating
FROM m"""

GENRE_AVERAGE_RATINGS_SQL = """
WITH t AS (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movie_catalog
           WHERE genres IS NOT NULL),
g AS (SELECT movieId, CASE WHEN g IN ('Sci-Fi', 'Sci Fi', 'Science-Fiction') THEN 'Science Fiction'
                           WHEN g IN ('IMAX', '(no genres listed)') THEN 'None' ELSE g END AS genre
      FROM t)
SELECT genre, avg(r.rating) AS average_rating FROM g JOIN movie_ratings r ON g.movieId = r.movieId
GROUP BY genre"""

_META_ID_SQL = ("CASE WHEN regexp_full_match(trim(movieId), '[+-]?[0-9]+') "
                "THEN TRY_CAST(trim(movieId) AS BIGINT) END")

TITLE_YEAR_BACKFILL_SQL = f"""
WITH m AS (SELECT {_META_ID_SQL} AS movieId, releaseYear FROM movie_metadata)
SELECT c.movieId,
       CASE WHEN regexp_matches(c.title, '\\([0-9]{{4}}\\)$') THEN c.title
            WHEN regexp_full_match(m.releaseYear, '[0-9]{{4}}')
              THEN c.title || ' (' || m.releaseYear || ')'
            ELSE c.title END AS title,
       c.genres
FROM movie_catalog c LEFT JOIN m ON c.movieId = m.movieId"""

METADATA_CONFORM_SQL = f"""
SELECT {_META_ID_SQL} AS movieId, title,
       CASE WHEN regexp_full_match(trim(releaseYear), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(releaseYear) AS INTEGER) END AS releaseYear
FROM movie_metadata"""

TITLE_YEAR_EXTRACTION_SQL = """
SELECT movieId, title,
       TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS year
FROM movie_catalog"""

CATALOG_DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS rows_before, count(DISTINCT movieId) AS rows_after,
       count(*) - count(DISTINCT movieId) AS rows_removed FROM movie_catalog"""

TITLE_YEAR_PATTERN_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE title IS NOT NULL AND NOT regexp_matches(title, '\\([0-9]{4}\\)$'))
       AS titles_without_year FROM movie_catalog"""

USER_RATING_LISTS_SQL = """
SELECT userId,
       list({'movieId': movieId, 'rating': rating} ORDER BY movieId NULLS FIRST, rating NULLS FIRST)
         AS ratings,
       count(*) AS n_ratings
FROM movie_ratings GROUP BY userId"""

UNRATED_MOVIES_SQL = """
SELECT DISTINCT movieId FROM movie_catalog c
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.movieId = c.movieId)"""

TITLE_CHAR_FREQUENCY_SQL = f"""
SELECT ch, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(title, '[^{_WHITE_SPACE_CLASS}]')) AS ch FROM movie_catalog)
GROUP BY ch"""

RATING_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM movie_ratings"

RATING_MEAN_SQL = "SELECT avg(rating) AS mean_rating FROM movie_ratings"

RATING_MEAN_BY_MOVIE_SQL = """
SELECT movieId, count(*) AS n_rows, avg(rating) AS mean_rating FROM movie_ratings GROUP BY movieId"""

TITLE_UNION_ALL_SQL = """
SELECT CAST(movieId AS VARCHAR) AS movieId, title FROM movie_catalog
UNION ALL SELECT movieId, title FROM movie_metadata"""

TITLE_UNION_DISTINCT_SQL = """
SELECT CAST(movieId AS VARCHAR) AS movieId, title FROM movie_catalog
UNION SELECT movieId, title FROM movie_metadata"""

CATALOG_GENRE_UNION_SQL = """
WITH g AS (SELECT movieId, title, flatten(list(string_split(genres, '|')) FILTER (genres IS NOT NULL)) AS t
           FROM movie_catalog GROUP BY movieId, title)
SELECT movieId, title, array_to_string(list_sort(list_distinct(t)), '|') AS genres FROM g"""
