"""Allow and block web addresses by host and path rules.

Every address is expanded into all pairs of a host suffix (cut at label borders) and a
path prefix (of the lengths that occur among the rules).  The pairs meet the rules in an
equi-join on a short prefix of their SHA-256 digests, then the full digests must agree,
and the longest rule that fits decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

DIGEST_PREFIX = 8
# What becomes of an address that no rule fits.
OTHERWISE = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path, verdict) of the site policy.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for a null address or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               otherwise: str = OTHERWISE) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all hosts
    below it when the path starts with the rule's.  Of fitting rules the longest wins; of
    two for the same host and path, ``block``.  Where none fits, ``rule`` is null and the
    verdict is ``otherwise``.  Repeated rows are judged each; columns of ``pages`` that
    bear one of the new names are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in new]
    # Two small facts about the rules: how deep their hosts go, and their path lengths.
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    labels = F.split("__host", r"\.")
    deepest = F.least(F.size(labels), F.lit(shape.labels or 1))
    suffixes = F.transform(F.sequence(F.lit(1), deepest),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(F.lit(shape.lengths or [0]).cast("array<int>"),
                                    lambda n: n <= F.length("__path")),
                           lambda n: F.substring("__path", F.lit(1), n))
    pairs = (pages.select(F.struct(*kept).alias("__page"), host_of(F.col(url_col)).alias("__host"),
                          path_of(F.col(url_col)).alias("__path"),
                          F.monotonically_increasing_id().alias("__row"))
             .withColumn("__suffix", F.explode(suffixes))
             .withColumn("__prefix", F.explode_outer(prefixes))
             .withColumn("__digest", F.sha2(F.concat_ws("\n", "__suffix", "__prefix"), 256)))
    known = rules.select(F.concat("host", "path").alias("rule"), "verdict",
                         F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("__full"))
    short = lambda c: F.substring(c, 1, DIGEST_PREFIX)
    met = pairs.join(known.withColumn("__short", short("__full")),
                     short("__digest") == F.col("__short"), "left")
    fitting = F.when(F.col("__digest") == F.col("__full"),
                     F.struct(F.length("rule").alias("length"),
                              (F.col("verdict") == "block").alias("block"), "rule", "verdict"))
    return (met.groupBy("__row").agg(F.first("__page").alias("__page"), F.first("__host").alias("host"),
                                     F.first("__path").alias("path"), F.max(fitting).alias("__best"))
            .select("__page.*", "host", "path", F.col("__best.rule").alias("rule"),
                    F.coalesce("__best.verdict", F.lit(otherwise)).alias("verdict")))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    one = [spark.range(1).select(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
           for h, p, v in rules]
    return reduce(DataFrame.unionAll, one)


def run_site_policy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every crawled page's address by the site policy."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark, SITE_RULES)).drop("url")
