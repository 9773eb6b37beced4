"""Find documents with equal texts, however many copies one text has.

Copies are combined in three steps.  Each scan task first combines its own (partial
aggregation), then the tasks' results meet in groups salted by task, so that no single
task receives all copies of a text, and last the winners of the salts are combined.
Every step groups by the digest and by the whole text, so texts are compared in full
and an equal digest alone never makes a copy.  Rows then find their group by digest;
should one digest ever cover two texts, the job stops with an error instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import content
from ledgerline.sources.tables import read_table

SALTS = 32


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (the largest id that has
    it) and ``group_size``.  A null text counts as empty; null ids lose to all others."""
    text = content(text_col)
    tasks = (docs.select(F.col(id_col).alias("keep_id"), text.alias("text"))
             .select("*", F.unhex(F.sha2("text", 256)).alias("digest"),
                     F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))
             .groupBy("digest", "text", "salt")
             .agg(F.max("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("size")))
    texts = tasks.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
    return (texts.groupBy("digest")
            .agg(F.max("keep_id").alias("keep_id"), F.max("size").alias("group_size"),
                 F.count(F.lit(1)).alias("texts"))
            .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id",
                    F.when(F.col("texts") == 1, F.col("group_size"))
                    .otherwise(F.raise_error(F.lit("two texts share one digest")).cast("long"))
                    .alias("group_size")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows that repeat an id and its text count as copies of each other and are all marked
    as kept.  An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.sha2(content(text_col), 256).alias("text_sha256"))
    # A busy text makes one join key hot; adaptive execution splits it among tasks.
    return (rows.join(copy_groups(docs, id_col, text_col), "text_sha256")
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    Of rows that repeat that id as well, any one stays.
    """
    # One key for id and digest, so that the join's partitioning also serves the last step.
    key = lambda digest, id_: F.concat_ws(":", digest, F.col(id_).cast("string"))
    kept = copy_groups(docs, id_col, text_col).select(key(F.col("text_sha256"), "keep_id").alias("__key"))
    return (docs.withColumn("__key", key(F.sha2(content(text_col), 256), id_col))
            .join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key"))


def run_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the whole corpus by equal text."""
    return mark_copies(read_table(spark, sf_dir, "documents"))
