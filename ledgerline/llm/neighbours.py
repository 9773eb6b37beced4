"""Blocks of neighbouring documents, so that each document meets the one that follows it.

Texts move once, to the task of their block.  The blocks' edges are a small table of about
two rows per block, which every task looks up by a coarse cell of the id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_followers(docs: DataFrame, blocks: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``block`` and ``guest``: about ``blocks`` blocks of neighbouring ids.

    The order is that of descending ids, and the first document follows the last.  Each block
    also holds, marked as a guest, the document that follows its last one.  Ids are whole
    numbers.  Rows that repeat an id share a block; rows without an id are left out, and an
    empty table gives no rows.
    """
    id_ = F.col(id_col).cast("long")
    lowest, highest = docs.agg(F.min(id_), F.max(id_)).first()
    # Ids are spread over as many cells as there are blocks; where they crowd, a cell meets several blocks.
    width = F.lit(max(float(highest or 0) - float(lowest or 0), 1.0) / blocks)
    shares = F.lit(np.arange(1, blocks + 1) / blocks)
    edges = (docs.agg(F.min(id_).alias("low"), F.max(id_).alias("high"), F.percentile_approx(id_, shares).alias("ends"))
             .select("low", F.array_sort(F.array_distinct(F.concat("ends", F.array("high")))).alias("ends"))
             .select(F.size("ends").alias("__blocks"), F.posexplode(F.arrays_zip(
                 F.concat(F.array("low"), F.transform("ends", lambda end: end + 1)).alias("low"),
                 F.col("ends").alias("high"))).alias("block", "edge"))
             .where("edge.high IS NOT NULL")
             .select("__blocks", F.col("block").alias("__block"), F.col("edge.low").alias("__low"), F.col("edge.high").alias("__high"))
             .withColumn("__cell", F.explode(F.sequence(F.floor(F.col("__low") / width), F.floor(F.col("__high") / width)))))
    placed = docs.join(F.broadcast(edges), (F.floor(id_ / width) == F.col("__cell")) & id_.between(F.col("__low"), F.col("__high")))
    own = F.struct(F.col("__block").alias("block"), F.lit(False).alias("guest"))
    visit = F.struct(((F.col("__block") + 1) % F.col("__blocks")).alias("block"), F.lit(True).alias("guest"))
    return placed.select(*docs.columns, F.inline(F.when(id_ == F.col("__high"), F.array(own, visit)).otherwise(F.array(own))))
