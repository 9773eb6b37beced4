"""Draw the documents of a corpus that look most like a target collection.

Documents and target texts are described by their runs of one and two words, hashed into
buckets.  A bucket's gain is the logarithm of how much more common it is in the target than
in the corpus, and a document weighs the mean gain of its features.  Random noise that
depends on the document's id alone is added to the weights, so the highest scores are a
draw without replacement in which likelier documents come up more often.

Corpora repeat their lines: notices, menus, quotations.  New lines part words, so a text is
cut there, and the features inside each distinct line are worked out once and multiplied by
its occurrences.  Only the pairs of words across two lines are added one by one.  Lines are
told apart within a task, window after window of text, so no text is ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import chunks, content, stored
from ledgerline.operators.windows import with_row_index
from ledgerline.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS, SHARE, SEED = 20, 25, 7
# Characters of text among which equal lines are found.
WINDOW_CHARS = 1 << 22
# Digits, letters in lower case and all other characters beyond ASCII make words.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


@dataclass(frozen=True)
class Lines:
    """The distinct lines of some texts and the features inside and across them.

    ``line`` and ``text`` name the lines with words, text after text.  ``inside`` holds the
    buckets of the distinct lines' own features, ``owner`` the line of each.  ``across``
    holds the buckets of pairs over two lines, ``across_text`` the text of each.
    """

    words: np.ndarray
    line: np.ndarray
    text: np.ndarray
    inside: np.ndarray
    owner: np.ndarray
    across: np.ndarray
    across_text: np.ndarray


def cut_lines(texts: list[str], buckets: int = BUCKETS) -> Lines:
    index: dict[str, int] = {}
    cut = [[index.setdefault(line, len(index)) for line in text.split("\n")] for text in texts]
    words = [line.encode("utf-8", "replace").translate(WORDS).split() for line in index]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = [w for ws in words for w in ws]
    # The checksum of a pair continues that of its first word and the space after it.
    single = list(map(crc32, flat))
    spaced = list(map(crc32, repeat(b" "), single))
    pairs = np.fromiter(map(crc32, flat[1:], spaced), dtype=np.int64, count=max(0, len(flat) - 1))
    owner = np.repeat(np.arange(len(words)), sizes)
    same = owner[1:] == owner[:-1]
    line = np.array([i for lines in cut for i in lines], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), [len(lines) for lines in cut])
    line, text = line[sizes[line] > 0], text[sizes[line] > 0]
    joined = np.flatnonzero(text[1:] == text[:-1])
    ends = np.cumsum(sizes)
    before, after = (ends[line[joined]] - 1).tolist(), (ends - sizes)[line[joined + 1]].tolist()
    across = np.fromiter((crc32(flat[b], spaced[a]) for a, b in zip(before, after)), dtype=np.int64, count=len(joined))
    return Lines(sizes, line, text, np.r_[np.array(single, dtype=np.int64), pairs[same]] % buckets,
                 np.r_[owner, owner[1:][same]], across % buckets, text[joined])


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own, so at most ``buckets`` rows per task are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for part in chunks(rows, WINDOW_CHARS):
                found = cut_lines(rows[part], buckets)
                times = np.bincount(found.line, minlength=len(found.words))
                # Sums of whole numbers: exact in doubles.
                total += np.bincount(found.inside, times[found.owner], buckets).astype(np.int64)
                total += np.bincount(found.across, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    result = np.zeros(buckets, dtype=np.int64)
    for r in (texts.select(content(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        result[r.bucket] = r.n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target."""
    size = len(corpus)
    corpus_all, target_all = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_all / ((s + 1.0) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for part in chunks(rows, WINDOW_CHARS):
                found, n = cut_lines(rows[part], len(gains)), part.stop - part.start
                own = np.bincount(found.owner, gains[found.inside], len(found.words))
                total = (np.bincount(found.text, own[found.line], n)
                         + np.bincount(found.across_text, gains[found.across], n)).astype(np.int64)
                words = np.bincount(found.text, found.words[found.line], n).astype(np.int64)
                features = np.maximum(2 * words - 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, n), pa.array(words), pa.array(features),
                     pa.array(total // np.maximum(features, 1))], names=[id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, content(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def noise(id_: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise, fixed by the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def rank_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``share`` percent of the documents that have at least ``least_words`` words.

    Every row of ``docs`` is returned with ``n_features``, ``weight``, ``score`` and its
    ``rank`` in the draw, null if it was not drawn.  Equal scores go to the smaller id.
    Null texts have no features and weigh 0; repeated rows take part each.  An empty table
    gives no rows, and an empty target leaves the weights to how rare features are.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scored = stored(weigh(docs, gains, id_col, text_col)
                    .withColumn("score", F.col("weight") + noise(F.col(id_col), seed))
                    .withColumn("fits", F.col("n_words") >= least_words))
    drawn = scored.where("fits").count() * share // 100
    placed = with_row_index(scored, [F.desc("fits"), F.desc("score"), F.asc(id_col)], "rank", first=1)
    return placed.select(id_col, "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that ``rank_documents`` draws; takes its options.

    Ids should be unique: rows that share a drawn id all stay.
    """
    drawn = rank_documents(docs, target, id_col, **options).where("rank IS NOT NULL").select(id_col)
    return docs.join(drawn, id_col, "left_semi")


def run_benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a quarter of the corpus, likest to the benchmark texts."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
