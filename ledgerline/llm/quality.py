"""Score documents for quality with gradient-boosted trees over text statistics.

Each text is described by a few statistics of its characters, words and lines.  The trees
are grown on histograms of binned statistics and stored as flat arrays, one complete
binary tree after another, so that a batch of documents walks all trees in a few
vectorised steps.  Training uses a bounded sample of labelled rows; every document is
scored, in the scan's own tasks and over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import content
from ledgerline.sources.tables import read_table

# Labelled rows that training takes at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 64, 0.2, 5.0

STATISTICS = 12

# Classes of UTF-8 bytes: 0 letters, 1 capitals, 2 digits, 3 white space, 4 sentence
# marks, 5 other signs.
BYTE_CLASS = np.zeros(256, dtype=np.uint8)
for _members, _kind in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2), (b" \t\n\r\v\f", 3),
                        (b".,;:?!'\"-()", 4), (b"#$%&*+/<=>@[\\]^_`{|}~", 5)):
    BYTE_CLASS[list(_members)] = _kind


def statistics(text: str) -> list[float]:
    """What the trees see of a text.  An empty text has zeros throughout."""
    if not text:
        return [0.0] * STATISTICS
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    small, capitals, digits, spaces, marks, signs = np.bincount(BYTE_CLASS[data], minlength=6) / len(data)
    words = text.split()
    n = max(1, len(words))
    lines = text.split("\n")
    return [
        np.log1p(len(text)), capitals / max(1e-9, capitals + small), digits, spaces, marks, signs,
        len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), text.count("!") / n, text.count("|") / n,
    ]


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``limit`` have a row of inner nodes per tree, ``leaf`` one of leaves."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        trees, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), dtype=np.int64)
        index = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[index, self.feature[trees, node]] > self.limit[trees, node])
        total = self.start + self.leaf[trees, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for 0/1 labels.  Without rows, every score is one half."""
    inner, n = 2 ** DEPTH - 1, len(rows)
    features = rows.shape[1] if n else 1
    feature = np.zeros((TREES, inner), dtype=np.int64)
    limit = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    start = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))) if n else 0.0
    if not n:
        return Trees(start, feature, limit, leaf)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total = np.full(n, start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f in range(features):
                cell = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(cell, weights, width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for weights in (slope, bend))
                gain = (g ** 2 / (h + SMOOTHING) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SMOOTHING)
                        - g[:, -1:] ** 2 / (h[:, -1:] + SMOOTHING))[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain.max(axis=1) > best)
                best[better] = gain.max(axis=1)[better]
                feature[tree, first + better], limit[tree, first + better] = f, edges[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[tree, node]] > limit[tree, node])
        place = node - inner
        g, h = (np.bincount(place, weights, inner + 1) for weights in (slope, bend))
        leaf[tree] = RATE * g / (h + SMOOTHING)
        total += leaf[tree, place]
    return Trees(start, feature, limit, leaf)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Every third document, by the CRC-32 of its id as text: never learnt from."""
    id_ = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Trees for ``labels.quality``, learnt from at most ``most`` labelled documents.

    Held-out documents, null labels and labels of missing documents are left out.
    """
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    # The sample is bounded by ``most`` rows of two numbers, so it can be broadcast.
    found = (docs.select("doc_id", content().alias("text")).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", described("text").alias("row"), "quality").orderBy("doc_id", "row", "quality").collect())
    return grow(np.array([r.row for r in found]).reshape(-1, STATISTICS),
                np.array([r.quality for r in found], dtype=float))


def score(trees: Trees, text: str | Column = "text") -> Column:
    """The quality of each text, 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array(texts.map(statistics).tolist()).reshape(-1, STATISTICS)), dtype=float)

    return scored(content(text))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    return docs.where(score(train(docs, labels)) >= least)


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the whole corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trees = train(docs, read_table(spark, sf_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), score(trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
