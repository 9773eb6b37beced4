"""Tell the language of texts by the nearest of several centroids per language.

A text is the vector of its letter trigrams, weighted by TF-IDF and scaled to length one.
The labelled texts of each language are clustered, so that prose, lists and tables of one
language may each have a centroid of their own.  A text takes the language of the centroid
with the greatest cosine.  Every centroid knows how far away its own texts lie; a text
farther away than nearly all of them is marked as not accepted.

Centroids are learnt from a bounded sample of labelled texts, each language in a task of
its own.  All other texts are told in the scan's own tasks, over their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import chunks, stored
from ledgerline.sources.tables import read_table

# Labelled texts that each language gives, chosen by a hash of their ids, and how many
# languages are learnt at most: together they bound the sample.
TEXTS_PER_LANGUAGE, LANGUAGES = 500, 1000
CENTROIDS, ROUNDS = 4, 12
FEATURES = 4096
UNKNOWN = "und"
# The share of a centroid's own texts that lie within its reach.
WITHIN = 0.995
# Texts whose vectors are held at a time.
ROWS = 512

# ASCII letters stay, and so do all bytes of other characters; the rest parts words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed trigram of letters occurs: one row per text."""
    parts = [b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()) + b"  "
             for text in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    sizes = np.array([len(part) for part in parts])
    row = np.repeat(np.arange(len(texts)), sizes)[:-2]
    # Trigrams that run into the next text begin in the two spaces at the end.
    inside = (data[:-2] != 32) | (data[1:-1] != 32)
    return np.bincount(row[inside] * FEATURES + code[inside],
                       minlength=len(texts) * FEATURES).reshape(-1, FEATURES)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters has zeros throughout."""
    rows = np.log1p(trigram_counts(texts).astype(np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Centroids:
    """``names[i]`` is the language of row ``i`` of ``rows``; ``reach`` its least cosine."""

    idf: np.ndarray
    names: np.ndarray
    rows: np.ndarray
    reach: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and whether the text lies within the centroid's reach."""
        if not len(self.names):
            return (np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool))
        cosine = vectors(texts, self.idf) @ self.rows.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine.max(axis=1), 0, 1).astype(float)
        return self.names[best], score, score >= self.reach[best]


def cluster(rows: np.ndarray, most: int = CENTROIDS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one by cosine k-means, and the least cosine within their reach.

    Starts from the row farthest from those already taken, so the result depends on the
    rows and their order alone.
    """
    centres = rows[:1]
    while len(centres) < min(most, len(rows)):
        nearest = (rows @ centres.T).max(axis=1)
        if nearest.min() > 1 - 1e-6:
            break
        centres = np.vstack([centres, rows[nearest.argmin()]])
    for _ in range(ROUNDS):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[own == i].sum(axis=0) for i in range(len(centres))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.maximum(length, 1e-9))[length[:, 0] > 0]
    cosine = rows @ centres.T
    own, near = cosine.argmax(axis=1), cosine.max(axis=1)
    reach = [np.quantile(near[own == i], 1 - WITHIN) if (own == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(reach)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def labelled_sample(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``draw`` and ``text`` of about ``most`` rows of each language, drawn by a hash
    of the id; smaller languages give all their rows.

    Of more than ``LANGUAGES`` languages, only the largest are learnt.
    """
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 31)) / (1 << 31)
    rows = docs.select(draw.alias("draw"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
                       ).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang").limit(LANGUAGES)
    # At most LANGUAGES rows, so the texts stay where they are.
    return rows.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("size") < most).drop("size")


def learn(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> Centroids:
    """Centroids of every language in ``docs``, from about ``most`` texts of each.

    Rows without a language or without a letter teach nothing.  The driver receives a few
    vectors per language.
    """
    sample = stored(labelled_sample(docs, most, id_col, text_col, lang_col))

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        texts, found = group["text"].tolist(), np.zeros(FEATURES, dtype=np.int64)
        for part in parts(texts):
            found += (trigram_counts(texts[part]) > 0).sum(axis=0)
        return pd.DataFrame({"n": [len(texts)], "found": [found.tobytes()]})

    spreads = sample.groupBy("lang").applyInPandas(spread, "n long, found binary").collect()
    total = sum(r.n for r in spreads)
    found = sum((np.frombuffer(r.found, dtype=np.int64) for r in spreads), np.zeros(FEATURES, dtype=np.int64))
    idf = np.log((1 + total) / (1 + found)).astype(np.float32) + np.float32(0.1)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values(["draw", "text"])["text"].tolist()
        rows, reach = cluster(np.vstack([vectors(texts[part], idf) for part in parts(texts)]))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [r.astype(np.float32).tobytes() for r in rows],
                             "reach": reach})

    rows = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centre binary, reach double").collect())
    return Centroids(idf, np.array([r.lang for r in rows], dtype=object),
                     np.array([np.frombuffer(r.centre, dtype=np.float32) for r in rows]).reshape(-1, FEATURES),
                     np.array([r.reach for r in rows]))


def parts(texts: list[str]) -> Iterator[slice]:
    """Runs of texts that are bounded in characters and in number."""
    for part in chunks(texts):
        for start in range(part.start, part.stop, ROWS):
            yield slice(start, min(start + ROWS, part.stop))


def identify(docs: DataFrame, centroids: Centroids, id_col: str = "doc_id", text_col: str = "text",
             reject: bool = True) -> DataFrame:
    """Each row's language: ``id_col``, ``language``, ``score`` (the cosine), ``accepted``.

    A null text, and a text without a letter, is ``und`` with score 0.  With ``reject``, so
    is the language of a text that is not accepted; its score stays.  Repeated rows are told
    each; an empty table gives no rows, and without any centroid all texts are ``und``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in parts(texts):
                known = np.array([text != "" for text in texts[part]])
                names, score, near = centroids.nearest(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, part.stop - part.start),
                     pa.array(np.where(known & (near | (not reject)), names, UNKNOWN), pa.string()),
                     pa.array(np.where(known, score, 0.0)), pa.array(near & known)],
                    names=[id_col, "language", "score", "accepted"])

    kind = docs.schema[id_col].dataType.simpleString()
    lettered = F.when(has_letter(F.col(text_col)), F.col(text_col)).otherwise("").alias("text")
    return docs.select(id_col, lettered).mapInArrow(
        run, f"`{id_col}` {kind}, language string, score double, accepted boolean")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Every fourth document, by the CRC-32 of its id as text: never learnt from."""
    id_ = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document.  Far texts keep their nearest language, marked as not accepted."""
    docs = read_table(spark, sf_dir, "documents")
    told = identify(docs, learn(docs.where(~held_out())), reject=False)
    return told.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")
