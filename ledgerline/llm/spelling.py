"""Group spelling variants: rare words that are one edit away from a much commoner word.

Two words one edit apart agree in the first half of the shorter word or in the rest of it.
So each word meets others in two lists: of words with the same first half, and of words
with the same second half, read backwards.  A list is sorted, and the edit matrix is filled
along it.  Neighbours share a prefix, and the matrix rows of that prefix are computed once
for all of them.  Only the three cells around the diagonal matter for one edit, and a range
of words is left as soon as its shared prefix is more than one edit away.

All words of a list look for their neighbours together: one vectorised step moves every
open pair of word and prefix on by one letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import run_starts, stored
from ledgerline.sources.tables import read_table

LEAST_LENGTH, LEAST_COUNT, COMMONER = 6, 5, 5
TYPO_RATE = 199
# Distinct words that a task counts before it passes them on.
COUNTED = 400_000
# Words whose neighbours are sought together, and rows of lists that are held for it.
QUERIES, LIST_ROWS = 20_000, 100_000

# Letters of Latin-1, A to Z in lower case; all other bytes part words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Runs of Latin letters in UTF-8, with A to Z in lower case."""
    plain = text.encode("latin-1", "replace").translate(LETTERS)
    return (plain if plain.isascii() else plain.decode("latin-1").encode()).split()


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT, typo_rate: int | None = TYPO_RATE) -> DataFrame:
    """Words of at least ``least_length`` letters that occur at least ``least_count`` times.

    With a ``typo_rate``, one in so many words of a document, chosen by a checksum of the
    document's id and the word, loses a letter: known misspellings that a run can be
    measured by.  Without it, words count as they stand.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode() for w in total]
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total.values(), pa.int64())],
                                               names=["word", "n"])
            total.clear()
            return batch

        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = [w for w in letter_runs(text) if len(w) >= least_length]
                total.update(words)
                if typo_rate:
                    start = crc32(f"{key}:".encode())
                    for word in set(words):
                        if (mark := crc32(word, start)) % typo_rate == 0:
                            letters, times = word.decode(), words.count(word)
                            at = mark % len(letters)
                            total[word] -= times
                            total[(letters[:at] + letters[at + 1:]).encode()] += times
                if len(total) > COUNTED:
                    yield counted()
        yield counted()

    source = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return (source.mapInArrow(run, "word string, n long").where(F.length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def one_edit_pairs(letters: np.ndarray, sizes: np.ndarray, lists: np.ndarray
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same list whose words are exactly one edit apart, each pair both ways.

    ``letters`` holds a word per row, filled up with zeros and sorted within each list.
    """
    n, width = letters.shape
    same = np.cumprod(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    shared = np.r_[-1, np.where(lists[1:] == lists[:-1], same, -1)]  # with the word above
    # A node is a range of words with a common prefix; it is named by its first word.
    nodes = [np.flatnonzero(shared < depth) for depth in range(width + 1)]
    for first in range(0, n, QUERIES):
        query = np.arange(first, min(n, first + QUERIES))
        node = np.searchsorted(nodes[0], query, side="right") - 1
        # Edits between the prefix and the query's first letters: one fewer, as many, one more.
        fewer, equal, more = (np.full(len(query), v, dtype=np.int8) for v in (2, 0, 1))
        for depth in range(width + 1):
            start = nodes[depth][node]
            ended = sizes[start] == depth
            over = sizes[query] - depth
            edits = np.select([over == -1, over == 0, over == 1], [fewer, equal, more], 2)
            hit = ended & (edits == 1)
            yield query[hit], start[hit]
            if depth == width:
                break
            ends = np.r_[nodes[depth][1:], n][node]
            low = np.searchsorted(nodes[depth + 1], start) + ended  # a word that ends here goes no further
            children = np.searchsorted(nodes[depth + 1], ends) - low
            source = np.repeat(np.arange(len(query)), children)
            node = np.arange(len(source)) - np.repeat(np.cumsum(children) - children - low, children)
            query, letter = query[source], letters[nodes[depth + 1][node], depth]
            fewer, equal, more = fewer[source], equal[source], more[source]
            fewer = np.minimum(fewer + (letters[query, max(depth - 1, 0)] != letter), equal + 1)
            equal = np.minimum(np.minimum(equal + (letters[query, depth] != letter), more + 1), fewer + 1)
            after = letters[query, depth + 1] if depth + 1 < width else 0
            more = np.minimum(more + (after != letter), equal + 1)
            near = np.minimum(np.minimum(fewer, equal), more) <= 1
            query, node, fewer, equal, more = query[near], node[near], fewer[near], equal[near], more[near]


def neighbours(words: DataFrame) -> DataFrame:
    """How many words are one edit away, and the commonest of them: ``word``, ``n_near``,
    ``near_n``, ``near``.  Words without such a neighbour are left out.

    ``words`` has ``word`` and ``n``, each word once.  A pair belongs to the length of its
    shorter word, so a word enters the lists of its own length and of one letter less.
    """
    length, half = F.length("word"), F.floor(F.col("size") / 2).cast("int")
    rows = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
            .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
            .withColumn("read", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
            .withColumn("known", F.when(F.col("backwards"), F.col("size") - half).otherwise(half))
            .select("size", "backwards", F.expr("substring(read, 1, known)").alias("half"),
                    F.expr("substring(read, known + 1)").alias("rest"), "n"))

    names, kinds = ["word", "n_near", "near_n", "near"], [pa.string(), pa.int64(), pa.int64(), pa.string()]

    def search(block: list[tuple]) -> pa.RecordBatch:
        # A list needs a word of the shorter length to hold any pair.
        shorter = {row[1:3] for row in block if len(row[2]) + len(row[3]) == row[0]}
        block = [row for row in block if row[1:3] in shorter]
        if not block:
            return pa.RecordBatch.from_arrays([pa.array([], t) for t in kinds], names=names)
        size, backwards, halves, rests, counts = zip(*block)
        n = np.array(counts, dtype=np.int64)
        full = [(h + r)[::-1] if b else h + r for b, h, r in zip(backwards, halves, rests)]
        order = np.empty(len(full), dtype=np.int64)
        order[sorted(range(len(full)), key=full.__getitem__)] = np.arange(len(full))
        sizes = np.array([len(r) for r in rests])
        letters = np.array(rests, dtype=f"U{max(1, sizes.max())}").view(np.uint32).reshape(len(rests), -1)
        key = list(zip(backwards, halves))
        lists = np.cumsum([True, *(a != b for a, b in zip(key, key[1:]))])
        longer = np.array([len(word) for word in full]) > np.array(size)
        found = [pair for pair in one_edit_pairs(letters, sizes, lists) if len(pair[0])]
        a, b = (np.concatenate([pair[i] for pair in found]) if found else np.empty(0, np.int64) for i in (0, 1))
        own = ~(longer[a] & longer[b])  # two longer words meet at their own length
        a, b = a[own], b[own]
        # Words that share both halves have met in the list of the first half.
        first = np.array([not back or full[i][:s // 2] != full[j][:s // 2] for i, j, back, s in
                          zip(a.tolist(), b.tolist(), np.array(backwards)[a].tolist(), np.array(size)[a].tolist())],
                         dtype=bool)
        a, b = a[first], b[first]
        sort = np.lexsort((order[b], -n[b], a))
        a, b = a[sort], b[sort]
        starts = run_starts(a)
        columns = ([full[i] for i in a[starts].tolist()], np.diff(np.r_[starts, len(a)]), n[b[starts]],
                   [full[i] for i in b[starts].tolist()])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                # Words of one length are searched together, so that a long word widens no other.
                if block and row[:3] != block[-1][:3] and (len(block) >= LIST_ROWS or row[0] != block[-1][0]):
                    yield search(block)
                    block = []
                block.append(row)
        if block:
            yield search(block)

    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    return (rows.repartition("size", "backwards", "half").sortWithinPartitions("size", "backwards", "half", "rest")
            .mapInArrow(run, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends: ``word`` and ``root``.

    Every pass doubles the steps already taken.  ``forms`` must hold no circle.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(links.join(onward, "root", "left").select("word", "root", "further"))
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return links


def group_variants(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """Each word's ``form``, its commonest neighbour if at least ``commoner`` times as
    common, and ``root``, where following the forms ends.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (neighbours) and ``form_n``.
    Equally common neighbours go by code points.  An empty table gives no rows.
    """
    words = stored(words.select("word", "n"))
    fits = F.col("near_n") >= commoner * F.col("n")
    found = stored(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("near")).alias("form"), F.when(fits, F.col("near_n")).alias("form_n")))
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants in the whole corpus, with known misspellings among them."""
    return group_variants(count_words(read_table(spark, sf_dir, "documents")))
