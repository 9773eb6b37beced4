"""Join near copies: documents whose sets of five-word shingles are at least 80 % alike.

MinHash signatures are cut into bands, and documents that agree in a whole band meet in
that band's bucket.  The numbers of bands and rows follow from the recall asked for.
Candidates are then compared on their full shingle sets.

* Documents with equal shingle sets form a text class, and only its first one is compared.
* Buckets with the same members are compared once, and a pair that shares several buckets
  counts in the first of them.
* A large bucket is dealt out as cells: its members are split into parts, and each pair of
  parts is a task's work.  Cells report how many links each member has and what it is
  connected to, never the pairs themselves, so the output grows with the members.
* Where only the classes matter, a part of a large bucket is compared within itself and with a
  few members that visit all parts.  Only members still apart from most of their bucket
  then meet the other parts, so the work grows with the members, not with their pairs.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.corpus import chunks, content, run_starts, stored
from ledgerline.operators.windows import with_row_index
from ledgerline.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
# A part of a bucket has about this many members and shingles at most.
PART_MEMBERS, PART_SHINGLES = 1000, 1_000_000
# About so many members of a bucket visit all of its parts.
VISITORS = 8
COLUMNS = 4096
WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def banding(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows that find pairs at ``similarity`` with probability ``recall``: as
    many rows as the hashes allow, since more rows mean fewer false candidates."""
    choices = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows)
               for rows in range(1, MOST_HASHES)]
    return next(c for c in reversed(choices) if c[0] * c[1] <= MOST_HASHES)


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, text after text, and where each text starts.

    Words are runs of letters and digits in lower case.  A shorter text is one shingle; a
    text without words is one shingle of its own characters.
    """
    found = [WORD.findall(text.lower()) or [text] for text in texts]
    padded = [w if len(w) >= words else w + [""] * (words - len(w)) for w in found]
    sizes = np.array([len(w) for w in padded])
    flat = hash_array(np.array([w for ws in padded for w in ws], dtype=object), categorize=False)
    last = len(flat) - words + 1
    runs = np.zeros(last, dtype=np.uint64)
    for i in range(words):
        runs = runs * MIX + flat[i:last + i]
    starts = np.cumsum(sizes) - sizes
    inside = np.arange(last) - np.repeat(starts, sizes)[:last] <= np.repeat(sizes, sizes)[:last] - words
    runs = runs[inside]
    return (runs ^ (runs >> np.uint64(31))) * MIX, np.cumsum(sizes - words + 1) - (sizes - words + 1)


def band_hashes(runs: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One number per text and band; texts that agree in all rows of a band share it."""
    salts = np.random.default_rng(1).integers(1, 1 << 63, size=(2, bands * rows), dtype=np.uint64)
    result = np.empty((len(starts), bands), dtype=np.uint64)
    for band in range(bands):
        joined = np.full(len(starts), band + 1, dtype=np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            joined = (joined ^ np.minimum.reduceat((runs ^ salts[0, k]) * (salts[1, k] | np.uint64(1)), starts)) * MIX
            joined ^= joined >> np.uint64(29)
        result[:, band] = joined
    return result.view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share; every set holds a value once."""
    sizes = np.array([len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    values = np.concatenate(sets) if sets else np.empty(0)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    lengths = np.diff(np.r_[run_starts(values), len(values)])
    shared = np.repeat(lengths > 1, lengths)
    owner, column = owner[shared], np.repeat(np.arange((lengths > 1).sum()), lengths[lengths > 1])
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + COLUMNS, COLUMNS))
    for a, b in zip(edges, edges[1:]):
        has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] % COLUMNS] = 1
        common += has @ has.T
    return common


def compare(sets: list[np.ndarray], parts: np.ndarray, earlier: list[np.ndarray], across: bool,
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each member's number of links in a cell, and the first member it is connected to.

    ``across`` compares only members of different parts; pairs that also share an
    ``earlier`` bucket are left to that one.
    """
    common = overlaps(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    np.fill_diagonal(linked, False)
    if across:
        linked &= parts[:, None] != parts
    if linked.any():
        linked &= overlaps(earlier) == 0
    root = np.arange(len(sets))
    while linked.any():
        lowest = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    return linked.sum(axis=1), root


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: columns ``a`` and ``b``.

    ``edges`` has ``a`` > ``b``.  Every round hangs neighbours on the smallest one around
    (first the larger neighbours, then the smaller) until only stars are left.
    """
    before = None
    while True:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("b"))
        moved = larger.join(low.withColumnRenamed("b", "m"), "a").where("b != m")
        edges = stored(low.unionAll(moved.select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges
        before = now


def parts_for(members: Column, total: Column) -> Column:
    """Parts that ``members`` texts with ``total`` shingles are split into."""
    return F.ceil(F.greatest(members / PART_MEMBERS, total / PART_SHINGLES)).cast("int")


def cells_with(part: Column, others: Column) -> Column:
    """The cells in which a member of ``part`` meets the ``others``."""
    return F.transform(others, lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))


def compare_in_cells(texts: DataFrame, places: DataFrame, similarity: float, once: bool) -> DataFrame:
    """Members (``a``) with links in a cell: how many, and the smallest one they connect to (``b``).

    ``places`` has a row per ``id`` and ``bucket`` with the member's ``part`` and its ``cells``.
    With ``once``, a pair that meets in several buckets counts in the first of them.
    """
    # A document has a place in each band at most, so these lists are short.
    wanted = places.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("bucket", "part", "cells"))).alias("places"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            places = batch.column(2).to_pylist()
            for part in chunks(texts, 1 << 18):
                runs, starts = shingles(texts[part])
                dealt = []
                for id_, own, found in zip(ids[part], np.split(runs, starts[1:]), places[part]):
                    data = np.unique(own).tobytes()
                    for i, place in enumerate(found):
                        earlier = [p["bucket"] for p in found[:i]] if once else []
                        dealt += [(place["bucket"], cell["low"], cell["high"], place["part"], id_, earlier, data)
                                  for cell in place["cells"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*dealt), cell_types)], names=cell_names)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            members = {row[4]: row for row in cell}
            ids = np.array(sorted(members), dtype=np.int64)
            found = [members[i] for i in ids.tolist()]
            links, root = compare([np.frombuffer(row[6], np.uint64) for row in found], np.array([r[3] for r in found]),
                                  [np.array(row[5], dtype=np.int64) for row in found], found[0][1] != found[0][2],
                                  similarity)
            hit = links > 0
            if hit.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (ids[hit], links[hit], ids[root][hit])], names=["a", "links", "b"])

    cell_names = ["bucket", "low", "high", "part", "id", "earlier", "data"]
    cell_types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    return stored(texts.join(wanted, "id")
                  .mapInArrow(deal, "bucket long, low int, high int, part int, id long, earlier array<long>, data binary")
                  .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                  .mapInArrow(check, "a long, links long, b long"))


def places_apart(places: DataFrame, roots: DataFrame) -> DataFrame:
    """Places in the split buckets whose members are not all connected yet, with new cells:
    members outside the bucket's largest class meet everyone, the others only them."""
    split = (places.where("parts > 1").join(roots.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left")
             .withColumn("root", F.coalesce("root", "id")))
    classes = split.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))
    apart = (classes.groupBy("bucket").agg(F.max(F.struct("n", "root", "total")).alias("main"),
                                           F.sum("n").alias("n"), F.sum("total").alias("total"))
             .where(F.col("n") > F.col("main.n"))
             .select("bucket", F.col("main.root").alias("main"),
                     parts_for(F.col("n") - F.col("main.n"), F.col("total") - F.col("main.total")).alias("extra")))
    inside = F.col("root") == F.col("main")
    part = F.when(inside, F.col("extra") + F.col("part")).otherwise(F.pmod(F.xxhash64("id"), "extra").cast("int"))
    others = F.sequence(F.lit(0), F.col("extra") - 1 + F.when(inside, 0).otherwise(F.col("parts")))
    return (split.join(apart, "bucket").withColumn("part", part)
            .select("id", "bucket", "part", cells_with(F.col("part"), others).alias("cells")))


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 similarity: float = SIMILARITY, recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """Every row's class: ``id_col`` (whole numbers as longs), ``class_id``, ``links``, ``text_id``, ``copies``.

    ``class_id`` is the smallest id connected to the document through near copies, the
    document's own if it has none.  ``links`` counts the other text classes at least
    ``similarity`` alike; without ``count_links`` it is null, and large classes take much
    less work.  ``text_id`` is the smallest id with the same shingles, and
    ``copies`` the number of such rows.  A null text counts as empty; all empty texts are
    copies of each other.  Ids should be unique: of rows with the same id and different
    texts, any one is compared.  Rows without an id are left out.  An empty table gives no
    rows.
    """
    if not isinstance(docs.schema[id_col].dataType, T.IntegralType):
        return _classes_by_number(docs, id_col, text_col, similarity, recall, count_links)
    bands, rows = banding(similarity, recall)
    source = docs.select(F.col(id_col).cast("long").alias("id"), content(text_col).alias("text")).where("id IS NOT NULL")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts, 1 << 18):
                runs, starts = shingles(texts[part])
                sets = [np.unique(s) for s in np.split(runs, starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.start, part.stop - part.start),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(list(band_hashes(runs, starts, bands, rows)), pa.list_(pa.int64())),
                ], names=["id", "shingles", "size", "bands"])

    sketches = stored(source.mapInArrow(sketch, "id long, shingles binary, size long, bands array<long>"))
    texts = (sketches.groupBy("shingles")
             .agg(F.min(F.struct("id", "size", "bands")).alias("first"), F.count(F.lit(1)).alias("copies"))
             .select("shingles", "copies", "first.*"))
    places = texts.select("id", "size", F.explode("bands").alias("bucket"))
    buckets = (places.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("total"),
                    F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("two"))
               .where("members > 1")
               .groupBy("members", "one", "two").agg(F.min("bucket").alias("bucket"), F.max("total").alias("total"))
               .select("bucket", "members", parts_for(F.col("members"), F.col("total")).alias("parts")))
    placed = places.join(buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    part, all_parts = F.col("part"), F.sequence(F.lit(0), F.col("parts") - 1)
    if count_links:
        found = compare_in_cells(source, placed.withColumn("cells", cells_with(part, all_parts)), similarity, once=True)
    else:
        placed = stored(placed)
        visits = F.when(F.pmod(F.xxhash64("id", F.lit(1)), "members") < VISITORS, all_parts).otherwise(F.array(part))
        own = F.transform(visits, lambda visited: F.struct(visited.alias("low"), visited.alias("high")))
        found = compare_in_cells(source, placed.withColumn("cells", own), similarity, once=False)
    roots = components(found.where("a != b").select("a", "b").distinct())
    if not count_links:
        apart = stored(places_apart(placed, roots))
        if not apart.isEmpty():
            more = compare_in_cells(source, apart, similarity, once=False)
            roots = components(roots.unionAll(more.where("a != b").select("a", "b")).distinct())
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (texts.select("shingles", "copies", F.col("id").alias("a"))
               .join(links, "a", "left").join(roots, "a", "left")
               .select("shingles", F.coalesce("b", "a").alias("class_id"),
                       F.coalesce("links", F.lit(0).cast("long")).alias("links"), F.col("a").alias("text_id"), "copies"))
    if not count_links:
        classes = classes.withColumn("links", F.lit(None).cast("long"))
    return (sketches.select("id", "shingles").join(classes, "shingles")
            .select(F.col("id").alias(id_col), "class_id", "links", "text_id", "copies"))


def _classes_by_number(docs: DataFrame, id_col: str, *options) -> DataFrame:
    """``near_classes`` for other ids: they are numbered in their order, and named again at the end."""
    ids = docs.select(F.col(id_col).alias("__name")).where("__name IS NOT NULL").distinct()
    numbers = with_row_index(ids, [F.col("__name")], "__id")
    text_col, *others = options
    found = near_classes(docs.join(numbers, F.col(id_col) == F.col("__name")).select("__id", text_col), "__id", text_col, *others)
    for column in ("__id", "class_id", "text_id"):
        names = numbers.select(F.col("__id").alias(column), "__name")
        found = found.join(names, column).withColumn(column, F.col("__name")).drop("__name")
    return found.withColumnRenamed("__id", id_col).select(id_col, "class_id", "links", "text_id", "copies")


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of one cell after another, from batches sorted by cell."""
    cell: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if cell and row[:3] != cell[0][:3]:
                yield cell
                cell = []
            cell.append(row)
    if cell:
        yield cell


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest id.

    Of rows that repeat its id and text, any one stays.  Rows without an id all stay.
    """
    first = near_classes(docs, id_col, text_col, count_links=False).where(F.col(id_col) == F.col("class_id"))
    kept = docs.join(first.select(F.col(id_col).alias("__id")).distinct(), F.col(id_col) == F.col("__id"), "left_semi")
    # The join has brought equal ids together, so this step shuffles nothing.
    return kept.dropDuplicates([id_col, text_col]).unionAll(docs.where(F.col(id_col).isNull()))


def run_near_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies in the whole corpus."""
    return near_classes(read_table(spark, sf_dir, "documents"))
