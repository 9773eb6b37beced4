"""Spread documents over a fixed number of shards of nearly equal size in bytes.

Documents with equal texts form a group that stays together.  Groups are placed by
best-fit decreasing: largest first, each into the bin with the least free space that
still holds it, found through a balanced tree of free spaces.  This runs in two levels.
Tasks pack their share of the groups into small bins, and the bins, whose number depends
on the shards and tasks but not on the data, are packed into the shards.  A group that is
itself as large as a bin goes to the second level directly.  Only a group that no shard
could hold is cut.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import content, stored
from ledgerline.sources.tables import read_table

SHARDS = 24
# Bins of the first level that fill one shard.
BINS_PER_SHARD = 64
# Bytes that a document takes besides its text.
ROW_BYTES = 8
# Step by which the shards' common capacity rises until everything fits.
SLACK = 0.0002


class FreeSpaces:
    """Bins by free space, in a balanced binary tree whose leaves are the spaces.

    A node's children are ``2n`` and ``2n + 1``; each node counts the bins below it.
    """

    def __init__(self, capacity: int):
        self.leaf = 1 << capacity.bit_length()
        self.count: Counter = Counter()
        self.bins: defaultdict = defaultdict(list)

    def _add(self, space: int, n: int) -> None:
        node = self.leaf + space
        while node:
            self.count[node] += n
            if not self.count[node]:
                del self.count[node]
            node >>= 1

    def put(self, space: int, bin_: int) -> None:
        self.bins[space].append(bin_)
        self._add(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (space, bin) of the tightest bin with room for ``size``."""
        node = self.leaf + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaf:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaf
        self._add(space, -1)
        return space, self.bins[space].pop()


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[int]:
    """Bin of each size, largest first; a new bin opens when no open one has room."""
    free, bins = FreeSpaces(capacity), 0
    for size in sizes:
        if (found := free.take(size)) is None:
            found, bins = (capacity, bins), bins + 1
        free.put(found[0] - size, found[1])
        yield found[1]


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size (largest first) at the least common capacity that fits."""
    capacity = max([1, -(-sum(sizes) // shards), *sizes[:1]])
    while max(found := list(best_fit(sizes, capacity)), default=0) >= shards:
        capacity += max(1, int(capacity * SLACK))
    return found


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every row's place: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes (a null text has none) plus 8; ``slot`` numbers a
    shard's rows from 0 without gaps.  Repeated rows have a slot each; an empty table
    gives no rows.
    """
    spark, text = docs.sparkSession, content(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_size = -(-total // shards)
    bin_size = max(1, shard_size // BINS_PER_SHARD)

    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    # At most shards * BINS_PER_SHARD + shards groups can be larger than a bin.
    large = [(bytes(r.digest), r.bytes) for r in groups.where(F.col("bytes") > bin_size).collect()]
    parts = spark.createDataFrame(
        [(digest, max(1, math.ceil(size / bin_size)), size > shard_size) for digest, size in large],
        "digest binary, parts int, cut boolean")
    tagged = rows.join(F.broadcast(parts), "digest", "left").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def small_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        seen: deque[pa.RecordBatch] = deque()

        def sizes() -> Iterator[int]:
            for batch in batches:
                seen.append(batch)
                yield from batch.column("bytes").to_pylist()

        bins = best_fit(sizes(), bin_size)
        for found in bins:
            batch = seen.popleft()
            block = [first + found, *(first + b for b in islice(bins, batch.num_rows - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block, pa.int64())],
                                             names=["digest", "bytes", "n", "block"])

    # Bin numbers depend on the partitioning, so they are fixed by storing them.
    placed = stored(groups.where(F.col("bytes") <= bin_size)
                    .sortWithinPartitions(F.desc("bytes"), "digest")
                    .mapInArrow(small_bins, "digest binary, bytes long, n long, block long"))

    # Second level: (size, its blocks), each block with its rows; blocks are bins, or the
    # parts of large groups, which stay together unless the group must be cut.
    items = [(r.bytes, [(r.block, None, None, r.n)]) for r in
             placed.groupBy("block").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).collect()]
    whole: defaultdict = defaultdict(list)
    for r in (tagged.where("part IS NOT NULL").groupBy("digest", "part", "cut")
              .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()):
        whole[bytes(r.digest), r.part if r.cut else None].append(r)
    items += [(sum(r.bytes for r in found), [(None, bytes(r.digest), r.part, r.n) for r in found])
              for found in whole.values()]
    items.sort(key=lambda item: (-item[0], str(item[1][0][:3])))
    filled, blocks = Counter(), []
    for (_, parts_of), shard in zip(items, fill_shards([size for size, _ in items], shards)):
        for block, digest, part, n in parts_of:
            blocks.append((block, digest, part, shard, filled[shard]))
            filled[shard] += n
    blocks = F.broadcast(spark.createDataFrame(
        blocks, "block long, digest binary, part int, shard int, first long"))

    columns = ["id", "size", "text_crc32", "shard", "first"]
    small = (tagged.where("part IS NULL").join(placed.select("digest", "block"), "digest")
             .join(blocks.drop("digest", "part"), "block"))
    big = tagged.where("part IS NOT NULL").join(blocks.drop("block"), ["digest", "part"])
    in_block = Window.partitionBy("shard", "first").orderBy("id")
    return (small.select(*columns).unionAll(big.select(*columns))
            .withColumn("slot", F.col("first") + F.row_number().over(in_block) - 1)
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"))


def run_byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread the whole corpus over 24 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, sf_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
