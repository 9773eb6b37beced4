"""Pack token sequences into fixed-size training windows with little padding.

A document longer than a window fills whole windows by itself.  What is left of it, and
every shorter document, is cut into pieces of at most a quarter window, and these are
packed with others by Karmarkar-Karp multiway differencing.
Each piece starts as a partition of its own: one window holds it, the others are empty.
The two partitions with the widest spread are merged again and again, the fullest
window of one with the emptiest of the other, until one partition with nearly equal
windows is left.  If its fullest window exceeds the capacity, the number of windows
rises and differencing starts anew.

Pieces are packed within the task that encoded them, in batches of bounded size, so
the texts are never shuffled and no task holds more than one batch.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.corpus import chunks, content
from ledgerline.llm.word_bpe import ENCODED_CHARS, load, vocabulary_path
from ledgerline.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
# Small pieces level the windows: about one token in a hundred is then padding.
PIECE = WINDOW // 4
# Pieces that are packed together; a task's last batch holds up to twice as many.
BATCH = 900


def difference(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Window of each piece after multiway differencing, and the fullest window's sum."""
    # A node: sums (largest first), its two parts, and the order that sorted their sums.
    nodes = [(np.r_[n, np.zeros(windows - 1, dtype=np.int64)], None) for n in lengths]
    heap = [(-int(n), i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        sums = nodes[a][0] + nodes[b][0][::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(nodes)))
        nodes.append((sums, (a, b, order)))
    place, fullest = np.empty(len(lengths), dtype=np.int64), int(nodes[-1][0][0])
    below = [(len(nodes) - 1, np.arange(windows))]
    while below:
        node, slots = below.pop()
        if nodes[node][1] is None:
            place[node] = slots[0]
            continue
        a, b, order = nodes[node][1]
        unsorted = np.empty(windows, dtype=np.int64)
        unsorted[order] = slots
        below += [(a, unsorted), (b, unsorted[::-1])]
    return place, fullest


def pack(lengths: np.ndarray, capacity: int = WINDOW) -> np.ndarray:
    """Window of each piece; no window holds more than ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        place, fullest = difference(lengths, windows)
        if fullest <= capacity:
            return place
        windows += 1


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Place every token of every document in a window of ``capacity`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids_crc32`` over the ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` (the window) and ``offset`` in it.  ``with_ids`` adds
    the piece's token ids, so that training need not encode the texts again.  Each document
    ends with the end-of-document id, so a null or empty text gives one piece of one
    token.  Repeated rows are packed each; an empty table gives no rows.
    """
    piece = max(1, capacity // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary or vocabulary_path(), speculate=False)
        end = np.uint32(END_OF_DOCUMENT).tobytes()
        # Window ids: the task's partition in the high bits, a counter in the low ones.
        first = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([p[2] for p in pieces], dtype=np.int64)
            window = pack(lengths, capacity)
            order = np.argsort(window, kind="stable")
            ends = np.cumsum(lengths[order])
            starts = np.flatnonzero(np.r_[True, np.diff(window[order]) > 0])
            before = np.repeat((ends - lengths[order])[starts], np.diff(np.r_[starts, len(order)]))
            batch = rows([pieces[i] for i in order], first + window[order],
                         ends - lengths[order] - before)
            first += int(window.max()) + 1
            return batch

        def rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            arrays = [pa.array(columns[0], type=id_type), *(pa.array(c, type=pa.int64()) for c in columns[1:5]),
                      pa.array(sequence, type=pa.int64()), pa.array(offset, type=pa.int64())]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(ids, dtype="<i4") for ids in columns[5]], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            id_type = batch.column(0).type
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts, ENCODED_CHARS):
                whole = []
                for key, ids in zip(keys[part], bpe.encode(texts[part])):
                    ids += end
                    n = len(ids) // 4
                    at = 0
                    while at < n:
                        size = capacity if n - at >= capacity else min(piece, n - at)
                        cut = ids[4 * at:4 * (at + size)]
                        found = (key, at, size, zlib.crc32(cut), n, *([cut] if with_ids else []))
                        (whole if size == capacity else waiting).append(found)
                        at += size
                if whole:
                    yield rows(whole, first + np.arange(len(whole)), np.zeros(len(whole)))
                    first += len(whole)
                while len(waiting) >= 2 * BATCH:
                    yield packed(waiting[:BATCH])
                    del waiting[:BATCH]
        if waiting:
            yield packed(waiting)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + (", ids array<int>" if with_ids else ""))
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
             *(["ids"] if with_ids else [])]
    return docs.select(id_col, content(text_col).alias("text")).mapInArrow(run, schema)


def run_token_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole corpus into windows of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
