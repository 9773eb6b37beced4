"""Small shared pieces: table scans and the checkpoint that cuts lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

# Characters of text that one step of a vectorised task works on at a time.
CHUNK_CHARS = 1 << 20


def content(text: str | Column = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there, so
    that a lost executor cannot change what later steps see."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of texts with about ``limit`` characters each; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def run_starts(keys: np.ndarray) -> np.ndarray:
    """First position of each run of equal values in ``keys``."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
