"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each sample ranks all words
by a value drawn from the word, its weight and the sample's number, and keeps the lowest.
Two texts keep the same (word, weight step) with a probability equal to their generalised
Jaccard similarity, the sum of the smaller weights over the sum of the larger, so the
share of equal samples estimates it.

The draws follow Ioffe's scheme with gamma variates r and c and a uniform b:
``t = floor(ln w / r + b)`` and rank ``c * exp(-r * (t - b + 1))``.  Here r is the sum of
two exponential variates and b the second one's share of it, which has the same joint
distribution and lets a word that occurs once do with a single logarithm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import content

# The standard error of an estimated likeness is at most 1 / (2 * sqrt(SAMPLES)).
SAMPLES = 32
# So many samples are drawn by one piece of generated code: compiling it takes memory that
# grows with its length.
GROUP = 16
# Bits of a sample that hold the word and weight step; its rank stands above them.
WORD_BITS = 30
RANK_SCALE, RANK_MOST = float(1 << 30), 7.999


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """``width`` bits of a hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1) + 0.5) / float(1 << width)


def _sample(word: Column, weight: Column, number: Column) -> Column:
    """Rank and identity of one weighted word in one sample, as a sortable long."""
    bits = F.xxhash64(word, number)
    u = _uniform(bits, 0, 24)
    c = -F.log(_uniform(bits, 24, 20) * _uniform(bits, 44, 20))
    second = -F.log(_uniform(F.xxhash64(word, -1 - number), 0, 24))
    r = second - F.log(u)
    step = F.floor((F.log(weight) + second) / r)
    rank = c * F.when(weight == 1, u).otherwise(F.exp(second - r * (step + 1)))
    identity = F.when(weight == 1, word).otherwise(word.bitwiseXOR(step)).bitwiseAND((1 << WORD_BITS) - 1)
    return F.shiftleft((F.least(rank, F.lit(RANK_MOST)) * RANK_SCALE).cast("long"), WORD_BITS).bitwiseOR(identity)


def signatures(texts: DataFrame, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per text, identified by ``keys``: the keys and ``signature``.

    ``signature`` is an array with one number per sample.  Words are what white space
    separates, in lower case; a null text counts as empty, and all blank texts are alike.
    When ``texts`` is already partitioned by some of the keys, nothing is shuffled.  Rows
    that repeat all keys count as one text.  An empty table gives no rows.
    """
    words = (texts.select(*keys, F.explode(F.split(F.lower(content(text_col)), r"\s+")).alias("__word"))
             .groupBy(*keys, F.xxhash64("__word").alias("__word")).agg(F.count(F.lit(1)).alias("__weight")))
    first = F.explode(F.array(*[F.lit(k) for k in range(0, samples, GROUP)])).alias("__first")
    lowest = words.select("*", first).groupBy(*keys, "__first").agg(*[
        F.min(_sample(F.col("__word"), F.col("__weight"), F.col("__first") + k)).alias(f"__{k}")
        for k in range(min(samples, GROUP))])
    whole = lowest.groupBy(*keys).agg(*[
        F.max(F.when(F.col("__first") == k - k % GROUP, F.col(f"__{k % GROUP}"))).alias(f"__sample{k}")
        for k in range(samples)])
    return whole.select(*keys, F.array(*[
        F.col(f"__sample{k}").bitwiseAND((1 << WORD_BITS) - 1).cast("int") for k in range(samples)]).alias("signature"))


def fingerprint(signature: str | Column = "signature") -> Column:
    """A signature as text: eight hexadecimal digits for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)
