"""Byte-pair encoding and decoding with a word-level vocabulary file.

Each word is first cut greedily into the longest vocabulary entries.  A cut is what
byte-pair merging would give exactly when every two neighbours are compatible: no
merge across their border would have come first.  One vectorised pass tests all
neighbours of all new words at once, and only words that fail it are merged step by
step.  Texts repeat their words, so each distinct piece of a batch is looked up once, and
each Python worker keeps the words it has encoded in a table of bounded size.

Null texts count as empty and give no ids.  Results equal those of the ``tokenizers``
library with ``add_special_tokens=False``.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ledgerline.llm.corpus import chunks, content
from ledgerline.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Characters outside these ranges may need Unicode composition or have other
# white-space rules; texts with them are split by the tokenizer's own rules.
UNUSUAL = re.compile("[^\x00-\x1b\x20-ɏ‐-‧‰-⁞]")


def word_pattern() -> re.Pattern:
    """Words of space-free text in the usual characters, and the spaces between."""
    usual = "".join(c for c in map(chr, range(0x2060)) if not UNUSUAL.match(c))
    kinds = {c: unicodedata.category(c)[0] for c in usual + usual.lower()}
    letters, digits = ("".join(map(re.escape, (c for c in kinds if kinds[c] == kind))) for kind in "LN")
    return re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{letters}]+|[{digits}]| |[^\s{letters}{digits}]+")


# Characters that are encoded at a time: the more, the fewer distinct pieces in all.
ENCODED_CHARS = 1 << 22
# Words that a worker remembers at most.
KNOWN = 500_000
END = "\n"
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: printable
    Latin-1 characters for themselves, all others for code points from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """An encoder for one vocabulary file; build it once per process with ``load``.

    Without ``speculate``, every new word is merged step by step; the ids are the same.
    """

    def __init__(self, path: str, speculate: bool = True):
        self.speculate = speculate
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        short = lambda token: token.removesuffix(suffix) + END if token.endswith(suffix) else token
        vocab = {short(token): i for token, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        self.letters = byte_letters()
        self.vocab = vocab
        self.tokens, self.numbers = np.full(size, "", dtype=object), np.array(list(map(str, range(size))), dtype=object)
        for token, i in [*model["vocab"].items(), *special.items()]:
            self.tokens[i] = token
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = np.array([(vocab[short(a)], vocab[short(b)], vocab[short(a + b)])
                           for a, b in pairs], dtype=np.int64)
        self.left, self.right, self.rank = (np.full(size, -1, dtype=np.int64) for _ in range(3))
        self.left[merges[:, 2]], self.right[merges[:, 2]] = merges[:, 0], merges[:, 1]
        self.rank[merges[:, 2]] = np.arange(len(merges))
        keys = merges[:, 0] * size + merges[:, 1]
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, keys[order], order
        # Entries that merging would never leave whole are of no use to the greedy cut.
        whole = np.ones(size, dtype=bool)
        whole[merges[:, 2]] = self.compatible(merges[:, 0], merges[:, 1], below_join=True)
        for a, b, c in merges:
            whole[c] &= whole[a] and whole[b]
        self.greedy = {token: i for token, i in vocab.items() if whole[i]}
        # The longest entry that begins with each one or two letters.
        self.reach: dict[str, int] = {}
        for token in self.greedy:
            for start in (token[0], token[:2]):
                self.reach[start] = max(self.reach.get(start, 0), len(token))
        self.rules = Tokenizer.from_file(path)
        self.word_pattern = word_pattern()
        self.words: dict[str, bytes] = {" ": b""}

    def compatible(self, a: np.ndarray, b: np.ndarray, below_join: bool = False) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring tokens apart.

        Walks back through the merges that built the two tokens, latest first.  At
        each step the tokens at the border must have no merge that would have come
        before those that used them up; of equal merges the leftmost comes first.
        ``below_join`` leaves the merge of the two whole tokens out of account.
        """
        fine = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_used, b_used = (np.full(len(a), NEVER) for _ in range(2))
        while len(at):
            if not below_join:
                keys = a * self.size + b
                found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                joined = np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)
                fine[at[(joined < a_used) & (joined <= b_used) & (joined < NEVER)]] = False
            below_join = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            open_b = b_rank >= a_rank
            a_used, b_used = np.where(open_b, a_used, a_rank), np.where(open_b, b_rank, b_used)
            a, b = np.where(open_b, a, self.right[a]), np.where(open_b, self.left[b], b)
            more = (np.maximum(a_rank, b_rank) >= 0) & fine[at]
            at, a, b, a_used, b_used = at[more], a[more], b[more], a_used[more], b_used[more]
        return fine

    def merged(self, word: str) -> list[int]:
        """Exact merging of one word, step by step."""
        return [token.id for token in self.rules.model.tokenize(word[:-1])]

    def longest_cut(self, word: str) -> list[int]:
        """Greedy cut of ``word``; its end mark always stays with its last letter."""
        ids, i, n, get, reach = [], 0, len(word), self.greedy.get, self.reach
        while i < n:
            for j in range(min(n, i + reach.get(word[i:i + 2], 1)), i, -1):
                if j != n - 1 and (token := get(word[i:j])) is not None:
                    break
            ids.append(token)
            i = j
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words given in byte letters, each with its end mark."""
        if not self.speculate:
            return [self.merged(word) for word in words]
        cuts = [self.longest_cut(word) for word in words]
        flat = np.array([t for cut in cuts for t in cut], dtype=np.int64)
        word_of = np.repeat(np.arange(len(cuts)), [len(cut) for cut in cuts])
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        failed = inside[~self.compatible(flat[inside], flat[inside + 1])]
        for i in np.unique(word_of[failed]).tolist():
            cuts[i] = self.merged(words[i])
        return cuts

    def _spell(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word + END
        return "".join([self.letters[b] for b in word.encode()]) + END

    def learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        cuts = self.encode_words([self._spell(word) for word in words])
        flat = np.array([t for cut in cuts for t in cut], dtype="<u4").tobytes()
        ends = (4 * np.cumsum([len(cut) for cut in cuts])).tolist()
        self.words.update(zip(words, [flat[a:b] for a, b in zip([0, *ends], ends)]))

    def _by_rules(self, text: str) -> bytes:
        words = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))
        cuts = self.encode_words([word + END for word, _ in words if word])
        return np.array([t for cut in cuts for t in cut], dtype="<u4").tobytes()

    def _by_words(self, texts: list[str]) -> list[bytes]:
        """Ids of texts in usual characters.  Arrow splits them at white space and numbers the
        distinct pieces; only those are cut into words and looked up."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        pieces = split.flatten().dictionary_encode()
        listed = pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary)
        text = pc.binary_join(listed, pa.scalar(" ", pa.large_string()))[0]
        words = self.word_pattern.findall(text.as_py().lower())
        if len(self.words) > KNOWN:
            self.words = {" ": b""}
        self.learn(list(set(words) - self.words.keys()))
        ids = list(map(self.words.__getitem__, words))
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        # Only the spaces that part the pieces have no ids.
        ends = np.r_[0, np.cumsum(lengths)[lengths == 0], len(flat)]
        which = pieces.indices.to_numpy()
        sizes = np.diff(ends)[which]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        result = flat[np.repeat(ends[which] - (after - sizes), sizes) + np.arange(total)].tobytes()
        cuts = (4 * np.r_[0, after][split.offsets.to_numpy()]).tolist()
        return [result[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        done: list[list[bytes]] = [[] for _ in texts]
        usual = []
        for i, text in enumerate(texts):
            for part in self.special_pattern.split(text) if "<|" in text else (text,):
                if part in self.special:
                    done[i].append(self.special[part])
                elif UNUSUAL.search(part):
                    done[i].append(self._by_rules(part))
                elif part:
                    usual.append((i, len(done[i]), part))
                    done[i].append(b"")
        if usual:
            for (i, at, _), ids in zip(usual, self._by_words([part for _, _, part in usual])):
                done[i][at] = ids
        return [parts[0] if len(parts) == 1 else b"".join(parts) for parts in done]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Vocabulary entries joined by spaces: the file declares no decoder."""
        return " ".join(self.tokens[np.asarray(ids, dtype=np.int64)].tolist())


@lru_cache(maxsize=2)
def load(path: str, speculate: bool = True) -> WordBpe:
    return WordBpe(path, speculate)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every document's token ids and what they decode to: ``id_col``, ``ids``, ``decoded``.

    Runs in the scan's own tasks, without a shuffle.  Repeated rows are encoded each;
    an empty table gives no rows.
    """
    def columns(bpe: WordBpe, texts: list[str]) -> list[pa.Array]:
        ids = [np.frombuffer(x, dtype="<i4") for x in bpe.encode(texts)]
        return [pa.array(ids, type=pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), type=pa.string())]

    return _per_document(docs, columns, "ids array<int>, decoded string", vocabulary, id_col, text_col)


def encoding_digests(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by one space) and of
    the decoded text; for comparing encoders without moving every id."""
    def columns(bpe: WordBpe, texts: list[str]) -> list[pa.Array]:
        ids = [np.frombuffer(x, dtype="<i4") for x in bpe.encode(texts)]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return [pa.array(map(len, ids), type=pa.int64()),
                pa.array([sha(" ".join(bpe.numbers[x].tolist())) for x in ids], type=pa.string()),
                pa.array([sha(bpe.decode(x)) for x in ids], type=pa.string())]

    return _per_document(docs, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                         vocabulary, id_col, text_col)


def _per_document(docs: DataFrame, columns: Callable[[WordBpe, list[str]], list[pa.Array]], schema: str,
                  vocabulary: str | None, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary or vocabulary_path())
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts, ENCODED_CHARS):
                keys = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([keys, *columns(bpe, texts[part])], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, *(field.split()[0] for field in schema.split(", "))]
    return docs.select(id_col, content(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, {schema}")


def run_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode the whole corpus."""
    return encoding_digests(read_table(spark, sf_dir, "documents"))
