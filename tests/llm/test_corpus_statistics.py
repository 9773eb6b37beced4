"""Languages, the draw towards a target and spelling variants against plain versions.
All texts here are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import language, resampling, spelling
from ledgerline.sources.tables import read_table

ODD_TEXTS = [None, "", " \n\n ", "42 ... !", "Ünï × ÷ çödé ÀÉ", "a\r\nb\x85c d", "same line\nsame line\n\nsame line",
             "日本語 text", "word " * 30_000, "x" * 40_000, "same line\nsame line\n\nsame line"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "en", "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string")


def test_languages_of_unseen_texts(spark, small_dir):
    rows = language.run_document_languages(spark, small_dir).collect()
    truth = {r.doc_id: r.lang for r in read_table(spark, small_dir, "documents").collect()}
    assert len(rows) == len(truth)
    unseen = [r for r in rows if r.held_out]
    assert {r.doc_id for r in unseen} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark, odd, small_dir):
    docs = read_table(spark, small_dir, "documents")
    centroids = language.learn(docs, most=100)
    assert set(centroids.names) == {"de", "en", "es", "fr"} and len(centroids.names) > 4
    told = {r.doc_id: r for r in language.identify(odd, centroids, reject=False).collect()}
    assert len(told) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert (told[i].language == "und") == (not any(map(str.isalpha, text or "")))
    # Text unlike anything learnt is not accepted; learnt texts nearly all are.
    assert {r.language for r in language.identify(odd, centroids).collect() if r.doc_id in (7, 9)} == {"und"}
    assert language.identify(docs, centroids).where("accepted").count() > 0.9 * docs.count()
    untaught = language.learn(docs.limit(0))
    assert {r.language for r in language.identify(odd, untaught).collect()} == {"und"}
    assert language.identify(docs.limit(0), centroids).count() == 0


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_draw_equals_plain_version(spark, odd):
    pick = np.random.default_rng(3)
    words = np.array(["The", "cat", "é1", "9", "and", "Or", "zum"])
    texts = ["\n".join(" ".join(pick.choice(words, pick.integers(0, 9))) for _ in range(6)) for _ in range(60)]
    docs = odd.select("doc_id", "text", "n").unionAll(
        spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, n string"))
    target = spark.createDataFrame([("the cat\nand the cat",), (None,), ("zum 9",)], "text string")
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    rows = {r.doc_id: plain_features(r.text) for r in docs.collect()}
    s = Counter(bucket(f) for _, found in rows.values() for f in found)
    t = Counter(bucket(f) for r in target.collect() for f in plain_features(r.text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    expected = {}
    for i, (n_words, found) in rows.items():
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    fit = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(fit[:25 * len(fit) // 100])}
    got = resampling.rank_documents(docs.repartition(5), target).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (*e, ranks.get(i)) for i, e in expected.items()}
    assert {r.doc_id for r in resampling.resample(docs, target).collect()} == set(ranks)
    assert resampling.rank_documents(docs.limit(0), target).count() == 0
    assert resampling.rank_documents(docs, target.limit(0)).count() == len(rows)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("queries, rows", [(20_000, 100_000), (7, 10)])
def test_variants_equal_brute_force(spark, monkeypatch, queries, rows):
    monkeypatch.setattr(spelling, "QUERIES", queries)
    monkeypatch.setattr(spelling, "LIST_ROWS", rows)
    pick = np.random.default_rng(5)
    counts = {"".join(pick.choice(list("abé"), pick.integers(6, 9))): int(5 ** pick.integers(1, 7)) for _ in range(500)}
    counts |= {"z" * 20_000: 9, "z" * 20_001: 50, "ÿ" * 6: 5, "abcdef": 5, "abcdeg": 25, "abcdeh": 25}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [v for v in counts if abs(len(v) - len(word)) < 2 and one_edit(word, v)]
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    got = {r.word: r for r in spelling.group_variants(words).collect()}
    assert got.keys() == counts.keys()
    for word, r in got.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            forms[word], root, counts[word], len(near[word]), counts.get(forms[word])), word
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_counted_words(spark, odd, small_dir):
    docs = odd.select("doc_id", "text").unionAll(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    plain, changed = Counter(), Counter()
    for r in docs.collect():
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", r.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            plain[run] += 1
            h = zlib.crc32(f"{r.doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            changed[run] += 1
    kept = lambda counts: {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == kept(changed)
    assert {r.word: r.n for r in spelling.count_words(docs, typo_rate=None).collect()} == kept(plain)
