"""Copies, near copies, shards, fingerprints, address rules and chats against plain
versions.  All texts, addresses and chat turns here are made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import chat_format, exact_copies, fingerprints, near_copies, sharding, url_rules

from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def docs(spark):
    pick = np.random.default_rng(7)
    words = np.array([f"w{i}" for i in range(400)])
    texts = [" ".join(pick.choice(words, 80)) for _ in range(20)]
    for base in texts[:6]:
        for _ in range(8):
            changed = base.split()
            changed[pick.integers(80)] = "new"
            texts.append(" ".join(changed))
    texts += texts[:9] + [texts[0]] * 30 + ["", None, " ", "one", "One!", "***", "word " * 20000]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string").cache()


def test_copies(docs):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    groups = defaultdict(list)
    for i, text in rows.items():
        groups[text].append(i)
    got = exact_copies.mark_copies(docs.repartition(7)).collect()
    assert len(got) == len(rows)
    for r in got:
        same = groups[rows[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(rows[r.doc_id].encode()).hexdigest()
    left = exact_copies.drop_copies(docs.unionAll(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def test_near_copies_with_text_ids(docs):
    name = F.format_string("d%04d", "doc_id")
    numbered = {f"d{r.doc_id:04}": (f"d{r.class_id:04}", r.links, f"d{r.text_id:04}", r.copies)
                for r in near_copies.near_classes(docs).collect()}
    named = docs.withColumn("doc_id", name)
    assert {r.doc_id: tuple(r)[1:] for r in near_copies.near_classes(named).collect()} == numbered
    left = {r.doc_id for r in near_copies.drop_near_copies(named).collect()}
    assert left == {i for i, found in numbered.items() if i == found[0]}


def test_near_copies_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_MEMBERS", 3)  # so that buckets are dealt out as cells
    sets = {}
    for r in docs.collect():
        words = near_copies.WORD.findall((r.text or "").lower()) or [r.text or ""]
        sets.setdefault(frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))), []).append(r.doc_id)
    names = {s: min(ids) for s, ids in sets.items()}
    links, root = Counter(), {n: n for n in names.values()}
    for a in sets:
        for b in sets:
            if a is not b and len(a & b) >= 0.8 * len(a | b):
                links[names[a]] += 1
                low, high = sorted((root[names[a]], root[names[b]]))
                root = {n: low if r == high else r for n, r in root.items()}
    got = {r.doc_id: r for r in near_copies.near_classes(docs).collect()}
    assert sum(links.values()) > 50 and len(got) == docs.count()
    for s, ids in sets.items():
        for i in ids:
            r = got[i]
            assert (r.text_id, r.copies, r.links, r.class_id) == (names[s], len(ids), links[names[s]], root[names[s]])
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == set(root.values())
    assert near_copies.near_classes(docs.limit(0)).count() == 0


def test_large_classes_are_found_whole(spark, monkeypatch):
    """Thousands of versions of two texts, each a chain of small changes: ends of a chain differ much."""
    monkeypatch.setattr(near_copies, "PART_MEMBERS", 100)
    pick, texts = np.random.default_rng(3), []
    for base in range(2):
        words = [f"b{base}w{i}" for i in range(200)]
        for i in range(1000):
            if i % 25 == 0:
                words[i // 25] = f"b{base}new{i}"
            version = list(words)
            version[50 + pick.integers(150)] = f"v{i}"
            texts.append(" ".join(version))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    runs = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    number = {run: n for n, run in enumerate(set().union(*runs))}
    has = np.zeros((len(texts), len(number)), dtype=np.float32)
    for row, found in zip(has, runs):
        row[[number[run] for run in found]] = 1
    common = has @ has.T
    links = (common >= 0.8 * (392 - common) - 1e-4).sum(axis=1) - 1
    exact = {r.doc_id: r for r in near_copies.near_classes(docs).collect()}
    classes = {r.doc_id: r.class_id for r in near_copies.near_classes(docs, count_links=False).collect()}
    assert set(classes.values()) == {0, 1000}
    assert classes == {i: r.class_id for i, r in exact.items()}
    found = sum(r.links for r in exact.values())
    assert 0.999 * links.sum() <= found <= links.sum()


def test_near_copies_with_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4"
    rows = [(5, text, "x"), (5, text, "x"), (7, text + " 5", "y"), (None, text, "z"), (None, None, None), (8, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)


def test_shards_are_even_and_keep_copies_together(docs):
    got = sharding.assign_shards(docs.where("length(text) < 1000 OR text IS NULL"), 3).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    shards, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.size == len(texts[r.doc_id].encode()) + 8
        shards[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[texts[r.doc_id]].add(r.shard)
    assert len(shards) == 3 and max(shards.values()) < 1.05 * min(shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in of_text.values()) <= 1  # only a text too large for a shard
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert list(sharding.best_fit([6, 5, 4, 3, 2], 10)) == [0, 1, 0, 1, 1]


def test_fingerprints_estimate_weighted_jaccard(docs):
    signed = {r.doc_id: r.signature for r in fingerprints.signatures(docs, ["doc_id"], samples=64).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    errors = []
    for a in range(0, 60, 3):
        for b in range(20, 68, 5):
            x, y = (Counter(texts[i].lower().split()) for i in (a, b))
            true = sum((x & y).values()) / sum((x | y).values())
            errors.append(np.mean(np.array(signed[a]) == np.array(signed[b])) - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09
    assert len(signed) == len(texts) and signed[0] == signed[80]


def test_default_fingerprints_are_fine_enough(docs):
    signed = {r.doc_id: r.signature for r in fingerprints.signatures(docs, ["doc_id"]).collect()}
    longer = {r.doc_id: r.signature for r in fingerprints.signatures(docs, ["doc_id"], samples=40).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    errors = []
    for base in range(6):
        for near in range(20 + 8 * base, 28 + 8 * base):
            x, y = (Counter(texts[i].lower().split()) for i in (base, near))
            true = sum((x & y).values()) / sum((x | y).values())
            errors.append(np.mean(np.array(signed[base]) == np.array(signed[near])) - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09
    assert all(len(s) >= 32 and longer[i][:len(s)] == s for i, s in signed.items())


def test_address_rules(spark):
    rules = url_rules.rules_table(spark, url_rules.SITE_RULES + [("a.example.org", "", "block")])
    cases = [
        ("http://www.Example.NET/en/1?x=/de/", "example.net/en/", "allow"), ("https://x.net/q#a", "net/", "block"),
        ("http://x.net", None, "allow"), ("http://notexample.com/de/1", None, "allow"),
        ("ftp://a.example.com/de/", "example.com/de/", "block"), ("http://b.a.example.org?u=http://x.net/", "a.example.org", "block"),
        ("http://a.example.org/fr/x", "a.example.org", "block"), ("example.net/en/", None, "allow"), (None, None, "allow"),
        ("http://" + "a." * 3000 + "net/", "net/", "block"),
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, (u, _, _) in enumerate(cases)] * 2, "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r.rule, r.verdict) == cases[r.page_id][1:]


def test_chats_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> [[SYS]]", "", None, "plain\n[", "INST] [/ROLE]"]
    roles = ["user", "assistant", "assistant", None, "tool[/ROLE]", "system"]
    turns = [(1, t, roles[t], texts[t]) for t in range(6)] + [(2, 0, "user", "a"), (2, 1, "assistant", "b")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(frame).withColumn("all", chat_format.formatted_text())
    got = {r.conv_id: r for r in chats.select("conv_id", "in_order", "n_turns", chat_format.learned_text().alias("learned"),
                                              chat_format.read_turns(F.col("all")).alias("turns")).collect()}
    for conv in (1, 2):
        own = [t for t in turns if t[0] == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == [(r or "", x or "") for _, _, r, x in own]
        assert got[conv].learned == "".join(x or "" for _, _, r, x in own if r == "assistant")
    assert not got[1].in_order and got[2].in_order
