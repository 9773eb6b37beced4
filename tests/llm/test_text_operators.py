"""Page text, word BPE, quality scores and token windows against plain versions.
All texts and pages here are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import main_text, packing, quality, word_bpe
from ledgerline.sources.tables import read_table

ODD = ["", " ", "\x00a", "it's 1½ ÉCOLE", "a\x1cb\x85c\xa0d", "ΑΣ Σ x̂ 한국 日本", "<|endoftext|> ok <|EndOfText|>",
       "😀 “quoted” ’s", "word " * 3000, "a" * 5000, None]

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><p>Site name</p></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, and this notice is long enough to count.</div>
<div><h2>Title &amp; more</h2><p>The first paragraph is long enough to be taken for&nbsp;the article of
the page.</p><div class="ad"><p>Buy</p></div><p>A <b>sec</b>ond one<br>with a break.</p></div>
<section class="comments"><p>I liked this article very much, thank you for writing all of it down.</p></section>
<form><p>Search</p></form><script>var x = "<p>no</p>";</script><footer>End</footer></body></html>"""


def test_page_without_declared_article():
    assert main_text.main_text(PAGE) == (
        "Title & more\n\nThe first paragraph is long enough to be taken for the article of the page.\n\n"
        "A second one with a break.")


PARAGRAPH = "The tide turned before noon, and the boats that had waited came in one after another. " * 3


@pytest.mark.parametrize("before, after", [
    ('<div class="content-sidebar-wrap"><article>', "</article></div>"),
    ('<div class="has-sidebar"><main>', "</main></div>"),
    ('<article class="post comments-open category-social">', "</article>"),
    ('<div class="has-sidebar">', "</div>"),
    ('<form id="page">', "</form>"),
    ('<div class="ad">Buy<article>', "</article>"),
])
def test_a_name_does_not_hide_the_article(before, after):
    page = f'{before}<p>{PARAGRAPH}</p><div class="sidebar"><p>Ten hints</p></div><p>{PARAGRAPH}</p>{after}'
    assert main_text.main_text(page) == f"{PARAGRAPH.strip()}\n\n{PARAGRAPH.strip()}"


@pytest.mark.parametrize("page, expected", [
    ("<main><h1>Tides</h1><p>A lead.</p><article><p>{0}</p></article></main><p>Imprint</p>", "Tides|A lead.|{0}"),
    ("<main><p>{0}</p><article><p>Next: winds</p></article><p>{0}</p></main>", "{0}|Next: winds|{0}"),
    ("<div><p>{0}</p><p>{0}</p></div><article><p>Next: winds</p></article>", "{0}|{0}|Next: winds"),
    ("<p>{0}</p><article><p>{0}</p><p>{0}</p></article>", "{0}|{0}"),
])
def test_text_beside_an_article(page, expected):
    text = PARAGRAPH.strip()
    assert main_text.main_text(page.format(text)) == expected.format(text).replace("|", "\n\n")


@pytest.mark.parametrize("page, expected", [
    ("<h1>Tides</h1><p>3 May</p><p>By Ada</p><p>{0}</p><p>End.</p>", "Tides|3 May|By Ada|{0}|End."),
    ("<h1>Tides</h1><p>They turned.</p><p>All is well.</p>", "Tides|They turned.|All is well."),
    ("<p>{0}</p><p><a href='/x'>The tables of the year</a></p><p>{0}</p>", "{0}|The tables of the year|{0}"),
    ("<h1><a href='/x'>Tides</a></h1><p>{0}</p><p><a href='/y'>Source</a></p>", "Tides|{0}|Source"),
    ("<ul><li><a>A</a><li><a>B</a><li><a>C</a><li><a>D</a></ul><p>{0}</p>", "{0}"),
])
def test_whole_range_without_declared_article(page, expected):
    text = PARAGRAPH.strip()
    assert main_text.main_text(page.format(text)) == expected.format(text).replace("|", "\n\n")


@pytest.mark.parametrize("page, expected", [
    ("<article><h1>Tides</h1><svg/><p>{0}</p><svg width='9' /><p>End.</p></article>", "Tides|{0}|End."),
    ("<article><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> here.</p></article>", "So a=2 here."),
    ("<article><p>Short.</p><section class='comments'><p>{0}</p><p>{0}</p></section></article>", "Short."),
    ("<article><p>{0}</p></article><ol class='comment-list'><li><article><p>{0}</p></article></ol>", "{0}"),
    ("<div><p>{0}</p></div><div id='comments'><p>{0}{0}</p><p>{0}</p></div>", "{0}"),
    ("<div id='comments'><article><p>{0}</p></article></div>", "{0}"),
])
def test_icons_formulas_and_comments(page, expected):
    text = PARAGRAPH.strip()
    assert main_text.main_text(page.format(text)) == expected.format(text).replace("|", "\n\n")


def test_short_article_is_whole_and_extra_columns_stay(spark):
    html = "<nav><p>Menu</p></nav><article><h1>Hi</h1><p>Yes.<p>No &lt;b&gt;</article><p>Outside, and much longer.</p>"
    pages = spark.createDataFrame([(1, html, "x"), (1, html, "x"), (2, None, None)], "page_id long, html string, text string")
    got = main_text.extract_main_text(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, "Hi\n\nYes.\n\nNo <b>", 16)] * 2 + [(2, "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_encoder_equals_the_tokenizers_library(small_dir, spark):
    library = Tokenizer.from_file(word_bpe.vocabulary_path())
    pick = random.Random(3)
    letters = "abcdefghijTHE  \n\t'sdéßÉİı0123²½_-!?…“’<>|\x85\xa0\x1cΣσς日한́ﬁ😀"
    texts = [t or "" for t in ODD] + ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000)]
    texts += [r.text for r in read_table(spark, small_dir, "documents").select("text").limit(200).collect()]
    for speculate in (True, False):
        bpe = word_bpe.load(word_bpe.vocabulary_path(), speculate)
        for text, ids in zip(texts, bpe.encode(texts)):
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, dtype="<u4").tolist() == expected, repr(text)
            assert bpe.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_every_token_has_one_place(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD * 3)], "doc_id long, text string")
    library = Tokenizer.from_file(word_bpe.vocabulary_path())
    pieces = packing.pack_documents(docs.withColumn("length", F.lit("clash")), with_ids=True).collect()
    for i, text in enumerate(ODD * 3):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        own, at = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start), 0
        for p in own:
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            assert p.ids == ids[at:at + p.length].tolist()
            at += p.length
        assert at == len(ids)
    for window in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == window), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.WINDOW
    assert "ids" not in packing.pack_documents(docs).columns
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_differencing_levels_windows():
    lengths = np.random.default_rng(5).integers(1, 513, size=900)
    window = packing.pack(lengths)
    sums = np.bincount(window, lengths)
    assert sums.max() <= packing.WINDOW and sums.sum() / (len(sums) * packing.WINDOW) > 0.97


def test_quality_on_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scores = quality.run_quality_scores(spark, base)
    held = scores.where("held_out").join(read_table(spark, base, "labels"), "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.98


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, "", None)]])
def test_quality_with_few_labels(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    scores = docs.select(quality.score(quality.train(docs, labels)).alias("s")).collect()
    assert len(scores) == len(rows) and all(0 <= r.s <= 1 for r in scores)
