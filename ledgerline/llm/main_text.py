"""Extract the main text of web pages by line-block distribution.

Markup is stripped so that each block element gives one line.  Lines inside menus,
footers, adverts and other page furniture count as having no text.  An element that holds
the article is no furniture, whatever its class, and neither is one with dense text that
only its class, id or role speaks against.  The text lengths are then summed over sliding
windows of lines.  Where the sum surges there is an article, which reaches from the dive to
nothing before the surge to the dive after it.  A surge takes a paragraph's worth of text
outside links; when there is none, the densest range is the article.  What the page
declares as its text, in article and main elements, is kept whole, and text beside it only
when it is so much denser that the declared part can only be a teaser.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import content
from ledgerline.sources.tables import read_table

# Lines in a window, and the characters in it that make a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80
# Text in an article or main element counts so many times when densities are compared.
DECLARED_WEIGHT = 10

RAW = "script|style|noscript|template|textarea|title|iframe|object|svg|annotation-xml|annotation"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*>|<[!?/][^>]*>""", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split())
SPACES = frozenset(["br", "td", "th", "img", "wbr"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside menu dialog button select".split())
# Words in an element's class, id or role that suggest page furniture.
FURNITURE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|sponsored|promo|banner|menu|nav|navbar|navigation|"
    r"breadcrumbs?|sidebar|complementary|contentinfo|footer|cookies?|consent|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscribe|share|sharing|social|related|comments?|disqus|replies|respond|widget)(?![a-z])", re.I)
# Names of elements that hold readers' comments, not of pages that allow them.
COMMENT_NAMES = re.compile(
    r"(?:comments?|disqus|replies|respond)(?:[-_](?:list|area|section|thread|wrap|wrapper|container|block|body|content|item))?",
    re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass(slots=True)
class Marked:
    """An element marked as page furniture, by its tag (``sure``) or by words in ``names``."""

    tag: str
    depth: int
    start: int
    sure: bool
    names: frozenset[str]
    holds_article: bool = False
    end: int = -1

    @property
    def comments(self) -> bool:
        return any(map(COMMENT_NAMES.fullmatch, self.names))


def page_lines(page: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A page's lines, the length of each one's text outside links, and whether it is
    declared as the page's text by an article or main element.  An element of page furniture
    gives one empty line."""
    lines, lengths, declared = [], [], []
    text: list[str] = []
    linked = 0
    open_main = {"article": 0, "main": 0}
    depths: defaultdict[str, int] = defaultdict(int)
    marked: list[Marked] = []
    around: list[Marked] = []  # the marked elements that are open, outermost first
    by_tag: defaultdict[str, list[Marked]] = defaultdict(list)
    in_link = False

    def end_line(always: bool = False) -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line or always:
            lines.append(line)
            lengths.append(max(0, len(line) - linked))
            declared.append(any(open_main.values()))
        text.clear()
        linked = 0

    def close(tag: str, depth: int) -> None:
        """End the marked elements that a tag leaves, with those and any link still open inside them."""
        nonlocal in_link
        depths[tag] = max(0, depth)
        while by_tag[tag] and by_tag[tag][-1].depth > depth:
            left = by_tag[tag].pop()
            if left.end < 0:
                end_line()
                in_link = False
            while left.end < 0:
                around.pop().end = len(lines)

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            text.append(page[at:found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        if found[3] is None:
            continue
        closing, name, attributes = bool(found[2]), found[3].lower(), found[4]
        if name in BLOCKS:
            end_line()
            close("p", 0)
        elif name in SPACES:
            text.append(" ")
        if name == "a":
            in_link = not closing
        if closing:
            close(name, depths[name] - 1)
        elif name not in EMPTY:
            depths[name] += 1
        if name in open_main:
            open_main[name] = max(0, open_main[name] + (-1 if closing else 1))
            if not closing:
                for element in reversed(around):
                    if element.holds_article:
                        break
                    element.holds_article = True
                    if element.comments:  # a comment marked up as an article says nothing of what is around
                        break
        elif not closing and name not in EMPTY:
            sure, names = _furniture_marks(name, attributes, any(open_main.values()))
            if sure or names:
                end_line()
                element = Marked(name, depths[name], len(lines), sure, names)
                end_line(always=True)
                for found_in in (marked, around, by_tag[name]):
                    found_in.append(element)
    text.append(page[at:])
    end_line()
    for element in around:
        element.end = len(lines)
    sizes, inside = np.array(lengths, dtype=np.int64), np.array(declared, dtype=bool)
    stay = _without_furniture(sizes, inside, marked)
    return [line for line, kept in zip(lines, stay) if kept], sizes[stay], inside[stay]


def _furniture_marks(name: str, attributes: str, inside: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is furniture for sure, and its names that suggest it.
    ``inside`` an article a header holds its title; elsewhere it is the site's."""
    if name in ("html", "body"):
        return False, frozenset()
    sure = name in FURNITURE or name == "header" and not inside or bool(attributes and HIDDEN.search(attributes))
    # A form may be the site's search box or hold the whole page.
    names = {name} if name == "form" else set()
    for value in NAMES.findall(attributes or ""):
        names.update(word for word in value.strip("\"'").split() if FURNITURE_WORDS.search(word))
    return sure, frozenset(names)


def _without_furniture(lengths: np.ndarray, declared: np.ndarray, marked: list[Marked]) -> np.ndarray:
    """Which lines stay: all but those of furniture, of which only the empty first ones do.

    An element that holds an article or main element is none.  Readers' comments are always
    furniture, unless the page has no other text.  Names alone do not make an
    element furniture when its text is about as dense as the page's densest, and then they
    say nothing about other elements of the page either.
    """
    stay = np.ones(len(lengths), dtype=bool)
    rest = lengths.copy()
    for element in marked:
        if element.comments or element.sure and not element.holds_article:
            rest[element.start:element.end] = 0
    if rest[declared].any() or window_sums(rest).max(initial=0) >= SURGE_CHARS:
        for element in marked:
            if element.comments:
                element.sure, element.holds_article = True, False
    weighted = np.where(declared, DECLARED_WEIGHT, 1) * lengths
    for element in marked:
        if element.sure and not element.holds_article:
            weighted[element.start:element.end] = 0
    enough = max(SURGE_CHARS, window_sums(weighted).max(initial=0) / 2)
    text_names: set[str] = set()
    for element in marked:
        if window_sums(weighted[element.start:element.end]).max(initial=0) >= enough:
            text_names |= element.names
    dropped_to = 0
    for element in marked:
        if element.start < dropped_to:
            continue
        if element.holds_article or not element.sure and element.names <= text_names:
            stay[element.start] = False
        else:
            stay[element.start + 1:element.end] = False
            dropped_to = element.end
    return stay


def window_sums(lengths: np.ndarray) -> np.ndarray:
    """The text in the window of lines that begins at each line."""
    if not len(lengths):
        return lengths
    return np.convolve(lengths, np.ones(WINDOW_LINES, dtype=np.int64))[WINDOW_LINES - 1:]


def main_text(page: str) -> str:
    """The article's blocks, joined by an empty line; empty when the page has none."""
    lines, lengths, declared = page_lines(page)
    filled = np.array([bool(line) for line in lines], dtype=bool)
    kept, others = declared & filled, np.where(declared, 0, lengths)
    # Beside a declared article, other text must be far denser to count.
    surge = max(SURGE_CHARS, DECLARED_WEIGHT * window_sums(lengths * declared).max(initial=0) / 2)
    sums, places = window_sums(others), np.flatnonzero(others)
    # Between the lines of two ranges lies a dive, a window without text.
    ranges = np.split(places, np.flatnonzero(np.diff(places) > WINDOW_LINES) + 1) if len(places) else []
    chosen = [places for places in ranges if sums[places].max() >= surge]
    if not chosen and not kept.any():
        chosen = sorted(ranges, key=lambda places: -sums[places].max())[:1]
    only_links = filled & (lengths == 0)
    for places in chosen:
        first, last = places[0], places[-1]
        kept[first:last + 1] |= filled[first:last + 1]
        # Links next to the text are its title or source, unless they fill a window like a menu.
        for near in (np.arange(first - 1, -1, -1), np.arange(last + 1, len(lines))):
            links = list(takewhile(only_links.__getitem__, near[:WINDOW_LINES]))
            if len(links) < WINDOW_LINES:
                kept[links] = True
    return "\n\n".join(line for line, keep in zip(lines, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (its code points) in place of ``html_col``.

    A null page has an empty text.  Repeated rows are kept, an empty table gives no rows,
    and columns of ``pages`` that bear one of the new names are replaced.
    """
    kept = [F.col(c) for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = pages.select(*kept, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=schema.names)

    return (pages.select(content(html_col).alias("__html"), *kept).mapInArrow(run, schema)
            .withColumn("n_chars", F.length("text").cast("long")))


def run_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
