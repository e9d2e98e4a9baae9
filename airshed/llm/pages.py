"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is read into blocks of text between block-level tags. Each block is described by its
number of words and share of link words, those of its neighbours, whether elements for
articles or for their surroundings hold it, and whether class names hint at surroundings.
The tree that tells article text from the rest is grown from LABELLED_BLOCKS.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table

# Elements and roles that hold an article, and those that hold what surrounds it.
ARTICLE_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
OTHER_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
# Words of class names and ids for surroundings, and for reader comments.
OTHER_WORDS = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "widget"}
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "respond"}
# Words that say where or what kind of box such an element is. A name with any other word, like
# "share-price", means something of the article's own.
BOX_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "div", "form", "global", "gpt", "header",
    "icons", "inner", "item", "items", "left", "links", "list", "main", "mobile", "outer", "page", "panel", "posts", "primary", "right", "secondary",
    "section", "site", "slot", "stories", "text", "thread", "top", "unit", "wrap", "wrapper"}
# Elements whose text is never shown as text.
HIDDEN_TAGS = {"head", "title", "script", "style", "noscript", "template", "svg", "select", "button", "textarea", "iframe", "object"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "br", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Which open element ends where another of its kind begins.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

# Labelled blocks: words and link share of the previous block, the block itself and the next one;
# 1 inside an article, -1 inside an element around it, 0 on pages that mark neither; 1 where names
# hint at surroundings and 2 at comments; and whether the block is article text.
LABELLED_BLOCKS = [
    # Around the article, whatever it looks like.
    (0, 0.0, 1, 1.0, 1, 1.0, -1, 0, 0), (6, 0.0, 40, 0.0, 60, 0.0, -1, 0, 0), (90, 0.0, 12, 0.0, 0, 0.0, -1, 0, 0), (120, 0.0, 80, 0.0, 70, 0.0, -1, 0, 0),
    (30, 0.1, 25, 0.2, 3, 1.0, -1, 0, 0), (9, 0.0, 8, 0.0, 50, 0.0, -1, 1, 0), (60, 0.0, 50, 0.0, 40, 0.0, -1, 2, 0), (1, 0.0, 1, 0.0, 1, 0.0, -1, 0, 0),
    # Titles, subheadings, short and long paragraphs, with and without an article element.
    (0, 0.0, 5, 0.0, 60, 0.0, 0, 0, 1), (0, 0.0, 5, 0.0, 60, 0.0, 1, 0, 1), (0, 0.0, 4, 0.0, 3, 0.0, 0, 0, 1), (70, 0.0, 2, 0.0, 80, 0.0, 0, 0, 1),
    (70, 0.0, 2, 0.0, 80, 0.0, 1, 0, 1), (60, 0.0, 3, 0.0, 0, 0.0, 0, 0, 1), (60, 0.0, 3, 0.0, 0, 0.0, 1, 0, 1), (50, 0.0, 90, 0.1, 60, 0.0, 0, 0, 1),
    (50, 0.0, 90, 0.1, 60, 0.0, 1, 0, 1), (0, 0.0, 70, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 1, 0.0, 2, 0.0, 1, 0, 1), (4, 1.0, 24, 0.0, 40, 0.0, 0, 0, 1),
    (80, 0.0, 35, 0.2, 3, 1.0, 1, 0, 1), (4, 1.0, 6, 0.0, 4, 1.0, 1, 0, 1), (60, 0.0, 12, 0.5, 50, 0.0, 1, 0, 1), (5, 1.0, 30, 0.4, 5, 1.0, 0, 0, 1),
    # A link by itself belongs to the text, links in a row are a menu.
    (60, 0.0, 4, 1.0, 50, 0.0, 1, 0, 1), (60, 0.0, 4, 1.0, 50, 0.0, 0, 0, 1), (40, 0.2, 9, 0.9, 7, 0.3, 1, 0, 1), (0, 0.0, 6, 1.0, 80, 0.1, 0, 0, 1),
    (60, 0.0, 3, 1.0, 4, 1.0, 1, 0, 0), (4, 1.0, 5, 1.0, 6, 1.0, 1, 0, 0), (5, 1.0, 4, 1.0, 70, 0.0, 1, 0, 0), (0, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0),
    (3, 1.0, 6, 0.9, 2, 1.0, 0, 0, 0), (2, 1.0, 3, 1.0, 0, 0.0, 0, 0, 0), (4, 0.8, 5, 0.8, 5, 0.1, 1, 0, 0), (30, 0.1, 7, 0.8, 6, 0.8, 0, 0, 0),
    (60, 0.0, 9, 1.0, 12, 1.0, 1, 0, 0), (12, 1.0, 10, 1.0, 60, 0.0, 1, 0, 0), (0, 0.0, 9, 1.0, 12, 1.0, 0, 0, 0), (12, 1.0, 14, 1.0, 11, 1.0, 1, 0, 0),
    (60, 0.0, 4, 1.0, 3, 0.0, 1, 0, 1), (3, 0.0, 4, 1.0, 3, 0.0, 0, 0, 1), (3, 0.0, 12, 1.0, 40, 0.0, 0, 0, 1), (12, 0.3, 3, 1.0, 12, 0.3, 1, 0, 1),
    # Names alone settle comments; other names only what is short, or not inside an article.
    (60, 0.0, 50, 0.0, 40, 0.0, 1, 2, 0), (60, 0.0, 5, 0.0, 4, 0.0, 0, 2, 0), (3, 0.0, 90, 0.0, 3, 0.0, 0, 2, 0), (60, 0.0, 8, 0.0, 60, 0.0, 1, 1, 0),
    (6, 1.0, 9, 0.0, 6, 0.0, 0, 1, 0), (80, 0.0, 40, 0.1, 3, 1.0, 0, 1, 0), (0, 0.0, 90, 0.0, 60, 0.0, 0, 1, 0), (60, 0.0, 20, 0.2, 60, 0.0, 1, 1, 0),
    (90, 0.0, 70, 0.0, 80, 0.0, 1, 1, 1), (60, 0.0, 60, 0.1, 3, 0.0, 1, 1, 1), (3, 0.0, 120, 0.0, 90, 0.0, 1, 1, 1),
    (80, 0.0, 90, 0.0, 10, 0.0, 1, 1, 1), (2, 0.0, 70, 0.0, 2, 0.0, 1, 1, 1), (90, 0.0, 10, 0.0, 90, 0.0, 1, 1, 0), (90, 0.0, 30, 0.0, 100, 0.0, 1, 1, 0),
    (100, 0.0, 100, 0.0, 100, 0.0, 0, 1, 0), (5, 0.0, 100, 0.0, 3, 0.0, 0, 1, 0), (5, 0.0, 70, 0.0, 90, 0.0, 1, 2, 0), (90, 0.0, 120, 0.0, 90, 0.0, 1, 2, 0)]

_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_hint(names: str) -> int:
    """What class names and ids say about an element: 2 for reader comments, 1 for other surroundings, else 0."""
    hint = 0
    for name in names.split():
        parts = {p.lower() for p in _PARTS.findall(name)}
        if parts <= OTHER_WORDS | COMMENT_WORDS | BOX_WORDS:
            hint = max(hint, 2 if parts & COMMENT_WORDS else 1 if parts & OTHER_WORDS else 0)
    return hint


@dataclass
class _Frame:
    """An open element that shapes blocks, with what its text inherits and the inline tags open in it."""

    tag: str
    place: int
    hint: int
    hidden: bool
    links: int = 0
    inline: list[str] = field(default_factory=list)
    count: Counter = field(default_factory=Counter)


# A tag that the page's end cuts off is no text.
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


class _Blocks(HTMLParser):
    """Collects (text, link words, place, hint) of a page's blocks. Every tag is opened and
    closed once, so the time is in proportion to the page even if nothing is ever closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.frames = [_Frame("", 0, 0, False)]
        self.open: Counter = Counter()
        self.text: list[str] = []
        self.links: list[str] = []

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append((" ".join(words), len("".join(self.links).split()), self.frames[-1].place, self.frames[-1].hint))
        self.text, self.links = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            # A new block ends an open paragraph, a new list item or cell the one before it.
            top = self.frames[-1].tag
            if top == "head" or (top == "p" and tag != "br") or top in SIBLINGS.get(tag, ()):
                self.close_frame()
        if tag in VOID_TAGS:
            return
        top = self.frames[-1]
        if tag not in BLOCK_TAGS | HIDDEN_TAGS:
            top.inline.append(tag)
            top.count[tag] += 1
            top.links += tag == "a"
            return
        said = {k: v or "" for k, v in attrs}
        place, hint = top.place, max(top.hint, name_hint(f"{said.get('class', '')} {said.get('id', '')}") if tag not in ("html", "body") else 0)
        if tag in OTHER_TAGS or said.get("role", "").lower() in OTHER_ROLES or (tag == "header" and place < 1):
            place = -1
        elif tag in ARTICLE_TAGS and place == 0:
            place = 1
        self.frames.append(_Frame(tag, place, hint, top.hidden or tag in HIDDEN_TAGS, top.links))
        self.open[tag] += 1

    def close_frame(self) -> None:
        self.open[self.frames.pop().tag] -= 1

    def handle_endtag(self, tag: str) -> None:
        top = self.frames[-1]
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in BLOCK_TAGS | HIDDEN_TAGS:
            while self.open[tag]:
                self.close_frame()
                if self.open[tag] == 0 or top.tag == tag:
                    break
                top = self.frames[-1]
        elif top.count[tag]:
            while top.count[tag]:
                gone = top.inline.pop()
                top.count[gone] -= 1
                top.links -= gone == "a"
                if gone == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.frames[-1].hidden:
            self.text.append(data)
            if self.frames[-1].links:
                self.links.append(data + " ")


def text_blocks(html: str | None) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page in order: text, number of link words, place, hint. Where a
    page marks an article, everything outside it counts as surroundings."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    marked = any(place == 1 for _, _, place, _ in parser.blocks)
    return [(text, links, place or -int(marked), hint) for text, links, place, hint in parser.blocks]


def _features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    sizes = [(n := text.count(" ") + 1, min(1.0, links / n)) for text, links, _, _ in blocks]
    around = [(0, 0.0), *sizes, (0, 0.0)]
    return np.array([(*around[i], *around[i + 1], *around[i + 2], place, hint) for i, (_, _, place, hint) in enumerate(blocks)], float)


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree (feature, threshold, below, above) that splits by Gini impurity until
    the leaves are pure; a leaf is its commonest label."""
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, threshold))
    if labels.min() == labels.max() or best[0] == np.inf:
        return int(labels.mean() >= 0.5)
    low = rows[:, best[1]] < best[2]
    return best[1], best[2], grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@cache
def block_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, float)
    return grow(table[:, :-1], table[:, -1])


def _classify(tree: tuple | int, row: np.ndarray) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
    return tree


def main_text(html: str | None) -> str:
    """The article text of a page, blocks joined by one space; empty if there is none."""
    blocks = text_blocks(html)
    return " ".join(b[0] for b, row in zip(blocks, _features(blocks), strict=True) if _classify(block_tree(), row)) if blocks else ""


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every page with ``text``, its article text, in place of the html. Null and empty
    pages have an empty text; other columns stay, but for an earlier ``text``."""
    kept = pages.drop(*{"text"} - {html_col})
    schema = [f for f in kept.schema.fields if f.name != html_col]

    def read(frames):
        for frame in frames:
            yield frame.drop(columns=html_col).assign(text=[main_text(h) for h in frame[html_col]])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return kept.mapInPandas(read, f"{names}, text string")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
