"""Extracting the main text of web pages with boosted trees over the nodes of a page.

Every block element of a page is a node, described by the density of text and links below
it, the words in its class, id and role, its tag, its depth and its siblings. Boosted trees
say how likely each node belongs to the article. The choice is then made for the page as a
whole: nothing below a dropped node can be kept, and among all such choices the likeliest
one wins, so an ancestor and its descendants never contradict each other.

The trees are trained on labelled example pages that ``page_layouts`` composes, because
crawled pages come without labels. Pages are handled one by one and whole, in a single
pass. A null page, or one without an article, gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.boosting import BoostedTrees, fit_trees
from folio.llm.page_layouts import LABEL, example_pages
from folio.llm.words import slices

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg math iframe object canvas select option textarea".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol dl table tbody".split())

TAG_GROUPS = [
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "button", "dialog"},
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dd", "dt"}, {"body", "html"},
]
TOKEN_GROUPS = [
    {"article", "content", "post", "entry", "story", "main", "body", "text", "articlebody", "maincontent", "prose"},
    {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "tabs", "toolbar", "links", "toc"},
    {"header", "masthead", "topbar", "footer", "foot", "copyright", "legal", "colophon", "contentinfo"},
    {"sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "more", "complementary", "tags", "author"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner", "adsense"},
    {"cookie", "cookies", "consent", "notice", "alert", "gdpr", "popup", "modal", "overlay", "privacy", "message"},
    {"comment", "comments", "reply", "replies", "respond", "discussion", "disqus", "thread"},
    {"form", "newsletter", "subscribe", "signup", "login", "search", "share", "social", "sharing", "follow", "contact"},
]


class Page(HTMLParser):
    """The block elements of a page in order, each after its parent, and its pieces of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.tokens, self.label, self.link = [-1], [""], [frozenset()], [True], [0]
        self.pieces: list[tuple[int, list[str]]] = []
        self.open = [("", 0)]  # tag and node of the elements that are not yet closed
        self.hidden = self.links = 0
        self.cut = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr"):
            self.cut = True
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self._close_inside({"p"}, ENDS_PARAGRAPH - {"p"} | {"td", "th", "li", "dd"})
        elif tag in ENDS_ITSELF:
            self._close_inside(ENDS_ITSELF[tag], LISTS)
        self.hidden += tag in HIDDEN or self.hidden > 0 and tag not in INLINE
        self.links += tag == "a"
        node = self.open[-1][1]
        if tag not in INLINE:
            said = dict(attrs)
            words = " ".join(str(said.get(k) or "") for k in ("class", "id", "role"))
            self.parent.append(node)
            self.tag.append(tag)
            self.tokens.append(frozenset(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", words).lower())))
            self.label.append(said[LABEL] == "1" if LABEL in said else self.label[node])
            self.link.append(0)
            node, self.cut = len(self.tag) - 1, True
        self.open.append((tag, node))

    def _close_inside(self, tags: set | frozenset, limits: set | frozenset) -> None:
        """Close the innermost of these elements, unless a limiting one is further in."""
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][0] in tags:
                self._close_from(n)
                return
            if self.open[n][0] in limits:
                return

    def _close_from(self, n: int) -> None:
        for tag, _ in self.open[n:]:
            self.links -= tag == "a"
            self.hidden -= self.hidden > 0 and tag not in INLINE
            self.cut |= tag not in INLINE
        del self.open[n:]

    def handle_endtag(self, tag: str) -> None:
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][0] == tag:
                self._close_from(n)
                return
            if tag in INLINE and self.open[n][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.open[-1][1]
        if self.cut:
            self.pieces.append((node, []))
            self.cut = False
        self.pieces[-1][1].append(data)
        if self.links:
            self.link[node] += len(data.strip())

    def blocks(self) -> list[tuple[int, str]]:
        return [(node, text) for node, parts in self.pieces if (text := " ".join("".join(parts).split()))]


def describe(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all nodes of some pages, the parent of each, and where each page starts."""
    size = np.array([len(p.tag) for p in pages])
    first = np.concatenate([[0], np.cumsum(size)])
    n = int(first[-1])
    page = np.repeat(np.arange(len(pages)), size)
    parent = np.concatenate([np.array(p.parent) for p in pages]) + first[page]
    parent[first[:-1]] = first[:-1]
    below = np.zeros((n, 5))  # characters, linked characters, punctuation, nodes, blocks
    below[:, 1] = np.concatenate([p.link for p in pages])
    below[:, 3] = 1
    for start, p in zip(first, pages):
        for node, text in p.blocks():
            below[start + node, [0, 2, 4]] += len(text), text.count(".") + text.count(","), 1
    own = below[:, 0].copy()
    depth, within = np.zeros(n), np.zeros((n, 2))
    tags = np.array([[t in g for g in TAG_GROUPS] for p in pages for t in p.tag], float)
    tokens = np.array([[bool(t & g) for g in TOKEN_GROUPS] for p in pages for t in p.tokens], float)
    roots = set(first[:-1].tolist())
    inner = [i for i in range(n) if i not in roots]
    up = parent.tolist()
    marks = np.stack([tags[:, 0] + tokens[:, 0] > 0, tags[:, 1:6].sum(1) + tokens[:, 1:].sum(1) > 0], axis=1)
    for i in inner:
        depth[i] = depth[up[i]] + 1
        within[i] = np.maximum(within[up[i]], marks[up[i]])
    for i in reversed(inner):
        below[up[i]] += below[i]
    chars, links, marks_below, nodes, blocks = below.T
    siblings = np.bincount(parent, minlength=n)[parent]
    around = below[parent, 0]
    total = np.maximum(below[first[:-1], 0], 1)[page]
    features = np.column_stack(
        [
            np.log1p(chars), np.log1p(own), links / np.maximum(chars, 1), marks_below / np.maximum(chars, 1) * 100,
            chars / nodes, chars / np.maximum(blocks, 1), np.minimum(depth, 20), np.minimum(siblings, 50),
            np.log1p(around / siblings), chars / total, chars / np.maximum(around, 1),
            (np.arange(n) - first[page]) / size[page], within, tags, tokens,
        ]
    )
    return features, parent, first


def choose(log_odds: np.ndarray, parent: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest set of nodes to keep in which every kept node's parent is kept too."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    gain, up, roots = (keep - drop).tolist(), parent.tolist(), set(first[:-1].tolist())
    for i in range(len(up) - 1, -1, -1):  # by how much keeping a node beats dropping all below it
        if i not in roots and gain[i] > 0:
            gain[up[i]] += gain[i]
    kept = np.zeros(len(up), bool)
    for i in range(len(up)):
        kept[i] = i in roots or (kept[up[i]] and gain[i] > 0)
    return kept


def extract(pages: list[Page], trees: BoostedTrees) -> list[str]:
    if not pages:
        return []
    features, parent, first = describe(pages)
    kept = choose(trees.log_odds(features), parent, first)
    return [" ".join(text for node, text in p.blocks() if kept[start + node]) for start, p in zip(first, pages)]


def fit(examples: int = 1000, seed: int = 3) -> BoostedTrees:
    pages = [Page(html) for html in example_pages(examples, seed)]
    return fit_trees(describe(pages)[0], np.concatenate([p.label for p in pages]).astype(float))


def extract_main_text(pages: DataFrame, column: str = "html", trees: BoostedTrees | None = None) -> DataFrame:
    """Replace the column of HTML by ``text``, the main text of every page."""
    own = [c for c in pages.columns if c.lower() not in (column.lower(), "text")]
    rows = pages.select(*[F.col(f"`{c}`") for c in own], F.col(f"`{column}`").alias("page html"))
    model = pages.sparkSession.sparkContext.broadcast(trees or fit())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page html", 1 << 20):
            texts = extract([Page(html or "") for html in part.columns[-1].to_pylist()], model.value)
            yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], names=[*own, "text"])

    return rows.mapInArrow(run, rows.drop("page html").schema.add("text", "string"))
