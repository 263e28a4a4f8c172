"""Main text of web pages: boosted trees over DOM nodes, decoded as a tree.

Every block element gets features of its subtree (text density, link share),
attribute words, depth and siblings.  Boosted trees score it as main text or
not, and a pass over the tree picks the best choice in which nothing below a
dropped element is kept.

Pages carry no marks of their main text, so training nodes take their labels
from pages' own semantic elements (``article`` and ``main`` against ``nav``,
``footer``, advert boxes and the like).  Every training page is also used with
those names hidden, so the trees learn to judge plain ``div``s, and with
another page's prose put into its article as comments or other page furniture,
so they learn that such names outweigh the look of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.boosting import BoostedTrees, fit_trees

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg iframe object select option button textarea".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: A list item ends no item of an outer list, and nothing inside a table ends what lies around it.
ITEMS, LISTS, TABLE = frozenset(["li", "dt", "dd"]), frozenset(["ul", "ol", "dl", "menu", "table"]), frozenset(["table"])
CONTENT_TAGS, ASIDE_TAGS = frozenset(["article", "main"]), frozenset("nav aside footer header form menu dialog fieldset".split())
TEXT_TAGS, LIST_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre td dd".split()), frozenset("ul ol li dl dt".split())
#: Words of class and id attributes that name page furniture, and those that name content.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie consent disqus dropdown footer form header login masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related replies reply respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post prose story text".split())
_ENDING = re.compile("</(article|main)>")
_WORDS = re.compile(r"[A-Za-z][a-z]*")

#: Pages that the trees are fitted to at most (smallest hashes first), and their largest length.
TRAINING_PAGES, TRAINING_CHARS = 300, 200_000


class PageTree(HTMLParser):
    """Block elements in page order with their parents, and the text pieces they own."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["html"], [-1], [(0, 0)]
        self.pieces: list[str] = []
        self.owners: list[int] = []
        self.links: list[bool] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.anchors = 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # such sections are not text

    def _break(self) -> None:
        self.pieces.append(" ")
        self.owners.append(-1)
        self.links.append(False)

    def _close_until(self, index: int) -> None:
        for tag, _ in self.open[index:]:
            self.hidden -= tag in HIDDEN
            self.anchors -= tag == "a"
        del self.open[index:]

    def _open_places(self, tags: set[str], around: frozenset[str]) -> list[int]:
        """Places of open elements with these tags, innermost first, up to the nearest element of ``around``."""
        places = []
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                places.append(i)
            if self.open[i][0] in around:
                break
        return places

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "body" and self.hidden:
            self._close_until(1)  # a head that was left open
        if tag not in INLINE:
            self._break()
            if ended := self._open_places(CLOSES.get(tag, set()) | {"p"}, LISTS if tag in ITEMS else TABLE):
                self._close_until(ended[-1])
        if tag in VOID:
            return
        node = self.open[-1][1]
        if tag not in INLINE:
            named = {w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in _WORDS.findall(v)}
            self.tags.append(tag)
            self.parents.append(node)
            self.marks.append((len(named & ASIDE_WORDS), len(named & CONTENT_WORDS)))
            node = len(self.tags) - 1
        self.open.append((tag, node))
        self.hidden += tag in HIDDEN
        self.anchors += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        if ended := self._open_places({tag}, LISTS if tag in ITEMS else frozenset() if tag == "body" else TABLE):
            self._close_until(ended[0])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.owners.append(self.open[-1][1])
            self.links.append(self.anchors > 0)

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept elements, blocks joined by one space."""
        keep = [*kept.tolist(), True]  # the last one stands for the breaks between blocks
        return " ".join("".join([p for p, o in zip(self.pieces, self.owners, strict=True) if keep[o]]).split())

    def features(self, names: bool = True) -> np.ndarray:
        """One row per element; without ``names``, tags and attributes do not show."""
        n, parents = len(self.tags), self.parents
        chars, linked, stops, tags, children, depth, place = ([0] * n for _ in range(7))
        inside, beside = [False] * n, [False] * n
        for piece, owner, link in zip(self.pieces, self.owners, self.links, strict=True):
            if owner >= 0:
                chars[owner] += len(piece)
                linked[owner] += len(piece) if link else 0
                stops[owner] += piece.count(".") + piece.count(",")
        for i in range(1, n):
            parent = parents[i]
            depth[i], place[i] = depth[parent] + 1, children[parent]
            children[parent] += 1
            inside[i] = inside[parent] or self.tags[i] in CONTENT_TAGS
            aside = self.tags[i] in ASIDE_TAGS and not (self.tags[i] == "header" and inside[i])
            beside[i] = beside[parent] or aside or self.marks[i][0] > 0
        own = chars.copy()
        for i in range(n - 1, 0, -1):
            for sums in (chars, linked, stops):
                sums[parents[i]] += sums[i]
            tags[parents[i]] += tags[i] + 1
        rows = np.zeros((n, 14))
        for i, tag in enumerate(self.tags):
            size = chars[i] + 1
            named = (beside[i], inside[i], tag in TEXT_TAGS, tag in LIST_TAGS, *self.marks[i]) if names else (0,) * 6
            siblings = children[parents[i]] if i else 1
            rows[i] = (
                depth[i], size, size / (tags[i] + 1), linked[i] / size, stops[i] / size, size / (chars[0] + 1),
                own[i] / size, place[i] / siblings, *named,
            )
        return rows

    def labels(self) -> np.ndarray:
        """1 where most of an element's text is main text by the page's own names, 0 where not, -1 if they do not tell."""
        n = len(self.tags)
        kind, main, whole = [-1] * n, [0] * n, [0] * n
        for i in range(1, n):
            above = kind[self.parents[i]]
            aside = self.marks[i][0] > 0 or (self.tags[i] in ASIDE_TAGS and not (self.tags[i] == "header" and above == 1))
            kind[i] = 0 if aside or above == 0 else 1 if self.tags[i] in CONTENT_TAGS or above == 1 else -1
        for piece, owner in zip(self.pieces, self.owners, strict=True):
            if owner >= 0:
                whole[owner] += len(piece)
                main[owner] += len(piece) if kind[owner] == 1 else 0
        for i in range(n - 1, 0, -1):
            whole[self.parents[i]] += whole[i]
            main[self.parents[i]] += main[i]
        if not main[0]:
            return np.full(n, -1)
        return np.array([-1 if not w else int(2 * m >= w) for m, w in zip(main, whole, strict=True)])


def choose(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """Elements to keep: the best total score in which a dropped element drops all below it."""
    keep, drop = log_odds.tolist(), (-log_odds).tolist()
    keep[0] = drop[0] = 0.0  # the page itself is no candidate
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = np.ones(len(parents), bool)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


def fit_main_text(pages: DataFrame, html: str = "html") -> BoostedTrees:
    """Fit the trees to a bounded sample of pages that name their main part."""
    named = pages.select(F.col(html).alias("html")).where((F.length("html") <= TRAINING_CHARS) & F.lower("html").rlike("<(article|main)[ >]"))
    # The hashes choose first, so no more than the chosen pages move.
    keyed = named.withColumn("hash", F.xxhash64("html"))
    chosen = [h for (h,) in keyed.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).collect()]
    found = keyed.where(F.col("hash") <= max(chosen, default=0)).groupBy("hash").agg(F.min("html").alias("html"))
    sample = [page for _, page in sorted(found.collect())]
    rows, labels, words, prose = [np.zeros((0, 14))], [np.zeros(0)], sorted(ASIDE_WORDS), "<p>"
    for i, page in enumerate(sample):
        tree = PageTree(page)
        target = tree.labels()
        mixed = PageTree(_ENDING.sub(f'<div class="{words[i % len(words)]}">{prose}</div></article>', page, count=1))
        prose = f"<p>{escape(tree.text(target == 1))[:2000]}</p>".replace("\\", " ") * (1 + i % 3)
        for tree, names in ((tree, True), (tree, False), (mixed, True), (mixed, True)):
            target = tree.labels()
            rows.append(tree.features(names)[target >= 0])
            labels.append(target[target >= 0])
    return fit_trees(np.concatenate(rows), np.concatenate(labels))


def main_text(model: BoostedTrees) -> Callable[[Column], Column]:
    """Column function: the main text of a page's html, empty if it has none or is NULL.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), 64):
                trees = [PageTree(html or "") for html in batch.iloc[start : start + 64]]
                scores = model.log_odds(np.concatenate([tree.features() for tree in trees]))
                ends = np.cumsum([len(tree.tags) for tree in trees])
                texts += [tree.text(choose(tree.parents, s)) for tree, s in zip(trees, np.split(scores, ends[:-1]), strict=True)]
            yield pd.Series(texts, dtype="object")

    return extract
