"""Main text of web pages from flat text blocks.

A page is read as a flat row of text blocks.  Each block is described by its
number of words and its link density, by those of its neighbours, and by what
its enclosing elements are named; a decision tree trained on a small labelled
table tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.  Those in RAW hold no elements and last until their closing tag, or else to the end of the page.
RAW = frozenset("script style iframe textarea title".split())
SKIPPED = RAW | frozenset("template noscript svg object canvas select button".split())
#: Elements that don't end a text block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id and role, that mark page furniture and the article.
FURNITURE_TAGS = frozenset("nav header footer aside menu dialog fieldset".split())
#: A form that holds one of these lays out the page; any other is furniture.
PAGE_PARTS = frozenset("article main h1 nav header footer".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I
)
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|post|entry|story|content|body)(?:$|[\s_-])", re.I)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_furniture")

#: Blocks of made-up example pages with the features above and whether they are article text.
LABELLED = (
    # paragraphs and headings inside an article, long and short
    (62, 0.00, 8, 0.00, 45, 0.02, 1, 0, 1), (45, 0.02, 62, 0.00, 1, 0.00, 1, 0, 1), (1, 0.00, 45, 0.02, 30, 0.00, 1, 0, 1), (8, 0.00, 4, 1.00, 62, 0.00, 1, 0, 1),
    (30, 0.00, 1, 0.00, 9, 0.10, 1, 0, 1), (3, 0.00, 30, 0.00, 2, 0.00, 1, 0, 1), (2, 1.00, 40, 0.00, 25, 0.00, 1, 0, 1), (12, 0.40, 55, 0.00, 18, 0.00, 1, 0, 1),
    (5, 0.00, 0, 0.00, 0, 0.00, 1, 0, 1), (140, 0.01, 6, 0.00, 90, 0.00, 1, 0, 1),
    # paragraphs and headings of an article that are links, or mostly so
    (1, 1.00, 50, 0.00, 60, 0.00, 1, 0, 1), (6, 1.00, 3, 0.00, 4, 0.00, 1, 0, 1), (9, 1.00, 0, 0.00, 12, 1.00, 1, 0, 1), (15, 0.80, 9, 1.00, 0, 0.00, 1, 0, 1), (4, 1.00, 2, 1.00, 2, 1.00, 1, 0, 1),
    (1, 0.00, 7, 1.00, 0, 0.00, 1, 0, 1), (1, 0.00, 1, 1.00, 6, 0.00, 1, 0, 1), (2, 0.00, 0, 0.00, 6, 1.00, 1, 0, 1), (1, 0.00, 9, 1.00, 5, 1.00, 1, 0, 1), (3, 0.00, 2, 1.00, 20, 0.00, 1, 0, 1),
    # the same in pages that don't name their article
    (58, 0.00, 7, 0.00, 41, 0.03, 0, 0, 1), (41, 0.03, 58, 0.00, 77, 0.00, 0, 0, 1), (77, 0.00, 41, 0.03, 12, 0.00, 0, 0, 1), (12, 0.00, 77, 0.00, 35, 0.00, 0, 0, 1),
    (7, 0.00, 3, 1.00, 58, 0.00, 0, 0, 1), (25, 0.08, 35, 0.00, 3, 0.00, 0, 0, 1), (3, 0.00, 25, 0.08, 44, 0.00, 0, 0, 1), (18, 0.00, 0, 0.00, 0, 0.00, 0, 0, 1),
    # menus, headers, footers, adverts, notices, forms and comments in elements named so
    (1, 1.00, 0, 0.00, 1, 1.00, 0, 1, 0), (1, 1.00, 1, 1.00, 1, 1.00, 0, 1, 0), (2, 1.00, 1, 1.00, 9, 0.00, 0, 1, 0), (9, 0.00, 2, 1.00, 8, 0.00, 0, 1, 0),
    (14, 0.00, 45, 0.00, 0, 0.00, 0, 1, 0), (38, 0.05, 12, 0.00, 50, 0.00, 0, 1, 0), (60, 0.00, 5, 0.00, 33, 0.00, 0, 1, 0), (6, 0.50, 70, 0.00, 2, 1.00, 0, 1, 0),
    (22, 0.00, 30, 0.00, 16, 0.00, 1, 1, 0), (4, 0.00, 22, 0.00, 35, 0.00, 1, 1, 0), (3, 1.00, 48, 0.00, 3, 1.00, 1, 1, 0), (80, 0.02, 4, 0.00, 65, 0.00, 1, 1, 0),
    # link lists and crumbs in elements without a name
    (1, 1.00, 1, 1.00, 2, 1.00, 0, 0, 0), (2, 1.00, 1, 1.00, 1, 1.00, 0, 0, 0), (5, 0.80, 2, 1.00, 3, 1.00, 0, 0, 0), (9, 1.00, 8, 1.00, 11, 1.00, 0, 0, 0),
    (3, 0.67, 0, 0.00, 4, 0.75, 0, 0, 0), (4, 0.75, 3, 0.67, 7, 0.00, 0, 0, 0), (11, 0.90, 9, 1.00, 6, 1.00, 0, 0, 0), (2, 1.00, 28, 0.00, 2, 1.00, 0, 0, 0),
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.I | re.S,
)
_ENDS = {tag: re.compile(rf"</{tag}\s*>" if tag in RAW else rf"<(?P<close>/?){tag}(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.I) for tag in SKIPPED}
#: Page elements that can't stand in a drawing, which ends before them, and the one that holds such elements.
_NOT_DRAWN = re.compile(r"<(?:/?(?:body|div|article|main|section)|p|h[1-6]|ul|ol|dl|table|pre|blockquote|header|footer|nav|aside)(?=[\s/>])", re.I)
_FOREIGN = re.compile(r"<foreignobject\b", re.I)
#: Names like has-sidebar describe the layout around an element, tag-cookies its topic, and entry-header holds the article's own title.
_NOT_NAMES = re.compile(r"(?<![\w-])(?:(?:has|with|without|no|tag|category|cat|topic)[-_][\w-]+|(?:entry|post|article|story)[-_]header(?![\w-]))", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    """Text between two block-level tags; ``form`` lists the parts of a page in the form around it."""

    in_article: bool
    in_furniture: bool
    form: list[str] | None = None
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Skips:
    """Where the elements of :data:`SKIPPED` of one page end; each part of the page is searched once."""

    def __init__(self, page: str) -> None:
        self.page, self.ends, self.ahead = page, {}, {}

    def _next(self, pattern: re.Pattern, at: int) -> re.Match | None:
        """The first match from ``at`` on, which never moves back."""
        found = self.ahead.get(pattern, at)
        if found == at or found and found.start() < at:
            found = self.ahead[pattern] = pattern.search(self.page, at)
        return found

    def _closed(self, tag: str, at: int) -> dict[int, int]:
        """For each element of this kind from ``at`` on that is closed: where its content starts, and its end."""
        opened, ends = [at], {}
        for m in _ENDS[tag].finditer(self.page, at):
            if m["close"]:
                if opened:
                    ends[opened.pop()] = m.end()
            elif not m[0].endswith("/>"):
                if tag in ("button", "select"):  # these don't nest
                    opened.clear()
                opened.append(m.end())
        return ends

    def end(self, tag: str, at: int) -> int:
        """End of the element whose content starts ``at``; there, if it is never closed."""
        if tag in RAW:
            end = self._next(_ENDS[tag], at)
            return end.end() if end else len(self.page)
        if tag not in self.ends:
            self.ends[tag] = self._closed(tag, at)
        found = self.ends[tag].get(at, at)
        if tag == "svg":
            page_goes_on, foreign = self._next(_NOT_DRAWN, at), self._next(_FOREIGN, at)
            if page_goes_on and (found == at or page_goes_on.start() < found) and not (foreign and foreign.start() < page_goes_on.start()):
                return page_goes_on.start()
        return found


def text_blocks(page: str | None) -> list[Block]:
    """Blocks with text, in page order.

    Tags left open are closed by the end of what encloses them; a closing tag
    that nothing opened is passed over.
    """
    page, blocks, at, link = page or "", [], 0, 0
    skips = _Skips(page)
    opened: list[tuple[str, bool, bool, list[str] | None]] = []
    block = Block(False, False)

    def add(raw: str) -> None:
        text = html.unescape(raw)
        block.parts.append(text)
        if link:
            block.linked.append(text)

    def cut() -> None:
        nonlocal block
        if block.text():
            blocks.append(block)
        block = Block(*(opened[-1][1:] if opened else (False, False)))

    while m := _TOKEN.search(page, at):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in SKIPPED:
            block.parts.append(" ")
            if not m["close"] and not (tag == "svg" and m["attrs"].endswith("/")):
                at = skips.end(tag, at)
            continue
        if tag == "a":
            link = 0 if m["close"] else 1
        if tag in INLINE:
            continue
        if m["close"]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if depth is not None:
                del opened[depth:]
            link = 0
        elif tag not in VOID and not m["attrs"].endswith("/"):
            names = _NOT_NAMES.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(m["attrs"])))
            article, furniture, form = opened[-1][1:] if opened else (False, False, None)
            headline = tag == "header" and article  # an article's own header holds its title
            furniture = furniture or (tag in FURNITURE_TAGS and not headline) or tag not in ("body", "html") and bool(FURNITURE_NAMES.search(names))
            article = article or tag in ARTICLE_TAGS or tag not in ("body", "html") and bool(ARTICLE_NAMES.search(names))
            if tag == "form":
                form = []
            elif form is not None and tag in PAGE_PARTS:
                form.append(tag)
            opened.append((tag, article, furniture, form))
        cut()
    if at < len(page):
        add(page[at:])
    cut()
    return blocks


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """A row of :data:`FEATURES` per block; there are no words before the first or after the last."""
    words = np.array([len(b.text().split()) for b in blocks], float)
    links = np.array([len("".join(b.linked).split()) for b in blocks], float) / np.maximum(words, 1)
    before, after = (lambda x: np.concatenate([[0.0], x[:-1]])), (lambda x: np.concatenate([x[1:], [0.0]]))
    named = [[b.in_article for b in blocks], [b.in_furniture or b.form == [] for b in blocks]]
    return np.column_stack([words, links, before(words), before(links), after(words), after(links), *np.array(named, float)])


@dataclass
class Tree:
    """A node of a binary decision tree; without a feature it is a leaf."""

    article: bool
    feature: int = -1
    most: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.article)
        low = rows[:, self.feature] <= self.most
        return np.where(low, self.low.predict(rows), self.high.predict(rows))


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Split where the Gini impurity falls most, up to ``depth`` times; the first of equal splits wins."""
    node, best = Tree(bool(labels.mean() >= 0.5)), None
    if depth and labels.min() != labels.max():
        gini = lambda y: len(y) * y.mean() * (1 - y.mean())
        for f in range(rows.shape[1]):
            values = np.unique(rows[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, f] <= cut
                score = gini(labels[low]) + gini(labels[~low])
                if best is None or score < best[0] - 1e-12:
                    best = score, f, cut
    if best:
        low = rows[:, best[1]] <= best[2]
        node.feature, node.most = best[1], float(best[2])
        node.low, node.high = train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1)
    return node


def block_classifier(labelled: Sequence[Sequence[float]] = LABELLED) -> Tree:
    table = np.array(labelled, float)
    return train_tree(table[:, :-1], table[:, -1])


def extract(page: str | None, tree: Tree) -> str:
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return "\n".join(b.text() for b, keep in zip(blocks, tree.predict(block_features(blocks)), strict=True) if keep)


def main_text(page: Column, tree: Tree | None = None) -> Column:
    """Article text of an HTML column, a line per block; null and pages without an article give an empty text."""
    tree = tree or block_classifier()

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract(p, tree) for p in pages], dtype=object)

    return extracted(page)
