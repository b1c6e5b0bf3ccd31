"""The main text of web pages: parser events, text-to-tag ratios and the regions where these are high."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose text isn't part of an article.
LEFT_OUT = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
# Words in class, id or role that mark menus, adverts, notices and comments.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promoted promotion recommended related respond share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# An element that starts ends an open one of these, unless one of the fences lies between.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
}
ENDS = {name: (frozenset(open_.split()), frozenset(fences.split())) for name, (open_, fences) in ENDS.items()}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_TAG_START = re.compile("<[A-Za-z/!?]")
_MARK_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Weights of a block and its neighbours: a Gaussian with a standard deviation of one block.
_BELL = np.exp(-np.arange(-2, 3) ** 2 / 2)
_BELL /= _BELL.sum()


class Mark:
    """Why an element's text is left out; dropped again if the article turns out to stand inside."""

    __slots__ = ("holds",)

    def __init__(self) -> None:
        self.holds = True


class Element:
    __slots__ = ("name", "parent", "marks", "article")

    def __init__(self, name: str, parent: int, marks: tuple[Mark, ...], article: int) -> None:
        self.name, self.parent, self.marks, self.article = name, parent, marks, article


class Block:
    """A run of text between two block tags: its pieces with their marks, tags inside, and where it stands."""

    __slots__ = ("pieces", "tags", "linked", "element", "heading")

    def __init__(self, element: int) -> None:
        self.pieces: list[tuple[str, tuple[Mark, ...]]] = []
        self.tags, self.linked, self.element, self.heading = 1, 0, element, False

    def text(self) -> str:
        return " ".join("".join(text for text, marks in self.pieces if not any(mark.holds for mark in marks)).split())


class PageBlocks(HTMLParser):
    """Turns the tags and texts of a page, as they come, into blocks and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, (), -1)]
        self.open = [0]
        self.names: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.block = Block(0)
        self.found_article = False
        self.after_comments = -1

    def finish(self, html: str) -> list[Block]:
        # Like browsers, drop a tag that never ends; the base class would look for its end again and again.
        unfinished = _TAG_START.search(html, html.rfind(">") + 1)
        html = html[: unfinished.start()] if unfinished else html
        self.after_comments = len(html) - html.rfind("-->") if "-->" in html else -1
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks

    def parse_html_declaration(self, i: int) -> int:
        # Sections such as <![if IE]> are comments to a browser; the base class refuses unknown ones.
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        # <!--> is a whole comment, and one that never ends takes the rest of the page.
        if self.rawdata.startswith("<!-->", i):
            return i + 5
        left = len(self.rawdata) - i
        return super().parse_comment(i, report) if left > self.after_comments >= 0 else i + left

    def _end_block(self) -> None:
        if self.block.pieces:
            self.blocks.append(self.block)
        self.block = Block(self.open[-1])

    def _close(self) -> str:
        name = self.elements[self.open.pop()].name
        self.names[name] -= 1
        return name

    def _end_implied(self, name: str) -> None:
        if self.names["p"]:
            while self._close() != "p":
                pass
        ended, fences = ENDS.get(name, ((), ()))
        if any(self.names[each] for each in ended):
            for depth in range(len(self.open) - 1, 0, -1):
                held = self.elements[self.open[depth]].name
                if held in fences:
                    break
                if held in ended:
                    while len(self.open) > depth:
                        self._close()
                    break

    def _marked(self, name: str, attributes: dict[str, str | None], article: int) -> bool:
        if name in ("html", "body", "main"):
            return False
        if name in LEFT_OUT or name == "form" or (name == "header" and article < 0):
            return True
        if "hidden" in attributes or attributes.get("aria-hidden") == "true":
            return True
        if "display:none" in (attributes.get("style") or "").replace(" ", "").lower():
            return True
        said = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        words = {word.lower() for word in _MARK_WORD.findall(said)}
        return not words.isdisjoint(MARKS) or ("header" in words and article < 0 and name not in HEADINGS)

    def handle_starttag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = name in INLINE
        if not inline:
            self._end_implied(name)
            self._end_block()
        self.block.tags += 1
        if name in VOID:
            if name == "br":
                self.block.pieces.append((" ", ()))
            return
        above = self.elements[self.open[-1]]
        marks, article = above.marks, above.article
        if self._marked(name, dict(attrs), article):
            marks = (*marks, Mark())
        elif name == "main" or (name == "article" and not self.found_article):
            # The first article: what holds it is a wrapper, whatever its name says.
            for mark in marks:
                mark.holds = False
            marks, self.found_article = (), True
        if name == "article" and article < 0:
            article = len(self.elements)
        self.elements.append(Element(name, self.open[-1], marks, article))
        self.open.append(len(self.elements) - 1)
        self.names[name] += 1
        if not inline:
            self.block = Block(self.open[-1])
            self.block.heading = name in HEADINGS

    def handle_startendtag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(name, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, name: str) -> None:
        self.block.tags += 1
        if name == "br":
            self.block.pieces.append((" ", ()))
        if not self.names[name]:
            return
        if name not in INLINE:
            self._end_block()
        while self._close() != name:
            pass
        if name not in INLINE:
            self.block = Block(self.open[-1])

    def handle_data(self, data: str) -> None:
        self.block.pieces.append((data, self.elements[self.open[-1]].marks))
        if self.names["a"]:
            self.block.linked += len(data)


def dense_blocks(sizes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which blocks belong to regions with much text for their tags."""
    ratios = np.convolve(np.pad(sizes / tags, 2, mode="edge"), _BELL, mode="valid")
    return ratios >= min(ratios.std(), ratios.max())


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by empty lines; '' if there is none."""
    page = PageBlocks()
    texts = [(block, text) for block in page.finish(html) if (text := block.text())]
    if not texts:
        return ""
    blocks, texts = zip(*texts)
    elements = page.elements
    sizes = np.array([len(text) for text in texts], float)
    linked = np.array([block.linked for block in blocks]) > sizes / 2
    dense = dense_blocks(np.where(linked, 0, sizes), np.array([block.tags for block in blocks])) & ~linked
    weight = np.where(dense, sizes, sizes * 1e-6)

    articles = np.array([elements[block.element].article for block in blocks])
    if (articles >= 0).any():
        held = Counter()
        for article, each in zip(articles.tolist(), weight.tolist()):
            if article >= 0:
                held[article] += each
        chosen = articles == max(held, key=held.get)
    else:
        chosen = _region(elements, blocks, dense, linked, weight)
    return "\n\n".join(text for text, keep in zip(texts, chosen) if keep)


def _region(elements: list[Element], blocks: tuple[Block, ...], dense: np.ndarray, linked: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Blocks of the smallest element with nearly all dense text, but for lists of links around that text."""
    held, inside = np.zeros(len(elements)), np.zeros(len(elements), bool)
    for block, each in zip(blocks, weight):
        held[block.element] += each
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    root = int(np.flatnonzero(held >= 0.8 * held[0])[-1])
    inside[root] = True
    for i in range(root + 1, len(elements)):
        inside[i] = inside[elements[i].parent]
    places = np.array([block.element for block in blocks])
    chosen = inside[places]
    if dense.any():
        first, last = np.flatnonzero(dense)[[0, -1]]
        order = np.arange(len(blocks))
        chosen &= ~linked | ((order > first) & (order < last))
    return chosen


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of the column ``html`` in a column ``text``, which replaces one of that name.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and readers' comments.  Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by an empty line.  NULL and empty pages, and those without an
    article, give ''; repeated rows each keep their row, and other columns
    stay as they are.
    """
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "") for html in pages], pa.string())

    return pages.withColumn("text", F.arrow_udf(extracted, "string")(F.col("html").cast("string")))
