"""The main text of web pages, found by where text is dense and tags are few.

The standard library's parser streams a page's events. They make lines, one
for each block of text, with the number of tags met on the way. The ratio of
text to tags is smoothed over neighbouring lines, and a threshold parts dense
lines from sparse ones. Boxes of the page that hold dense lines are its
content; their short lines are returned too, but lists of links are not.
``<article>`` and ``<main>`` only help to tell how far the content reaches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import read_corpus

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset(
    "aside button canvas datalist dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
# Words in class, id or role that mark what often isn't part of an article.
MARKED = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer footer form menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PARTS = frozenset(["article", "main"])
BOXES = PARTS | frozenset("center dl div fieldset form ol section table td th ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a start tag ends where their own end tag is left out, and what they can't reach beyond.
_CELLS, _LISTS = frozenset(["td", "th"]), frozenset(["ul", "ol"])
_ROWS, _GROUPS = _CELLS | {"tr"}, _CELLS | {"tr", "thead", "tbody", "tfoot"}
ENDS = {"li": (frozenset(["li"]), _LISTS), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"]))}
ENDS |= {"dd": ENDS["dt"], "tr": (_ROWS, frozenset(["table"]))}
ENDS |= dict.fromkeys(_CELLS, (_CELLS, frozenset(["table", "tr"])))
ENDS |= dict.fromkeys(["thead", "tbody", "tfoot"], (_GROUPS, frozenset(["table"])))
GONE = -1
# Marked text shorter than this is no region of its own beside other text.
REGION = 250
SPREAD = 1.0


def _marked(attributes: list[tuple[str, str | None]]) -> bool:
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            words = value.lower().replace("-", " ").replace("_", " ").split()
            if not MARKED.isdisjoint(words):
                return True
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
    return False


class Open(NamedTuple):
    """An open element: its box, the marked element around it (0: none) and whether it is in a link."""

    tag: str
    box: int
    mark: int
    link: bool


class Line(NamedTuple):
    box: int
    heading: bool
    tags: int
    pieces: list[tuple[int, bool, str]]  # mark, link, text


class Lines(HTMLParser):
    """Collects a line for every block with text, and the trees of boxes and of marked elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.pieces: list[tuple[int, bool, str]] = []
        self.tags = 0
        self.open = [Open("body", 0, 0, False)]
        self.opened = Counter(["body"])  # open elements by tag
        self.boxes = [(0, "body")]
        self.marks = [0]

    def end_line(self) -> None:
        if any(text.strip() for _, _, text in self.pieces):
            heading = any(x.tag in HEADINGS for x in self.open[-4:])
            self.lines.append(Line(self.open[-1].box, heading, self.tags, self.pieces))
            self.tags = 0
        self.pieces = []

    def end(self, tags: frozenset[str], limits: frozenset[str] | None) -> None:
        """End the nearest open element of ``tags``, unless one of ``limits`` (or any block) is nearer."""
        if not any(self.opened[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in tags:
                self.opened.subtract(x.tag for x in self.open[i:])
                del self.open[i:]
                return
            if tag in limits if limits is not None else tag not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.end(frozenset(["p"]), None)
            if tag in ENDS:
                ended, limits = ENDS[tag]
                size = 0
                while size != len(self.open):  # a new row ends a cell and its row
                    size = len(self.open)
                    self.end(ended, limits)
        _, box, mark, link = self.open[-1]
        if mark != GONE:
            self.tags += 1
            if tag == "br":
                self.pieces.append((mark, link, " "))
        if tag in VOID or tag in ("html", "head", "body"):
            return
        if mark != GONE:
            if tag in LEFT_OUT or (tag == "header" and not any(self.opened[x] for x in PARTS)):
                mark = GONE
            elif tag == "form" or (attrs and _marked(attrs)):
                self.marks.append(mark)
                mark = len(self.marks) - 1
            if tag in BOXES:
                self.boxes.append((box, tag))
                box = len(self.boxes) - 1
        self.open.append(Open(tag, box, mark, link or tag == "a"))
        self.opened[tag] += 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>``; a section of an unknown kind counts as a comment, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += self.open[-1].mark != GONE
        if tag not in INLINE:
            self.end_line()
        limits = None if tag in INLINE or tag == "p" else ENDS[tag][1] if tag in ENDS else frozenset()
        self.end(frozenset([tag]), limits)

    def handle_data(self, data: str) -> None:
        _, _, mark, link = self.open[-1]
        if mark != GONE:
            self.pieces.append((mark, link, data))


def _joined(pieces: list[tuple[int, bool, str]]) -> str:
    return " ".join("".join(text for _, _, text in pieces).split())


def dense_lines(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Which lines belong to the dense cluster, by themselves or after Gaussian smoothing."""
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * spread**2))
    padded = np.pad(ratios, 3, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), mode="valid")
    limit = min(smooth.mean(), smooth.max())  # the mean of equal numbers can be rounded up
    for _ in range(20):  # two means
        high = smooth >= limit
        if high.all():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if middle == limit:
            break
        limit = middle
    return (smooth >= limit) | (ratios >= limit)


def _dense(lines: list[Line]) -> np.ndarray:
    # Square roots keep paragraphs of ordinary length with very long ones.
    return dense_lines(np.sqrt([len(_joined(line.pieces)) / max(line.tags, 1) for line in lines]))


def _without_marked(lines: list[Line], parents: list[int], boxes: list[tuple[int, str]]) -> list[Line]:
    """The lines without marked elements, save those that hold the page's dense text."""
    mass = np.zeros(len(parents))
    for line, dense in zip(lines, _dense(lines)):
        for mark, _, text in line.pieces:
            mass[mark] += len(text.strip()) * (dense or (not mark and boxes[line.box][1] in PARTS))
    kept = {0}
    if 4 * mass[0] < mass.sum() and (not mass[0] or mass.max() >= REGION):
        for mark in np.flatnonzero(2 * mass[1:] >= mass[1:].max()) + 1:
            while mark not in kept:
                kept.add(int(mark))
                mark = parents[mark]
    out = [line._replace(pieces=[x for x in line.pieces if x[0] in kept]) for line in lines]
    return [line for line in out if _joined(line.pieces)]


def _content(lines: list[Line], boxes: list[tuple[int, str]]) -> np.ndarray:
    """Which lines are content."""
    dense = _dense(lines)
    links = np.array([all(link or not text.strip() for _, link, text in line.pieces) for line in lines])
    full, parts = set(), set()
    for line in (lines[i] for i in np.flatnonzero(dense & ~links)):
        box = line.box
        full.add(box)
        while box and box not in parts:
            parts.add(box)
            box = boxes[box][0]
    # An article with dense text is content as a whole, like a box that has dense lines of its own.
    whole = [False] * len(boxes)
    article = [False] * len(boxes)
    for box, (parent, tag) in enumerate(boxes[1:], 1):
        article[box] = article[parent] or (tag == "article" and box in parts)
        whole[box] = whole[parent] or article[box] or box in full
    held = [line.box in full or whole[line.box] or (line.box in parts and boxes[line.box][1] == "main") for line in lines]
    content = np.array(held) & (~links | np.array([article[line.box] for line in lines]))
    # Lists and tables between paragraphs that have no box but the page.
    loose = [i for i in np.flatnonzero(content) if not lines[i].box]
    for i in range(loose[0], loose[-1]) if loose else ():
        content[i] |= not links[i] and boxes[lines[i].box][1] not in ("div", "section")
    for i in range(len(lines) - 2, -1, -1):
        content[i] |= lines[i].heading and content[i + 1]
    return content


def main_text(html: str) -> str:
    """The blocks of the page's content, joined by line ends; empty if there is none."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_marked(parser.lines, parser.marks, parser.boxes) if parser.lines else []
    if not lines:
        return ""
    return "\n".join(_joined(line.pieces) for line, kept in zip(lines, _content(lines, parser.boxes)) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text``; null and empty pages have an empty text. Other columns are ignored."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string")


def extract_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = extract_main_text(read_corpus(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
