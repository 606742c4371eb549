"""Main text of web pages as a maximum-scoring run of words and tags.

Every word scores by the element that it stands in, every tag costs a little,
and one linear scan finds the contiguous part of the page with the highest
sum. The scores are log odds learned from pages that say themselves where
their article is (an ``article`` or ``main`` element); all pages are then
scanned alike, with or without such an element. The words of a link score like
the paragraph around it, unless a block has links only.

No block is cut: the best run grows to the whole element that holds the
article, or at least to whole paragraphs and items. Inside, menus, headers,
footers, sidebars, notices, adverts, forms and reader comments are left out.
They are told by element or by a whole name in ``class``, ``id`` or ``role``,
and their words never score above zero. Character references are decoded,
white space inside a block becomes one space, and blocks are joined by a line
feed.

Null and empty pages have an empty text, repeated rows a result each, and
columns other than ``page_id``, ``url`` and ``html`` are ignored. Pages of any
length are read whole.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import portions

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.I | re.S,
)
NAMES = re.compile(r"""(?:\b(?:class|id|role)\s*=\s*)("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Names of parts that are not the article, with common words before and after them: ``site-footer``, ``share-buttons``.
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|left|right|bottom|user|reader|post|entry|article|email|cookie|social)[-_]?)?"
    r"(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promos?|promotions?|related|share|sharing|sidebar|site-?header|social|sponsor|sponsored|subscribe|toolbar|widget)"
    r"(?:[-_]?(?:area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|panel|section|slot|unit|wrapper|wrap|\d+))?", re.I
)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTENT = {"article", "main"}
HOLDERS = CONTENT | {"section", "div", "td"}

Piece = tuple[str, str, bool, bool]


class Element(NamedTuple):
    """An element that may hold an article: its name, its pieces, and whether any of them is an aside."""

    name: str
    begin: int
    end: int
    mixed: bool


def is_aside(name: str, attributes: str, in_content: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_content):
        return True
    if name in CONTENT or name in ("html", "body"):
        return False
    return any(ASIDE_NAMES.fullmatch(x) for names in NAMES.findall(attributes) for x in names.strip("\"'").split())


def pieces(page: str) -> tuple[list[Piece], list[Element]]:
    """``(kind, text, aside, labelled)`` for each text and tag, and the elements that may hold an article.

    ``kind`` is the innermost block element, ``a`` for text of blocks that have
    links only, or ``<name>`` for a tag. ``labelled`` is true inside the page's own
    content element. An end tag closes everything that was opened since its
    start tag.
    """
    found: list[Piece] = []
    elements: list[Element] = []
    open_: list[tuple[str, bool, int, int]] = []
    blocks, links, aside, content, asides, at = [""], 0, 0, 0, 0, 0
    linked: list[int] = []
    plain = False

    def add(text: str) -> None:
        nonlocal plain, asides
        if links:
            linked.append(len(found))
        elif not text.isspace():
            plain = True
        asides += aside > 0
        found.append((blocks[-1], text, aside > 0, content > 0))

    def end_block() -> None:
        nonlocal plain
        if not plain:
            for i in linked:
                found[i] = ("a", *found[i][1:])
        linked.clear()
        plain = False

    def close() -> str:
        nonlocal links, aside, content
        name, was_aside, begin, asides_before = open_.pop()
        links -= name == "a"
        aside -= was_aside
        content -= name in CONTENT
        if name not in INLINE:
            blocks.pop()
        if name in HOLDERS and not aside and not was_aside:
            elements.append(Element(name, begin, len(found), asides > asides_before))
        return name

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        if m[2]:
            if any(x[0] == name for x in reversed(open_)):
                while close() != name:
                    pass
        elif name not in EMPTY:
            own = is_aside(name, m[4], content > 0)
            open_.append((name, own, len(found), asides))
            links += name == "a"
            aside += own
            content += name in CONTENT
            if name not in INLINE:
                blocks.append(name)
        found.append((f"<{name}>", "", aside > 0, content > 0))
    if at < len(page):
        add(page[at:])
    end_block()
    while open_:
        close()
    return found, elements


def learn_scores(pages: DataFrame, max_pages: int = 3_000) -> dict[str, float]:
    """Log odds per kind of piece, from at most ``max_pages`` pages (those of lowest id hash) that have a content element."""
    ids = pages.where("page_id IS NOT NULL").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for page in batch.column("html").to_pylist():
                own = [(kind, len(text.split()) if text else 1, labelled and not aside) for kind, text, aside, labelled in pieces(page or "")[0]]
                if any(x[2] for x in own):
                    for kind, n, inside in own:
                        found[kind, inside] += n
            yield pa.RecordBatch.from_pydict({"kind": pa.array([k for k, _ in found], pa.string()), "inside": pa.array([i for _, i in found], pa.bool_()), "n": pa.array(found.values(), pa.int64())})

    rows = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").mapInArrow(count, "kind string, inside boolean, n long")
    # One row per kind of element in the sampled pages.
    kinds = rows.groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("b")).collect()
    a, b = sum(r["a"] for r in kinds) + 1, sum(r["b"] for r in kinds) + 1
    return {r["kind"]: math.log((r["a"] + 0.5) / a) - math.log((r["b"] + 0.5) / b) for r in kinds}


def best_run(values: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous part with the highest sum; an empty one if no sum is above zero."""
    best, at, total, begin = 0.0, (0, 0), 0.0, 0
    for i, value in enumerate(values):
        total += value
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, at = total, (begin, i + 1)
    return at


def value(piece: Piece, scores: dict[str, float]) -> float:
    kind, text, aside, _ = piece
    if not text:
        # Tags always cost something: more the less they belong to articles.
        return min(-0.01, scores.get(kind, -0.5) / 4)
    score = scores.get(kind, 1.0)
    return len(text.split()) * (min(-1.0, score) if aside else score)


def ends_block(piece: Piece) -> bool:
    return not piece[1] and piece[0][1:-1] not in INLINE


def widen(own: list[Piece], elements: list[Element], begin: int, end: int) -> tuple[int, int]:
    """The article around the best run: its content element, else an element without asides, else whole blocks."""
    around = [e for e in elements if e.begin <= begin and end <= e.end] if end else [e for e in elements if e.name in CONTENT]
    for some in ([e for e in around if e.name in CONTENT], [e for e in around if not e.mixed]):
        if some:
            element = min(some, key=lambda e: e.end - e.begin)
            return element.begin, element.end
    while 0 < begin < end and not ends_block(own[begin]) and not ends_block(own[begin - 1]):
        begin -= 1
    while 0 < end < len(own) and not ends_block(own[end]):
        end += 1
    return begin, end


def main_text(page: str, scores: dict[str, float]) -> str:
    """Text of the best-scoring part of a page."""
    own, elements = pieces(page)
    begin, end = widen(own, elements, *best_run([value(piece, scores) for piece in own]))
    blocks, now = [], []
    for piece in own[begin:end]:
        kind, text, aside, _ = piece
        if text:
            if not aside:
                now.append(text)
        elif ends_block(piece):
            blocks.append("".join(now))
            now = []
        elif kind == "<br>":
            now.append(" ")
    return "\n".join(x for b in [*blocks, "".join(now)] if (x := " ".join(html.unescape(b).split())))


def extract(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(page or "", scores) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
