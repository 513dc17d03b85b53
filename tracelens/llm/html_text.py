"""Main text of web pages by the distribution of text over line blocks."""

from __future__ import annotations

import re
from collections import Counter
from heapq import heapify, heappop, heappush
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.texts import map_batches

# Comments, tags and declarations. A quote counts only after "=". What is never closed runs to the end of
# the page, as in browsers, so every match moves on and a page takes linear time.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*+)"
                   r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
# Elements whose content is raw text up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
# Elements that by definition hold no article text.
ASIDE = {"nav", "footer", "aside", "select", "button", "dialog"}
# Words in class, id or role that speak against an element; "header" does so outside articles only.
NAMES = re.compile(r"(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))", re.I)
WORDS = (r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|sponsored|cookies?|consent|notice|popup|modal|sidebar|menu|"
         r"nav|navigation|breadcrumbs?|footer|comments?|related|share|social|newsletter|promo%s)(?![a-z])")
ASIDE_WORDS, OUTER_WORDS = re.compile(WORDS % "", re.I), re.compile(WORDS % "|header", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "img", "label"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open paragraph.
ENDS_P = HEADINGS | {"address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "dd",
                     "dt", "fieldset", "figcaption", "figure", "footer", "form", "header", "hr", "li", "main",
                     "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Elements whose end tag may be missing: what they end when they start, and
# which elements hide open ones from that.
GROUPS, CELLS = {"tbody", "thead", "tfoot"}, {"td", "th"}
IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": CELLS, "th": CELLS, "tr": {"tr"},
           "tbody": GROUPS | {"tr"}, "thead": GROUPS | {"tr"}, "tfoot": GROUPS | {"tr"}}
SCOPES = CELLS | {"table", "caption"}
TABLE = SCOPES | GROUPS | {"tr"}
STOPS = (dict.fromkeys(("ul", "ol", "menu"), {"li"}) | {"dl": {"dt", "dd"}, "table": {"p", *IMPLIED}}
         | dict.fromkeys(CELLS | {"caption"}, {"p", "li", "dt", "dd"}))
# A doubtful element counts by so much of its text, an article element by so much more.
DOUBT, TRUST = 0.1, 10
# Elements that belong to the text around them: always, and unless that is the whole page.
FLOW, LISTS = HEADINGS | {"p", "pre", "li", "dt", "dd"}, {"ul", "ol", "dl", "blockquote", "figure"}


def has_word(attributes: str, words: re.Pattern) -> bool:
    """Whether a class, id or role among ``attributes`` holds one of ``words``."""
    return any(words.search(found[found.lastindex]) for found in NAMES.finditer(attributes))


class Element:
    """An open or closed element; ``doubt`` is the innermost doubtful one around it, or itself."""

    __slots__ = ("name", "parent", "doubt", "aside", "article", "near", "first", "last", "own", "inside",
                 "depth", "holds", "cleared")

    def __init__(self, name: str, parent: Element | None, attributes: str, first: int):
        self.name, self.parent, self.first, self.last = name, parent, first, first
        self.depth = parent.depth + 1 if parent else 0
        self.own = self.inside = 0.0
        self.holds, self.cleared = [], False
        inner = parent.article if parent else ""
        self.aside = name in ASIDE or parent is not None and parent.aside
        doubtful = name not in HEADINGS and name not in ("html", "body") and (
            name == "form" or name == "header" and not inner
            or has_word(attributes, ASIDE_WORDS if inner else OUTER_WORDS))
        self.article = name if name in ("article", "main") and inner != "article" and not doubtful else inner
        self.doubt = self if doubtful else parent.doubt if parent else None
        # The open elements that a later start tag may end, by name.
        near = parent.near if parent else {}
        if name in STOPS:
            near = {k: v for k, v in near.items() if k not in STOPS[name]}
        self.near = near | {name: self} if name == "p" or name in IMPLIED else near


class Line(NamedTuple):
    """A line of text, its place, its characters outside and inside links, and the element around it."""

    text: str
    place: int
    plain: int
    linked: int
    element: Element


def read_lines(html: str) -> list[Line]:
    """Lines of text without markup, in elements nested by HTML's rules for missing end tags."""
    lines: list[Line] = []
    parts: list[str] = []
    plain = linked = position = link = 0
    passing: list = ["", 0]  # a doubtful inline element and its nesting
    stack = [Element("html", None, "", 0)]
    scopes, opened = [Counter()], Counter()

    def close() -> None:
        nonlocal plain, linked
        text = " ".join(unescape("".join(parts)).split())
        if text and (plain or linked):
            lines.append(Line(text, len(lines), plain, linked, stack[-1]))
        parts.clear()
        plain = linked = 0
        passing[1] = 0

    def end(element: Element) -> None:
        nonlocal link
        while stack[-1] is not element.parent:
            last = stack.pop()
            last.last = len(lines)
            if last.name in SCOPES:
                scopes.pop()
            scopes[-1][last.name] -= 1
            opened[last.name] -= 1
        if len(stack) < link:
            link = 0

    while True:
        found = TOKEN.search(html, position)
        piece = html[position:found.start() if found else len(html)]
        if piece and not stack[-1].aside:
            parts.append(piece)
            if link:
                linked += len(piece.strip())
            elif not passing[1]:
                plain += len(piece.strip())
        if not found:
            break
        position, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        ends = bool(found[1])
        if name in RAW:
            if not ends and not (name == "svg" and found[3].endswith("/")):
                stop = re.compile(rf"</{name}\s*>", re.I).search(html, position)
                position = stop.end() if stop else len(html)
        elif name == "a":
            link = 0 if ends else len(stack) if re.search(r"\bhref\b", found[3], re.I) else link
        elif name in INLINE:
            if passing[1] and name == passing[0]:
                passing[1] += -1 if ends else 1
            elif not ends and name not in VOID and not passing[1] and has_word(found[3], ASIDE_WORDS):
                passing[:] = name, 1
        else:
            close()
            if name in ("html", "body"):
                continue
            if ends:
                # Inside a table cell, only tags of the table end what began outside it.
                if (opened if name in TABLE else scopes[-1])[name] > 0:
                    element = stack[-1]
                    while element.name != name:
                        element = element.parent
                    end(element)
                continue
            near = stack[-1].near
            if name in ENDS_P and "p" in near:
                end(near["p"])
            for other in IMPLIED.get(name, ()):
                if other in stack[-1].near:
                    end(stack[-1].near[other])
            if name not in VOID:
                element = Element(name, stack[-1], found[3], len(lines))
                stack.append(element)
                scopes[-1][name] += 1
                opened[name] += 1
                if name in SCOPES:
                    scopes.append(Counter())
    close()
    for element in stack:
        element.last = len(lines)
    return lines


def trusted_lines(lines: list[Line]) -> list[Line]:
    """Lines outside doubtful elements, and inside those that hold the main text.

    A doubtful element is cleared if a tenth of its text outweighs all text outside
    such elements. The largest come first, so that a wrapper around the page is
    cleared before the comments in it are judged.
    """
    clear, doubts = 0.0, {}
    for line in lines:
        doubt = line.element.doubt
        if doubt is None:
            clear += line.plain * (TRUST if line.element.article else 1)
        else:
            doubt.own += line.plain
        while doubt is not None and id(doubt) not in doubts:
            doubts[id(doubt)] = doubt
            doubt = doubt.parent.doubt
    heap = []
    for i, doubt in enumerate(sorted(doubts.values(), key=lambda e: -e.depth)):
        doubt.inside += doubt.own
        around = doubt.parent.doubt
        if around is None:
            heap.append((-doubt.inside, i, doubt))
        else:
            around.inside += doubt.inside
            around.holds.append((i, doubt))
    heapify(heap)
    while heap and -heap[0][0] * DOUBT > clear:
        element = heappop(heap)[2]
        element.cleared = True
        clear += element.own
        for i, inner in element.holds:
            heappush(heap, (-inner.inside, i, inner))
    return [line for line in lines if line.element.doubt is None or line.element.doubt.cleared]


def line_weights(lines: list[Line]) -> list[float]:
    """1 for lines in article elements, or else in main elements, and ``DOUBT`` for the others.

    Elements that hold under a fifth of the page's text are no guide; without any, all lines weigh 1.
    """
    for name in ("article", "main"):
        inside = [line.element.article == name for line in lines]
        if any(inside) and 5 * sum(line.plain for line, i in zip(lines, inside) if i) >= sum(line.plain for line in lines):
            return [1.0 if i else DOUBT for i in inside]
    return [1.0] * len(lines)


def surge_of(lengths: list[float], longest: int = 500) -> float:
    """A third of the length that lines with half of the page's text reach.

    No line counts as more than ``longest`` characters, so that one huge paragraph
    doesn't set the measure for all.
    """
    sizes = sorted((min(longest, length) for length in lengths), reverse=True)
    half, total = sum(sizes) / 2, 0.0
    for size in sizes:
        total += size
        if total >= half:
            return size / 3
    return 0.0


def density(line: Line) -> float:
    """Characters outside links, times their share of the line."""
    return line.plain * line.plain / ((line.plain + line.linked) or 1)


def surge_and_dive(lengths: list[float], window: int = 3) -> tuple[int, int]:
    """First and last line of the text: where it surges and where it dives.

    Text lengths are summed over windows of ``window`` lines around each line. The
    text is the stretch whose sums exceed the page's own measure by most in total,
    from its first to its last long line. What a sum lacks counts a third, so that
    some short lines don't part a text. A page without text gives (0, -1).
    """
    surge = surge_of(lengths)
    usual = surge * (window + 1) / 2
    best, total, start, run = 0.0, 0.0, 0, (0, -1)
    for i in range(len(lengths)):
        if total <= 0:
            total, start = 0.0, i
        excess = sum(lengths[max(0, i - window // 2):i + window // 2 + 1]) - usual
        total += excess if excess > 0 else excess / 3
        if total > best:
            best, run = total, (start, i)
    long = [i for i in range(run[0], run[1] + 1) if lengths[i] > surge]
    return (long[0], long[-1]) if long else (0, -1)


def whole_boxes(lines: list[Line], first: int, last: int) -> tuple[int, int]:
    """The run with all text of the boxes in which it begins and ends, and headings just before."""
    boxes: dict[Element, Element] = {}

    def box(element: Element) -> Element:
        passed = []
        while element not in boxes and element.parent is not None:
            around = element.parent
            page = around.first <= lines[0].place and around.last > lines[-1].place
            small = element.name not in TABLE and (element.name in LISTS or element.last - element.first <= 1)
            # A list after the text continues it; one before it may be a menu.
            follows = element.name in LISTS and element.first > lines[last].place
            inner = element.article == around.article == "article"
            if element.name not in FLOW and not follows and not inner and (page or not small):
                break
            passed.append(element)
            element = around
        found = boxes.get(element, element)
        boxes.update(dict.fromkeys(passed, found))
        return found

    edges = {box(lines[first].element), box(lines[last].element)}
    same = [i for i, line in enumerate(lines) if box(line.element) in edges]
    start, stop = min(first, same[0]), max(last, same[-1])
    while start and lines[start - 1].element.name in HEADINGS:
        start -= 1
    return start, stop


def main_text(html: str | None, window: int = 3) -> str:
    """Main text of a page by the distribution of text over its lines.

    The text lies between the surge and the dive of the text lengths, summed over
    ``window`` lines; the rest of the boxes in which it begins and ends belongs to
    it. Article elements only make their lines weigh more than those around them,
    which are left out between them too. Lines without text outside links go at
    both ends, unless text follows or precedes within ``window`` lines. Null and
    empty pages give an empty text.
    """
    lines = trusted_lines(read_lines(html or ""))
    weights = line_weights(lines)
    first, last = surge_and_dive([density(line) * weight for line, weight in zip(lines, weights)], window)
    if last < 0:
        return ""
    first, last = whole_boxes(lines, first, last)
    lines = [lines[i] for i in range(first, last + 1) if weights[i] == 1]
    texts = [i for i, line in enumerate(lines) if line.plain]
    return "\n".join(line.text for line in lines[max(0, texts[0] - window + 1):texts[-1] + window]) if texts else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; repeated rows are kept and read alike."""
    return map_batches(pages.select("page_id", "url", "html"), lambda batch: {
        "page_id": batch["page_id"], "url": batch["url"],
        "text": [main_text(html) for html in batch["html"]]}, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
