"""Layout-aware text of HTML pages.

Markup is read into open and close events of a tree, with the end tags that HTML
lets authors leave out supplied (``<li>`` ends the item before it, a block ends
an open paragraph, a row ends its cells, content ends the head). A renderer
follows the events: hidden elements give nothing, labels of drawings and
formulas are text like any other, inline white space collapses,
blocks start new lines, paragraphs, headings, lists and tables stand apart, list
items get bullets or numbers and are indented by depth, preformatted text stays
as it is, and the cells of a table are aligned in columns.

Every page is rendered by itself with an explicit stack, so neither nesting
depth nor page length is limited.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# A quote opens a value only right after "=". A tag that the page's end cuts off takes the rest of the page with it.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|</(?:>|[^a-zA-Z>][^>]*>?)"
    r"|</?([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+)?)*+)(>|\Z)"
    r"|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
MAY_HIDE = re.compile(r"hidden|style", re.I)  # only such tags are worth a closer look
START = re.compile(r"\s*(\d{1,9})")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas datalist".split())
RAW = frozenset("script style template noscript iframe textarea title".split())
IN_HEAD = frozenset("base link meta script style template title noscript".split())
# Blocks that stand apart from their surroundings by an empty line, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
LINED = frozenset(
    "address article aside body center details dd div dt fieldset figcaption footer form header legend li main nav "
    "section summary caption option".split())
BLOCKS = SPACED | LINED
# An opening tag ends the nearest open element of the first set, unless one of the second lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
}
# In drawings and formulas, elements that are not drawn where they stand, and elements that hold HTML again.
UNDRAWN = frozenset(
    "title desc defs metadata symbol clippath mask marker pattern annotation annotation-xml".split())
HOLDS_HTML = ("foreignobject", "mi", "mo", "mn", "ms", "mtext")
# HTML elements that end an unclosed drawing or formula.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
COLUMN_WIDTH = 60  # characters after which the text of a table cell goes on in a new line
SPAN = re.compile(r"\s*0*([1-9]\d{0,2})")


def attributes_of(text: str) -> dict[str, str]:
    """Names, in lower case, and values of a tag's attributes; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def visibility_of(attributes: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether an element is taken out of the page with all it holds, and whether its text is visible (None: as around it)."""
    style: dict[str, tuple[bool, str]] = {}
    for part in COMMENT.sub("", attributes.get("style", "")).lower().split(";"):
        name, _, value = part.partition(":")
        value, important, _ = value.partition("!")
        if important or not style.get(name.strip(), (False,))[0]:
            style[name.strip()] = bool(important), value.strip()
    gone = ("hidden" in attributes or style.get("display", (0, ""))[1] == "none"
            or style.get("content-visibility", (0, ""))[1] == "hidden")
    return gone, {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", (0, ""))[1])


class _Flow:
    """Text of one block container: the page or a table cell."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.breaks = 0  # line ends due before the next text
        self.space = False  # a space due before the next inline text
        self.mark = ""  # a list item's bullet, due before its text
        self.indent = ""

    def block(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def text(self, text: str, pre: bool) -> None:
        if not pre:
            words = SPACES.sub(" ", text)
            core = words.strip(" ")
            if not core:
                self.space = self.space or bool(words)
                return
            before, after = self.space or words[0] == " ", words[-1] == " "
        else:
            core, before, after = text, self.space, False
        if self.breaks or not self.out:
            self.out.append("\n" * self.breaks * bool(self.out) + self.indent[:len(self.indent) - len(self.mark)]
                            + self.mark)
            self.breaks, self.mark, before = 0, "", False
        self.out.append(" " * before + (core.replace("\n", "\n" + self.indent) if pre else core))
        self.space = after

    def result(self) -> str:
        return "".join(self.out).rstrip()


@dataclass
class _Cell:
    text: str
    columns: int = 1
    rows: int = 1


def wrap(line: str) -> list[str]:
    """A line cut between words so that parts fit the column width; longer words stay whole."""
    out = []
    while len(line) > COLUMN_WIDTH:
        cut = line.rfind(" ", 1, COLUMN_WIDTH + 1)
        cut = cut if cut > 0 else line.find(" ", COLUMN_WIDTH)
        if cut < 0 or not line[:cut].strip():
            break
        out.append(line[:cut])
        line = line[cut + 1:]
    return [*out, line]


def table_text(rows: list[list[_Cell]]) -> str:
    """Rows of cells, aligned in columns two spaces apart; cells of several lines stay within their columns."""
    widths: list[int] = []
    below: dict[int, int] = {}  # columns that cells of earlier rows still take up, and for how many rows
    placed, wide = [], []
    for row in rows:
        cells, at = [], 0
        taken, below = below, {c: n - 1 for c, n in below.items() if n > 1}
        for cell in row:
            while at in taken:
                at += 1
            lines = [part for line in cell.text.split("\n") for part in wrap(line)]
            width = min(COLUMN_WIDTH, max(map(len, lines)))
            cells.append((at, lines))
            widths += [0] * (at + cell.columns - len(widths))
            if cell.columns == 1:
                widths[at] = max(widths[at], width)
            else:
                wide.append((at, at + cell.columns, width))
            if cell.rows > 1:
                below |= dict.fromkeys(range(at, at + cell.columns), cell.rows - 1)
            at += cell.columns
        placed.append(cells)
    for first, end, width in wide:  # what a cell over several columns lacks goes to the last of them
        widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    starts = [0, *accumulate(w + 2 for w in widths)]
    out = []
    for cells in placed:
        for k in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for at, lines in cells:
                if k < len(lines) and lines[k]:
                    line = (line + "  " * bool(line)).ljust(starts[at]) + lines[k]
            out.append(line.rstrip())
    return "\n".join(line for line in out if line)


class _Page:
    """Open elements and what they have rendered so far."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it hides its content, whether text around it is visible
        self.visible = True
        self.counts: dict[str, int] = {}
        self.hidden = 0
        self.flows = [_Flow()]
        self.tables: list[list[list[_Cell]]] = []
        self.cells: list[_Cell] = []  # open ones
        self.lists: list[int | None] = []  # next number, None for bullets

    def drawing(self) -> bool:
        """Whether the innermost open content is that of a drawing (svg) or formula (math), not HTML."""
        count = self.counts.get
        inside = count("svg", 0) + count("math", 0)
        return inside > 0 and inside > sum(count(t, 0) for t in HOLDS_HTML)

    def _start_drawn(self, tag: str, attributes: str) -> None:
        self._open(tag, attributes, tag in UNDRAWN or tag in UNSEEN)
        if not self.hidden:
            self._part(tag)

    def _open(self, tag: str, attributes: str, hides: bool) -> None:
        visible = None
        if MAY_HIDE.search(attributes):
            gone, visible = visibility_of(attributes_of(attributes))
            hides = hides or gone
        self.open.append((tag, hides, self.visible))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.hidden += hides
        self.visible = self.visible if visible is None else visible

    def _part(self, tag: str) -> None:
        """Labels of drawings and rows of formulas have lines of their own; cells of formulas stand apart."""
        if tag in ("text", "mtr"):
            self.flows[-1].block(1)
        elif tag == "mtd":
            self.flows[-1].space = True

    def start(self, tag: str, attributes: str) -> None:
        while tag in ENDS_DRAWING and self.drawing():
            self._close()
        if self.drawing():
            self._start_drawn(tag, attributes)
            return
        if self.counts.get("head") and tag not in IN_HEAD and tag != "head":
            self.end("head")
        if tag in BLOCKS and self.counts.get("p"):
            self._end_nearest({"p"}, {"table", "td", "th"})
        if tag in ENDS:
            self._end_nearest(*ENDS[tag])
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                flow = self.flows[-1]
                flow.breaks, flow.space = (flow.breaks + 1, False) if tag == "br" else (max(flow.breaks, 2), False)
            return
        self._open(tag, attributes, tag in UNSEEN)
        if self.hidden:
            return
        flow = self.flows[-1]
        if tag in BLOCKS:
            flow.block(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol"):
            first = START.match(attributes_of(attributes).get("start", ""))
            self.lists.append(None if tag == "ul" else int(first[1]) if first else 1)
            flow.indent += "   " if tag == "ol" else "  "
        elif tag == "li" and self.lists:
            number = self.lists[-1]
            flow.mark = "- " if number is None else f"{number}. "
            self.lists[-1] = None if number is None else number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(_Flow())
            named = attributes_of(attributes) if "span" in attributes.lower() else {}
            spans = [SPAN.match(named.get(name, "")) for name in ("colspan", "rowspan")]
            self.cells.append(_Cell("", *[int(m[1]) if m else 1 for m in spans]))

    def end(self, tag: str) -> None:
        if tag == "p" and not self.counts.get("p"):
            self.start("p", "")
        while self.counts.get(tag):
            if self._close() == tag:
                break

    def _end_nearest(self, tags: set[str], limits: set[str]) -> None:
        if any(self.counts.get(t) for t in tags):
            for tag, *_ in reversed(self.open):
                if tag in tags:
                    self.end(tag)
                    return
                if tag in limits:
                    return

    def _close(self) -> str:
        tag, hides, self.visible = self.open.pop()
        self.counts[tag] -= 1
        shown = not self.hidden
        self.hidden -= hides
        if not shown:
            return tag
        if self.drawing():
            self._part(tag)
            return tag
        flow = self.flows[-1]
        if tag in ("td", "th") and self.tables and len(self.flows) > 1:
            self.flows.pop()
            cell = self.cells.pop()
            cell.text = flow.result()
            self.tables[-1][-1].append(cell)
        elif tag == "table" and self.tables:
            text = table_text(self.tables.pop())
            if text:
                flow.text(text, pre=True)
        elif tag in ("ul", "ol") and self.lists:
            self.lists.pop()
            flow.indent = flow.indent[:-3 if tag == "ol" else -2]
        if tag == "li":
            flow.mark = ""
        if tag in BLOCKS:
            flow.block(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        return tag

    def text(self, text: str) -> None:
        if not self.hidden and self.visible and text:
            self.flows[-1].text(unescape(text), bool(self.counts.get("pre") or self.counts.get("textarea")))


def render(html: str) -> str:
    """All visible text of a page, laid out in lines. Text without markup comes back with its white space collapsed."""
    page, at, folded = _Page(), 0, None
    while at < len(html):
        found = MARKUP.match(html, at)
        at, name = found.end(), found[1]
        if name is None:
            text = found[0]
            if text[0] != "<" or text == "<":
                page.text(text)
            continue
        if not found[3]:
            break
        tag = name.lower()
        if html[found.start() + 1] == "/":
            page.end(tag)
            continue
        page.start(tag, found[2])
        if found[2].endswith("/") and (tag in ("svg", "math") or page.drawing() or tag in HOLDS_HTML):
            page.end(tag)
            continue
        if tag in RAW and page.open and page.open[-1][0] == tag:
            folded = html.lower() if folded is None and len(html.lower()) == len(html) else folded or html
            stop = folded.find("</" + tag, at)
            stop = len(html) if stop < 0 else stop
            page.text(html[at:stop])
            at = stop
    while page.open:
        page._close()
    return page.flows[0].result()


def visible_text(html_col: str = "html") -> Column:
    """A column with the visible text of each page; null pages and pages without text give an empty text."""

    @pandas_udf("string")
    def rendered(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in parts:
            yield pages.map(render)

    return rendered(F.coalesce(F.col(html_col), F.lit("")))
