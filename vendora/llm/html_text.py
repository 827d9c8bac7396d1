"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that are never shown.
UNSEEN = frozenset("head script style template title noscript iframe noembed noframes datalist audio video canvas object".split())
#: Elements of a drawing that hold text to be shown, and those whose content is not drawn in place.
LABELS = frozenset(["text", "foreignobject"])
UNDRAWN = frozenset("defs symbol clippath mask marker pattern desc metadata".split())
#: Types of input elements that show their value as a caption.
BUTTONS = frozenset(["submit", "button", "reset"])
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noframes noscript script style template".split())
#: Blocks set off by an empty line, and blocks that only begin on a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre hr figure".split())
PLAIN = frozenset("address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html"
                  " legend li main menu nav option section summary caption tr thead tbody tfoot search".split())
BLOCKS = SPACED | PLAIN

#: What a start tag ends if it is open, and the elements beyond which it ends nothing.
_ROWS, _CELLS = frozenset(["tr", "td", "th"]), frozenset(["td", "th"])
IMPLIED_END = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "table", "td", "th"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table", "td", "th"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table", "td", "th"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "td": (_CELLS, frozenset(["tr", "table"])),
    "th": (_CELLS, frozenset(["tr", "table"])),
    "tr": (_ROWS, frozenset(["table"])),
} | dict.fromkeys(["thead", "tbody", "tfoot"], (_ROWS | {"thead", "tbody", "tfoot", "caption"}, frozenset(["table"]))) | {
    block: (frozenset(["p"]), frozenset(["td", "th", "li", "table", "button", "caption", "blockquote", "div"]))
    for block in BLOCKS - {"li", "dt", "dd", "option", "tr", "thead", "tbody", "tfoot", "html", "body", "caption"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")
_LONG_REFERENCE = re.compile(r"&#[0-9]{8,}")

#: Lists are indented up to this depth, and tables aligned up to these numbers of columns and characters,
#: so that the text of a page cannot grow far beyond the page itself.
INDENTED_LISTS, ALIGNED_COLUMNS, ALIGNED_WIDTH = 20, 200, 1000


def unescape(text: str) -> str:
    """Characters for their references; a number beyond all characters gives the replacement character."""
    return html.unescape(_LONG_REFERENCE.sub(lambda m: f"&#{m[0][2:].lstrip('0')[:8] or 0}", text))


def whole_number(text: str, otherwise: int, most: int) -> int:
    """A number of ASCII digits, at most ``most``; ``otherwise`` for any other text."""
    return min(int(text.lstrip("0")[:10] or 0), most) if text.isascii() and text.isdigit() else otherwise


def walk(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """The page's tree in document order: ("open", name, attributes), ("text", text, {}) and ("close", name, {}).

    Tags that authors may leave out are supplied, so each element that opens also closes.
    An end tag without its start tag is ignored.
    """
    opened: list[str] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``opened`` each name stands
    innermost = lambda names: max((places[x][-1] for x in names if places.get(x)), default=-1)

    def close_to(depth: int) -> Iterator[tuple[str, str, dict[str, str]]]:
        while len(opened) > depth:
            name = opened.pop()
            places[name].pop()
            yield "close", name, {}

    at, size = 0, len(page)
    while at < size:
        tag = _TAG.search(page, at)
        if text := page[at:tag.start() if tag else size]:
            text = unescape(text) if "&" in text else text
            if opened and opened[-1] == "head" and text.strip(" \t\n\f\r"):
                yield from close_to(len(opened) - 1)
            yield "text", text, {}
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1] and name != "br":  # an end tag of a line break is one, too
            if places.get(name):
                depth = places[name][-1]
                # The end of an element inside a cell does not end the cell around it.
                if name in ("table", "tr", "td", "th", "tbody", "thead", "tfoot") or innermost(_CELLS) <= depth:
                    yield from close_to(depth)
            continue
        if opened and opened[-1] == "head" and name not in IN_HEAD:
            yield from close_to(len(opened) - 1)
        ends, limits = IMPLIED_END.get(name, ((), ()))
        if any(places.get(x) for x in ends):
            limit = innermost(limits)
            inside = [places[x][i] for x in ends if places.get(x) and (i := bisect_right(places[x], limit)) < len(places[x])]
            if inside:
                yield from close_to(min(inside))
        found = {k.lower(): unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(tag[3])} if tag[3].strip(" /\n") else {}
        yield "open", name, found
        # Only drawings have elements that a slash closes.
        if name in VOID or tag[3].endswith("/") and (name == "svg" or len(places["svg"]) > len(places["foreignobject"])):
            yield "close", name, {}
            continue
        places[name].append(len(opened))
        opened.append(name)
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            stop = end.start() if end else size
            if name == "textarea":
                yield "text", unescape(page[at:stop]), {}
            at = stop
    yield from close_to(0)


class Sheet:
    """Lines of text as they fill up: the page itself, or one table cell."""

    def __init__(self):
        self.lines, self.line, self.gap, self.prefix, self.indent = [], "", 0, "", 0

    def add(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.end_line(True)
                self._put(line)
            return
        text = _SPACE.sub(" ", text)
        self._put(text[1:] if text.startswith(" ") and (not self.line or self.line.endswith(" ")) else text)

    def _put(self, text: str) -> None:
        if text and not self.line:
            if self.gap and self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            text, self.prefix = " " * self.indent + self.prefix + text, ""
        self.line += text

    def end_line(self, even_empty: bool = False) -> None:
        if self.line.strip() or even_empty:
            self.lines.append(self.line.rstrip())
        self.line = ""

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap = max(self.gap, int(spaced))

    def text(self) -> list[str]:
        self.end_line()
        return self.lines


class Grid:
    """The cells of one table."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.taken: dict[int, int] = {}  # the row in which each column is free again from the cells above
        self.free = 0

    def row(self) -> None:
        self.rows.append([])
        self.free = 0

    def cell(self, lines: list[str], columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        at, row = self.free, len(self.rows)
        while self.taken.get(at, 0) > row:
            at += 1
        self.rows[-1].append((at, columns, lines))
        self.free = at + columns
        if rows > 1:
            self.taken |= dict.fromkeys(range(at, min(self.free, ALIGNED_COLUMNS)), row + rows)

    def text(self, widest: int) -> list[str]:
        """Aligned columns; if a cell has several lines or over ``widest`` characters, one cell after the other."""
        cells = [cell for row in self.rows for cell in row]
        if any(len(lines) > 1 or lines and len(lines[0]) > widest for _, _, lines in cells):
            return [line for _, _, lines in cells for line in lines]
        widths: dict[int, int] = {}
        for column, span, lines in cells:
            if span == 1 and lines:
                widths[column] = max(widths.get(column, 0), len(lines[0]))
        starts, at = {}, 0
        for column in sorted(widths):
            if at > ALIGNED_WIDTH:
                break
            starts[column], at = at, at + widths[column] + 2
        out = []
        for row in self.rows:
            line = ""
            for column, _, lines in row:
                if lines:
                    line = line.ljust(starts.get(column, 0)) + ("  " if line and len(line) >= starts.get(column, 0) and line[-1] != " " else "") + lines[0]
            if line:
                out.append(line)
        return out


def visible_text(page: str | None, widest: int = 80) -> str:
    """All text of a page that a reader sees.

    Blocks begin on new lines, paragraphs and headings after an empty one; list items have
    their dash or number and are indented by depth; table cells stand in columns.  Each label
    of a drawing is a line, and buttons show their captions.  Left out are scripts, styles,
    the head, media, and elements hidden by attribute or inline style.
    A null or empty page gives an empty text.
    """
    sheets, grids, lists, hidden, kept = [Sheet()], [], [], 0, 0
    drawn: list[str] = []  # open drawings and labels in them; text right in a drawing is not shown
    for kind, name, found in walk(page or ""):
        sheet = sheets[-1]
        if hidden:
            hidden += {"open": 1, "close": -1, "text": 0}[kind]
        elif kind == "text":
            if drawn[-1:] != ["svg"]:
                sheet.add(name, kept > 0)
        elif kind == "open":
            if name in UNSEEN or "hidden" in found or name == "dialog" and "open" not in found or _HIDING.search(found.get("style", "")):
                hidden = 1
                continue
            if drawn and (name in UNDRAWN or found.get("display") == "none" or found.get("visibility") in ("hidden", "collapse")):
                hidden = 1
                continue
            if name == "svg" or drawn and name in LABELS:
                drawn.append(name)
                if name in LABELS:
                    sheet.block(False)
            if name in BLOCKS:
                sheet.block(name in SPACED and not (lists and name in ("ul", "ol")))
            if name == "br":
                sheet.block(not sheet.line)  # a second one leaves an empty line
            elif name == "hr":
                sheet.add("---", True)
            elif name == "img" and found.get("alt"):
                sheet.add(found["alt"], False)
            elif name == "input" and found.get("type", "").lower() in BUTTONS:
                sheet.add(found.get("value", ""), False)
            elif name in ("pre", "textarea"):
                kept += 1
            elif name in ("ul", "ol", "menu"):
                lists.append(whole_number(found.get("start", ""), 1, 2**31 - 1) if name == "ol" else 0)
                sheet.indent = 2 * min(len(lists) - 1, INDENTED_LISTS)
            elif name == "li":
                number = lists[-1] if lists else 0
                sheet.prefix = f"{number}. " if number else "- "
                if number:
                    lists[-1] += 1
            elif name == "table":
                grids.append(Grid())
            elif name == "tr" and grids:
                grids[-1].row()
            elif name in ("td", "th") and grids:
                span = [whole_number(found.get(k, ""), 1, most) or 1 for k, most in (("colspan", 1000), ("rowspan", 65534))]
                sheets.append(Sheet())
                sheets[-1].span = span
        else:
            if drawn and name == drawn[-1]:
                drawn.pop()
                if name in LABELS:
                    sheet.block(False)
            if name in ("td", "th") and len(sheets) > 1:
                grids[-1].cell(sheets.pop().text(), *sheet.span)
            elif name == "table" and grids:
                for line in grids.pop().text(widest):
                    sheet.add(line, True)
                    sheet.end_line(True)
            elif name in ("ul", "ol", "menu") and lists:
                lists.pop()
                sheet.indent = 2 * min(max(len(lists) - 1, 0), INDENTED_LISTS)
            elif name in ("pre", "textarea"):
                kept -= 1
            if name == "li":
                sheet.prefix = ""
            if name in BLOCKS:
                sheet.block(name in SPACED and not (lists and name in ("ul", "ol")))
    return "\n".join(sheets[0].text())


def render_pages(pages: DataFrame, column: str = "html", widest: int = 80) -> DataFrame:
    """Replace ``column`` by ``text``, the page's visible text; other columns stay.

    Repeated rows and null ids each keep their row.  A column that was called ``text`` before
    is replaced.
    """
    if column != "text":
        pages = pages.drop("text")
    names = ["text" if c == column else c for c in pages.columns]
    at = names.index("text")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((visible_text(page.as_py(), widest) for page in batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1:]], names)

    return pages.withColumn(column, F.col(column).cast("string")).mapInArrow(
        render, ", ".join(f"`{n}` {'string' if n == 'text' else kind}" for n, (_, kind) in zip(names, pages.dtypes)))
