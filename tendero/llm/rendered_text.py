"""Turn HTML pages into the text a reader sees, laid out in plain lines.

The markup is built into a tree with the end tags that HTML lets authors leave out.  Elements a
browser doesn't show are left out.  The tree is then rendered from the leaves up: paragraphs,
headings, lists and tables are set apart by blank lines, list items carry bullets or numbers, and
the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object audio video canvas datalist "
             "noframes map select".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | set("address article aside body center dd details dialog div dt fieldset figcaption "
                     "footer form header html li main menu nav optgroup option section summary "
                     "legend caption".split())
# Start tags that end an open element of the given kinds, unless a border element is in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
        "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
        "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"})}
# Parts of a table and what they stand in; other elements left open in between end before them.
SECTIONS = {"thead", "tbody", "tfoot"}
STANDS_IN = {**dict.fromkeys(["td", "th"], {"tr", "table"} | SECTIONS), "tr": {"table"} | SECTIONS,
             **dict.fromkeys(["caption", *SECTIONS], {"table"})}
IN_HEAD = set("base link meta title style script template noscript".split())
WIDEST = 40
_SPACE = re.compile(r"[ \t\n\r\f]+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


class _Element:
    __slots__ = ("tag", "attrs", "parts")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.parts = tag, attrs, []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("html", {})
        self.open = [self.root]

    def _end(self, tags: set[str], borders: set[str]) -> None:
        """Close the innermost open element of ``tags`` that no border element encloses."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in borders:
                return

    def _back_to(self, tags: set[str]) -> None:
        """Close what is open inside the innermost element of ``tags``, but no hidden container."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i + 1:]
                return
            if self.open[i].tag in HIDDEN - {"select"}:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and len(self.open) > 1 and tag != "body":
            return
        if tag not in IN_HEAD and any(e.tag == "head" for e in self.open[:3]):
            self._end({"head"}, set())
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "li", "button", "caption", "object"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in STANDS_IN:
            self._back_to(STANDS_IN[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.handle_starttag("tr", [])
        element = _Element(tag, dict(attrs))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._end({tag}, {"table"} if tag != "table" else set())

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].parts.append(data)


def _shown(element: _Element, parent: _Element | None) -> bool:
    if element.tag in HIDDEN or "hidden" in element.attrs or _UNSEEN.search(element.attrs.get("style") or ""):
        return False
    if element.tag == "dialog" and "open" not in element.attrs:
        return False
    return not (parent and parent.tag == "details" and "open" not in parent.attrs
                and element.tag != "summary")


class _Block:
    """Finished lines; ``gap`` asks for a blank line around them, ``kind`` is the element's tag."""

    __slots__ = ("lines", "gap", "kind", "attrs", "cells")

    def __init__(self, lines, gap=False, kind="", attrs=None, cells=None):
        self.lines, self.gap, self.kind, self.attrs, self.cells = lines, gap, kind, attrs or {}, cells


def _flow(items: list[str | _Block]) -> list[str]:
    """Lines of a run of text and blocks; text between blocks becomes lines of its own."""
    lines, text, gap = [], [], False

    def put(new: list[str], apart: bool) -> None:
        nonlocal gap
        if new:
            if lines and (gap or apart):
                lines.append("")
            lines.extend(new)
            gap = apart

    for item in [*items, None]:
        if isinstance(item, str):
            text.append(item)
            continue
        if text:
            parts = [_SPACE.sub(" ", x).strip(" ") for x in "".join(text).split("\0")]
            while parts and not parts[-1]:
                parts.pop()
            put(parts, False)
            text = []
        if item is not None:
            put(item.lines, item.gap)
    return lines


def _list(items: list[str | _Block], attrs: dict, numbered: bool) -> list[str]:
    start = attrs.get("start") or ""
    number, out = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1, []
    for item in items:
        if isinstance(item, _Block) and item.kind == "li":
            mark = f"{number}. " if numbered else "- "
            number += 1
            pad = " " * len(mark)
            lines = [(pad if i else mark) + line if line or not i else "" for i, line in enumerate(item.lines or [""])]
            item = _Block([line.rstrip(" ") for line in lines])
        out.append(item)
    return _flow(out)


def _span(attrs: dict, name: str) -> int:
    value = attrs.get(name) or ""
    return min(1000, max(1, int(value))) if re.fullmatch(r"[0-9]{1,6}", value) else 1


def _table(items: list[str | _Block]) -> list[str]:
    """Rows with their cells in columns; a cell wider than ``WIDEST`` does not widen its column."""
    rows, widths, below = [], {}, {}
    for row in items:
        if not (isinstance(row, _Block) and row.kind == "tr"):
            continue
        cells, column = {}, 0
        for cell in row.cells:
            while below.get(column, 0) > 0:
                below[column] -= 1
                column += 1
            cells[column] = cell.lines
            if _span(cell.attrs, "colspan") == 1:
                fits = [len(x) for x in cell.lines if len(x) <= WIDEST]
                widths[column] = max([widths.get(column, 0), *fits])
            for k in range(_span(cell.attrs, "colspan")):
                if _span(cell.attrs, "rowspan") > 1:
                    below[column + k] = _span(cell.attrs, "rowspan") - 1
            column += _span(cell.attrs, "colspan")
        rows.append(cells)
    lines = []
    for cells in rows:
        for i in range(max([len(x) for x in cells.values()], default=0)):
            line, wanted = "", 0
            for column in range(max(cells) + 1):
                if column in cells and i < len(cells[column]) and cells[column][i]:
                    line = line.ljust(wanted) + ("  " if len(line) > wanted else "") + cells[column][i]
                wanted += widths.get(column, 0) + 2 if column in widths else 0
            lines.append(line)
    outside = _flow([x for x in items if not (isinstance(x, _Block) and x.kind == "tr")])
    return outside + lines


def _finish(element: _Element, items: list) -> list[str | _Block]:
    """What an element contributes to its parent, given what its parts contributed."""
    tag = element.tag
    if tag == "br":
        return ["\0"]
    if tag == "hr":
        return [_Block(["---"], True)]
    if tag in ("td", "th"):
        return [_Block(_flow(items), kind="cell", attrs=element.attrs)]
    if tag == "tr":
        cells = [x for x in items if isinstance(x, _Block) and x.kind == "cell"]
        row = _Block([], kind="tr", cells=cells)
        row.lines = _table([row])  # shown if no table takes the row
        return [row, *[x for x in items if not (isinstance(x, _Block) and x.kind == "cell")]]
    if tag == "table":
        return [_Block(_table(items), True)]
    if tag in ("ul", "ol", "menu"):
        return [_Block(_list(items, element.attrs, tag == "ol"), True)]
    if tag in ("pre", "textarea"):
        text = "".join("\n".join(x.lines) if isinstance(x, _Block) else x.replace("\0", "\n") for x in items)
        return [_Block(text.removeprefix("\n").rstrip("\n").split("\n") if text.strip("\n") else [], True)]
    if tag in BLOCKS:
        return [_Block(_flow(items), tag in APART, tag)]
    return items


def render_html(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    builder = _TreeBuilder()
    builder.feed((html or "").replace("\0", "�"))
    builder.close()
    stack = [(builder.root, iter(builder.root.parts), [])]
    while True:
        element, parts, items = stack[-1]
        for part in parts:
            if isinstance(part, str):
                if element.tag != "details" or "open" in element.attrs:
                    items.append(part)
            elif _shown(part, element):
                stack.append((part, iter(part.parts), []))
                break
        else:
            stack.pop()
            done = _finish(element, items)
            if not stack:
                return "\n".join(_flow(done))
            stack[-1][2].extend(done)


def render_pages(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the visible text of each page's whole HTML.

    Null and empty pages give an empty text, markup without end tags is read as browsers do, and an
    existing column of that name is replaced.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([render_html(x.as_py()) for x in batch], pa.string())

    return pages.withColumn(text_col, F.arrow_udf(run, "string", F.ArrowUDFType.SCALAR_ITER)(html_col))
