"""Visible text of HTML pages with the layout a reader sees: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("audio canvas datalist head iframe noscript object script style svg template title video".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table ul".split()
)
#: Blocks with an empty line before and after them.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())

#: Elements whose text stands on lines of its own.
OWN_LINES = BLOCKS | {"caption", "optgroup", "option"}

#: A table's column is at most WIDE characters wide, and columns that would begin beyond LINE aren't aligned.
#: So padding stays in proportion to the number of lines, whatever the longest cell is.
WIDE, LINE = 100, 400

#: Row spans are followed in this many columns.
SPANNED = 200

#: Open elements that a start tag closes, and the elements beyond which it can't reach.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}), **{part: ({"thead", "tbody", "tfoot"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}

#: Parts of a table, each with the parts it may stand in, from the outside in.
_SECTIONS = frozenset(("thead", "tbody", "tfoot"))
_TABLE_PARTS = {
    **dict.fromkeys(_SECTIONS, ()), "tr": (_SECTIONS,), **dict.fromkeys(("td", "th"), (_SECTIONS, frozenset(("tr",)))),
}

#: What elements nested deeper contain is attached at this depth, as browsers do at theirs.
MAX_DEPTH = 150

#: Elements whose text stays apart from that around them even there.
_APART = BLOCKS | {"caption", "td", "th", "tr"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Node:
    """An element with its children: nodes and strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def visible(self) -> bool:
        a = self.attributes
        return not (
            self.tag in UNSEEN or "hidden" in a or _HIDDEN_STYLE.search(a.get("style") or "")
            or (self.tag == "dialog" and "open" not in a)
        )


class TreeBuilder(HTMLParser):
    """Builds the element tree and supplies the tags that pages may leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        #: Where in ``open`` the elements of each tag are.
        self.places: dict[str, list[int]] = {}

    def _last(self, tags: set[str]) -> int:
        """Where the innermost open element with one of the tags is; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        while len(self.open) > depth:
            node = self.open.pop()
            self.places[node.tag].pop()
            if len(self.open) >= MAX_DEPTH:
                self._part(node.tag)

    def _part(self, tag: str) -> None:
        """Keep apart what comes before and after the edge of an element that is nested too deep."""
        if tag in _APART:
            self.open[-1].children.append(Node("p" if tag in SPACED else "div", {}))

    def _close(self, tags: set[str], within: set[str]) -> None:
        at = self._last(tags)
        if at > self._last(within):
            self._cut(at)

    def _enter_table(self, tag: str) -> None:
        """Close what a part of the innermost table can't stand in, and open the row that a cell lacks."""
        depth = self._last({"table"}) + 1
        if depth == 1:
            return
        for outer in _TABLE_PARTS[tag]:
            depth += depth < len(self.open) and self.open[depth].tag in outer
        self._cut(depth)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.handle_starttag("tr", [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "div", "table", "button"})
            if tag != "hr" and self.open[-1].tag == "head":
                self._cut(len(self.open) - 1)
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag in _TABLE_PARTS:
            self._enter_table(tag)
        node, parent = Node(tag, dict(attrs)), self.open[-1]
        if tag in VOID or len(self.open) < MAX_DEPTH:
            parent.children.append(node)
        elif node.visible:
            self._part(tag)
            node.children = parent.children
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        beyond = {"table"} if tag not in ("table", "html", "body") else set()
        if tag not in ("html", "body"):
            self._close({tag}, beyond)

    def handle_data(self, data: str) -> None:
        if data:
            self.open[-1].children.append(data)


class Renderer:
    """Writes the visible nodes as lines of text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, data: str) -> None:
        """Add running text; white space collapses and never starts a line."""
        data = _SPACE.sub(" ", data)
        if not self.line or self.line[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            self.line.append(data)

    def end_line(self, forced: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line or forced:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append(line)

    def insert(self, lines: list[str], first: str = "", other: str = "") -> None:
        """Add finished lines, the first and the others indented."""
        self.end_line()
        for i, line in enumerate(lines):
            self.line = [((first if i == 0 else other) + line)]
            self.end_line(forced=True)

    def children(self, node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                self.text(child)
            elif child.visible:
                self.element(child)

    def element(self, node: Node) -> None:
        tag = node.tag
        if tag == "br":
            self.end_line(forced=True)
            return
        if tag in OWN_LINES:
            self.end_line()
            self.gap |= tag in SPACED
        if tag == "hr":
            self.insert(["---"])
        elif tag == "img":
            self.text(node.attributes.get("alt") or "")
        elif tag == "pre":
            self.insert(_plain(node).strip("\n").split("\n"))
        elif tag in ("ul", "ol"):
            self.items(node)
        elif tag == "table":
            self.insert(table_lines(node))
        elif tag == "blockquote":
            self.insert(render(node), "> ", "> ")
        elif tag == "input":
            if (node.attributes.get("type") or "text").lower() in ("button", "submit", "reset", "text"):
                self.text(node.attributes.get("value") or "")
        else:
            if tag == "optgroup":
                self.text(node.attributes.get("label") or "")
                self.end_line()
            self.children(node)
        if tag in OWN_LINES:
            self.end_line()
            self.gap |= tag in SPACED

    def items(self, node: Node) -> None:
        start = node.attributes.get("start") or ""
        number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        for child in node.children:
            if isinstance(child, str):
                self.text(child)
            elif child.visible and child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                self.insert(render(child) or [""], mark, " " * len(mark))
                number += 1
            elif child.visible:
                self.element(child)


def _plain(node: Node) -> str:
    """Text of a preformatted element, white space kept."""
    parts = [c if isinstance(c, str) else "\n" if c.tag == "br" else _plain(c) if c.visible else "" for c in node.children]
    return "".join(parts)


def _parts(node: Node, tags: set[str], through: set[str]) -> list[Node]:
    found: list[Node] = []
    for child in node.children:
        if isinstance(child, Node) and child.visible:
            if child.tag in tags:
                found.append(child)
            elif child.tag in through:
                found += _parts(child, tags, through)
    return found


def _span(cell: Node, name: str, most: int) -> int:
    """How many columns or rows a cell covers; 0 rows mean all that follow."""
    value = (cell.attributes.get(name) or "").strip()
    span = int(value) if re.fullmatch("[0-9]{1,5}", value) else 1
    return min(span or (most if name == "rowspan" else 1), most)


def place_cells(table: Node) -> list[dict[int, list[str]]]:
    """For each row the lines of its cells by column; cells of earlier rows keep the columns that they span."""
    rows: list[dict[int, list[str]]] = []
    taken: dict[int, int] = {}  # by column, the first row in which it is free again
    within = None
    for part in _parts(table, {"tr", *_SECTIONS}, set()):
        section = None if part.tag == "tr" else part
        if section is not within or section:
            taken, within = {}, section
        for row in [part] if part.tag == "tr" else _parts(part, {"tr"}, set()):
            cells: dict[int, list[str]] = {}
            column = 0
            for cell in _parts(row, {"td", "th"}, set()):
                while taken.get(column, 0) > len(rows):
                    column += 1
                cells[column] = render(cell)
                width, height = _span(cell, "colspan", 100), _span(cell, "rowspan", 1 << 16)
                if height > 1:
                    taken.update(dict.fromkeys(range(column, min(column + width, SPANNED)), len(rows) + height))
                column += width
            rows.append(cells)
    return rows


def table_lines(table: Node) -> list[str]:
    """A table with its columns aligned; text outside rows and cells comes before it."""
    rows = place_cells(table)
    widths: dict[int, int] = {}
    for cells in rows:
        for column, cell in cells.items():
            widths[column] = max([widths.get(column, 0), *(len(line) for line in cell if len(line) <= WIDE)])
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = min(start, LINE)
        start += widths[column] + 2
    lines: list[str] = []
    structure = {"tr", "thead", "tbody", "tfoot", "td", "th", "colgroup"}

    def stray(node: Node) -> Node:
        outside = Node("div", {})
        for child in node.children:
            if isinstance(child, str) or child.tag not in structure:
                outside.children.append(child)
            elif child.visible and child.tag not in ("td", "th"):
                outside.children.append(stray(child))
        return outside

    lines += render(stray(table))
    for cells in rows:
        for i in range(max(map(len, cells.values()), default=0)):
            line = ""
            for column, cell in cells.items():
                if i < len(cell) and cell[i]:
                    line = (line + "  " if line else "").ljust(starts[column]) + cell[i]
            lines.append(line)
    return lines


def render(node: Node) -> list[str]:
    """The lines of what an element contains."""
    out = Renderer()
    out.children(node)
    out.end_line()
    return out.lines


def visible_text(html: str | None) -> str | None:
    """The visible text of a page; null for a null page and empty for one without text.

    Scripts, styles, page heads and elements hidden by attribute or inline
    style are left out; everything else is kept, navigation and footers too.
    """
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(render(builder.root))


def _visible_texts(pages: pa.Array) -> pa.Array:
    return pa.array([visible_text(page.as_py()) for page in pages], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, read in place without a shuffle."""
    return pages.select("page_id", "url", F.arrow_udf(_visible_texts, "string")("html").alias("text"))
