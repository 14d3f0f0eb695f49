"""Visible text of HTML pages, laid out as a browser would place it.

A page becomes a tree in which end tags that HTML lets authors omit are put
back (``</p>``, ``</li>``, ``</td>`` and others).  Rendering walks the tree and
writes all text a reader would see: blocks start on lines of their own with
blank lines around paragraphs and headings, list items carry their bullet or
number, table cells are padded into columns, and ``<pre>`` keeps its spacing.
Scripts, styles, the head and elements hidden by attribute or inline style are
left out.

A null page gives a null text, a page without visible text an empty one.  Any
broken markup still gives a tree: stray end tags are ignored and open elements
end with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linetally.llm.tables import schema_with

# A quote opens a value only right after the equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/)?(?P<name>[a-zA-Z][^\s/<>]*+)(?P<attributes>(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])[^\s<>]*+))*+)>|<[!?/][^<>]*+>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

# Elements without content, elements whose content is no markup, elements that are never shown.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_UNSEEN = frozenset("head script style title template noscript iframe noembed noframes datalist object audio video canvas annotation annotation-xml".split())
# Parts of a drawing that are not drawn themselves.
_UNDRAWN = frozenset("defs symbol clippath mask pattern marker metadata desc".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl pre table figure".split())
_HEAD = frozenset(["head"])
_HEAD_PARTS = frozenset("title meta link base style script noscript template".split())
# A start tag ends these open elements, up to the nearest of the elements that bound the search.
_ITEMS, _TABLES = frozenset(["ul", "ol", "menu"]), frozenset(["table"])
_IMPLIED_ENDS = {
    "li": (frozenset(["li"]), _ITEMS), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (frozenset(["td", "th"]), _TABLES), "th": (frozenset(["td", "th"]), _TABLES), "tr": (frozenset(["tr", "caption"]), _TABLES),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset(["thead", "tbody", "tfoot", "caption"]), _TABLES)),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])), "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
}
_FOREIGN = ("svg", "math")
_SCOPES = frozenset("html body table td th caption button template".split())


class Element:
    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.attributes, self.children = name, attributes, []

    def attribute(self, name: str) -> str | None:
        """Value of an attribute, "" for one without value, None without the attribute."""
        if name not in self.attributes.lower():
            return None
        return next((unescape(next((v for v in m.groups()[1:] if v), "")) for m in _ATTRIBUTE.finditer(self.attributes)
                     if m[1].lower() == name), None)

    def seen(self) -> bool:
        if self.name in _UNSEEN or self.name == "input":
            return False
        return not self.attributes or self.attribute("hidden") is None and not _HIDING.search(self.attribute("style") or "")


def parse(html: str) -> Element:
    """The tree of a page."""
    root = Element("html")
    path = [root]
    opened: Counter = Counter()

    def end(names: frozenset, bounds: frozenset) -> None:
        if not any(opened[name] for name in names):
            return
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].name in names:
                opened.subtract(element.name for element in path[depth:])
                del path[depth:]
                return
            if path[depth].name in bounds:
                return

    position, size = 0, len(html)
    while position < size:
        tag = _MARKUP.search(html, position)
        text = html[position:tag.start() if tag else size]
        if text:
            if path[-1].name == "head" and text.strip():
                end(_HEAD, frozenset())  # text ends the head
            path[-1].children.append(unescape(text))
        if not tag:
            break
        position = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            if name == "br":
                path[-1].children.append(Element("br"))
            elif name not in ("html", "body"):
                end(frozenset([name]), frozenset() if name in _SCOPES else _SCOPES)
            continue
        if name in ("html", "body"):
            if path[-1].name == "head":
                end(_HEAD, frozenset())
            root.attributes += " " + tag["attributes"] if name == "body" else ""
            continue
        if path[-1].name == "head" and name not in _HEAD_PARTS:
            end(_HEAD, frozenset())
        if name in _IMPLIED_ENDS:
            end(*_IMPLIED_ENDS[name])
        if name in _BLOCKS and name not in ("td", "th", "tr", "option", "optgroup", "caption"):
            end(frozenset(["p"]), _SCOPES)
        element = Element(name, tag["attributes"])
        path[-1].children.append(element)
        if tag["attributes"].endswith("/") and (name in _FOREIGN or any(opened[n] for n in _FOREIGN) and not opened["foreignobject"]):
            continue  # only drawings and formulas have elements that end themselves
        if name in _RAW:
            close = re.compile(rf"</{re.escape(name)}\s*/?>", re.I).search(html, position)
            raw = html[position:close.start() if close else size]
            element.children.append(unescape(raw) if name in ("textarea", "title") else raw)
            position = close.end() if close else size
        elif name not in _VOID:
            path.append(element)
            opened[name] += 1
    return root


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


class _Lines:
    """Text being laid out: finished lines, the line being written, and what must come before the next text."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False
        self.marker = ""

    def write(self, text: str, keep_spaces: bool = False) -> None:
        if keep_spaces:
            for number, part in enumerate(text.split("\n")):
                if number:
                    self.finish(always=True)
                if part:
                    self._put(part)
            return
        words = _SPACES.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            last = words[-1] == " "
            self._put(words[:-1] if last else words)
            self.space = last

    def _put(self, text: str) -> None:
        if not self.line:
            if self.blank and self.done:
                self.done.append("")
            self.blank = False
            if self.marker:
                self.line.append(self.marker)
                self.marker = ""
        elif self.space:
            self.line.append(" ")
        self.space = False
        self.line.append(text)

    def finish(self, blank: bool = False, always: bool = False) -> None:
        """End the line; ``blank`` asks for an empty line before the next text, ``always`` keeps an empty line."""
        if self.line or always:
            self.done.append("".join(self.line))
            self.line = []
        self.space = False
        self.blank |= blank


def _drawn_text(drawing: Element) -> Iterator[Element]:
    """The elements of an SVG drawing that show text."""
    todo = [drawing]
    while todo:
        node = todo.pop()
        if node.name in ("text", "foreignobject"):
            yield node
        else:
            todo += [c for c in reversed(node.children) if isinstance(c, Element) and c.name not in _UNDRAWN and c.seen()]


def _table_rows(table: Element) -> Iterator[Element | str]:
    """Rows of a table, and whatever else stands between them."""
    for child in table.children:
        if isinstance(child, str):
            yield child
        elif child.seen():
            if child.name in ("thead", "tbody", "tfoot"):
                yield from _table_rows(child)
            else:
                yield child


def _write_table(table: Element, out: _Lines, depth: int) -> None:
    rows = []
    for row in _table_rows(table):
        # What stands outside the rows is shown before the table.
        if isinstance(row, str):
            out.write(row)
            continue
        if row.name != "tr":
            if row.name in _BLOCKS:
                out.finish()
            _walk(row, out, depth + 1)
            if row.name in _BLOCKS:
                out.finish()
            continue
        cells = []
        for cell in row.children:
            if isinstance(cell, Element) and cell.seen():
                span = cell.attribute("colspan") or "1"
                cells.append(render(cell, depth + 1).split("\n"))
                cells += [[""]] * (min(int(span), 1000) - 1 if span.isascii() and span.isdigit() else 0)
            elif isinstance(cell, str) and cell.strip():
                cells.append([_SPACES.sub(" ", cell).strip()])
        rows.append(cells)
    widths: list[int] = []
    for cells in rows:
        for column, lines in enumerate(cells):
            widths[column:column + 1] = [max([*widths[column:column + 1], *map(_width, lines)])]
    for cells in rows:
        for number in range(max(map(len, cells), default=0)):
            parts = [lines[number] if number < len(lines) else "" for lines in cells]
            line = "  ".join(part + " " * (width - _width(part)) for part, width in zip(parts, widths)).rstrip()
            if line:
                out.finish()
                out.write(line, keep_spaces=True)
    out.finish()


# Deeper elements are written without layout of their own, so that nesting needs no deep recursion.
_DEEPEST_TABLE = 20


def _walk(root: Element, out: _Lines, depth: int) -> None:
    """Write all that is seen below ``root``."""
    todo: list = [(root, False, "")]
    while todo:
        node, kept, marker = todo.pop()
        if isinstance(node, str):
            out.write(node, kept)
            continue
        if node is None:
            out.finish(blank=marker == "blank")
            continue
        if node is not root and not node.seen():
            continue
        if node.name == "br":
            out.finish(always=True)
            continue
        if node.name == "img":
            out.write(node.attribute("alt") or "")
            continue
        if node.name == "svg":
            todo += reversed([(part, kept, "") for label in _drawn_text(node) for part in (" ", label, " ")])
            continue
        if node.name in _BLOCKS and node is not root:
            spaced = node.name in _SPACED and not (node.name in _ITEMS and marker == "nested")
            out.finish(blank=spaced)
            todo.append((None, False, "blank" if spaced else ""))
        if node.name == "table" and depth < _DEEPEST_TABLE:
            _write_table(node, out, depth)
            continue
        if node.name == "li" and marker:
            out.marker = marker
        kept = kept or node.name in ("pre", "textarea")
        number, children = 1, []
        for child in node.children:
            mark = ""
            if isinstance(child, Element):
                if child.name == "li":
                    mark = f"{number}. " if node.name == "ol" else "- "
                    number += 1
                elif node.name == "li" and child.name in _ITEMS:
                    mark = "nested"
            children.append((child, kept, mark))
        todo += reversed(children)


def render(root: Element, depth: int = 0) -> str:
    """Visible text of a tree."""
    out = _Lines()
    _walk(root, out, depth)
    out.finish()
    return "\n".join(out.done).strip("\n")


def visible_text(html: str | None) -> str | None:
    if html is None:
        return None
    root = parse(html.replace("\r\n", "\n").replace("\x00", ""))
    return render(root) if root.seen() else ""


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the column ``html`` by the visible ``text`` of each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.drop_columns([html])
            texts = pa.array((visible_text(page.as_py()) for page in batch.column(html)), pa.string())
            yield pa.RecordBatch.from_arrays([*rest.columns, texts], [*rest.schema.names, text])

    pages = pages.drop(*({text} - {html}))
    return pages.mapInArrow(run, schema_with(pages.drop(html), f"`{text}` string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of all pages, with their ids and addresses."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
