"""The visible text of HTML pages, laid out as a reader sees it.

A small tree builder supplies end tags that HTML lets authors leave out. The renderer drops what isn't shown
(scripts, styles, hidden elements), puts blocks on their own lines with a blank line between paragraphs, marks list
items, and lines up the cells of tables in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
NEVER_SHOWN = set("script style head title template noscript iframe noembed noframes object svg math datalist".split())
#: Blocks with a blank line around them, and blocks that only begin a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset hr".split())
BLOCKS = SPACED | set(
    "html body div section article aside header footer nav main address li dt dd tr caption form figcaption details "
    "summary legend center thead tbody tfoot option".split()
)
#: An open element on the left ends where one of the tags on the right begins, up to the given scope.
IMPLIED_ENDS = {
    "p": (SPACED | BLOCKS - set("li dt dd tr caption option".split()), {"button", "td", "th", "li", "caption"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option", "optgroup"}, {"select"}),
    "td": (set("td th tr thead tbody tfoot".split()), {"table"}),
    "th": (set("td th tr thead tbody tfoot".split()), {"table"}),
    "tr": (set("tr thead tbody tfoot".split()), {"table"}),
    "thead": ({"tbody", "tfoot"}, {"table"}),
    "tbody": ({"tbody", "tfoot"}, {"table"}),
    "head": ({"body"}, set()),
}
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
#: The rest of a tag. Quotes only enclose a value after an equals sign. Nothing is tried twice, so time is linear.
_REST = re.compile(r"(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+>")
_ATTRIBUTE = re.compile(r"([^\s=/\"'][^\s=/]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s]*+)))?+")
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_NOT_SHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
#: Elements nested more deeply stand side by side in the tree, and so many are looked at for an implied end.
DEEPEST, NEAR = 200, 60
#: Counts the open elements whose end may be implied, and the tags that may imply one.
OPEN_ENDED = "?"
_ENDING = BLOCKS | {"td", "th", "optgroup"}
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element: its tag, attributes as written, and children (nodes and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


    def attribute(self, name: str) -> str | None:
        """The value of an attribute, empty if it has none; None without the attribute."""
        for found, *values in _ATTRIBUTE.findall(self.attributes):
            if found.lower() == name:
                return unescape("".join(values))
        return None


def parse(html: str) -> Node:
    """The tree of a page; unknown, stray and missing tags never fail. What follows a tag that never ends is lost."""
    root = Node("html")
    stack, opened = [root], Counter()
    at = begin = 0

    def close(k: int) -> None:
        for node in stack[k:]:
            opened[node.tag] -= 1
            opened[OPEN_ENDED] -= node.tag in IMPLIED_ENDS
        del stack[k:]

    while (at := html.find("<", at)) >= 0:
        name = _NAME.match(html, at)
        if not name and html[at + 1 : at + 2] not in ("!", "?", "/"):
            at += 1
            continue
        if at > begin:
            stack[-1].children.append(unescape(html[begin:at]))
        if name:
            rest = _REST.match(html, name.end())
            end = rest.end() if rest else 0
        elif html.startswith("<!--", at):
            end = html.find("-->", at + 4) + 3 if html.find("-->", at + 4) >= 0 else 0
        else:
            end = html.find(">", at) + 1
        if not end:
            return root
        closing, at, begin = html[at + 1] == "/", end, end
        if not name:
            continue
        tag = name[1].lower()
        if closing:
            for k in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[k].tag == tag:
                    close(k)
                    break
                if stack[k].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                    break
            continue
        for k in range(len(stack) - 1, max(0, len(stack) - NEAR), -1):
            if not opened[OPEN_ENDED]:
                break
            if tag in IMPLIED_ENDS.get(stack[k].tag, ((),))[0]:
                close(k)
            elif stack[k].tag in ("table", "ul", "ol", "dl", "select") or tag not in _ENDING:
                break
        node = Node(tag, html[name.end() : end - 1])
        if len(stack) < DEEPEST or tag in VOID or tag in RAW or _hidden(node):
            stack[-1].children.append(node)
        else:
            node.children = stack[-1].children
            if tag in BLOCKS:
                node.children.append(Node("br"))
        if tag in RAW:
            last = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            content = html[at : last.start() if last else len(html)]
            node.children.append(unescape(content) if tag in ("textarea", "title") else content)
            at = begin = html.find(">", last.end()) + 1 if last else 0
            if not at:
                return root
        elif tag not in VOID:
            stack.append(node)
            opened[tag] += 1
            opened[OPEN_ENDED] += tag in IMPLIED_ENDS
    stack[-1].children.append(unescape(html[begin:]))
    return root


class Page:
    """Lines of text with the blank lines that blocks ask for."""

    def __init__(self):
        self.lines, self.line, self.gap = [], [], 0

    def text(self, text: str, kept: bool = False) -> None:
        if not kept:
            text = _SPACE.sub(" ", text)
            if not self.line or self.line[-1].endswith((" ", "\n")):
                text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def line_break(self) -> None:
        while self.line and self.line[-1].endswith(" "):
            if last := self.line.pop().rstrip(" "):
                self.line.append(last)
        self.line.append("\n")

    def end_line(self, gap: int = 0) -> None:
        line, self.line = "".join(self.line), []
        if line.strip():
            if self.lines and self.gap:
                self.lines.append("")
            self.lines += line.rstrip().split("\n")
            self.gap = 0
        self.gap = max(self.gap, gap)

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def _hidden(node: Node) -> bool:
    if node.tag in NEVER_SHOWN:
        return True
    if not node.attributes or not _MAY_HIDE.search(node.attributes):
        return False
    return node.attribute("hidden") is not None or bool(_NOT_SHOWN.search(node.attribute("style") or ""))


def _sort_out(node: Node, rows: list[list[Node]], others: list, in_row: bool = False) -> bool:
    """Deal the content of a table to ``rows`` of cells and to ``others``, which browsers show before the table.

    Cells without a row begin one. Forms and parts of the table may stand between a row and its cells. Returns whether
    a cell that follows belongs to the last row.
    """
    for child in node.children:
        if isinstance(child, str):
            others.append(child)
        elif child.tag in ("td", "th"):
            if not _hidden(child):
                rows += [] if in_row else [[]]
                rows[-1].append(child)
                in_row = True
        elif _hidden(child) or child.tag in ("colgroup", "col"):
            continue
        elif child.tag == "tr":
            rows.append([])
            _sort_out(child, rows, others, True)
            in_row = False
        elif child.tag in ("thead", "tbody", "tfoot"):
            _sort_out(child, rows, others)
            in_row = False
        elif child.tag == "form":
            in_row = _sort_out(child, rows, others, in_row)
        else:
            others.append(child)
    return in_row


def _table(rows: list[list[Node]], page: Page) -> None:
    cells = [[render(c).split("\n") for c in row] for row in rows]
    columns = max(map(len, cells), default=0)
    widths = [max((len(line) for row in cells if k < len(row) for line in row[k]), default=0) for k in range(columns)]
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            line = "  ".join((c[k] if k < len(c) else "").ljust(w) for c, w in zip(row, widths))
            page.text(line, kept=True)
            page.end_line()


def _lay_out(node: Node, page: Page, depth: int, kept: bool, marks: Iterator[str] | None = None) -> None:
    for child in node.children:
        if isinstance(child, str):
            page.text(child, kept)
            continue
        tag = child.tag
        if tag == "br":
            page.line_break()
            continue
        if _hidden(child) or tag in VOID:
            if tag == "hr":
                page.end_line(1)
            continue
        gap = int(tag in SPACED and not (tag in ("ul", "ol") and depth))
        if tag in BLOCKS:
            page.end_line(gap)
        if tag == "table":
            rows, before = [], Node("div")
            _sort_out(child, rows, before.children)
            _lay_out(before, page, depth, kept)
            page.end_line()
            _table(rows, page)
        elif tag in ("ul", "ol"):
            start = child.attribute("start") or ""
            first = int(start) if re.fullmatch("[0-9]{1,9}", start) else 1
            numbers = iter(range(first, 1 << 62))
            _lay_out(child, page, depth + 1, kept, (f"{n}. " for n in numbers) if tag == "ol" else iter(lambda: "- ", ""))
        else:
            if tag == "li":
                page.line = ["  " * max(depth - 1, 0) + (next(marks) if marks else "- ")]
            _lay_out(child, page, depth, kept or tag in ("pre", "textarea"))
            if tag in ("td", "th"):
                page.text(" ")
        if tag in BLOCKS:
            page.end_line(gap)


def render(node: Node) -> str:
    """The visible text of an element."""
    page = Page()
    _lay_out(node, page, 0, False)
    return page.result()


def page_text(html: str | None) -> str:
    """The visible text of a page; a null or empty page has none."""
    return render(parse(html)) if html else ""


def _render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pa.array([page_text(h) for h in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), text], names=["page_id", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and the visible ``text`` of each page, one row per row of ``pages``; other columns are ignored."""
    own = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).cast("string").alias("html"))
    return own.mapInArrow(_render_pages, own.select("page_id").withColumn("text", F.lit("")).schema)
