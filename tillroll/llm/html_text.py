"""Visible text of HTML pages, laid out as a reader sees it.

The tree builder closes and opens the elements that authors leave out.  The
renderer walks the tree without recursion, skips what a browser does not show,
separates blocks, marks and indents list items, and sets table cells in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
IN_HEAD = frozenset("base link meta title script style template noscript".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html "
    "legend li main menu nav option search section summary tr".split())
#: A start tag ends these open elements, searched up to the nearest boundary.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
        "optgroup": ("optgroup", "select"), "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"),
        "thead": ("thead tbody tfoot caption", "table"), "tbody": ("thead tbody tfoot caption", "table"),
        "tfoot": ("thead tbody tfoot caption", "table")}
ENDS = {tag: (frozenset(closed.split()), frozenset(within.split())) for tag, (closed, within) in ENDS.items()}
P = frozenset(["p"])
P_WITHIN = frozenset("td th caption table button li dd".split())
CELLS = frozenset(["td", "th"])
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")
TAG_START = re.compile(r"<[A-Za-z/!?]")
WIDEST_COLUMN = 40


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def shown(self) -> bool:
        a = self.attributes
        return not (self.tag in UNSEEN or "hidden" in a or self.tag == "dialog" and "open" not in a
                    or a and HIDDEN_STYLE.search(a.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Elements of a page as a tree, with implied start and end tags put in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands

    def _close(self, tags: frozenset, within: frozenset) -> None:
        """End the innermost open element of ``tags``, and all inside it, unless one of ``within`` is nearer."""
        innermost = lambda names: max((self.depths[t][-1] for t in names if self.depths.get(t)), default=0)
        if (depth := innermost(tags)) > innermost(within):
            while len(self.open) > depth:
                self._leave()

    def _leave(self) -> None:
        self.depths[self.open.pop().tag].pop()

    def _add(self, tag: str, attributes: dict) -> None:
        element = Element(tag, attributes)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(element)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            self._close(frozenset(["head"]), frozenset())
            self.open[-1].attributes.update(attrs)
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._leave()
        if tag in BLOCKS:
            self._close(P, P_WITHIN)
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag in CELLS and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self._add("tr", {})
        self._add(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self._add("br", {})
        elif tag not in ("html", "body"):
            # A cell's content cannot end the table around it.
            self._close(frozenset([tag]), frozenset() if tag in ("table", "tr", "thead", "tbody", "tfoot") else CELLS - {tag})

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._leave()
        self.open[-1].children.append(data)


class Flow:
    """Lines of text under construction, with white space collapsed."""

    def __init__(self):
        self.lines, self.line, self.gap, self.indent, self.marker = [], [], 0, "", ""
        self.spaced = True

    def text(self, data: str) -> None:
        data = SPACE.sub(" ", data)
        if self.spaced and data.startswith(" "):
            data = data[1:]
        if data:
            self._start()
            self.line.append(data)
            self.spaced = data.endswith(" ")

    def _start(self) -> None:
        if not self.line:
            if self.lines:
                self.lines += [""] * (self.gap - 1)
            self.line.append(self.indent[:len(self.indent) - len(self.marker)] + self.marker)
            self.gap, self.marker = 0, ""

    def end_line(self, gap: int = 1) -> None:
        """End the line; the next one follows after ``gap`` line ends."""
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        self.gap, self.spaced = max(self.gap, gap), True

    def put(self, lines: list[str]) -> None:
        """Lines that keep their white space."""
        for line in lines:
            self._start()
            self.line.append(line)
            self.end_line()

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


def _columns(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Rows of (cell lines, columns spanned) with the columns aligned; longer cells overhang, none is cut."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for lines, span in row:
            if span == 1:
                widths[at] = max(widths.get(at, 0), min(max(map(len, lines), default=0), WIDEST_COLUMN))
            at += span
    out = []
    for row in rows:
        for n in range(max((len(lines) for lines, _ in row), default=0)):
            line, at = "", 0
            for lines, span in row:
                width = sum(widths.get(c, 0) + 2 for c in range(at, at + span))
                line += (lines[n] if n < len(lines) else "").ljust(width - 2) + "  "
                at += span
            out.append(line.rstrip())
    return out


def _span(cell: Element) -> int:
    value = cell.attributes.get("colspan") or "1"
    return min(max(int(value), 1), 1000) if value.isascii() and value.isdigit() and len(value) < 6 else 1


def render(root: Element) -> str:
    """Text of a tree: an explicit stack of elements to enter and to leave stands in for recursion."""
    flows, tables, lists, preformatted = [Flow()], [], [], 0
    todo: list[tuple[Element | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if preformatted:
                first, *rest = node.split("\n")
                for n, line in enumerate([first, *rest]):
                    if n:
                        flow.end_line(flow.gap + 1 if not flow.line else 1)
                    if line:
                        flow._start()
                        flow.line.append(line)
            else:
                flow.text(node)
            continue
        tag = node.tag
        gap = 2 if tag in PARAGRAPHS else 1 if tag in BLOCKS else 0
        if not leaving:
            if not node.shown():
                continue
            if tag == "br":
                flow.end_line(flow.gap + 1 if not flow.line else 1)
                continue
            in_cell_list = tag in ("ul", "ol") and lists
            if gap and tag != "tr":
                flow.end_line(1 if in_cell_list else gap)
            if tag in ("ul", "ol", "menu"):
                lists.append([0, tag == "ol"])
            elif tag == "li":
                number = lists[-1] if lists else [0, False]
                number[0] += 1
                flow.marker = f"{number[0]}. " if number[1] else "- "
                flow.indent += " " * len(flow.marker)
                node.attributes["indent"] = len(flow.marker)
            elif tag == "pre":
                preformatted += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELLS and tables and tables[-1]:
                flows.append(Flow())
                node.attributes["own"] = True
            todo.append((node, True))
            children = node.children
            if tag == "details" and "open" not in node.attributes:
                children = [c for c in children if isinstance(c, Element) and c.tag == "summary"]
            todo += [(child, False) for child in reversed(children)]
            continue
        if tag in CELLS and node.attributes.get("own") is True:
            tables[-1][-1].append((flows.pop().result(), _span(node)))
        elif tag == "table":
            flow.put(_columns(tables.pop()))
        elif tag == "pre":
            preformatted -= 1
        elif tag in ("ul", "ol", "menu"):
            lists.pop()
            gap = 1 if lists else gap
        if gap and tag != "tr":
            flow.end_line(gap)
        if tag == "li":
            flow.indent = flow.indent[:len(flow.indent) - node.attributes["indent"]]
            flow.marker = ""
    return "\n".join(flows[0].result())


def visible_text(html: str | None) -> str:
    """Rendered text of one page; empty for a null or empty one.

    A tag that the page's end cuts off is dropped with what follows it, as browsers do.
    """
    html = html or ""
    unfinished = TAG_START.search(html, html.rfind(">") + 1)
    builder = TreeBuilder()
    builder.feed(html[:unfinished.start()] if unfinished else html)
    builder.close()
    return render(builder.root)


def page_text(html: Column) -> Column:
    """Rendered text of a column of pages."""
    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype=object)
    return rendered(html)
