"""The visible text of web pages, laid out as a reader sees it.

A tolerant tree builder closes the tags that HTML lets authors leave out.  The
tree is then laid out from the innermost elements outwards: paragraphs stand
apart, list items have their marks and indents, preformatted text keeps its
spaces, and table cells line up in columns.  Scripts, styles and whatever the
page hides stay out.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from badgelog.llm.rows import map_rows

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
BLANKS = re.compile(r"[ \t\n\r\f]+")
BREAK = "\x0b"       # a line break within running text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe noembed noframes xmp".split())
HIDDEN = frozenset("script style noscript template title iframe noembed noframes head datalist "
                   "audio video canvas object annotation annotation-xml".split())
#: Parts of a drawing that are not drawn.
UNDRAWN = frozenset("title desc metadata".split())
#: All that may stand in a head; anything else ends it.
HEAD = frozenset("head title base link meta style script noscript template basefont bgsound noframes".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main address li dt dd form details summary "
    "figcaption legend caption center dir menu option".split())
#: An opening tag ends the open elements in its first set, up to the nearest one in its second.
LISTS, TABLE = frozenset(("ul", "ol", "menu", "dir")), frozenset(("table",))
CLOSES = {
    "li": (frozenset(("li",)), LISTS),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "td": (frozenset(("td", "th")), TABLE),
    "th": (frozenset(("td", "th")), TABLE),
    "tr": (frozenset(("tr", "caption", "colgroup")), TABLE),
    "body": (frozenset(("head",)), frozenset()),
} | {name: (frozenset(("thead", "tbody", "tfoot", "tr", "caption", "colgroup")), TABLE) for name in ("thead", "tbody", "tfoot")}
#: Where an open paragraph is out of reach.
FENCES = frozenset("td th table li button caption blockquote div section article".split())
WIDEST = 80          # a cell wider than this does not widen its column


class Cell(NamedTuple):
    """Lines of a table cell, and how many columns and rows it takes."""
    lines: list[str]
    across: int = 1
    down: int = 1


@dataclass(slots=True, eq=False)
class Element:
    name: str
    hidden: bool = False
    start: int = 1
    parent: Element | None = None
    children: list[Element | str] = field(default_factory=list)
    #: After layout: running text, or lines, or the rows of a table part, or a cell's lines.
    text: str | None = None
    lines: list[str] | None = None
    rows: list[list[Cell]] | None = None
    #: Columns and rows that a cell takes.
    across: int = 1
    down: int = 1


def _element(name: str, attributes: str) -> Element:
    made = Element(name, hidden=name in HIDDEN)
    if attributes and not attributes.isspace():
        own = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        made.hidden |= "hidden" in own or bool(HIDING_STYLE.search(own.get("style", "")))
        if name == "ol" and re.fullmatch(r"-?[0-9]{1,9}", own.get("start", "")):
            made.start = int(own["start"])
        if name in ("td", "th"):
            taken = lambda key, most: min(int(own[key]), most) if re.fullmatch(r"[0-9]{1,9}", own.get(key, "")) else 1
            made.across, made.down = taken("colspan", 1000) or 1, taken("rowspan", 65534)
    return made


def parse(page: str) -> list[Element]:
    """All elements in the order in which they open; the first is the page itself."""
    root = here = Element("html")
    elements, open_names = [root], {"html": 1}
    at, last = 0, page.rfind(">") + 1

    def close(to: Element) -> None:
        """End the open elements up to and with ``to``."""
        nonlocal here
        while True:
            done, here = here, here.parent
            open_names[done.name] -= 1
            if done is to:
                return

    def close_nearest(names: frozenset[str], fences: frozenset[str]) -> None:
        if any(open_names.get(n) for n in names):
            found, node = None, here
            while node is not root and node.name not in fences:
                found = node if node.name in names else found
                node = node.parent
            if found:
                close(found)

    def put(text: str) -> None:
        if here.name == "head" and not text.isspace():
            close(here)
        here.children.append(text)

    while at < last:
        tag = TAG.search(page, at, last)
        if not tag:
            break
        if tag.start() > at:
            put(page[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            if open_names.get(name) and name != "html":
                node = here
                while node.name != name and not (node.name == "table" and name not in ("body", "table")):
                    node = node.parent
                if node.name == name and node is not root:
                    close(node)
            continue
        if name == "html":
            continue
        if name in CLOSES:
            close_nearest(*CLOSES[name])
        if name not in HEAD and open_names.get("head"):
            close_nearest(frozenset(("head",)), frozenset())
        if name in BLOCKS and name not in ("option", "html", "body"):
            close_nearest(frozenset(("p",)), FENCES)
        made = _element(name, tag["attributes"])
        made.hidden |= name in UNDRAWN and bool(open_names.get("svg"))
        made.parent = here
        here.children.append(made)
        elements.append(made)
        if (open_names.get("svg") or open_names.get("math")) and tag["attributes"].endswith("/"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.IGNORECASE).search(page, at)
            made.children.append(page[at:end.start() if end else len(page)])
            at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
        elif name not in VOID:
            here = made
            open_names[name] = open_names.get(name, 0) + 1
    if at < len(page):
        put(page[at:])
    return elements


def _paragraph(text: str) -> list[str]:
    return [BLANKS.sub(" ", line).strip(" ") for line in text.split(BREAK)]


def _flow(element: Element) -> tuple[str | None, list[str]]:
    """Children one after another: running text if all of them are, else lines."""
    running, lines, apart = [], [], False

    def put(more: list[str], spaced: bool) -> None:
        nonlocal apart
        while more and not more[-1]:
            more = more[:-1]
        if more:
            if lines and (apart or spaced):
                lines.append("")
            lines.extend(more)
            apart = spaced

    def flush() -> None:
        text = "".join(running)
        running.clear()
        if text and not text.isspace():
            put(_paragraph(text), False)

    blocks = False
    for child in element.children:
        if isinstance(child, str):
            running.append(html.unescape(child).replace(BREAK, " ") if "&" in child or BREAK in child else child)
        elif child.hidden:
            continue
        elif child.text is not None:
            running.append(child.text)
        else:
            flush()
            blocks = True
            put(child.lines if child.lines is not None else _table(child.rows or []),
                child.name in SPACED and not (child.name in LISTS and element.name == "li"))
    if not blocks:
        return "".join(running), []
    flush()
    return None, lines


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """The column at which each cell stands: past those before it and those that reach down from rows above."""
    placed, covered = [], {}                    # covered: columns and how many more rows are taken there
    for row in rows:
        at, places, below = 0, [], {c: n - 1 for c, n in covered.items() if n > 1}
        for cell in row:
            while at in covered:
                at += 1
            places.append((at, cell))
            if cell.down > 1:
                below |= dict.fromkeys(range(at, at + cell.across), cell.down - 1)
            at += cell.across
        placed.append(places)
        covered = below
    return placed


def _table(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells as lines, with the cells of a column under one another.

    A cell that reaches over several columns takes their width, and one that
    reaches down leaves its place free in the rows below.
    """
    placed = _placed(rows)
    columns = sorted({at for row in placed for at, _ in row})
    widths = [0] * len(columns)
    spans = [[(bisect_left(columns, at), bisect_left(columns, at + cell.across), cell.lines) for at, cell in row]
             for row in placed]
    width = lambda first, end: sum(widths[first:end]) + 2 * (end - first - 1)
    for first, end, lines in sorted((s for row in spans for s in row), key=lambda s: s[1] - s[0]):
        longest = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
        widths[end - 1] += max(0, longest - width(first, end))
    out = []
    for row in spans:
        for n in range(max((len(lines) for _, _, lines in row), default=0)):
            parts, at = [], 0
            for first, end, lines in row:
                parts += [" " * w for w in widths[at:first]]
                parts.append((lines[n] if n < len(lines) else "").ljust(width(first, end)))
                at = end
            out.append("  ".join(parts).rstrip())
    return out


def _part(rows: list[list[Cell]]) -> list[list[Cell]]:
    """Rows of one part of a table, beyond which no cell reaches; 0 stands for all of its rows."""
    return [[cell._replace(down=min(cell.down or len(rows), len(rows) - i)) for cell in row] for i, row in enumerate(rows)]


def _rows(element: Element) -> list[list[Cell]]:
    """Rows of a table or of a part of it; what stands outside of rows is a row of its own."""
    done, rows = [], []
    for child in element.children:
        if isinstance(child, str):
            if not child.isspace():
                rows.append([Cell(_paragraph(html.unescape(child)))])
        elif not child.hidden:
            if child.name in ("thead", "tbody", "tfoot"):
                done, rows = done + _part(rows) + (child.rows or []), []
            elif child.rows is not None and child.name != "table":
                rows += child.rows
            elif child.text is None or child.text.strip():
                rows.append([Cell(child.lines if child.text is None else _paragraph(child.text))])
    return done + _part(rows)


def _lay_out(element: Element) -> None:
    name = element.name
    if name in ("br", "hr"):
        element.text, element.lines = (BREAK, None) if name == "br" else (None, [])
    elif name in ("table", "thead", "tbody", "tfoot"):
        element.rows = _rows(element)
        if name == "table":
            element.lines = _table(element.rows)
    elif name == "tr":
        cells = [c for c in element.children if not isinstance(c, str) and not c.hidden]
        loose = "".join(html.unescape(c) for c in element.children if isinstance(c, str)).strip()
        element.rows = [[Cell(c.lines if c.text is None else _paragraph(c.text), c.across, c.down) for c in cells]
                        + [Cell(_paragraph(loose))] * bool(loose)]
    elif name == "pre":
        text, lines = _flow(element)
        if text is not None:
            lines = text.replace(BREAK, "\n").replace("\r\n", "\n").split("\n")
            lines = [line.rstrip() for line in lines[not lines[0]:]]
        element.lines = lines
    elif name in ("ul", "ol", "menu", "dir"):
        number, items = element.start, []
        for child in element.children:
            if isinstance(child, str):
                items += _paragraph(html.unescape(child)) if not child.isspace() else []
            elif not child.hidden:
                lines = child.lines if child.text is None else _paragraph(child.text)
                if child.name == "li":
                    mark = f"{number}. " if name == "ol" else "- "
                    number += 1
                    lines = [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(lines or [""])]
                items += lines or []
        element.lines = items
    else:
        element.text, lines = _flow(element)
        if element.text is None:
            element.lines = lines
        elif name in BLOCKS or name in ("td", "th", "text"):
            element.lines = _paragraph(element.text) if element.text.strip() else []
            element.text = None
    element.children = []


def visible_text(page: str | None) -> str:
    """The text that a page shows; empty for a null or empty page.

    Elements are laid out in reverse order, so each finds its children done, and
    deep nesting needs no recursion.
    """
    if not page:
        return ""
    elements = parse(page)
    for element in reversed(elements):
        if not element.hidden:
            _lay_out(element)
    root = elements[0]
    return "\n".join(root.lines or []).strip("\n")


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, text (the visible text) and n_lines of every row of ``pages`` (page_id, html).

    A null or empty page has no text and no lines.  Equal rows give equal results, each its own.
    """
    def texts(batches):
        for batch in batches:
            found = [visible_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "text": found,
                                "n_lines": [t.count("\n") + 1 if t else 0 for t in found]})

    return map_rows(pages.select("page_id", "html"), texts, "text string, n_lines long", "page_id")
