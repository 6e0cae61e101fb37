"""Visible text of web pages, laid out as a reader sees it.

Elements are opened and closed as the page is read, with the tags that HTML
lets authors leave out, and each part is laid out when it closes: paragraphs and
headings stand apart, list items carry their marker and indent, table cells
line up in columns, and preformatted text keeps its spaces. Text that a browser
does not show (scripts, the head, hidden elements) is left out.

A null page gives null, and one without visible text an empty string. Repeated
rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER_SHOWN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "datalist", "select", "audio", "video", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "details", "dialog", "div", "dd", "dt", "fieldset", "figcaption", "footer",
                   "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "caption", "center", "menu"}
# An opening tag closes these open elements, but none outside the last of the bounds.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, set()),
}
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
CELL_EDGE = {"td", "th", "caption", "table"}
TABLE_PARTS = CELL_EDGE | {"tr", "thead", "tbody", "tfoot"}
NO_BOX = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
LINE, GAP = 1, 2


class Element:
    """An open element; `out` collects text and breaks, shared with the parent unless it is laid out on its own."""

    def __init__(self, tag: str, parent: Element | None, gone: bool = False, visible: bool = True):
        # What is gone takes its content along; in what is only invisible, an element may be visible again.
        self.tag, self.gone, self.visible = tag, gone, visible
        self.own = parent is None or tag in ("li", "dd", "td", "th", "table", "blockquote")
        self.out: list[str | int] = [] if self.own else parent.out
        self.rows: list[list[str]] = []
        self.items = 0
        self.keep_space = tag == "pre" or parent is not None and parent.keep_space


def lay_out(parts: list[str | int]) -> str:
    """Join text and breaks: one line end for LINE, an empty line for GAP, none at the edges."""
    text, pending = [], 0
    for part in parts:
        if isinstance(part, int):
            pending = max(pending, part)
            if text:
                text[-1] = text[-1].rstrip(" ")
        elif part.strip(" ") or text and not pending:
            if pending and text:
                text.append("\n" * pending)
            fresh = pending or not text or text[-1][-1:] in (" ", "\n")
            text.append(part[1:] if fresh and part[:1] == " " and part[1:2] != " " else part)
            pending = 0
    return "".join(text).rstrip()


def align(rows: list[list[str]]) -> str:
    """Rows of cells with the columns padded to equal width."""
    widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows)


class PageText(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", None)
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self.close_last()
        if tag in BLOCKS:
            self.close_until({"p"}, CELL_EDGE | {"button"})
        if tag in CLOSES:
            self.close_until(*CLOSES[tag])
        if tag in ("td", "th") and not any(e.tag == "tr" for e in self.inside_table()):
            self.handle_starttag("tr", [])
        parent = self.open[-1]
        if tag == "br":
            parent.out.append("\n" if parent.visible and not parent.gone else "")
        elif tag in BLOCKS and not parent.gone:
            parent.out.append(self.space_around(tag))
        if tag in VOID:
            return
        values = dict(attrs)
        style = values.get("style") or ""
        gone = parent.gone or tag in NEVER_SHOWN or "hidden" in values or bool(NO_BOX.search(style))
        stated = VISIBILITY.findall(style)
        self.open.append(Element(tag, parent, gone, stated[-1].lower() == "visible" if stated else parent.visible))
        if tag == "ol" and re.fullmatch(r"-?\d{1,9}", values.get("start") or ""):
            self.open[-1].items = int(values["start"]) - 1

    def handle_endtag(self, tag: str) -> None:
        self.close_until({tag}, {"table"} if tag in TABLE_PARTS - {"table"} else set() if tag == "table" else CELL_EDGE)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_last()
        top = self.open[-1]
        if top.tag in TABLE_PARTS - {"td", "th", "caption"}:
            if not data.strip():
                return
            # Text outside the cells is shown before the table.
            tables = [depth for depth, element in enumerate(self.open) if element.tag == "table"]
            top = self.open[tables[-1] - 1] if tables else top
        if top.visible and not top.gone:
            top.out.append(data.strip("\n") if top.keep_space else re.sub(r"[ \t\n\r\f]+", " ", data))

    def space_around(self, tag: str) -> int:
        """Lists inside lists follow their item without an empty line."""
        nested = tag in ("ul", "ol") and any(e.tag == "li" for e in self.open)
        return GAP if tag in SPACED and not nested else LINE

    def inside_table(self) -> Iterator[Element]:
        for element in reversed(self.open):
            if element.tag == "table":
                return
            yield element

    def close_until(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost open element with one of the tags, and all inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.close_last()
                return
            if self.open[depth].tag in bounds:
                return

    def finish(self) -> None:
        """Take in what the parser still holds and close all elements."""
        super().close()
        while len(self.open) > 1:
            self.close_last()

    def close_last(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        if element.gone:
            return
        if element.tag in ("td", "th"):
            row = next((e for e in self.inside_table() if e.tag == "tr"), parent)
            row.rows.append([" ".join(lay_out(element.out).split())])
        elif element.tag == "tr":
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            cells = [cell for row in element.rows for cell in row]
            if table:
                table.rows.append(cells)
            else:
                parent.out += [LINE, "  ".join(cells), LINE]
        elif element.own:
            text = lay_out(element.out)
            if element.tag == "table":
                text = "\n".join(filter(None, [text, align([r for r in element.rows if any(r)])]))
            marker = "  "
            if element.tag == "li":
                of = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), parent)
                of.items += 1
                marker = f"{of.items}. " if of.tag == "ol" else "- "
            if element.tag != "table":
                text = marker + text.replace("\n", "\n" + " " * len(marker)) if text else ""
            parent.out += [self.space_around(element.tag) if element.tag == "table" else "", text] if text else []
        if element.tag in BLOCKS:
            parent.out.append(self.space_around(element.tag))


def page_text(html: str) -> str:
    page = PageText()
    page.feed(html)
    page.finish()
    return lay_out(page.root.out)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            texts = [None if html.as_py() is None else page_text(html.as_py()) for html in part["html"]]
            yield pa.record_batch({"page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of `pages`."""
    narrow = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return narrow.mapInArrow(_render, "page_id long, url string, text string")
