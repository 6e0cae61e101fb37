"""HTML element text extraction, the per-row helper behind the HTML jobs.

Pages are parsed with the standard library's tokenizer into a light tree that
follows the HTML5 tree builder where it matters for saved pages: void
elements never hold children, an open <p> is closed by a block start tag or
by its parent's end tag, <li>/<dd>/<dt> close their open siblings, end tags
close nothing outside their table cell, stray ones are ignored, and
script/style contents are text, not markup.
Character references are decoded. Classes match whole whitespace-separated
tokens, so 'timeline' is not 'time'.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID_ELEMENTS = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Start tags that close an open p element.
CLOSES_P = frozenset(("address article aside blockquote center details dialog dir div dl fieldset "
                      "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu "
                      "nav ol p pre section summary table ul dd dt").split())
# Start tags that close open siblings: which ones, and the ancestors that the search stops at.
CLOSES_SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")), "dd": (("dd", "dt"), ("dl",)), "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
    "tbody": (("thead", "tbody", "tfoot"), ("table",)), "tfoot": (("thead", "tbody", "tfoot"), ("table",)),
    "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select",)),
}
# Elements that hold text only, whatever it looks like.
TEXT_ONLY = ("title", "textarea", "iframe", "noembed", "noframes", "xmp")
SCOPE_BOUNDARIES = frozenset("html body table td th caption button object template marquee applet".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
TABLE_PARTS = frozenset("table caption colgroup tbody thead tfoot tr td th".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# The end tag of any other inline element does not reach past these.
BLOCKS = CLOSES_P | SCOPE_BOUNDARIES | TABLE_PARTS


class Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: tuple[str, ...], parent: "Node | None"):
        self.tag, self.classes, self.children, self.parent = tag, classes, [], parent

    def elements(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if not isinstance(c, str)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if not isinstance(c, str)]))

    def first_with_class(self, cls: str) -> "Node | None":
        for node in self.elements():
            if cls in node.classes:
                return node
        return None


def _ordered_text(node: Node) -> str:
    out: list[str] = []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", (), None)
        self.stack: list[Node] = [self.root]

    def _open(self, tag: str) -> int:
        """Index of the nearest open `tag` within scope, or -1."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in SCOPE_BOUNDARIES:
                return -1
        return -1

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _close_sibling(self, tags: tuple[str, ...], stop: tuple[str, ...]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in stop:
                return
            if self.stack[i].tag in tags:
                # The outermost one below the boundary: an optgroup closes with the options in it.
                while i > 1 and self.stack[i - 1].tag in tags:
                    i -= 1
                return self._close_to(i)

    def handle_starttag(self, tag, attrs):
        if self.stack[-1].tag in TEXT_ONLY:
            return self.handle_data(self.get_starttag_text())
        if tag in CLOSES_P:
            i = self._open("p")
            if i > 0:
                self._close_to(i)
        if tag in CLOSES_SIBLINGS:
            self._close_sibling(*CLOSES_SIBLINGS[tag])
        classes: tuple[str, ...] = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
                break
        parent = self.stack[-1]
        node = Node(tag, classes, parent)
        parent.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # A slash closes no element: only void elements have no content.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.stack[-1].tag in TEXT_ONLY and tag != self.stack[-1].tag:
            return self.handle_data(f"</{tag}>")
        closed = HEADINGS if tag in HEADINGS else (tag,)
        if tag in TABLE_PARTS:
            stop = ("table", "template")
        elif tag == "li":
            stop = SCOPE_BOUNDARIES | {"ul", "ol"}
        else:
            stop = SCOPE_BOUNDARIES if tag in BLOCKS or tag in FORMATTING else BLOCKS
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in closed:
                return self._close_to(i)
            if self.stack[i].tag in stop:
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def element_text(node: Node | None) -> str | None:
    """All descendant text, outer whitespace (str.isspace) removed; None if no node."""
    return None if node is None else _ordered_text(node).strip()


def first_class_text(html: str | None, cls: str) -> str | None:
    if html is None:
        return None
    return element_text(parse_html(html).first_with_class(cls))


def records(html: str | None, record_tag: str, record_class: str, fields: list[str]) -> list[list]:
    """For each `record_tag` element with class `record_class` (document
    order), the text of the first descendant carrying each field class."""
    if html is None:
        return []
    out = []
    for node in parse_html(html).elements():
        if node.tag == record_tag and record_class in node.classes:
            out.append([element_text(node.first_with_class(f)) for f in fields])
    return out


def html_class_text(html: Column | str, cls: str) -> Column:
    """Column: text of the first element with class `cls` in each HTML document."""

    @F.pandas_udf(StringType())
    def _extract(docs: pd.Series) -> pd.Series:
        return docs.map(lambda d: first_class_text(d, cls) if isinstance(d, str) else None)

    return _extract(F.col(html) if isinstance(html, str) else html)
