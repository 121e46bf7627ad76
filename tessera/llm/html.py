"""The visible text of web pages, laid out as a reader sees it.

A page's tags are put on a stack of open elements, with the end tags that HTML
lets authors leave out. When an element closes, its text is laid out and handed
to its parent: blocks start new lines, paragraphs leave a blank one, list items
get bullets or numbers, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table

#: Elements whose content is never shown.
HIDDEN = set("head script style template noscript iframe object svg math datalist audio video canvas".split())
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Line breaks around blocks: 2 leaves a blank line.
BREAKS = dict.fromkeys(
    "address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup html legend li main nav optgroup option search section summary tr".split(), 1
) | dict.fromkeys("blockquote h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu caption".split(), 2)
#: What a start tag closes if it is open, and the elements that keep it open.
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": (_CELLS, {"table"}),
    "th": (_CELLS, {"table"}),
    "tr": (_ROWS, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (_ROWS | {"tbody", "thead", "tfoot", "caption"}, {"table"})),
}
#: What may stand in a head; anything else, and any text, ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
#: Most columns that one cell may span.
MAX_SPAN = 1000
#: Elements in which a tag that ends in a slash has no content, and the one that holds HTML again.
FOREIGN, EMBEDDED = {"svg", "math"}, {"foreignobject"}
#: Nested lists are indented up to this depth.
INDENTED = 20

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+>?", re.S
)
#: What the attributes of every hidden element hold somewhere.
_CLUE = re.compile(r"hidden|none|collapse", re.I)
_UNSEEN = re.compile(r"(?:^|;)\s*+(?:display\s*+:\s*+none|visibility\s*+:\s*+(?:hidden|collapse))\b", re.I)
_ATTRIBUTE = re.compile(r"([^\s/][^\s/=]*+)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|\S*+))?")
_SPAN = re.compile(r"(?<![^\s\"'/])colspan\s*+=\s*+[\"']?\s*+(\d{1,9})", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def self_closed(attributes: str) -> bool:
    """Whether a start tag ends in a slash that is not part of an attribute's value."""
    return attributes.endswith("/") and all(a.end() < len(attributes) for a in _ATTRIBUTE.finditer(attributes))


def hides(attributes: str) -> bool:
    """Whether a start tag's attributes hide its element: by name, or by what its style says."""
    if not _CLUE.search(attributes):
        return False
    values = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value)  # a repeated attribute is ignored
    return "hidden" in values or bool(_UNSEEN.search(unescape(values.get("style", "").strip("\"'"))))


class Element:
    """An open element: ``parts`` are texts and, as numbers, the line breaks wanted between them."""

    __slots__ = ("tag", "shown", "pre", "parts", "rows", "count", "span")

    def __init__(self, tag: str, shown: bool, pre: bool):
        self.tag, self.shown, self.pre = tag, shown, pre
        self.parts: list[str | int] = []
        self.rows: list[list[str]] = []
        self.count = 0
        self.span = 1  # columns that a cell takes


def laid_out(parts: list[str | int]) -> str:
    """Join texts, with the most breaks wanted between two of them and none at the ends."""
    out, breaks = [], 0
    for part in parts:
        if isinstance(part, int):
            breaks = max(breaks, part)
        elif part.strip(" ") or (part and out and not breaks):
            if breaks and out:
                # A line break at the end of a block shows nothing.
                out[-1] = out[-1].rstrip(" ") if out[-1] != "\n" else ""
                out.append("\n" * breaks)
            if breaks or not out:
                part = part.removeprefix(" ")
            elif out[-1].endswith((" ", "\n")) and part.startswith(" "):
                part = part[1:]
            out.append(part)
            breaks = 0
    return "".join(out).rstrip(" ")


def _table(rows: list[list[str]]) -> str:
    """Rows of cells in columns as wide as their widest cell."""
    widths = [max(len(c) for c in column) for column in zip(*(r + [""] * (max(map(len, rows)) - len(r)) for r in rows))]
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows)


def visible_text(page: str) -> str:
    """The text a reader of the page sees."""
    open_elements = [Element("", True, False)]
    depths = defaultdict(list)  # of the open elements, by tag

    def innermost(tags: set[str]) -> int:
        """Depth of the innermost open element with one of the tags, or 0."""
        return max((depths[t][-1] for t in tags if depths[t]), default=0)

    def close() -> None:
        e = open_elements.pop()
        depths[e.tag].pop()
        if not e.shown:
            return
        parent = open_elements[-1]
        breaks = BREAKS.get(e.tag, 0)
        if e.tag in _CELLS:
            row = next((x for x in reversed(open_elements) if x.tag in ("tr", "table")), parent)
            row.rows = row.rows or [[]]
            row.rows[-1] += [" ".join(laid_out(e.parts).split()), *[""] * (e.span - 1)]
        elif e.tag == "tr" and e.rows:
            table = next((x for x in reversed(open_elements) if x.tag == "table"), None)
            if table:
                table.rows.append(e.rows[0])
            else:
                parent.parts += [1, "  ".join(e.rows[0]), 1]
        elif e.tag == "table":
            parent.parts += [2, *e.parts, 1, *([_table(e.rows)] if any(map(any, e.rows)) else []), 2]
        elif e.tag == "li":
            parent.count += 1
            mark = f"{parent.count}. " if parent.tag == "ol" else "- "
            if sum(x.tag == "li" for x in open_elements[-2 * INDENTED :]) < INDENTED:
                text = laid_out(e.parts).replace("\n", "\n" + " " * len(mark))
                parent.parts += [1, mark + text, 1] if text else [1]
            else:
                parent.parts += [1, mark, *e.parts, 1]
        else:
            if breaks and e.tag in ("ul", "ol", "menu") and any(x.tag == "li" for x in open_elements[-3:]):
                breaks = 1
            parent.parts += [breaks, *e.parts, breaks] if breaks else e.parts

    def add(text: str) -> None:
        if open_elements[-1].tag == "head" and text.strip():
            close()
        e = open_elements[-1]
        if text and e.shown:
            text = unescape(text) if "&" in text else text
            e.parts.append(text if e.pre else _SPACE.sub(" ", text))

    at, tag = 0, _TAG.search(page)
    while tag:
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name and not tag[1] and name not in IN_HEAD and open_elements[-1].tag == "head":
            close()
        if tag[1]:
            depth = innermost({name})
            while depth and len(open_elements) > depth:
                close()
        elif name == "br":
            add_to = open_elements[-1]
            if add_to.shown:
                add_to.parts.append("\n")
        elif name in VOID:
            open_elements[-1].parts.append(BREAKS.get(name, 0))
        elif name and (name in FOREIGN or innermost(FOREIGN) > innermost(EMBEDDED)) and self_closed(tag[3]):
            pass
        elif name:
            ends, keep = IMPLIED.get(name, (None, None))
            if ends is None and name in BREAKS:
                ends, keep = {"p"}, {"table", "td", "th", "li", "button", "object"}
            if ends:
                kept = innermost(keep)
                while (depth := innermost(ends)) > kept:
                    while len(open_elements) > depth:
                        close()
            above = open_elements[-1]
            shown = above.shown and name not in HIDDEN and not hides(tag[3])
            if name in RAW:
                end = re.compile(rf"</{name}\s*>|\Z", re.I).search(page, at)
                if shown and name != "title":
                    add(page[at : end.start()])
                at = end.end()
            else:
                depths[name].append(len(open_elements))
                open_elements.append(Element(name, shown, above.pre or name == "pre"))
                if name in _CELLS and (span := _SPAN.search(tag[3])):
                    open_elements[-1].span = min(max(int(span[1]), 1), MAX_SPAN)
        tag = _TAG.search(page, at)
    add(page[at:])
    while len(open_elements) > 1:
        close()
    return laid_out(open_elements[0].parts)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible ``text`` of ``html``; a column ``text`` is replaced.

    Null html gives a null text, a page without visible text an empty one, and an
    empty table an empty result. Text without tags is kept with its white space
    collapsed; a tag that is never closed ends the page. Rows are independent, and
    pages of any length are read whole, in time about in proportion to it.
    """

    @F.pandas_udf("string")
    def render(html: pd.Series) -> pd.Series:
        return html.map(visible_text, na_action="ignore")

    return pages.withColumn("text", render(F.col("html").cast("string")))


def extract_all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, base_dir, "pages")).select("page_id", "url", "text")
