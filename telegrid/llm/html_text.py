"""Text of web pages as a reader sees it.

A tree of open elements is kept with the end tags that HTML implies.  Hidden elements are
skipped; all other text is laid out: blocks on lines of their own, paragraphs apart, list
items marked and indented, table cells in aligned columns, preformatted text as it stands.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Quotes hold a value only straight after its equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[/!?][^>]*>?|[^<]+|<""", re.S)
_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup; only that of a textarea is shown.
RAW = set("script style textarea title".split())
HIDDEN = set("head script style template noscript title datalist object iframe audio video canvas".split())
# Roots of diagrams and formulas, what is not drawn in them, and elements that hold HTML again.
DRAWN = {"svg", "math"}
NOT_DRAWN = set("annotation annotation-xml clippath defs desc marker metadata mphantom pattern symbol title".split())
HTML_INSIDE = set("foreignobject mi mn mo ms mtext".split())
_PLACED = re.compile(r"(?:^|\s)(?:x|y|dy)\s*=", re.I)
# A head ends at the first other start tag, or at text.
IN_HEAD = set("base head link meta noframes noscript script style template title".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
                h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table ul""".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
# Elements that a start tag closes, and the elements that keep them from being closed.
_CELLS = {"td", "th"}
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
          **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption", "colgroup"}, {"table"}))}
SCOPE = {"table", "td", "th", "caption", "button"}


class _Lines:
    """Text laid out line by line; white space collapses, and margins merge."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.mark = 0, False, 0, ""

    def block(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def add(self, text: str, kept: bool = False) -> None:
        words = text if kept else " ".join(text.split())
        if not words:
            self.space |= bool(text)
            return
        lead = "  " * max(0, self.indent - bool(self.mark)) + self.mark
        if not self.parts:
            self.parts.append(lead)
        elif self.breaks:
            self.parts.append("\n" * self.breaks + lead)
        elif (self.space or text[0].isspace()) and not kept:
            self.parts.append(" ")
        self.parts.append(words.replace("\n", "\n" + "  " * self.indent) if kept and self.indent else words)
        self.breaks, self.mark, self.space = 0, "", not kept and text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns, two blanks apart."""
    rows = [[" ".join(c.split()) for c in row] for row in rows if any(row)]
    widths = [max((len(r[i]) for r in rows if i < len(r)), default=0) for i in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows)


class _Element:
    __slots__ = ("tag", "hidden", "drawn", "apart", "outer", "rows", "count")

    def __init__(self, tag: str, hidden: bool, drawn: bool = False, apart: bool = False):
        self.tag, self.hidden = tag, hidden
        self.drawn, self.apart = drawn, apart  # part of a diagram or formula; stands away from its neighbours
        self.outer: _Lines | None = None  # lines that go on after a table or cell
        self.rows: list[list[str]] = []
        self.count = 0


def _is_hidden(tag: str, attributes: str, drawn: bool) -> bool:
    if tag in HIDDEN or drawn and tag in NOT_DRAWN:
        return True
    if "hidden" not in (low := attributes.lower()) and "none" not in low:
        return False
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    if drawn and (found.get("display") == "none" or found.get("visibility") == "hidden"):
        return True
    return "hidden" in found or bool(_STYLE.search(found.get("style", ""))) or (tag == "input" and found.get("type", "").lower() == "hidden")


class _Page:
    def __init__(self):
        self.lines, self.open = _Lines(), [_Element("", False)]
        self.held: Counter[str] = Counter()  # open elements by tag

    def find(self, tags: set[str], stop: set[str]) -> int:
        if not any(self.held[t] for t in tags):
            return 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                return i
            if self.open[i].tag in stop:
                return 0
        return 0

    def within(self, tag: str) -> _Element | None:
        return self.open[i] if (i := self.find({tag}, set())) else None

    def leave_head(self) -> None:
        while self.open[-1].tag == "head":
            self.close(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in CLOSES:
            self.close(self.find(*CLOSES[tag]))
        if tag in BLOCKS:
            self.close(self.find({"p"}, SCOPE))
        around = self.open[-1]
        drawn = tag in DRAWN or around.drawn and around.tag not in HTML_INSIDE
        apart = drawn and (tag in ("text", "mtd") or around.tag == "mfrac" or tag == "tspan" and bool(_PLACED.search(attributes)))
        e = _Element(tag, around.hidden or _is_hidden(tag, attributes, drawn), drawn, apart)
        if not e.hidden:
            self.lines.space |= apart
            if tag == "br":
                self.lines.breaks, self.lines.space = self.lines.breaks + 1, False
            elif tag in BLOCKS:
                self.lines.block(1 + (tag in SPACED and not (tag in ("ul", "ol") and self.within("li"))))
            if tag in ("ul", "ol", "menu", "blockquote", "dd"):
                self.lines.indent += 1
            elif tag == "li":
                around = self.open[self.find({"ul", "ol", "menu"}, {"table"})]
                around.count += 1
                self.lines.mark = f"{around.count}. " if around.tag == "ol" else "- "
            elif tag == "tr" and (table := self.within("table")):
                table.rows.append([])
            elif tag in ("table", "td", "th", "caption"):
                e.outer, self.lines = self.lines, _Lines()
        if tag not in VOID and not (drawn and attributes.endswith("/")):
            self.open.append(e)
            self.held[tag] += 1

    def field(self, text: str) -> None:
        """The content of a textarea, on lines of its own."""
        if text.strip() and not self.open[-1].hidden:
            self.lines.block(1)
            self.lines.add(html.unescape(text.strip("\r\n")), kept=True)
            self.lines.block(1)

    def close(self, at: int) -> None:
        """Closes the open elements from ``at`` on; 0 closes none."""
        while at and len(self.open) > at:
            e = self.open.pop()
            self.held[e.tag] -= 1
            if e.hidden:
                continue
            self.lines.space |= e.apart
            if e.outer:
                text, self.lines = self.lines.text(), e.outer
                table = self.within("table")
                if e.tag in _CELLS and table:
                    if not table.rows:
                        table.rows.append([])
                    table.rows[-1].append(text)
                else:
                    self.lines.add("\n".join(t for t in (text, _aligned(e.rows)) if t), kept=True)
            if e.tag in ("ul", "ol", "menu", "blockquote", "dd"):
                self.lines.indent -= 1
            if e.tag in BLOCKS or e.tag == "caption":
                self.lines.block(1 + (e.tag in SPACED and not (e.tag in ("ul", "ol") and self.within("li"))))


def page_text(source: str | None) -> str:
    """The visible text of an HTML page; a null or empty page has none.

    Unclosed elements end with the page, stray end tags are ignored, and a ``<`` that
    starts no tag is text.
    """
    page, raw, at = _Page(), "", 0
    source = source or ""
    while at < len(source):
        if raw:  # up to its end tag, all is content
            end = re.compile(rf"</{re.escape(raw)}[\s/>]", re.I).search(source, at)
            stop = end.start() if end else len(source)
            if raw == "textarea":
                page.field(source[at:stop])
            at, raw = stop, ""
            continue
        token = _TOKEN.match(source, at)
        at, text = token.end(), token[0]
        if tag := token[2]:
            tag = tag.lower()
            if token[1]:
                page.close(page.find({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag}))
            else:
                page.start(tag, token[3])
                raw = tag if tag in RAW and page.open[-1].tag == tag else ""
        elif text[0] != "<" or text == "<":
            if text.strip(" \t\r\n\f"):
                page.leave_head()
            if not page.open[-1].hidden:
                page.lines.add(html.unescape(text), kept=page.held["pre"] > 0)
    page.close(1)
    return page.lines.text()


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, which needs ``html``."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([page_text(h.as_py()) for h in batch.column(2)], pa.string())], ["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(render, f"page_id {pages.dtypes[0][1]}, url string, text string")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Visible texts of all pages of the folder."""
    return extract_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
