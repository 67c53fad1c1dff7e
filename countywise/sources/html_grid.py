"""Parse a page's HTML table into a grid of cell rectangles.

Implied end tags and rowspans require stateful parsing, which column expressions cannot do. All
downstream processing runs in Spark, in ``html_tables``. This module is pickled by value for the
executors, so it imports nothing from the package.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from operator import itemgetter

import pyarrow as pa

_PAGE_BATCH_SIZE = 16
# Each rectangle covers rows [top, bottom) and columns [left, right), indexed from 0.
_RECTANGLES_TYPE = pa.list_(
    pa.struct(
        {
            "top": pa.int32(),
            "bottom": pa.int32(),
            "left": pa.int64(),
            "right": pa.int64(),
            "text": pa.string(),
        }
    )
)
GRID_TYPE = pa.struct(
    {
        "header": _RECTANGLES_TYPE,
        "data": _RECTANGLES_TYPE,
        **dict.fromkeys(["header_rows", "body_rows", "data_rows"], pa.int32()),
        "width": pa.int64(),
    }
)

# Matches a comment, raw-text element, tag or declaration, plus the text up to the next one.
_TOKEN_PATTERN = re.compile(
    r"""(?: <!--.*?(?:-->|\Z)
          | <(script|style)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
          | <(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
          | <[!?][^>]*+>?
          | \A
        )((?:[^<]++|<(?![a-z!?]|/[a-z]))*+)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SECTION_TAGS = ("thead", "tbody", "tfoot")
_CELL_TAGS = ("td", "th")
_GRID_TAGS = {
    prefix + tag for prefix in ("", "/") for tag in (*_SECTION_TAGS, "tr", *_CELL_TAGS)
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}
# When end tags are omitted, a new row or cell closes all open elements up to one of these parents.
_ROW_PARENTS = {"table", *_SECTION_TAGS}
_PARENT_TAGS = {"tr": _ROW_PARENTS, **dict.fromkeys(_CELL_TAGS, {"tr", *_ROW_PARENTS})}

Rectangle = tuple[int, int, int, int, str | None]
Tag = tuple[str, str, str]
"""A tag's lowercase name ('/name' for an end tag), attributes and trailing text."""
Cell = tuple[str, str, list[str]]
"""A cell's tag name, attributes and text fragments."""


class _OpenElementStack:
    """Track the open elements within a cell in amortized constant time per tag."""

    def __init__(self) -> None:
        self.hidden = self.in_table = False
        self._stack: list[tuple[str, bool, bool]] = []
        self._counts: Counter[str] = Counter()

    def follow(self, tag: str, attributes: str) -> None:
        if tag.startswith("/"):
            remaining = max(self._counts[tag[1:]] - 1, 0)
            while self._counts[tag[1:]] > remaining:
                self._close()
        elif tag and tag not in _VOID_TAGS:
            while self._stack and self._is_ended_by(tag):
                self._close()
            self._stack.append((tag, self.hidden, self.in_table))
            self._counts[tag] += 1
            self.hidden = self.hidden or _is_hidden(attributes)
            self.in_table = self.in_table or tag == "table"

    def close_all(self) -> None:
        while self._stack:
            self._close()

    def _is_ended_by(self, start_tag: str) -> bool:
        innermost = self._stack[-1][0]
        if start_tag in _PARENT_TAGS:
            return innermost not in _PARENT_TAGS[start_tag]
        return innermost == start_tag and start_tag in ("p", "li")

    def _close(self) -> None:
        tag, self.hidden, self.in_table = self._stack.pop()
        self._counts[tag] -= 1


def read_tables(
    pages: pa.Array, css_class: str, header_only: bool
) -> Iterator[pa.Array]:
    """Yield the pages' grids in order, using small batches to limit memory usage."""
    overrides = {"data": []} if header_only else {}
    for start in range(0, len(pages), _PAGE_BATCH_SIZE):
        batch = pages.slice(start, _PAGE_BATCH_SIZE).to_pylist()
        tables = [read_table(page, css_class) for page in batch]
        yield pa.array([table and table | overrides for table in tables], GRID_TYPE)


def read_table(page: str | None, css_class: str) -> dict | None:
    """Parse the first table with ``css_class`` into a ``GRID_TYPE`` dict, or None if not found."""
    tags = _tags(page or "")
    classes = (
        _get_attribute(attributes, "class")
        for tag, attributes, _ in tags
        if tag == "table"
    )
    if not any(css_class in names.split() for names in classes):
        return None
    header, body, footer = sections = _read_rows(tags)
    rectangles, row_ends = [], []
    for rows in sections:
        _lay_out_section(rows, rectangles, row_ends)
    width = max(row_ends, default=0)
    rectangles += [
        (y, y + 1, end, width, None) for y, end in enumerate(row_ends) if end < width
    ]
    rectangles.sort(key=itemgetter(0))
    header_rects = list(
        takewhile(lambda rectangle: rectangle[0] < len(header), rectangles)
    )
    dimensions = len(header), len(body), len(body) + len(footer), width
    return dict(
        zip(
            GRID_TYPE.names,
            [header_rects, rectangles[len(header_rects) :], *dimensions],
        )
    )


def _tags(page: str) -> Iterator[Tag]:
    for raw_tag, raw_text, tag, attributes, text in _TOKEN_PATTERN.findall(page):
        if "&" in text:
            text = html.unescape(text)
        if raw_tag and raw_tag.lower() != "style":
            text = raw_text + text
        yield tag.lower(), attributes, text


def _read_rows(tags: Iterator[Tag]) -> list[list[list[Cell]]]:
    """Consume the current table's tags and return its visible header, body and footer cells."""
    sections: dict[str, list[list[Cell]]] = {"tbody": []}
    rows, row, texts, open_elements = sections["tbody"], None, [], _OpenElementStack()
    for tag, attributes, text in tags:
        if tag in _GRID_TAGS and not open_elements.in_table:
            # Hidden content is parsed as usual but appended to a throwaway list.
            open_elements.close_all()
            texts = [text]
            is_visible = not (attributes and _is_hidden(attributes))
            if tag == "tr" or (row is None and tag in _CELL_TAGS):
                (rows if is_visible or tag != "tr" else []).append(row := [])
            if tag in _CELL_TAGS:
                (row if is_visible else []).append((tag, attributes, texts))
            elif tag == "/tr":
                row = None
            elif tag in _SECTION_TAGS:
                rows, row = sections.setdefault(tag, []) if is_visible else [], None
            elif tag[1:] in _SECTION_TAGS:
                rows, row = sections["tbody"], None
        elif tag == "/table" and not open_elements.in_table:
            break
        else:
            open_elements.follow(tag, attributes)
            if not open_elements.hidden:
                texts.append(
                    f" {text}" if tag == "br" and not _is_hidden(attributes) else text
                )

    header = sections.get("thead")
    body = sections["tbody"]
    if header is None:
        header = list(
            takewhile(lambda row: all(tag == "th" for tag, _, _ in row), body)
        )
        body = body[len(header) :]
    return [header, body, sections.get("tfoot", [])]


def _lay_out_section(
    rows: list[list[Cell]], rectangles: list[Rectangle], row_ends: list[int]
) -> None:
    """Append a section's cells to ``rectangles`` and each row's end column to ``row_ends``.

    Each cell takes the next free slot in its row. Any rowspans overlapped by its colspan are
    shifted to just after the cell, for that row only.
    """
    # Rowspans from earlier rows, rightmost first: (column, last row, latest rectangle index).
    pending_rowspans: list[tuple[int, int, int]] = []

    def place_next_rowspan() -> int:
        origin_col, last_row, index = pending_rowspans.pop()
        top, _, left, right, text = rectangles[index]
        start = max(origin_col, x)
        if start > x:
            rectangles.append((y, y + 1, x, start, None))
        if start == left:
            rectangles[index] = top, y + 1, left, right, text
        else:
            index = len(rectangles)
            rectangles.append((y, y + 1, start, start + right - left, text))
        if last_row > y:
            next_rowspans.append((origin_col, last_row, index))
        return start + right - left

    for y, cells in enumerate(rows, start=len(row_ends)):
        x, next_rowspans = 0, []
        for _, attributes, texts in cells:
            while pending_rowspans and pending_rowspans[-1][0] <= x:
                x = place_next_rowspan()
            height, width = _parse_spans(attributes) if attributes else (1, 1)
            if height > 1:
                next_rowspans.append((x, y + height - 1, len(rectangles)))
            rectangles.append(
                (y, y + 1, x, x + width, " ".join("".join(texts).split()) or None)
            )
            x += width
        while pending_rowspans:
            x = place_next_rowspan()
        pending_rowspans = sorted(next_rowspans, key=itemgetter(0))[::-1]
        row_ends.append(x)


def _get_attribute(attributes: str, attribute_name: str) -> str:
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == attribute_name:
            return html.unescape("".join(values))
    return ""


def _is_hidden(attributes: str) -> bool:
    return ":" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(_get_attribute(attributes, "style"))
    )


def _parse_spans(attributes: str) -> tuple[int, int]:
    """Return a cell's rowspan and colspan, each defaulting to 1 if not a positive integer.

    Values are truncated to eleven digits. Row and column indexes are 32-bit, so all spans of that
    length or longer are equivalent.
    """
    if "span" not in attributes.lower():
        return 1, 1
    values = [
        _get_attribute(attributes, name).strip().lstrip("0")
        for name in ("rowspan", "colspan")
    ]
    height, width = (int(v[:11]) if v.isascii() and v.isdigit() else 1 for v in values)
    return height, width
