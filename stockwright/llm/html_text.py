"""Extract visible text from HTML, laying out blocks, lists and tables like a text browser.

Boilerplate such as menus and footers is not removed. Extraction is a single pass over the pages
with no shuffle, and each task holds one page's tree in memory at a time.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stockwright.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_inline_style,
    parse_visible_tree,
)
from stockwright.llm.rows import encode_utf8

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_INDENTED_TAGS = frozenset(("blockquote", "dd"))
_BLOCK_DISPLAYS = frozenset("block flex grid list-item table table-row".split())
_BULLET = "* "
_CELL_GAP = "  "
# Cap the padding width and cell spans so that a pathological page cannot inflate the output.
# Text beyond these limits is kept but not aligned.
_MAX_ALIGNED_WIDTH = 400
_MAX_SPANS = 100


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or overwrite a ``text`` column with the text extracted from ``html``.

    Null and empty pages produce an empty string, and malformed markup is repaired as in a browser.
    Returns one row per input row. Attributes and inline styles are applied; style sheets are not.
    """

    @arrow_udf("string")
    def render_batch(html: pa.Array) -> pa.Array:
        decoded = (page.as_py().decode(errors="replace") for page in html)
        return pa.array(map(render, decoded), pa.string())

    return pages.withColumn("text", render_batch(encode_utf8("html")))


def render(html: str) -> str:
    """Render a page as text, with blank lines around paragraphs and newlines around other blocks."""
    return "\n".join(_render_lines(parse_visible_tree(html)))


class _LineBuffer:
    """Output buffer that defers line breaks and list markers until text follows them."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = []
        self.indent = self.marker = ""
        self._breaks, self._space = 0, False

    def end_block(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        collapsed = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= collapsed.startswith(" ")
        if stripped := collapsed.strip(" "):
            self._put(stripped)
            self._space = collapsed.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            if line:
                self._put(line)

    def _put(self, text: str) -> None:
        if self._breaks or not self.lines:
            self.lines += [[] for _ in range(self._breaks - 1 if self.lines else 0)]
            self.lines.append([self.marker.ljust(len(self.indent))])
        elif self._space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self._breaks, self._space, self.marker = 0, False, ""


def _render_lines(element: Element) -> list[str]:
    buffer = _LineBuffer()
    _draw(element, buffer, False)
    return ["".join(parts).replace("\xa0", " ").rstrip(" ") for parts in buffer.lines]


def _draw(
    element: Element,
    buffer: _LineBuffer,
    preserve_whitespace: bool,
    bullet: str = _BULLET,
) -> None:
    tag = element.tag
    if tag == "br":
        buffer.break_line()
        return
    style = (
        parse_inline_style(element.attributes) if "style" in element.attributes else {}
    )
    preserve_whitespace |= tag in _PREFORMATTED_TAGS or style.get("white-space") in (
        "pre",
        "pre-wrap",
    )
    breaks = _count_line_breaks(
        tag, style.get("display", ""), is_nested=bool(buffer.indent)
    )
    buffer.end_block(breaks)
    parent_indent = buffer.indent
    if tag == "li" and breaks:
        buffer.marker = buffer.marker.ljust(len(parent_indent)) + bullet
        buffer.indent += " " * len(bullet)
    elif tag in _INDENTED_TAGS:
        buffer.indent += "  "

    children, rows = _split_table(element) if tag == "table" else (element.children, [])
    list_markers = _numbers(element) if tag == "ol" else None
    for index, child in enumerate(children):
        if isinstance(child, Element):
            is_numbered = list_markers and child.tag == "li"
            _draw(
                child,
                buffer,
                preserve_whitespace,
                next(list_markers) if is_numbered else _BULLET,
            )
        elif preserve_whitespace:
            follows_start_tag = tag in _PREFORMATTED_TAGS and index == 0
            buffer.verbatim(child.removeprefix("\n") if follows_start_tag else child)
        else:
            buffer.flow(child)
    for line in _render_table(rows) if rows else ():
        buffer.end_block(1)
        buffer.verbatim(line)

    buffer.indent, buffer.marker = parent_indent, buffer.marker[: len(parent_indent)]
    buffer.end_block(breaks)


def _count_line_breaks(tag: str, display: str, is_nested: bool) -> int:
    if display.startswith("inline"):
        return 0
    if tag in PARAGRAPH_TAGS:
        return 1 if tag in LIST_TAGS and is_nested else 2
    return int(
        tag in BLOCK_TAGS
        or tag in CELL_TAGS
        or tag == "option"
        or display in _BLOCK_DISPLAYS
    )


def _numbers(ordered_list: Element) -> Iterator[str]:
    items = [
        child
        for child in ordered_list.children
        if isinstance(child, Element) and child.tag == "li"
    ]
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = _get_int_attribute(ordered_list, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step


def _split_table(element: Element) -> tuple[list[Element | str], list[list[Element]]]:
    """Split a table into non-cell content, which is rendered above it, and rows of cells."""
    non_cell_nodes, rows, cells = [], [], []
    for child in element.children:
        if isinstance(child, Element) and (
            child.tag in ROW_GROUP_TAGS or child.tag == "tr"
        ):
            child_non_cell_nodes, child_rows = _split_table(child)
            non_cell_nodes += child_non_cell_nodes
            rows += child_rows
        else:
            (
                cells
                if isinstance(child, Element) and child.tag in CELL_TAGS
                else non_cell_nodes
            ).append(child)
    return non_cell_nodes, rows + [cells] if cells else rows


def _render_table(rows: list[list[Element]]) -> Iterator[str]:
    grid = list(_layout_cells(rows))
    widths = defaultdict(int)
    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.span
    ):
        spanned_columns = range(cell.column, cell.column + cell.span)
        required_width = max(map(_display_width, cell.lines)) + len(_CELL_GAP)
        widths[spanned_columns[-1]] += max(
            required_width - sum(widths[column] for column in spanned_columns), 0
        )
    offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=-1) + 1)),
    ]
    for row in grid:
        lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
        line_widths = [0] * len(lines)
        for cell in row:
            cell_width = (
                offsets[cell.column + cell.span] - offsets[cell.column] - len(_CELL_GAP)
            )
            for index, text in enumerate(cell.lines):
                padding = cell_width - _display_width(text)
                left_padding = {"right": padding, "center": padding // 2}.get(
                    cell.align, 0
                )
                start = min(offsets[cell.column] + left_padding, _MAX_ALIGNED_WIDTH)
                gap = _CELL_GAP if line_widths[index] else ""
                lines[index].append(gap.ljust(start - line_widths[index]) + text)
                line_widths[index] += _display_width(lines[index][-1])
        yield from ("".join(parts) or " " for parts in lines)


def _layout_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Yield each row's non-empty cells, skipping columns occupied by an earlier ``rowspan``."""
    rowspan_ends = {}
    for row_index, row in enumerate(rows):
        rowspan_ends = {
            column: end for column, end in rowspan_ends.items() if end > row_index
        }
        row_cells, column = [], 0
        for cell in row:
            while column in rowspan_ends:
                column += 1
            colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_SPANS)
            if (
                rowspan := _get_int_attribute(cell, "rowspan", 1) or len(rows)
            ) > 1 and column < _MAX_SPANS:
                rowspan_ends |= dict.fromkeys(
                    range(column, column + colspan), row_index + rowspan
                )
            align = parse_inline_style(cell.attributes).get(
                "text-align"
            ) or cell.attributes.get("align", "")
            if lines := _render_lines(cell):
                row_cells.append(_Cell(column, colspan, lines, align.lower()))
            column += colspan
        yield row_cells


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    wide_count = sum(
        unicodedata.east_asian_width(character) in "WF" for character in text
    )
    return (
        len(text)
        + wide_count
        - sum(unicodedata.combining(character) > 0 for character in text)
    )


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default
