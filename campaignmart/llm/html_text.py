"""Extract the visible text of web pages, laid out as in a text browser.

Paragraphs and headings are separated by a blank line, and other blocks start a new line. List items get a marker and a
hanging indent, and table cells are padded into columns. Boilerplate is not removed.
"""

import re
from collections import defaultdict
from itertools import zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from campaignmart.llm.batches import to_strings, with_computed_columns
from campaignmart.llm.html_tree import (
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    Element,
    build_tree,
)

BULLET = "- "
QUOTE_INDENT = "  "
COLUMN_GAP = 2

# A wider cell is not truncated. It shifts the rest of its row to the right instead of widening the whole column.
MAX_COLUMN_WIDTH = 120

# The maximum colspan allowed by the HTML standard.
MAX_COLUMN_SPAN = 1000

_SPACES = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*([-+]?[0-9]{1,9})")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the visible text of each full page, without a shuffle.

    Excludes scripts, styles, comments, the head, and anything hidden by the ``hidden`` attribute, an inline style or an
    earlier style rule for a single tag, class or id. A null or empty page gives an empty string, and malformed markup
    is repaired, never rejected. Rows are rendered independently, so duplicates are preserved and empty input gives
    empty output.
    """
    return with_computed_columns(
        pages, lambda batch: [list(map(render, to_strings(batch)))], "text string", html
    )


def render(html: str) -> str:
    """Return the visible text of one page."""
    return "\n".join(_render_lines(build_tree(html)))


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _TextFlow:
    """Accumulates inline content and blocks into lines of text."""

    def __init__(self, in_list: bool):
        self.lines: list[str] = []
        self._in_list = in_list
        self._line: list[str] = []
        self._wants_gap = False
        self._number: int | None = None
        self._step = 1

    def add_children(self, parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child, parent.keeps_spaces)
            elif child.tag == "br":
                self.end_line(even_if_empty=True)
            elif child.is_block or child.tag in (
                "caption",
                "option",
                "table",
                "textarea",
            ):
                self._add_block(child)
            else:
                self.add_children(child)

    def end_line(self, even_if_empty: bool = False) -> None:
        if self._line or even_if_empty:
            line = "".join(self._line).rstrip(" ")
            self._line.clear()
            self._add_lines([line])

    def _add_text(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line(even_if_empty=True)
        else:
            if "  " in text or not text.isprintable():
                text = _SPACES.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_block(self, block: Element) -> None:
        has_margin = block.tag in PARAGRAPHS and not (
            self._in_list and block.tag in LISTS
        )
        self.end_line()
        self._wants_gap |= has_margin
        if block.tag == "table":
            self._add_lines(_render_table(block))
        elif block.tag == "li":
            self._add_lines(
                _apply_hanging_indent(
                    self._marker(block), _render_lines(block, in_list=True)
                )
            )
        elif block.tag in ("blockquote", "dd"):
            self._add_lines(_apply_hanging_indent(QUOTE_INDENT, _render_lines(block)))
        elif block.tag in LISTS:
            self._add_list(block)
        else:
            self.add_children(block)
        self.end_line()
        self._wants_gap |= has_margin

    def _add_list(self, list_element: Element) -> None:
        outer_numbering = self._number, self._step
        self._number, self._step = None, (
            -1 if "reversed" in list_element.attributes else 1
        )
        if list_element.tag == "ol":
            n_items = sum(
                isinstance(child, Element) and child.tag == "li"
                for child in list_element.children
            )
            self._number = _parse_int_attribute(
                list_element, "start", n_items if self._step < 0 else 1
            )
        self.add_children(list_element)
        self._number, self._step = outer_numbering

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return BULLET
        number = _parse_int_attribute(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _add_lines(self, lines: list[str]) -> None:
        if any(lines):
            if self._wants_gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self._wants_gap = False
        if self.lines or any(lines):
            self.lines += lines


def _render_lines(element: Element, in_list: bool = False) -> list[str]:
    """Render an element's content as lines, without leading or trailing blank lines."""
    flow = _TextFlow(in_list)
    flow.add_children(element)
    flow.end_line()
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(marker) if i else marker) + line
        for i, line in enumerate(lines)
    ]


def _render_table(table: Element) -> list[str]:
    """Render a table as aligned rows. As in browsers, the caption and any content outside cells come first."""
    non_cell_content = Element("")

    def extract_children(parent: Element, tags) -> list[Element]:
        matched = []
        for child in parent.children:
            (
                matched
                if isinstance(child, Element) and child.tag in tags
                else non_cell_content.children
            ).append(child)
        return matched

    parts = sorted(
        extract_children(table, {"tr", *ROW_GROUPS}),
        key=lambda part: (part.tag == "tfoot") - (part.tag == "thead"),
    )
    rows = [
        row
        for part in parts
        for row in ([part] if part.tag == "tr" else extract_children(part, {"tr"}))
    ]
    grid = _place_cells([extract_children(row, CELLS) for row in rows])
    starts = _column_starts(grid)
    lines = _render_lines(non_cell_content)
    for cells in grid:
        for texts in zip_longest(*(cell.lines for cell in cells)):
            segments, width = [], 0
            for cell, text in zip(cells, texts, strict=True):
                if text:
                    padding = max(
                        starts[cell.column] - width, COLUMN_GAP if segments else 0
                    )
                    segments.append(" " * padding + text)
                    width += padding + _display_width(text)
            if segments:
                lines.append("".join(segments))
    return lines


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell to the first column not occupied by an earlier cell's colspan or rowspan."""
    grid, occupied_until = [], {}
    for row, cells in enumerate(rows):
        grid_row, column = [], 0
        for cell in cells:
            while occupied_until.get(column, 0) > row:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1) or len(rows)) > 1:
                occupied_until |= dict.fromkeys(
                    range(column, min(column + colspan, MAX_COLUMN_SPAN)), row + rowspan
                )
            grid_row.append(_Cell(column, colspan, _render_lines(cell)))
            column += colspan
        grid.append(grid_row)
    return grid


def _column_starts(grid: list[list[_Cell]]) -> dict[int, int]:
    """Compute each column's start offset from the widths of the cells that end before it."""
    cells_by_end = defaultdict(list)
    for cell in (cell for cells in grid for cell in cells if cell.lines):
        cells_by_end.setdefault(cell.column, [])
        cells_by_end[cell.column + cell.span].append(cell)
    starts, start = {}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            start = max(
                start,
                starts[cell.column]
                + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
                + COLUMN_GAP,
            )
        starts[column] = start
    return starts


def _display_width(text: str) -> int:
    """Return the width of the text in terminal columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(character) in "WF")
        for character in text
        if not combining(character)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
