"""Render an HTML box tree as lines of plain text."""

import re
import unicodedata
from collections.abc import Collection
from dataclasses import dataclass

from strongroom.llm.html_tree import CELLS, HEADINGS, LISTS, ROW_GROUPS, Box, Verbatim

# Tags that browsers render with a vertical margin or with indentation, respectively.
MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
INDENTED_TAGS = frozenset("blockquote dd".split())
INDENT, COLUMN_GAP = "  ", 2
# Wider cells overflow instead of widening the column for every row.
MAX_COLUMN_WIDTH = 120
# Render a table cell by cell if aligning it would grow the output by more than this factor.
MAX_TABLE_GROWTH = 100
# Span limits that bound the cost of adversarial tables. They only affect text positioning.
_MAX_COLUMN_SPAN = 1000
_COLUMNS_WITH_ROW_SPANS = 200

_SPACES = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*([+-]?\d{1,9})", re.ASCII)
_ROMAN_NUMERALS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)


def render(root: Box) -> str:
    return "\n".join(_render_lines(root.children, None))


@dataclass
class _Numbering:
    """Item marker state for one list. ``style`` is the ``<ol>`` type, or empty for bullets."""

    style: str = ""
    number: int = 1
    step: int = 1

    @staticmethod
    def of(box: Box) -> "_Numbering":
        if box.tag != "ol":
            return _Numbering()
        step = -1 if "reversed" in box.attributes else 1
        start = 1 if step > 0 else len(_boxes(box, ("li",)))
        return _Numbering(
            box.attributes.get("type") or "1",
            _get_int_attribute(box, "start", start),
            step,
        )

    def next_marker(self, item: Box) -> str:
        if not self.style:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        label = ""
        if self.style in ("a", "A"):
            while number > 0:
                number, letter = divmod(number - 1, 26)
                label = chr(ord("a") + letter) + label
        elif self.style in ("i", "I") and 0 < number < 4000:
            for numeral, value in zip(_ROMAN_NUMERALS, _ROMAN_VALUES, strict=True):
                label = label + numeral * (number // value)
                number = number % value
        return f"{(label.upper() if self.style.isupper() else label) or number}. "


class _LineBuilder:
    """Accumulates output lines, collapsing adjacent margins into a single blank line."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._owes_space = self._owes_margin = False

    def add(self, children: list, numbering: _Numbering | None) -> None:
        for child in children:
            if isinstance(child, Box):
                self._add_box(child, numbering)
            elif isinstance(child, Verbatim):
                self._add_verbatim(child)
            else:
                self._add_text(child)

    def end_line(self, has_margin: bool = False) -> None:
        if self._line:
            self._add_lines(["".join(self._line)])
        self._line, self._owes_space = [], False
        self._owes_margin |= has_margin

    def _add_box(self, box: Box, numbering: _Numbering | None) -> None:
        has_margin = box.tag in MARGIN_TAGS and not (numbering and box.tag in LISTS)
        self.end_line(has_margin)
        if box.tag == "li":
            numbering = numbering or _Numbering()
            marker = numbering.next_marker(box)
            self._add_indented(_render_lines(box.children, numbering), marker)
        elif box.tag in INDENTED_TAGS:
            self._add_indented(_render_lines(box.children, numbering), INDENT)
        elif box.tag == "table":
            self._add_lines(_render_table(box))
        else:
            self.add(
                box.children, _Numbering.of(box) if box.tag in LISTS else numbering
            )
        self.end_line(has_margin)

    def _add_text(self, text: str) -> None:
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _SPACES.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._owes_space = text.endswith(" ")

    def _add_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self._line.append("")
                self.end_line()
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        self._line.append(f" {text}" if self._owes_space and self._line else text)
        self._owes_space = False

    def _add_indented(self, lines: list[str], marker: str) -> None:
        continuation_lines = [line and " " * len(marker) + line for line in lines[1:]]
        self._add_lines([marker + line for line in lines[:1]] + continuation_lines)

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._owes_margin and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self._owes_margin = False


def _render_lines(children: list, numbering: _Numbering | None) -> list[str]:
    builder = _LineBuilder()
    builder.add(children, numbering)
    builder.end_line()
    nonempty_indices = [i for i, line in enumerate(builder.lines) if line]
    return (
        builder.lines[nonempty_indices[0] : nonempty_indices[-1] + 1]
        if nonempty_indices
        else []
    )


@dataclass
class _Cell:
    lines: list[str]
    first: int
    end: int
    align: str


def _render_table(table: Box) -> list[str]:
    """Render captions and other non-cell content, then aligned rows (header first, footer last)."""
    groups = sorted(
        _boxes(table, ROW_GROUPS), key=lambda g: (g.tag != "thead", g.tag == "tfoot")
    )
    preamble = _children_excluding(table, ROW_GROUPS)
    for group in groups:
        preamble += _children_excluding(group, ("tr",))
        preamble += [
            child
            for row in _boxes(group, ("tr",))
            for child in _children_excluding(row, CELLS)
        ]
    rows = [row for group in groups for row in _place_cells(group) if row]

    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    unaligned_lines = [line for row in rows for cell in row for line in cell.lines]
    area = sum(
        offsets[row[-1].first] * max(len(cell.lines) for cell in row) for row in rows
    )
    if area > MAX_TABLE_GROWTH * sum(len(line) + 1 for line in unaligned_lines):
        return _render_lines(preamble, None) + unaligned_lines
    return _render_lines(preamble, None) + [
        line for row in rows for line in _render_row(row, offsets)
    ]


def _place_cells(group: Box) -> list[list[_Cell]]:
    """Assign each row's non-empty cells to columns, skipping those occupied by earlier rowspans."""
    rows, occupied_until = [], {}
    for row_index, row in enumerate(row_boxes := _boxes(group, ("tr",))):
        rows.append(cells := [])
        column = 0
        for box in _boxes(row, CELLS):
            while occupied_until.get(column, (0, 0))[0] > row_index:
                column = occupied_until[column][1]
            end = column + min(
                max(_get_int_attribute(box, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            if column < _COLUMNS_WITH_ROW_SPANS:
                occupied_until[column] = (
                    row_index
                    + (_get_int_attribute(box, "rowspan", 1) or len(row_boxes)),
                    end,
                )
            if lines := [
                line.expandtabs() for line in _render_lines(box.children, None)
            ]:
                cells.append(
                    _Cell(
                        lines, column, end, _get_alignment(box) or _get_alignment(row)
                    )
                )
            column = end
    return rows


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return the smallest offsets that fit the cells, for each column where one starts or ends."""
    edges = sorted({edge for cell in cells for edge in (cell.first, cell.end)})
    cells_by_end: dict[int, list[_Cell]] = {edge: [] for edge in edges}
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    offsets, offset = {}, 0
    for edge in edges:
        for cell in cells_by_end[edge]:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.first] + width + COLUMN_GAP)
        offsets[edge] = offset
    return offsets


def _render_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max(len(cell.lines) for cell in row)
    parts = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        cell_width = offsets[cell.end] - offsets[cell.first] - COLUMN_GAP
        for i, line in enumerate(cell.lines):
            if line:
                free_width = max(cell_width - (width := _display_width(line)), 0)
                shift = {"right": free_width, "center": free_width // 2}.get(
                    cell.align, 0
                )
                offset = offsets[cell.first] + shift
                padding = max(offset - line_widths[i], COLUMN_GAP if parts[i] else 0)
                parts[i].append(" " * padding + line)
                line_widths[i] += padding + width
    return ["".join(line) for line in parts]


def _display_width(line: str) -> int:
    """Return the terminal width, counting wide characters as 2 and combining characters as 0."""
    if line.isascii() or max(line) < "\u0300":
        return len(line)
    n_wide = sum(unicodedata.east_asian_width(character) in "WF" for character in line)
    return (
        len(line)
        + n_wide
        - sum(unicodedata.category(c) in ("Mn", "Me", "Cf") for c in line)
    )


def _get_alignment(box: Box) -> str:
    return (
        box.attributes.get("style:text-align")
        or box.attributes.get("align", "").lower()
    )


def _get_int_attribute(box: Box, name: str, default: int) -> int:
    match = _INTEGER.match(box.attributes.get(name, ""))
    return int(match[1]) if match else default


def _boxes(parent: Box, tags: Collection[str]) -> list[Box]:
    return [
        child
        for child in parent.children
        if isinstance(child, Box) and child.tag in tags
    ]


def _children_excluding(parent: Box, tags: Collection[str]) -> list:
    return [
        child
        for child in parent.children
        if not (isinstance(child, Box) and child.tag in tags)
    ]
