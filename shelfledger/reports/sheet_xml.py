"""Column expressions that render report rows as worksheet XML.

Every report sheet has the same layout: a title, a row of merged group labels, a row of column labels,
then data rows with a name and its metrics, ending with the total row. Cells in a row are contiguous,
so they need no explicit cell references.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    char,
    concat,
    concat_ws,
    floor,
    get,
    ifnull,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from shelfledger.sources.decoders import GROUP_ROW, LABEL_ROW
from shelfledger.sources.xlsx_package import GROUPED, PERCENT, SHEET_NAMESPACE, Style

_TOTAL_STYLE = {"bold": True, "fill": "E3EFEC"}
STYLES = {
    "title": Style(bold=True, size=14, ink="FFFFFF", fill="1F4E46", align="center"),
    "group": Style(bold=True, ink="FFFFFF", fill="3B7D71", align="center"),
    "label": Style(bold=True, fill="F1F6F5", align="center"),
    "name": Style(),
    "number": Style(GROUPED),
    "percent": Style(PERCENT),
    "total_name": Style(**_TOTAL_STYLE),
    "total_number": Style(GROUPED, **_TOTAL_STYLE),
    "total_percent": Style(PERCENT, **_TOTAL_STYLE),
}
_STYLE_IDS = {name: str(style_id) for style_id, name in enumerate(STYLES, start=1)}

# Markup between plain numeric cells dominates row size, so it is replaced by a placeholder that never occurs in escaped text.
_NUMBER_GAP = f'</v></c><c s="{_STYLE_IDS["number"]}"><v>'
_SHORT_GAP = "\x1f"

# Maximum worksheet dimensions in the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384


def sheet_header_xml(
    title: Column, group_labels: Column, column_labels: Column
) -> Column:
    """Render a sheet's opening XML and three frozen header rows. `group_labels` is null after each group's first column."""
    opening_xml = (
        f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetPr><pageSetUpPr fitToPage="1"/></sheetPr>'
        f'<sheetViews><sheetView showGridLines="0" workbookViewId="0"><pane xSplit="1" ySplit="{LABEL_ROW}" '
        f'topLeftCell="B{LABEL_ROW + 1}" activePane="bottomRight" state="frozen"/></sheetView></sheetViews>'
        '<sheetFormatPr defaultColWidth="18" defaultRowHeight="18"/>'
        '<cols><col min="1" max="1" width="36" customWidth="1"/></cols><sheetData>'
    )
    return _concat(
        opening_xml,
        _text_row(1, array(title), "title"),
        _text_row(GROUP_ROW, group_labels, "group"),
        _text_row(LABEL_ROW, column_labels, "label"),
    )


def compact_row_xml(
    position: Column,
    name: Column,
    numbers: Column,
    is_total: Column,
    percent: Column | None = None,
) -> Column:
    """Render the row at `position` below the header from a name, an array of numeric strings and an optional percentage.

    The result is in a compact form that is cheaper to shuffle and sort. Expand it with `expand_compact_xml`.
    """

    def render_cells(style_prefix: str) -> Column:
        number_tags, percent_tags = (
            f'<c s="{_STYLE_IDS[style_prefix + style]}"><v>'
            for style in ("number", "percent")
        )
        separator = f"</v></c>{number_tags}".replace(_NUMBER_GAP, _SHORT_GAP)
        xml_parts = [number_tags, array_join(numbers, separator), "</v></c>"]
        if percent is not None:
            xml_parts += [percent_tags, percent, "</v></c>"]
        return _concat(_text_cell(name, style_prefix + "name"), *xml_parts)

    return _concat(
        '<row r="',
        position + LABEL_ROW,
        '">',
        when(is_total, render_cells("total_")).otherwise(render_cells("")),
        "</row>",
    )


def expand_compact_xml(xml: Column) -> Column:
    """Replace the `compact_row_xml` placeholders in an XML fragment with the full markup."""
    return replace(xml, lit(_SHORT_GAP), lit(_NUMBER_GAP))


def sheet_footer_xml(group_labels: Column) -> Column:
    """Render a sheet's closing XML, which merges the title and each group label across their columns."""
    last_index = size(group_labels) - 1
    group_starts = F.filter(
        sequence(lit(1), last_index), lambda index: get(group_labels, index).isNotNull()
    )
    next_group_starts = array_append(
        F.slice(group_starts, 2, size(group_starts)), last_index + 1
    )

    def render_merge_cell(start: Column, next_start: Column) -> Column:
        return _concat(
            '<mergeCell ref="',
            _column_letters(start),
            f"{GROUP_ROW}:",
            _column_letters(next_start - 1),
            f'{GROUP_ROW}"/>',
        )

    merge_cells = zip_with(group_starts, next_group_starts, render_merge_cell)
    return _concat(
        _concat(
            f'</sheetData><autoFilter ref="A{LABEL_ROW}:',
            _column_letters(last_index),
            f'{LABEL_ROW}"/>',
        ),
        _concat(
            '<mergeCells><mergeCell ref="A1:',
            _column_letters(last_index),
            '1"/>',
            array_join(merge_cells, ""),
            "</mergeCells>",
        ),
        '<pageSetup orientation="landscape" fitToHeight="0"/></worksheet>',
    )


def _text_row(row_no: int, values: Column, style: str) -> Column:
    cells = transform(values, lambda text: _text_cell(text, style))
    return _concat(f'<row r="{row_no}">', array_join(cells, ""), "</row>")


def _text_cell(text: Column, style: str) -> Column:
    content = _concat(
        ' t="inlineStr"><is><t xml:space="preserve">',
        _escape_xml(text),
        "</t></is></c>",
    )
    return _concat(f'<c s="{_STYLE_IDS[style]}"', ifnull(content, lit("/>")))


def _escape_xml(text: Column) -> Column:
    """Escape text for XML, replacing invalid XML characters with the Unicode replacement character."""
    for character, entity in {
        "&": "&amp;",
        "<": "&lt;",
        ">": "&gt;",
        "\r": "&#13;",
    }.items():
        text = replace(text, lit(character), lit(entity))
    return regexp_replace(
        text,
        r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]",
        "\N{REPLACEMENT CHARACTER}",
    )


def _column_letters(index: Column) -> Column:
    """Convert a zero-based column index to Excel letters: A to Z, AA to ZZ from 26, and AAA onward from 702."""
    letters = (
        when(index >= offset, char(ord("A") + floor((index - offset) / 26**power) % 26))
        for power, offset in ((2, 702), (1, 26), (0, 0))
    )
    return concat_ws("", *letters)


def _concat(*parts: Column | str) -> Column:
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )
