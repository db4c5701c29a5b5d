"""Decode a file's bytes into blocks of rows inside Spark tasks.

Decoders only parse the file format. Cell values are interpreted downstream by Spark expressions.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import chain, compress, count, islice, takewhile
from typing import BinaryIO

import pyarrow as pa

from shelfledger.sources.csv_text import read_csv_split
from shelfledger.sources.storage import Storage, iter_files
from shelfledger.sources.xls import LegacyWorkbook
from shelfledger.sources.xlsx import NUMBER, TEXT, Cell, Workbook
from shelfledger.sources.xlsx_package import continuation_tab

CSV_SUFFIXES = (".csv",)
WORKBOOK_SUFFIXES = (".xlsx", ".xlsm")
LEGACY_SUFFIXES = (".xls",)

# Strings treated as null in data cells.
MISSING_VALUE_TEXTS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)
_BLANK_CELLS = MISSING_VALUE_TEXTS | {None}

# A saved report has three header rows: title, group labels and column labels.
GROUP_ROW, LABEL_ROW = 2, 3

# Workbooks aren't splittable, so one task loads the entire file. Larger files are treated as unreadable.
MAX_WORKBOOK_BYTES = 2**30

_CELLS_PER_BLOCK = 20_000
_BYTES_PER_BATCH = 8 * 2**20
_BYTES_HELD_BACK = 64 * 2**20

# Called with a file's DataFrame row and its content stream.
Decoder = Callable[[dict, BinaryIO], Iterable[dict]]


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    decode: Decoder,
    kept: Sequence[str],
    fields: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode each file into blocks with the schema `fields`, passing through its `kept` columns.

    A file that fails at any point produces no data, only one block with the error in `problem`.
    """
    storage = Storage()

    def decode_file(file: dict) -> Iterator[pa.RecordBatch]:
        with storage.open(file) as content:
            if not content.seek(0, io.SEEK_END):
                raise ValueError("the file is empty")
            yield from (
                pa.RecordBatch.from_pylist([block], fields)
                for block in decode(file, content)
            )

    for batch in batches:
        passthrough = batch.select(kept)
        pending, size = [], 0
        for index, file in enumerate(iter_files(batch)):
            for block in _decode_atomically(decode_file, file, fields):
                pending.append((index, block))
                size += block.get_total_buffer_size()
                if size >= _BYTES_PER_BATCH:
                    yield _concat_batch_columns(passthrough, pending)
                    pending, size = [], 0
        if pending:
            yield _concat_batch_columns(passthrough, pending)


def _decode_atomically(
    decode_file: Callable[[dict], Iterator[pa.RecordBatch]],
    file: dict,
    fields: pa.Schema,
) -> Iterable[pa.RecordBatch]:
    """Buffer blocks until the entire file decodes successfully. If they exceed the buffer limit, decode it again."""
    buffered, size = [], 0
    try:
        for block in decode_file(file):
            size += block.get_total_buffer_size()
            if size <= _BYTES_HELD_BACK:
                buffered.append(block)
    except Exception as error:
        if isinstance(error, MemoryError | OSError) and not isinstance(
            error, FileNotFoundError | PermissionError
        ):
            # This is an executor or storage failure, not a bad file, so let Spark retry the task.
            raise
        return [
            pa.RecordBatch.from_pylist(
                [{"problem": str(error) or type(error).__name__}], fields
            )
        ]
    return buffered if size <= _BYTES_HELD_BACK else decode_file(file)


def _concat_batch_columns(
    files: pa.RecordBatch, blocks: list[tuple[int, pa.RecordBatch]]
) -> pa.RecordBatch:
    left = files.take([index for index, _ in blocks])
    right = pa.concat_batches([block for _, block in blocks])
    return pa.RecordBatch.from_arrays(
        left.columns + right.columns, left.schema.names + right.schema.names
    )


def decode_extract(
    file: dict,
    content: BinaryIO,
    columns: Collection[str] | None = None,
    legacy: bool = False,
) -> Iterator[dict]:
    """Decode an extract, or its `span`, into row blocks that each include the header.

    Only the last block has the `data_rows` count. If given, `columns` selects columns by header name.
    `legacy` enables binary .xls workbooks.
    """
    name = file["file_name"].lower()
    if name.endswith(CSV_SUFFIXES):
        records = read_csv_split(content, **(file.get("span") or {}))
    elif name.endswith(WORKBOOK_SUFFIXES):
        records = _sheet_records(Workbook(_read_all_bytes(content)))
    elif name.endswith(LEGACY_SUFFIXES) and legacy:
        records = _sheet_records(LegacyWorkbook(_read_all_bytes(content)))
    else:
        raise ValueError("this format is not decoded; save the file as .xlsx or .csv")
    header = next(records, None)
    if header is None:
        raise ValueError("the file has no header")
    column_mask = [columns is None or name in columns for name in header]
    header_names = list(compress(header, column_mask))
    row_offset = 0
    non_blank = (record for record in records if not _BLANK_CELLS.issuperset(record))
    normalized = (
        [
            None if cell in _BLANK_CELLS else cell
            for cell in compress(record, column_mask)
        ]
        for record in non_blank
    )
    for rows, is_last in _blocks(normalized, len(header_names)):
        row_count = row_offset + len(rows) if is_last else None
        yield {
            "header_names": header_names,
            "rows_before": row_offset,
            "rows": rows,
            "data_rows": row_count,
        }
        row_offset += len(rows)


def _read_all_bytes(content: BinaryIO) -> bytes:
    if content.seek(0, io.SEEK_END) > MAX_WORKBOOK_BYTES:
        raise ValueError(
            f"a workbook may have {MAX_WORKBOOK_BYTES} bytes at most; save the file as .csv"
        )
    content.seek(0)
    return content.read()


def _sheet_records(workbook: Workbook | LegacyWorkbook) -> Iterator[list[str | None]]:
    (header,), body = _split_header_rows(workbook.rows(list(workbook.sheets)[0]), [1])
    columns = range(1, max(header, default=0) + 1)
    yield [_as_text(header.get(col_no)) for col_no in columns]
    for _, cells in body:
        yield [_as_text(cells.get(col_no)) for col_no in columns]


def _as_text(cell: Cell | None) -> str | None:
    if cell and cell.day:
        return f"{cell.day.day:02}/{cell.day.month:02}/{cell.day.year:04}"
    return cell and cell.value


def decode_report(
    sheet_names: Sequence[str], _file: dict, content: BinaryIO
) -> Iterator[dict]:
    """Decode a saved report's sheets into row blocks that each include the group and column labels."""
    workbook = Workbook(_read_all_bytes(content))
    for sheet in sheet_names:
        if sheet not in workbook.sheets:
            yield {"sheet": sheet, "problem": "the sheet is missing"}
            continue
        (groups, labels), body = _split_header_rows(
            _iter_rows_across_sheets(workbook, sheet), [GROUP_ROW, LABEL_ROW]
        )
        columns = range(1, max(labels, default=0) + 1)
        header = {
            "sheet": sheet,
            "groups": [_as_text(groups.get(col_no)) for col_no in columns],
            "labels": [_as_text(labels.get(col_no)) for col_no in columns],
        }
        projected = (
            (row_no, [cells.get(col_no) for col_no in columns])
            for row_no, cells in body
        )
        for rows, _ in _blocks(
            (
                _parse_report_row(row_no, cells)
                for row_no, cells in projected
                if any(cells)
            ),
            len(columns),
        ):
            yield {**header, "rows": rows}


def _iter_rows_across_sheets(
    workbook: Workbook, sheet: str
) -> Iterator[tuple[int, dict]]:
    """Yield a sheet's rows, then the data rows of its continuation tabs, numbered as a single sheet."""
    last_row_no = 0
    for last_row_no, cells in workbook.rows(sheet):
        yield last_row_no, cells
    for tab in takewhile(
        workbook.sheets.__contains__,
        (continuation_tab(sheet, part) for part in count(2)),
    ):
        row_offset = last_row_no - LABEL_ROW
        for row_no, cells in workbook.rows(tab):
            if row_no > LABEL_ROW:
                last_row_no = row_offset + row_no
                yield last_row_no, cells


def _parse_report_row(row_no: int, cells: list[Cell | None]) -> dict:
    return {
        "row_no": row_no,
        "texts": [cell.value if cell and cell.kind == TEXT else None for cell in cells],
        "numbers": [
            float(cell.value) if cell and cell.kind == NUMBER else None
            for cell in cells
        ],
    }


def _split_header_rows(
    rows: Iterator[tuple[int, dict]], header_row_nos: list[int]
) -> tuple[list[dict], Iterator[tuple[int, dict]]]:
    """Return the cells of the given header rows and an iterator over the rows below them."""
    header_rows, lookahead = {}, []
    for row_no, cells in rows:
        if row_no > header_row_nos[-1]:
            lookahead.append((row_no, cells))
            break
        header_rows[row_no] = cells
    return [header_rows.get(row_no, {}) for row_no in header_row_nos], chain(
        lookahead, rows
    )


def _blocks(rows: Iterator, num_columns: int) -> Iterator[tuple[list, bool]]:
    """Chunk rows into blocks of bounded size, yielding `(block, is_last)`. The last block may be empty."""
    block_size = max(1, _CELLS_PER_BLOCK // max(1, num_columns))
    while len(block := list(islice(rows, block_size))) == block_size:
        yield block, False
    yield block, True
