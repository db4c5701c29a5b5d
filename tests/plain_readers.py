"""Simple, unoptimized reference readers for CSV files and workbooks, used to verify the library's readers."""

from __future__ import annotations

import html
import io
import re
import zipfile
from datetime import date, timedelta
from pathlib import Path

from pandas.io.parsers.readers import STR_NA_VALUES

from shelfledger.schemas import FEEDS, LANDING_FILES, UPLOADS
from shelfledger.warehouse.tables import WAREHOUSE_TABLES
from tests.builders import read_rows, write_tables

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


class NumericCellText(str):
    """The raw text stored in a numeric cell."""


def parse_csv_records(text: str) -> list[list[str]] | None:
    records = []
    record = []
    field = ""
    state = "start"
    for char in [*re.findall(r"(?s)\r\n|.", text), "\n"]:
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state in ("start", "closed"):
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif char in ("\r\n", "\n"):
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        else:
            field, state = field + char, "plain"
    return (
        None
        if state == "quoted" or not records or max(map(len, records)) > len(records[0])
        else records
    )


def sheets(payload: bytes | None) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each sheet's cells keyed by (row, column). Assumes styles 1 and 2 are dates, as in the sample files."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )
    cells_by_sheet = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="([^"]*)"', parts["xl/workbook.xml"]
    ):
        sheet_path = re.search(
            rf'Id="{rel_id}"[^>]*(worksheets/\w+\.xml)',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
        cells_by_sheet[name] = {}
        cells = re.findall(
            r'(?s)<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
        )
        for column_letter, row, attributes, content in cells:
            if 't="inlineStr"' in attributes:
                value = extract_text(content)
            elif 't="s"' in attributes:
                value = shared_strings[int(content[3:-4])]
            elif re.search('s="[12]"', attributes):
                value = f"{epoch + timedelta(float(content[3:-4])):%d/%m/%Y}"
            else:
                value = NumericCellText(content[3:-4])
            if value:
                cells_by_sheet[name][int(row), ord(column_letter) - 64] = value
    return cells_by_sheet


def build_sheet_rows(
    cells: dict[tuple[int, int], str], header_row: int
) -> list[list[str | None]]:
    """Return all rows of a sheet, padded or truncated to the width of its header row."""
    width = max((column for row, column in cells if row == header_row), default=0)
    height = max([header_row, *(row for row, _ in cells)])
    return [
        [cells.get((row, column)) for column in range(1, width + 1)]
        for row in range(1, height + 1)
    ]


def extract_header_and_rows(file: dict) -> tuple[list, list[list]] | None:
    """Return the header and data rows of a landing file, or None if it is unreadable."""
    name, records = file["file_name"].lower(), None
    if name.endswith(".csv") and file["payload"]:
        try:
            records = parse_csv_records(file["payload"].decode("utf-8-sig"))
        except UnicodeDecodeError:
            return None
    elif name.endswith((".xlsx", ".xlsm")) and (workbook := sheets(file["payload"])):
        records = build_sheet_rows(next(iter(workbook.values())), 1)
    if not records:
        return None
    header, *rows = records
    padded = [row + [None] * (len(header) - len(row)) for row in rows]
    rows = [[None if cell in STR_NA_VALUES else cell for cell in row] for row in padded]
    return header, [row for row in rows if row != [None] * len(header)]


def get_expected_file_status(file: dict) -> tuple[str, str | None, int | None]:
    if not file["file_name"].lower().endswith((".csv", ".xlsx", ".xlsm", ".xls")):
        return "unsupported_type", None, None
    if not (content := extract_header_and_rows(file)):
        return "unreadable", None, None
    if missing_columns := [
        name
        for name in FEEDS_BY_NAME[file["upload_type"]].headers
        if name not in content[0]
    ]:
        return "missing_columns", ", ".join(missing_columns), None
    return "ok", None, len(content[1])


def lines(file: dict) -> list[dict]:
    """Return a file's rows as dicts keyed by column name, or an empty list if the file fails validation."""
    if (
        file["upload_type"] not in FEEDS_BY_NAME
        or get_expected_file_status(file)[0] != "ok"
    ):
        return []
    header, rows = extract_header_and_rows(file)
    return [
        {"upload_id": file["file_id"], "row_no": row_no}
        | {
            column: row[header.index(name)]
            for name, column in FEEDS_BY_NAME[file["upload_type"]].headers.items()
        }
        for row_no, row in enumerate(rows, start=1)
    ]


def copy_tables_with_files_as_uploads(data_dir: str, target_dir: Path) -> str:
    """Copy the warehouse tables to `target_dir`, replacing the pending uploads with the parsed landing files."""
    files = read_rows(data_dir, LANDING_FILES)
    uploads = [
        file
        | {
            "upload_id": file["file_id"],
            "header_names": (extract_header_and_rows(file) or [None])[0],
        }
        for file in files
    ]
    warehouse_rows = {table: read_rows(data_dir, table) for table in WAREHOUSE_TABLES}
    feed_rows = {
        feed.lines: [
            line
            for file in files
            if file["upload_type"] == feed.name
            for line in lines(file)
        ]
        for feed in FEEDS
    }
    return write_tables(target_dir, {UPLOADS: uploads, **feed_rows, **warehouse_rows})
