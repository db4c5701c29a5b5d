"""Tests that compare the saved-workbook jobs with a cell-by-cell reference implementation."""

from __future__ import annotations

import re

import pytest

from shelfledger.plans import reports
from shelfledger.reports.layout import BRAND_SHEET, STORE_SHEET
from shelfledger.schemas import REPORT_FILES
from tests.builders import read_rows, sheet_xml, collect_sorted, workbook_bytes
from tests.plain_readers import NumericCellText, build_sheet_rows, sheets


class ReportSheet:
    """A report sheet with flattened headers and non-empty rows keyed by row number."""

    def __init__(self, name: str, cells: dict):
        _, groups, labels, *body = build_sheet_rows(cells, 3)
        self.headers = []
        for index, label in enumerate(labels):
            if name == STORE_SHEET:
                group = ["", *filter(None, groups[: index + 1])][-1]
                label = (
                    f"{group.strip()} {label or ''}".strip()
                    if index
                    else label or "STORE NAME"
                )
            self.headers.append(label or f"Column {index + 1}")
        self.rows = {
            row_no: row for row_no, row in enumerate(body, start=4) if any(row)
        }
        self.totals = [
            row
            for row in self.rows.values()
            if get_row_label(row).upper() == "GRAND TOTAL"
        ]
        self.details = [
            row
            for row in self.rows.values()
            if get_row_label(row).upper() != "GRAND TOTAL"
        ]

    def under(self, header: str, row: list) -> float:
        return (
            parse_number(row[self.headers.index(header)])
            if header in self.headers
            else 0
        ) or 0


def text(cell) -> str | None:
    return None if isinstance(cell, NumericCellText) else cell


def get_row_label(row: list) -> str:
    return text(row[0]) or ""


def parse_number(cell) -> float | None:
    digits = (cell or "").strip()
    if "," in digits:
        digits = digits.translate({ord("."): None, ord(","): "."})
    return (
        float(digits)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits)
        else None
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive(data_dir) -> dict[tuple[int, str], ReportSheet]:
    workbooks = {
        file["report_id"]: sheets(file["payload"]) or {}
        for file in read_rows(data_dir, REPORT_FILES)
    }
    return {
        (key, name): ReportSheet(name, workbooks[key][name])
        for key in sorted(workbooks)
        for name in sorted(workbooks[key])
    }


def iter_cells(archive):
    for key, sheet in archive.items():
        for row_no, row in sheet.rows.items():
            for col_no, (header, cell) in enumerate(zip(sheet.headers, row), start=1):
                yield (*key, row_no, col_no, header), cell


def test_archive_scan_extracts_cells_and_records_unreadable_workbooks(
    spark, data_dir, archive, tmp_path
):
    actual_df = reports.scan_report_archive(
        spark, data_dir, output_folder=str(tmp_path)
    )
    expected = [
        (*key, text(cell), float(cell) if isinstance(cell, NumericCellText) else None)
        for key, cell in iter_cells(archive)
    ]
    assert collect_sorted(actual_df) == expected

    expected_errors = set()
    for file in read_rows(data_dir, REPORT_FILES):
        workbook = sheets(file["payload"])
        missing_sheets = (
            [None] if workbook is None else {BRAND_SHEET, STORE_SHEET} - workbook.keys()
        )
        expected_errors |= {(file["report_id"], sheet) for sheet in missing_sheets}
    assert (
        set(
            collect_sorted(
                spark.read.parquet(f"{tmp_path}/unreadable_reports"),
                "report_id",
                "sheet",
            )
        )
        == expected_errors
    )


def test_preview_matches_reference(spark, data_dir, archive):
    def parse_and_format_cell(header: str, cell) -> tuple:
        number = (
            None if header.upper() in ("BRAND", "STORE NAME") else parse_number(cell)
        )
        if header.upper() == "GROWTH RATE":
            return number, (
                "" if number is None else f"{number * 100:.2f}%".replace(".", ",")
            )
        return number, (
            text(cell) or "" if number is None else f"{number:_.0f}".replace("_", ".")
        )

    expected = [
        (*key, *parse_and_format_cell(key[-1], cell))
        for key, cell in iter_cells(archive)
    ]
    assert collect_sorted(reports.preview_saved_reports(spark, data_dir)) == expected


def test_total_check_matches_reference(spark, data_dir, archive):
    expected = []
    for key, sheet in archive.items():
        for index, header in enumerate(sheet.headers):
            if sheet.totals and index and header not in ("Stock Day", "GROWTH RATE"):
                reported_total = parse_number(sheet.totals[0][index]) or 0
                row_count = len(sheet.details)
                computed_total = sum(
                    parse_number(row[index]) or 0 for row in sheet.details
                )
                within_tolerance = (
                    abs(reported_total - computed_total) <= (row_count + 1) / 2
                )
                expected.append(
                    (
                        *key,
                        index + 1,
                        header,
                        reported_total,
                        pytest.approx(computed_total),
                        row_count,
                        within_tolerance,
                    )
                )
    assert collect_sorted(reports.archive_total_check(spark, data_dir)) == expected


def test_dashboard_metrics_and_chart_series_match_reference(
    spark, data_dir, archive, tmp_path
):
    expected = []
    for (report_id, name), brand_sheet in archive.items():
        if (
            name != BRAND_SHEET
            or not brand_sheet.details
            or not (store_sheet := archive.get((report_id, STORE_SHEET)))
        ):
            continue
        rows = brand_sheet.totals[:1] or brand_sheet.details
        header_groups = [
            ["DAY Rev (IDR)"],
            ["MTD Rev (IDR)"],
            ["MTD Qty"],
            ["New", "Error (New)", "Display"],
            ["GROWTH RATE"],
        ]
        *amounts, growth = (
            sum(brand_sheet.under(header, row) for header in group for row in rows)
            for group in header_groups
        )
        metrics = map(pytest.approx, [*amounts, growth * 100])
        ranked_stores = [
            get_row_label(row)
            for row in sorted(
                store_sheet.details,
                key=lambda row: -store_sheet.under("TOTAL MTD Rev", row),
            )
        ]
        expected.append(
            (
                report_id,
                bool(brand_sheet.totals),
                *metrics,
                len(brand_sheet.details),
                len(ranked_stores),
                ranked_stores[:15],
            )
        )
    assert (
        collect_sorted(
            reports.saved_report_dashboard(spark, data_dir, output_folder=str(tmp_path))
        )
        == expected
    )

    positions = [
        (row[0], position) for row in expected for position in range(1, row[-3] + 1)
    ]
    for name, rows_per_brand in {
        "brand_revenue": 1,
        "brand_growth": 1,
        "stock_composition": 3,
    }.items():
        assert collect_sorted(
            spark.read.parquet(f"{tmp_path}/{name}"), "report_id", "position"
        ) == sorted(positions * rows_per_brand)
    expected_ranks = [
        (row[0], rank, store)
        for row in expected
        for rank, store in enumerate(row[-1], start=1)
    ]
    assert (
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/top_stores"),
            "report_id",
            "store_rank",
            "store_name",
        )
        == expected_ranks
    )
