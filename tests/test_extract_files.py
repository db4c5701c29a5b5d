"""Tests for decoding CSV and workbook extracts and reading them from folders."""

from __future__ import annotations

import os
import shutil

import pytest

from shelfledger.plans import extracts
from shelfledger.plans.sql import load_expected_sql
from shelfledger.schemas import LANDING_FILES, SALES
from shelfledger.sources import decoders
from shelfledger.sources.extract_files import (
    decode_extracts,
    extract_cells,
    extract_lines,
    validate_files,
)
from shelfledger.sources.landing import LandingFolder, read_uploads
from shelfledger.sources.storage import Storage
from tests import plain_readers
from tests.builders import (
    csv_bytes,
    make_files_df,
    make_sheet_rows,
    make_landing_file,
    read_rows,
    make_sales_line,
    sheet_xml,
    collect_sorted,
    workbook_bytes,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def cells(spark, name: str, payload: bytes) -> list[tuple]:
    cells_df = extract_cells(
        decode_extracts(make_files_df(spark, make_landing_file(1, name, payload)))
    )
    return [
        (row_no, column, cell)
        for _, row_no, _, column, cell in collect_sorted(cells_df)
    ]


def test_csv_quoting_line_endings_and_missing_values(spark):
    payload = (
        b'\xef\xbb\xbfa,NA\r\n"x,""y""\r\nz", 007\n\n"N/A",null\n14" screen\n ,"b"c'
    )
    assert cells(spark, "f.CSV", payload) == [
        (1, "a", 'x,"y"\r\nz'),
        (1, "NA", " 007"),
        (2, "a", '14" screen'),
        (2, "NA", None),
        (3, "a", " "),
        (3, "NA", "bc"),
    ]


def test_bare_carriage_return_does_not_terminate_record(spark):
    assert cells(spark, "f.csv", b"a,b,c\n1,x\ry,3\r\n") == [
        (1, "a", "1"),
        (1, "b", "x\ry"),
        (1, "c", "3"),
    ]


@pytest.mark.parametrize(
    ("options", "day"),
    [("", "01/04/2026"), ('<workbookPr date1904="true"/>', "02/04/2030")],
)
def test_decodes_workbook_strings_numbers_and_dates(spark, options, day):
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="[$-421]d\\ mmmm\\ yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    shared_strings = "<si><t>head</t></si><si><r><t> two</t></r><r><t> runs_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    values = [
        '<c t="s"><v>0</v></c><c s="1"/>',
        '<c t="s"><v>1</v></c><c><v>99</v></c>',
        '<c s="1"><v>46113</v></c>',
        '<c s="2"><v>46113.75</v></c>',
        '<c s="3"><v>12.50</v></c>',
        '<c t="e"><v>#N/A</v></c>',
        '<c t="str"><f>A1</f><v>result</v></c>',
    ]
    sheets = {
        "First": "".join(f"<row>{row}</row>" for row in values),
        "Second": sheet_xml([["other"], ["sheet"]]),
    }
    actual = cells(
        spark, "f.xlsm", workbook_bytes(sheets, shared_strings, styles, options)
    )
    assert actual == [
        (n, "head", cell)
        for n, cell in enumerate([" two runs\r", day, day, "12.50", "result"], start=1)
    ]


@pytest.mark.parametrize("held_back", [2**26, 1], ids=["in one pass", "in two passes"])
def test_unreadable_file_yields_no_rows_and_does_not_affect_other_files(
    spark, monkeypatch, held_back
):
    monkeypatch.setattr(decoders, "_BYTES_HELD_BACK", held_back)
    valid_csv = csv_bytes(make_sheet_rows([make_sales_line()] * 5_000))
    workbook = workbook_bytes({"Data": sheet_xml(make_sheet_rows([make_sales_line()]))})
    # These files are deliberately corrupt, most of them only after thousands of valid rows.
    corrupt_files = {
        "open quote.csv": valid_csv + b'"never closed',
        "long record.csv": valid_csv + b"," * 12,
        "latin.csv": valid_csv + b"caf\xe9",
        "empty.csv": b"",
        "blank.csv": b"\xef\xbb\xbf\n\n",
        "null.xlsx": None,
        "cut.xlsx": workbook[:-30],
        "flipped.xlsx": workbook.replace(b"North", b"South"),
        "text.xlsx": valid_csv,
        "no sheets.xlsx": workbook_bytes({}),
        "old.xls": workbook,
    }
    files = [
        make_landing_file(file_id, *file)
        for file_id, file in enumerate({"good.csv": valid_csv, **corrupt_files}.items())
    ]
    blocks_df = decode_extracts(make_files_df(spark, *files))
    expected = [
        ("good.csv", "ok", 5_000),
        *((name, "unreadable", None) for name in corrupt_files),
    ]
    assert collect_sorted(
        validate_files(blocks_df), "file_name", "verdict", "data_rows"
    ) == sorted(expected)
    assert collect_sorted(extract_lines(blocks_df), "file_id", "row_no") == [
        (0, row_no) for row_no in range(1, 5_001)
    ]


def test_lines_are_independent_of_file_format_and_column_order(spark):
    lines = [
        make_sales_line(store_name=' "Gate",\n<2> ', revenue=None),
        make_sales_line(product_name="x" * 200_000),
    ]
    reordered_rows = [
        [*reversed(row), extra]
        for row, extra in zip(make_sheet_rows(lines), ["DATE", "later", "twin"])
    ]
    files_df = make_files_df(
        spark,
        make_landing_file(1, "a.csv", csv_bytes(make_sheet_rows(lines))),
        make_landing_file(2, "b.csv", csv_bytes(reordered_rows)),
        make_landing_file(
            3, "c.xlsx", workbook_bytes({"Data": sheet_xml(reordered_rows)})
        ),
    )
    actual = collect_sorted(
        extract_lines(decode_extracts(files_df)), "file_id", "row_no", *SALES.cells
    )
    assert actual == [
        (file_id, n, *line.values())
        for file_id in (1, 2, 3)
        for n, line in enumerate(lines, start=1)
    ]


def test_landing_folder_lists_only_complete_deliveries(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "land ing")
    assert landing.files().count() == 0
    first_delivery = landing.receive(
        make_files_df(
            spark,
            make_landing_file(1, "../_same: name.csv", b"one"),
            make_landing_file(2, "empty.csv", b""),
        )
    )
    landing.receive(
        make_files_df(
            spark,
            make_landing_file(3, "../_same: name.csv", b"two"),
            make_landing_file(-4, "null.csv", None),
        )
    )
    (tmp_path / "land ing" / "files" / "half-copied").mkdir()
    shutil.copytree(
        tmp_path / "land ing" / "receipts" / first_delivery,
        tmp_path / "land ing" / "receipts" / "half-copied",
    )
    files = landing.files().orderBy("file_id").toArrow().to_pylist()
    contents = [
        (file["file_id"], file["size"], Storage().open(file).read()) for file in files
    ]
    assert contents == [(-4, 0, b""), (1, 3, b"one"), (2, 0, b""), (3, 3, b"two")]
    assert collect_sorted(landing.files([first_delivery]), "file_name") == [
        ("../_same: name.csv",),
        ("empty.csv",),
    ]


def test_read_uploads_orders_files_by_modification_time(spark, tmp_path):
    for name, mtime in {"newer résumé.csv": 2_000, "older.csv": 1_000}.items():
        (tmp_path / name).write_bytes(b"a")
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = read_uploads(spark, str(tmp_path), SALES, "ana")
    assert [
        name for _, name in collect_sorted(files_df, "uploaded_at", "file_name")
    ] == ["older.csv", "newer résumé.csv"]


@pytest.mark.parametrize(
    ("job", "suffixes"),
    [
        (extracts.scan_csv_extracts, ".csv"),
        (extracts.scan_workbook_extracts, (".xlsx", ".xlsm")),
    ],
)
def test_cells_match_reference_reader(spark, data_dir, job, suffixes):
    expected = [
        (file["file_id"], row_no, col_no, *cell)
        for file in read_rows(data_dir, LANDING_FILES)
        if file["file_name"].lower().endswith(suffixes)
        and (content := plain_readers.extract_header_and_rows(file))
        for row_no, row in enumerate(content[1], start=1)
        for col_no, cell in enumerate(zip(content[0], row), start=1)
    ]
    assert expected
    assert collect_sorted(job(spark, data_dir)) == sorted(expected)


def test_file_statuses_match_reference_reader(spark, data_dir):
    files = [
        file
        for file in read_rows(data_dir, LANDING_FILES)
        if file["upload_type"] in plain_readers.FEEDS_BY_NAME
    ]
    expected = [
        (
            file["file_id"],
            file["upload_type"],
            *plain_readers.get_expected_file_status(file),
        )
        for file in files
    ]
    assert collect_sorted(extracts.validate_landing_files(spark, data_dir)) == sorted(
        expected
    )


def test_lines_and_rejected_files_match_reference_reader(spark, data_dir, tmp_path):
    files = [
        file
        for file in read_rows(data_dir, LANDING_FILES)
        if file["upload_type"] in plain_readers.FEEDS_BY_NAME
    ]
    actual_df = extracts.scan_extracts(spark, data_dir, output_folder=str(tmp_path))
    expected = [
        tuple(map((file | line).get, actual_df.columns))
        for file in files
        for line in plain_readers.lines(file)
    ]
    assert collect_sorted(actual_df) == sorted(expected)
    rejected = [
        (file["file_id"], status)
        for file in files
        if (status := plain_readers.get_expected_file_status(file)[0]) != "ok"
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejected_files"), "file_id", "verdict"
    ) == sorted(rejected)
