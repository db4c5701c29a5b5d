"""Tests that reading a CSV file in splits gives the same result as reading the whole file."""

from __future__ import annotations

import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.schemas import SALES
from shelfledger.sources.csv_text import read_csv_split, quote_states_after
from shelfledger.sources.extract_files import (
    DecodeOptions,
    decode_and_materialize,
    extract_lines,
    validate_files,
)
from shelfledger.sources.landing import read_uploads
from shelfledger.sources.large_csv import SplitOptions
from tests import plain_readers
from tests.builders import (
    csv_bytes,
    make_sheet_rows,
    make_landing_file,
    make_sales_line,
    collect_sorted,
)

# These cell values and the corrupt files below are synthetic test data.
EDGE_CASE_CELLS = [
    'a,"b"',
    '"',
    '""',
    ",",
    " x ",
    "N/A",
    " N/A",
    "",
    "é\N{LINE SEPARATOR}\x85\x00",
    "\\",
    "#",
    "\n",
    '\r\n"',
]


@pytest.fixture
def rows() -> list[list]:
    rng = random.Random(5)
    lines = [
        make_sales_line(quantity=str(n), store_name=rng.choice(EDGE_CASE_CELLS))
        for n in range(500)
    ]
    return make_sheet_rows(
        [
            *lines,
            *(make_sales_line(revenue=cell) for cell in EDGE_CASE_CELLS),
            make_sales_line(product_name='x"' * 20_000),
        ]
    )


@settings(max_examples=2_000, deadline=None, database=None)
@given(
    st.text('",\n\ré', max_size=40),
    st.sampled_from(["", "\N{BYTE ORDER MARK}", "a,b,c,d,e\n"]),
    st.integers(4, 12),
)
def test_parsed_records_are_independent_of_split_size(text, prefix, split_size):
    payload = (prefix + text).encode()
    stream = io.BytesIO(payload)
    in_quotes = False
    records = []
    try:
        for start in range(0, len(payload), split_size):
            records += list(
                read_csv_split(stream, start, start + split_size, in_quotes)
            )[bool(start) :]
            in_quotes = quote_states_after(stream, start, start + split_size)[
                "from_inside" if in_quotes else "from_outside"
            ]
    except ValueError:
        records = []
    assert (records or None) == plain_readers.parse_csv_records(
        payload.decode("utf-8-sig")
    )


@pytest.mark.parametrize("span_bytes", [97, 10**9], ids=["in spans", "whole"])
def test_valid_and_malformed_files_match_reference_reader_at_any_split_size(
    spark, tmp_path, rows, span_bytes
):
    valid_csv = csv_bytes(rows)
    payloads = {
        "plain 100%+.csv": valid_csv,
        "shuffled.CSV": b"\xef\xbb\xbf\n"
        + csv_bytes([[*reversed(row), row[0] + "?", "DATE"] for row in rows]),
        "bare CR.csv": valid_csv.replace(b"\r\n", b"\n")
        + b'\n1/4/2026,7,14" screen\r2/4/2026',
        "repeated header.csv": valid_csv + b",,N/A,\n\n" + valid_csv,
        "lacking.csv": csv_bytes([row[:-1] for row in rows]),
        "records in a cell.csv": valid_csv
        + csv_bytes(
            make_sheet_rows([make_sales_line(store_name=valid_csv.decode())] * 2)[1:]
        ),
        "only quotes.csv": valid_csv + b'"\n' * 500,
        "text after quote.csv": valid_csv + b'"1/4"/2026,7',
        "long record.csv": valid_csv + b"," * 12 + b"\n" + valid_csv,
        "open quote.csv": valid_csv + b'"never closed' + b"\n" * 500,
        "latin.csv": valid_csv + b"caf\xe9",
        "blank.csv": b"\n" * 500,
        "small.csv": b"DATE",
        "wrong suffix.txt": valid_csv,
    }
    for name, payload in payloads.items():
        (tmp_path / name).write_bytes(payload)
    uploads_df = read_uploads(spark, tmp_path, SALES, "ana")
    files = [
        make_landing_file(0, name, payloads[name]) | {"file_id": file_id}
        for file_id, name in collect_sorted(uploads_df, "file_id", "file_name")
    ]
    blocks_df = decode_and_materialize(
        uploads_df, decoding=DecodeOptions(SplitOptions(span_bytes, span_bytes * 1_000))
    )

    statuses = collect_sorted(
        validate_files(blocks_df), "file_id", "verdict", "missing", "data_rows"
    )
    assert statuses == [
        (file["file_id"], *plain_readers.get_expected_file_status(file))
        for file in files
    ]
    assert [status[1] for status in statuses].count("ok") == 7
    expected = [
        tuple(line.values()) for file in files for line in plain_readers.lines(file)
    ]
    assert (
        collect_sorted(extract_lines(blocks_df), "file_id", "row_no", *SALES.cells)
        == expected
    )


def test_quote_state_propagates_across_many_splits(spark, tmp_path):
    rng = random.Random(1)
    payload = "".join(
        rng.choices(['"\n', "a\n", '"a",b\n', ',"a\n'], [8, 8, 1, 1], k=600)
    ).encode()
    (tmp_path / "quotes.csv").write_bytes(payload)
    expected, in_quotes = [], False
    for start in range(0, len(payload), 5):
        expected.append((start, in_quotes))
        states = quote_states_after(io.BytesIO(payload), start, start + 5)
        in_quotes = states["from_inside" if in_quotes else "from_outside"]
    splits_df = SplitOptions(5, 5).cut(
        read_uploads(spark, tmp_path, SALES, "ana"), tasks=3
    )
    assert collect_sorted(splits_df, "span.start", "span.in_quotes") == expected
