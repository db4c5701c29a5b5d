"""Tests for decoding legacy binary (.xls) workbooks, using a synthetic workbook built in this module."""

from __future__ import annotations

import re
from struct import pack

import pytest
from shelfledger.schemas import LEGACY_FILES
from shelfledger.sources.extract_files import (
    DecodeOptions,
    decode_extracts,
    extract_cells,
)
from tests.builders import make_files_df, make_landing_file, collect_sorted

LEGACY_DECODING = DecodeOptions(legacy_workbooks=True)
END_OF_CHAIN = -2


def build_biff_record(record_type: int, body: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(body)) + body


def build_biff_substream(*records: bytes) -> bytes:
    return (
        build_biff_record(0x809, pack("<H14x", 0x600))
        + b"".join(records)
        + build_biff_record(0x0A)
    )


def text(value: str) -> bytes:
    return pack("<HB", len(value), 0) + value.encode("latin-1")


def build_compound_file(stream: bytes) -> bytes:
    """Build an OLE compound file: header, file allocation table, directory, then the stream's sectors in reverse order."""
    sectors = [
        stream.ljust(4096, b"\0")[start : start + 512] for start in range(0, 4096, 512)
    ]
    header = bytes.fromhex("D0CF11E0A1B11AE1") + pack(
        "<22xHH10xIi4xIiIiI", 9, 6, 1, 1, 4096, END_OF_CHAIN, 0, END_OF_CHAIN, 0
    )
    header += pack("<109i", 0, *[-1] * 108)
    allocation_table = pack(
        "<128i", -3, END_OF_CHAIN, END_OF_CHAIN, *range(2, 9), *[-1] * 118
    )
    entries = [
        ("Root Entry", END_OF_CHAIN, 0),
        ("Workbook", 9, 4096),
        ("", 0, 0),
        ("", 0, 0),
    ]
    directory = b"".join(
        pack("<64s52xiI4x", name.encode("utf-16-le"), *start_and_size)
        for name, *start_and_size in entries
    )
    return header + allocation_table + directory + b"".join(reversed(sectors))


def build_xls_workbook(from_1904: bool) -> bytes:
    def build_cell(
        record_type: int, row: int, value: bytes, column: int = 0, style: int = 0
    ) -> bytes:
        return build_biff_record(record_type, pack("<HHH", row, column, style) + value)

    first_sheet = build_biff_substream(
        build_cell(0xFD, 1, pack("<I", 1)),
        build_cell(0xFD, 0, pack("<I", 0)),
        build_cell(0x204, 0, text("b"), column=1),
        build_cell(0x203, 1, pack("<d", 46113.75), column=1, style=1),
        build_cell(0x203, 1, pack("<d", 9), column=2),
        build_biff_record(
            0xBD, pack("<HHHiHiH", 2, 0, 0, -50 << 2 | 3, 0, 0x40280000, 1)
        ),
        build_biff_substream(build_cell(0x204, 3, text("in a chart"))),
        build_cell(0x205, 4, b"\x2a\x01"),
        build_cell(0x06, 5, b"\0" * 6 + b"\xff\xff"),
        build_biff_record(0x207, text("result")),
        build_cell(0x06, 5, pack("<d", 1e21), column=1),
    )
    second_sheet = build_biff_substream(build_cell(0x204, 0, text("other")))

    def build_globals(globals_size: int) -> bytes:
        return build_biff_substream(
            build_biff_record(0x22, pack("<H", from_1904)),
            build_biff_record(0x41E, pack("<H", 164) + text("d mmm yyyy")),
            *(
                build_biff_record(0xE0, pack("<2xH16x", format_id))
                for format_id in (0, 164)
            ),
            *(
                build_biff_record(
                    0x85, pack("<I2xBB", globals_size + offset, 1, 0) + name
                )
                for offset, name in ((len(second_sheet), b"A"), (0, b"B"))
            ),
            # The second shared string has a formatting run and continues as UTF-16 in the CONTINUE record.
            build_biff_record(
                0xFC, pack("<II", 2, 2) + text("a") + pack("<HBH", 5, 8, 1) + b" \xe9t"
            ),
            build_biff_record(0x3C, b"\x01" + "é€".encode("utf-16-le") + b"\0" * 4),
        )

    return build_compound_file(
        build_globals(len(build_globals(0))) + second_sheet + first_sheet
    )


@pytest.mark.parametrize(
    ("from_1904", "day"), [(False, "01/04/2026"), (True, "02/04/2030")]
)
def test_decodes_strings_numbers_dates_and_formulas(spark, from_1904, day):
    valid_xls = build_xls_workbook(from_1904)
    # Deliberately corrupt inputs: a truncated file, a cyclic sector chain, and payloads that are not workbooks.
    corrupt_payloads = [
        valid_xls[:-100],
        valid_xls[:520] + pack("<i", 9) + valid_xls[524:],
        b"a,b\n1,2",
        None,
    ]
    files_df = make_files_df(
        spark,
        *(
            make_landing_file(n, "old.XLS", payload)
            for n, payload in enumerate([valid_xls, *corrupt_payloads])
        ),
    )
    rows = [(" été€", day), ("-0.5", "12"), ("result", "1" + "0" * 21)]
    expected = [
        (0, n, col_index + 1, "ab"[col_index], row[col_index])
        for n, row in enumerate(rows, start=1)
        for col_index in (0, 1)
    ]
    assert (
        collect_sorted(extract_cells(decode_extracts(files_df, LEGACY_DECODING)))
        == expected
    )
