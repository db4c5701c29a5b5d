"""Parse cells from legacy binary Excel (.xls) workbooks. Runs inside Spark tasks.

See [MS-CFB] for the container format and [MS-XLS] for the BIFF8 records it contains.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from enum import IntEnum

from shelfledger.sources.xlsx import NUMBER, OTHER, TEXT, Cell, serial_day, shows_date

_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
_BIFF8 = b"\x00\x06"
_END_OF_CHAIN = -2
_MINI_SECTOR_BYTES = 64


class _RecordType(IntEnum):
    """BIFF8 record types used by this parser, named as in the specification."""

    FORMULA = 0x06
    EOF = 0x0A
    DATE_1904 = 0x22
    FILE_PASS = 0x2F
    CONTINUE = 0x3C
    BOUND_SHEET = 0x85
    MUL_RK = 0xBD
    R_STRING = 0xD6
    XF = 0xE0
    SST = 0xFC
    LABEL_SST = 0xFD
    NUMBER = 0x203
    LABEL = 0x204
    BOOL_ERR = 0x205
    STRING = 0x207
    RK = 0x27E
    FORMAT = 0x41E
    BOF = 0x809


class LegacyWorkbook:
    """An in-memory workbook with the same interface as `xlsx.Workbook`. Corrupt input raises an exception."""

    def __init__(self, payload: bytes):
        self._stream = _read_workbook_stream(payload)
        self.sheets: dict[str, int] = {}
        self._from_1904, self._shared = False, []
        custom_formats, format_ids = {}, []
        for record_type, reader in _iter_substream_records(self._stream, 0):
            if record_type == _RecordType.FILE_PASS:
                raise ValueError("the workbook is encrypted")
            if record_type == _RecordType.BOUND_SHEET:
                (offset,) = reader.take("I2x")
                self.sheets[reader.text("B")] = offset
            elif record_type == _RecordType.DATE_1904:
                self._from_1904 = reader.take("H") == (1,)
            elif record_type == _RecordType.FORMAT:
                (format_id,) = reader.take("H")
                custom_formats[format_id] = reader.text()
            elif record_type == _RecordType.XF:
                format_ids += reader.take("2xH")
            elif record_type == _RecordType.SST:
                self._shared = [
                    Cell(TEXT, reader.text()) for _ in range(*reader.take("4xI"))
                ]
        self._date_styles = {
            style
            for style, format_id in enumerate(format_ids)
            if shows_date(format_id, custom_formats)
        }

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Iterate over (row number, cells by column), skipping empty rows and cells. Both indexes are 1-based."""
        rows = defaultdict(dict)
        for row, column, cell in self._cells(self.sheets[sheet_name]):
            if cell.value:
                rows[row + 1][column + 1] = cell
        return iter(sorted(rows.items()))

    def _cells(self, offset: int) -> Iterator[tuple[int, int, Cell]]:
        for record_type, reader in _iter_substream_records(self._stream, offset):
            if record_type == _RecordType.LABEL_SST:
                row, column, index = reader.take("HH2xI")
                yield row, column, self._shared[index]
            elif record_type in (_RecordType.LABEL, _RecordType.R_STRING):
                yield *reader.take("HH2x"), Cell(TEXT, reader.text())
            elif record_type == _RecordType.NUMBER:
                row, column, style, value = reader.take("HHHd")
                yield row, column, self._number(value, style)
            elif record_type in (_RecordType.RK, _RecordType.MUL_RK):
                row, first_column = reader.take("HH")
                for column in range(first_column, first_column + reader.left // 6):
                    style, packed = reader.take("Hi")
                    yield row, column, self._number(_decode_rk_number(packed), style)
            elif record_type == _RecordType.BOOL_ERR:
                row, column, value, is_error = reader.take("HH2xBB")
                if not is_error:
                    yield row, column, _boolean_cell(value)
            elif record_type == _RecordType.FORMULA:
                row, column, style, result = reader.take("HHH8s")
                if not result.endswith(b"\xff\xff"):
                    yield row, column, self._number(*struct.unpack("<d", result), style)
                elif result[0] == 1:
                    yield row, column, _boolean_cell(result[2])
            elif record_type == _RecordType.STRING:
                # Holds the string result of the preceding FORMULA record.
                yield row, column, Cell(TEXT, reader.text())

    def _number(self, value: float, style: int) -> Cell:
        date_value = (
            serial_day(value, self._from_1904) if style in self._date_styles else None
        )
        return Cell(NUMBER, f"{Decimal(repr(value)).normalize():f}", date_value)


class _RecordReader:
    """Sequential reader over the payload of a record and its CONTINUE records."""

    def __init__(self, parts: list[bytes]):
        self._part = memoryview(parts[0])
        self._later = parts[:0:-1]

    @property
    def left(self) -> int:
        return len(self._part)

    def take(self, fmt: str) -> tuple:
        return struct.unpack(f"<{fmt}", self._read(struct.calcsize(f"<{fmt}")))

    def text(self, length_fmt: str = "H") -> str:
        """Read a string. If its characters span records, each CONTINUE record redeclares the character width."""
        length, flags = self.take(f"{length_fmt}B")
        trailer_size = 4 * self.take("H")[0] if flags & 8 else 0
        trailer_size += self.take("I")[0] if flags & 4 else 0
        utf16_bytes = bytearray()
        while remaining := length - len(utf16_bytes) // 2:
            if not self.left:
                (flags,) = self.take("B")
            width = 2 if flags & 1 else 1
            raw = self._read(max(min(remaining, self.left // width), 1) * width)
            utf16_bytes += (
                raw if width == 2 else raw.decode("latin-1").encode("utf-16-le")
            )
        self._read(trailer_size)
        return utf16_bytes.decode("utf-16-le", errors="replace")

    def _read(self, size: int) -> bytearray:
        data = bytearray()
        while remaining := size - len(data):
            if not self.left:
                self._part = memoryview(self._later.pop())
            data += self._part[:remaining]
            self._part = self._part[remaining:]
        return data


def _iter_substream_records(
    stream: bytes, offset: int
) -> Iterator[tuple[int, _RecordReader]]:
    """Yield the records from a BOF up to its matching EOF, skipping embedded charts."""
    if not stream.startswith(
        struct.pack("<H", _RecordType.BOF), offset
    ) or not stream.startswith(_BIFF8, offset + 4):
        raise ValueError("this is no BIFF8 workbook")
    depth = 0
    while True:
        (record_type,), parts = struct.unpack_from("<H", stream, offset), []
        while not parts or stream.startswith(
            struct.pack("<H", _RecordType.CONTINUE), offset
        ):
            (size,) = struct.unpack_from("<H", stream, offset + 2)
            parts += struct.unpack_from(f"{size}s", stream, offset + 4)
            offset += 4 + size
        depth += (record_type == _RecordType.BOF) - (record_type == _RecordType.EOF)
        if depth == 0:
            return
        if depth == 1:
            yield record_type, _RecordReader(parts)


def _read_workbook_stream(payload: bytes) -> bytes:
    """Extract the `Workbook` stream from a compound file."""
    if not payload.startswith(_SIGNATURE):
        raise ValueError("this is no binary workbook")
    shift, dir_start, mini_cutoff, minifat_start, difat_sector, difat_count = (
        struct.unpack_from("<30xH16xi4xIi4xiI", payload)
    )
    sectors, difat = _split_into_chunks(payload, 2**shift)[1:], _unpack_int32s(
        payload[76:512]
    )
    for _ in range(min(difat_count, len(sectors))):
        *entries, difat_sector = _unpack_int32s(sectors[difat_sector])
        difat += entries
    fat = _unpack_int32s(b"".join(sectors[sector] for sector in difat if sector >= 0))
    root, *entries = struct.iter_unpack(
        "<64s52xiI4x", _read_sector_chain(sectors, fat, dir_start)
    )
    start, size = {
        name[:18].decode("utf-16-le", "replace"): location
        for name, *location in entries[::-1]
    }["Workbook\0"]
    if size < mini_cutoff:
        mini_sectors = _split_into_chunks(
            _read_sector_chain(sectors, fat, root[1]), _MINI_SECTOR_BYTES
        )
        sectors, fat = mini_sectors, _unpack_int32s(
            _read_sector_chain(sectors, fat, minifat_start)
        )
    return struct.unpack_from(f"{size}s", _read_sector_chain(sectors, fat, start))[0]


def _read_sector_chain(sectors: list[bytes], fat: list[int], sector: int) -> bytes:
    """Concatenate the sectors in a chain. The file allocation table (`fat`) maps each sector to the next."""
    chain = []
    while sector != _END_OF_CHAIN:
        if sector < 0 or len(chain) > len(sectors):
            raise ValueError("a chain of sectors is broken")
        chain.append(sectors[sector])
        sector = fat[sector]
    return b"".join(chain)


def _split_into_chunks(data: bytes, size: int) -> list[bytes]:
    return [
        data[start : start + size] for start in range(0, len(data) - size + 1, size)
    ]


def _unpack_int32s(data: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<i", data)]


def _decode_rk_number(packed: int) -> float:
    """Decode an RK value: a 30-bit integer or the high 30 bits of a double, divided by 100 if flagged."""
    value = (
        float(packed >> 2)
        if packed & 2
        else struct.unpack("<d", struct.pack("<4xi", packed & ~3))[0]
    )
    return value / 100 if packed & 1 else value


def _boolean_cell(value: int) -> Cell:
    return Cell(OTHER, "TRUE" if value else "FALSE")
