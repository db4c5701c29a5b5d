"""Parse CSV records from a whole file or a byte-range split. Runs inside Spark tasks.

Lines end with LF and belong to the split in which they start. The only parser state needed at the
start of a line is whether it is inside a quoted field.
"""

from __future__ import annotations

import codecs
import csv
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

# Reject files with a longer line or field to avoid running out of task memory.
MAX_RECORD_BYTES = 64 * 2**20

# Matches unquoted text, complete quoted fields and mid-field quotes, stopping only at an unclosed quote.
_UNCLOSED_QUOTE_PREFIX_RE = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'
)
# A CR without LF is data. During parsing it is replaced with a lone surrogate, which cannot occur in valid UTF-8.
_BARE_CR, _STAND_IN = re.compile(r"\r(?!\n)"), "\ud800"


def read_csv_split(
    stream: BinaryIO, start: int = 0, end: float = math.inf, in_quotes: bool = False
) -> Iterator[list[str]]:
    """Yield the file header, then the records starting in the split. `in_quotes` is the quote state at its first line."""
    _seek_line(stream, 0)
    header = next(_iter_records(stream, math.inf), None)
    if header is None:
        return
    yield header

    if start > stream.tell():
        _seek_line(stream, start)
        while (
            in_quotes
            and stream.tell() < end
            and (line := stream.readline(MAX_RECORD_BYTES))
        ):
            in_quotes = _has_unclosed_quote(b'"' + line)
    for record in _iter_records(stream, end):
        if len(record) > len(header):
            raise ValueError("a record is longer than the header")
        yield record


def quote_states_after(stream: BinaryIO, start: int, end: int) -> dict[str, bool]:
    """Return whether a split's lines end inside a quoted field, for both possible initial quote states."""
    _seek_line(stream, start)
    lines = stream.read(max(0, end - stream.tell()))
    if lines and not lines.endswith(b"\n"):
        lines += stream.readline(MAX_RECORD_BYTES)
    return {
        "from_outside": _has_unclosed_quote(lines),
        "from_inside": _has_unclosed_quote(b'"' + lines),
    }


def _has_unclosed_quote(lines: bytes) -> bool:
    return _UNCLOSED_QUOTE_PREFIX_RE.match(lines).end() < len(lines)


def _seek_line(stream: BinaryIO, start: int) -> None:
    """Seek to the first line beginning at or after byte offset `start`, skipping any leading UTF-8 BOM."""
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline(MAX_RECORD_BYTES)
    elif stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)


def _iter_records(stream: BinaryIO, end: float) -> Iterator[list[str]]:
    """Yield records that start between the current offset and `end` (exclusive), skipping blank lines."""
    offset, has_bare_cr, reached_eof = stream.tell(), False, False

    def iter_lines() -> Iterator[str]:
        nonlocal offset, has_bare_cr, reached_eof
        while line := stream.readline(MAX_RECORD_BYTES):
            if len(line) == MAX_RECORD_BYTES:
                raise ValueError("a line is too long")
            offset += len(line)
            text, replacement_count = _BARE_CR.subn(_STAND_IN, line.decode())
            has_bare_cr |= replacement_count > 0
            yield text
        reached_eof = True

    csv.field_size_limit(MAX_RECORD_BYTES)
    reader = csv.reader(iter_lines())
    while offset < end and (record := next(reader, None)) is not None:
        # The reader only hits EOF mid-record when a quoted field is unclosed.
        if reached_eof:
            raise ValueError("a quote never closes")
        if has_bare_cr:
            record, has_bare_cr = [
                field.replace(_STAND_IN, "\r") for field in record
            ], False
        if record:
            yield record
