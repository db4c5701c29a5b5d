"""String helpers for normalizing whitespace, case and category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    ifnull,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Unicode whitespace, including non-breaking spaces. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_RANGES = r"\p{Z}\t-\r\x1c-\x1f\x85"
WHITE_SPACE_PATTERN = f"[{WHITE_SPACE_RANGES}]"

UNKNOWN_CATEGORY = "unknown"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return btrim(text, lit(WHITE_SPACE))


def strip_column(name: str) -> Column:
    """Apply `strip` to a raw column, skipping values that start and end in visible ASCII (the common case)."""
    column = col(name)
    is_trimmed = column.between("!", "~") & F.substring(
        column.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return when(is_trimmed, column).otherwise(strip(column))


def squash(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space. Null becomes ''."""
    return ifnull(trim(regexp_replace(text, f"{WHITE_SPACE_PATTERN}+", " ")), lit(""))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def or_default(text: Column, default: str) -> Column:
    """Replace nulls and empty strings with `default`."""
    return ifnull(empty_to_null(text), lit(default))


def title_case(text: Column) -> Column:
    """Capitalize each run of letters in text normalized by `squash`: "o'neil-x1c" becomes "O'Neil-X1C".

    `initcap` only treats spaces as word boundaries, so a tab and a space are temporarily inserted at
    the other boundaries. This is safe because normalized text contains no tabs.
    """
    delimited = regexp_replace(text, r"(?<=[^\p{L} ])(?=\p{L})", "\t ")
    return replace(initcap(delimited), lit("\t "), lit(""))


def strip_category_code(category: Column | str) -> Column:
    """Normalize whitespace and drop one leading category code: '2204 - RTL - Laptop' becomes 'RTL - Laptop'."""
    return regexp_replace(squash(category), r"^[0-9]+ - ", "")


def normalize_category(category: Column | str) -> Column:
    """Return a lowercase, whitespace-normalized category for grouping, or 'unknown' if blank."""
    return or_default(lower(squash(category)), UNKNOWN_CATEGORY)


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case. Null input returns false."""
    return ifnull(lower(text).contains(substring.lower()), lit(False))


def file_suffix(file_name: Column | str) -> Column:
    """Return the lowercase file extension including the dot, or '' if there is none."""
    return lower(regexp_extract(file_name, r"\.[^.]*\z", 0))
