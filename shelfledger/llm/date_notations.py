"""Detect date formats and parse dates in text using Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    lit,
    map_from_arrays,
    split,
    substring,
    transform,
    when,
)

# Spark datetime patterns, in priority order. The first match is used.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "dd-MM-yyyy",
    "dd-MMM-yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
)
# Month-first alternatives for the ambiguous formats.
MONTH_FIRST_FORMATS = {"dd/MM/yyyy": "MM/dd/yyyy", "d/M/yyyy": "M/d/yyyy"}

MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in MONTHS]
_FIELD_PATTERNS = {
    "yyyy": r"\d{4}",
    "MMMM": f"(?:{'|'.join(MONTHS)})",
    "MMM": f"(?:{'|'.join(_SHORT_MONTHS)})",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
}


def build_date_regex(*date_formats: str) -> str:
    """Build a regex that matches any of the given formats, without checking that the date is valid."""
    return re.sub(
        r"\w+",
        lambda match: _FIELD_PATTERNS[match[0]],
        "|".join(date_formats).replace(".", r"\."),
    )


def detect_date_format(text: Column, month_first: bool) -> Column:
    """Return the Spark datetime pattern of a date string, or null if no supported format matches."""
    overrides = MONTH_FIRST_FORMATS if month_first else {}
    return coalesce(
        *(
            when(text.rlike(f"^{build_date_regex(fmt)}$"), overrides.get(fmt, fmt))
            for fmt in DATE_FORMATS
        )
    )


def parse_date_with_format(text: Column, date_format: Column) -> Column:
    """Parse a date in the given format, returning null if invalid regardless of Spark's time parser policy."""
    field_keys = transform(
        split(date_format, r"\W+"), lambda field: substring(field, 1, 1)
    )
    parts = map_from_arrays(field_keys, split(text, r"\W+"))
    month_from_name = array_position(lit(_SHORT_MONTHS), substring(parts["M"], 1, 3))
    month = coalesce(parts["M"].try_cast("long"), month_from_name)
    return concat_ws("-", parts["y"], month, parts["d"]).try_cast("date")
