"""Parse dates from strings and file names, and define reporting periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_max,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    trunc,
    try_to_date,
)

from shelfledger.functions.text import WHITE_SPACE_PATTERN

# Captures day, month and year, allowing surrounding whitespace. Any other text matches with empty groups.
_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
_DATE_PARTS_PATTERN = (
    rf"(?s)^{WHITE_SPACE_PATTERN}*+{_DATE_PATTERN}{WHITE_SPACE_PATTERN}*+\z|.+"
)

# Matches a yyyyMMdd date in a file name.
_FILENAME_DATE_PATTERN = r"20[0-9]{6}"


def parse_sale_date(text: Column) -> Column:
    """Parse a day/month/year string with a four-digit year, returning null if the date is invalid."""
    return regexp_replace(text, _DATE_PARTS_PATTERN, "$3-$2-$1").try_cast("date")


def date_in_file_name(file_name: Column | str) -> Column:
    """Return the latest valid yyyyMMdd date in a file name, or null if there is none."""
    matches = regexp_extract_all(file_name, lit(_FILENAME_DATE_PATTERN), 0)
    return array_max(
        transform(matches, lambda date_text: try_to_date(date_text, "yyyyMMdd"))
    )


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(start_date, end_date))


class Periods:
    """A report's comparison periods, for a literal date or a column of report dates.

    Each predicate is a simple range filter, so for a literal date it is pushed down to the Parquet scan.
    """

    def __init__(self, report_date: date | Column):
        self.report_date = lit(report_date)
        self.month_start = trunc(self.report_date, "month")
        self.same_period_end = add_months(self.report_date, -1)
        self.same_period_start = add_months(self.month_start, -1)

    def is_day(self, day: Column) -> Column:
        """Check whether `day` is the report date."""
        return day == self.report_date

    def in_month_to_date(self, day: Column) -> Column:
        """Check whether `day` is between the start of the month and the report date, inclusive."""
        return day.between(self.month_start, self.report_date)

    def in_same_period(self, day: Column) -> Column:
        """Check whether `day` is in the prior month-to-date period, capped at that month's last day."""
        return day.between(self.same_period_start, self.same_period_end)

    def covers(self, day: Column) -> Column:
        """Check whether `day` is in the current or prior month-to-date period."""
        return self.in_month_to_date(day) | self.in_same_period(day)
