"""Numeric parsing, and arithmetic helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    regexp_replace,
    translate,
    when,
    zeroifnull,
)

from shelfledger.functions.text import WHITE_SPACE_PATTERN, strip
from shelfledger.schemas import MONEY_TYPE, MONEY_SUM_TYPE

# ASCII digits with an optional sign, decimal point and exponent.
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Fast path: most values are plain integers that need no trimming or high-precision decimal arithmetic.
_PLAIN_INTEGER_PATTERN = r"^-?[0-9]{1,15}\z"

# The concatenated groups form the significant part of a number, without padding. Other text captures nothing.
_SIGNIFICANT_PARTS_PATTERN = rf"""(?xs) ^{WHITE_SPACE_PATTERN}*+ (?:
      ([+-]?[0-9]*+\.[0-9]{{22}}) 0*+ ([1-9]) [0-9]*+  # Excess decimals fold into one, so no tie arises.
    | ([+-]?(?:0++\.?0*+|\.0++)) [eE][+-]?[0-9]++      # Zero is zero under any exponent.
    | ([+-]?[0-9]*+\.?[0-9]*+)
      (?: ([eE][+-]?) 0* ([0-9]{{1,4}}) [0-9]*+ )?     # Rescaling 1e-99999999 would take minutes.
    ) {WHITE_SPACE_PATTERN}*+ \z | .+"""

# Allows 15 integer digits, so the cast itself rejects magnitudes of 1e15 or more.
_EXACT_DECIMAL_TYPE = "decimal(38,23)"


def _parse_decimal(text: Column) -> Column:
    """Parse a decimal with enough precision to truncate or round to cents exactly, returning null if invalid."""
    return regexp_replace(text, _SIGNIFICANT_PARTS_PATTERN, "$1$2$3$4$5$6").try_cast(
        _EXACT_DECIMAL_TYPE
    )


def is_number(text: Column) -> Column:
    """Check for a number with magnitude below 1e15. '1e1' is valid; '1,000', 'NaN' and null are not."""
    return parse_store_number(text).isNotNull()


def parse_store_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null if invalid."""
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), text.cast("bigint")).otherwise(
        _parse_decimal(text).cast("bigint")
    )


def parse_quantity(text: Column) -> Column:
    """Parse a number and round it half-even to an integer, returning 0 if invalid."""
    return _round_or_zero(text, 0, "bigint")


def parse_revenue(text: Column) -> Column:
    """Parse a number and round it half-even to two decimal places, returning 0 if invalid."""
    return _round_or_zero(text, 2, MONEY_TYPE)


def _round_or_zero(text: Column, scale: int, dtype: str) -> Column:
    rounded = zeroifnull(bround(_parse_decimal(text), scale))
    return when(
        text.rlike(_PLAIN_INTEGER_PATTERN), text.cast("bigint").cast(dtype)
    ).otherwise(rounded.cast(dtype))


def parse_local_number(text: Column) -> Column:
    """Parse a manually entered report value as a double, returning null if invalid.

    If there is a comma, it is the decimal separator and dots are thousands separators: '1.234,5' is 1234.5.
    Otherwise the text is parsed as a plain number: '1.250' is 1.25.
    """
    trimmed = strip(text)
    normalized = when(trimmed.contains(","), translate(trimmed, ",.", ".")).otherwise(
        trimmed
    )
    return when(normalized.rlike(_NUMBER_PATTERN), normalized.cast("double"))


def sum_units(units: Column | str, where: Column | None = None) -> Column:
    """Sum a quantity over the rows matching `where`, returning 0 for empty or all-null input."""
    units = col(units) if isinstance(units, str) else units
    return zeroifnull(F.sum(units if where is None else when(where, units)))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a monetary amount exactly over the rows matching `where`, returning 0 for empty or all-null input."""
    return sum_units(amount, where).cast(MONEY_SUM_TYPE)


def whole_units(amount: Column | str) -> Column:
    """Round an amount to whole currency units for reporting, with ties rounded away from zero."""
    return F.round(amount, 0).cast("bigint")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning 0 if the divisor is zero. Negative divisors are used as is."""
    has_zero_operand = (divisor == 0) | (dividend == 0)
    return when(has_zero_operand, 0.0).otherwise(
        dividend.cast("double") / divisor.cast("double")
    )


def days_of_stock(
    stock_volume: Column, units_sold: Column, days_elapsed: Column | int
) -> Column:
    """Compute days of supply: `stock_volume` divided by the average units sold per day."""
    return safe_divide(stock_volume, units_sold / days_elapsed)


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the change from `previous` to `current` as a fraction of `previous`."""
    return safe_divide(current - previous, previous)
