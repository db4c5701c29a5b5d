"""Tests for column functions, covering edge cases and parity with Python arithmetic and string methods."""

from __future__ import annotations

import calendar
import re
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from shelfledger.functions import brands, dates, numbers, text
from shelfledger.settings import Rules

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, data_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


# The malformed values below are synthetic test data.
EXAMPLES = {
    text.strip: {
        " \ta  b\xa0\n": "a  b",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        " ": "",
        None: None,
    },
    text.squash: {" a \t\xa0b\n": "a b", None: ""},
    text.strip_category_code: {
        "20 -  RTL - Laptop": "RTL - Laptop",
        "1 - 2 - X": "2 - X",
        "20": "20",
        "20-X": "20-X",
    },
    text.file_suffix: {"a.b.XLSX": ".xlsx", "csv": "", "a.csv\n": ".csv\n"},
    brands.normalize_brand: {
        "hp": "HP",
        " msi\t": "MSI",
        "ZYLO": "Zylo",
        "NUVO-TEKK": "Nuvo-Tekk",
        "o'neil": "O'Neil",
        "3m  x1carbon": "3M X1Carbon",
        "ÉLAN": "Élan",
        "UNKNOWN": "Unknown",
        "NaN": "UNKNOWN",
        "": "UNKNOWN",
        None: "UNKNOWN",
    },
    brands.brand_of_product: {
        "Laptop (asus) X": "Asus",
        " laptop\xa0hp/14s": "HP",
        "MacBookPro": "Apple",
        "Laptop Macbook Air": "Macbook",
        "Laptop Gaming Asus": "Gaming",
        "Laptops Acer": "UNKNOWN",
        "Laptop /x": "UNKNOWN",
        "Laptop ...": "UNKNOWN",
        "Laptop": "UNKNOWN",
        "Bag\nLaptop Acer": "UNKNOWN",
        None: "UNKNOWN",
    },
    dates.parse_sale_date: {
        "3/7/2026": date(2026, 7, 3),
        "\t29/02/2024\xa0": date(2024, 2, 29),
        "29/02/2026": None,
        "2026-07-23": None,
        "23/07/26": None,
        "23/07/2026 10:00": None,
        "001/07/2026": None,
        "1/1/0000": None,
        None: None,
    },
    dates.date_in_file_name: {
        "stock_20260611_093015.xlsx": date(2026, 6, 11),
        "a_20261340_20260715_20260701": date(2026, 7, 15),
        "20260611093015": date(2026, 6, 11),
        "x2020260723": None,
        "stock.xlsx": None,
    },
    numbers.parse_store_number: {
        "12.0": 12,
        "12.9": 12,
        "-12.9": -12,
        " 0012\t": 12,
        "0." + "9" * 40: 0,
        "0e999": 0,
        "9" * 15: 10**15 - 1,
        "1e15": None,
        "1e99999999": None,
        "S-12": None,
        "1 2": None,
        ".": None,
        "": None,
        None: None,
    },
    numbers.parse_quantity: {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "2.5" + "0" * 40 + "1": 3,
        "1e3": 1000,
        "1e-99999999": 0,
        "1,000": 0,
        "1d": 0,
        "NaN": 0,
        "inf": 0,
        None: 0,
    },
    numbers.parse_revenue: {
        "0.125": Decimal("0.12"),
        "0.135": Decimal("0.14"),
        "1.5E+3": Decimal(1500),
        "": 0,
    },
    numbers.parse_local_number: {
        "1.234,5": 1234.5,
        " 1.250 ": 1.25,
        "1,234": 1.234,
        "-1e2": -100.0,
        "1.234.567": None,
        "1,234,567": None,
        "NaN": None,
        "1d": None,
        " ": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    examples = EXAMPLES[function]
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples)))
        == examples
    )


def test_whitespace_pattern_matches_character_list(spark):
    characters = [chr(code) for code in range(0xD800)]
    matches = apply_column_function(
        spark, lambda value: value.rlike(text.WHITE_SPACE_PATTERN), characters
    )
    assert (
        "".join(
            character for character, is_space in zip(characters, matches) if is_space
        )
        == text.WHITE_SPACE
    )


def test_brand_rules_are_configurable(spark):
    rules = Rules(
        brand_spellings=["OnePlus"],
        brand_by_name_prefix={"galaxy s": "Samsung"},
        product_word="Phone",
    )
    names = ["phone ONEPLUS 9", "Galaxy  S20", "Phone hp", "Laptop Acer"]
    actual = apply_column_function(
        spark, lambda name: brands.brand_of_product(name, rules), names
    )
    assert actual == ["OnePlus", "Samsung", "Hp", "UNKNOWN"]


@few_large_examples
@given(st.lists(st.text("00112455599..eE+- ", max_size=8), min_size=100, max_size=200))
def test_number_parsing_matches_exact_fractions(spark, cells):
    def parse_fraction(cell: str) -> Fraction | None:
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip())
        return (
            Fraction(Decimal(cell))
            if is_number and abs(Fraction(Decimal(cell))) < 10**15
            else None
        )

    values = [parse_fraction(cell) for cell in cells]
    assert apply_column_function(spark, numbers.parse_store_number, cells) == [
        value and int(value) for value in values
    ]
    assert apply_column_function(spark, numbers.parse_quantity, cells) == [
        round(value or 0) for value in values
    ]
    assert apply_column_function(spark, numbers.parse_revenue, cells) == [
        round(value or 0, 2) for value in values
    ]


@few_large_examples
@given(
    st.lists(st.text("xXyéÉöжЖ4-'. \t\xa0", max_size=10), min_size=100, max_size=200)
)
def test_unlisted_brands_are_title_cased(spark, cells):
    expected = [" ".join(cell.split()).title() or "UNKNOWN" for cell in cells]
    assert apply_column_function(spark, brands.normalize_brand, cells) == expected


def test_whole_units_rounds_half_away_from_zero(spark):
    amounts = [Decimal("2.50"), Decimal("-2.50"), Decimal("2.49"), None]
    assert apply_column_function(
        spark, numbers.whole_units, amounts, pa.decimal128(38, 2)
    ) == [3, -3, 2, None]


def test_ratios_return_zero_for_zero_divisors_and_allow_negative_divisors(spark):
    ratios = [
        numbers.days_of_stock(lit(8), lit(-6), 30),
        numbers.days_of_stock(lit(8), lit(0), 30),
        numbers.growth_rate(lit(100), lit(-50)),
        numbers.growth_rate(lit(100), lit(0)),
    ]
    assert tuple(spark.range(1).select(*ratios).first()) == (-40, 0, -3, 0)


def test_prior_month_period_is_capped_at_month_end(spark):
    def get_expected_bounds(day: date) -> list[date]:
        start = (day.replace(day=1) - timedelta(1)).replace(day=1)
        return [
            start,
            start.replace(
                day=min(day.day, calendar.monthrange(start.year, start.month)[1])
            ),
        ]

    def get_period_bounds(day):
        return array(
            dates.Periods(day).same_period_start, dates.Periods(day).same_period_end
        )

    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(800)]
    assert apply_column_function(spark, get_period_bounds, days, pa.date32()) == [
        get_expected_bounds(day) for day in days
    ]
