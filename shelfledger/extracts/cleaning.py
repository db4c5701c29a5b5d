"""Parse raw text lines into typed rows. All transformations are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, ifnull, inline, lit, struct, when

from shelfledger.functions.brands import brand_of_product, normalize_brand
from shelfledger.functions.dates import parse_sale_date
from shelfledger.functions.numbers import (
    parse_quantity,
    parse_revenue,
    parse_store_number,
)
from shelfledger.functions.text import (
    contains_ignore_case,
    empty_to_null,
    or_default,
    strip_column,
)
from shelfledger.settings import DEFAULT_RULES, UNKNOWN_STORE, Rules


def in_category(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether both category columns contain the keyword as a substring, so 'Laptop Bag' also matches."""
    keyword = rules.category_keyword
    return contains_ignore_case("main_category", keyword) & contains_ignore_case(
        "sub_category", keyword
    )


def parse_sales_lines(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: Column
) -> DataFrame:
    """Parse sales lines in all categories, also selecting `extra_columns`, which are evaluated on the raw values.

    Lines without a valid date or store are dropped. An invalid quantity or revenue defaults to 0.
    Product returns, zero values and duplicate lines are kept.
    """
    keys = {
        "sale_date": parse_sale_date(col("date_text")),
        "store_number": parse_store_number(col("id_store")),
    }
    return _with_required_columns(lines, keys).select(
        "upload_id",
        "row_no",
        "sale_date",
        *_store_and_product_columns(),
        normalize_brand(col("brand_name"), rules).alias("brand"),
        parse_quantity(col("quantity")).alias("qty"),
        parse_revenue(col("revenue")).alias("revenue"),
        *extra_columns,
    )


def clean_sales_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter sales lines to the reporting category and parse them."""
    return parse_sales_lines(lines.filter(in_category(rules)), rules)


def clean_stock_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse stock lines in the reporting category and bucket their quantities by inventory status.

    Lines without a valid store are dropped. Lines with an unmapped status are kept, with 0 in all three buckets.
    """
    keys = {"store_number": parse_store_number(col("id_store"))}
    parsed_lines = _with_required_columns(
        lines.filter(in_category(rules)), keys
    ).select(
        "upload_id",
        "row_no",
        *_store_and_product_columns(),
        brand_of_product(col("product_name"), rules).alias("brand"),
        ifnull(strip_column("inventory_status"), lit("")).alias("inventory_status"),
        parse_quantity(col("quantity")).alias("qty"),
    )
    bucket_columns = {
        bucket: when(col("inventory_status").isin(statuses), col("qty")).otherwise(0)
        for bucket, statuses in rules.status_buckets.items()
    }
    return parsed_lines.withColumns(bucket_columns)


def _with_required_columns(
    lines: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add `columns` and drop the rows where any of them is null.

    With a plain projection, Spark would inline the expressions into the filter and parse each value
    twice. A single-row generator ensures they are evaluated only once.
    """
    generator = inline(
        array(struct(*(expr.alias(name) for name, expr in columns.items())))
    )
    return lines.select("*", generator).dropna(subset=list(columns))


def _store_and_product_columns() -> list[Column]:
    return [
        col("store_number").alias("id_store"),
        or_default(strip_column("store_name"), UNKNOWN_STORE).alias("store_name"),
        empty_to_null(strip_column("product_code")).alias("product_code"),
    ]
