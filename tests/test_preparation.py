"""Tests for transforming raw extract lines into prepared sales and stock rows."""

from __future__ import annotations

from datetime import date

from shelfledger.extracts.batch import validate_batch
from shelfledger.extracts.preparation import prepare_sales, prepare_stock
from shelfledger.extracts.validation import resolve_stock_dates
from shelfledger.schemas import SALES, STOCK
from shelfledger.settings import DEFAULT_RULES, Rules
from tests.builders import (
    BASE_TIMESTAMP,
    make_batch,
    make_sales_line,
    make_stock_line,
    collect_sorted,
    make_upload,
)


def run_prepare_sales(spark, lines, rules=DEFAULT_RULES):
    batch = make_batch(spark, make_upload(1, lines))
    return prepare_sales(batch.lines[SALES], batch.uploads, rules)


def run_prepare_stock(spark, lines, rules=DEFAULT_RULES):
    batch = make_batch(spark, make_upload(1, lines, STOCK))
    return prepare_stock(batch.lines[STOCK], batch.uploads, date(2026, 4, 1), rules)


def test_returns_and_swaps_net_against_sales(spark):
    lines = [
        make_sales_line(quantity="3", revenue="1500"),
        make_sales_line(quantity="0", revenue="0", type_of_output="Swap"),
        make_sales_line(quantity="-1", revenue="-500", type_of_output="Return"),
    ]
    prepared_df = run_prepare_sales(spark, lines)
    assert collect_sorted(prepared_df, *SALES.key, *SALES.measures) == [
        (date(2026, 4, 1), 11, "Dell", 2, 1000)
    ]


def test_rounds_before_aggregating_and_uses_last_store_name(spark):
    lines = [
        make_sales_line(quantity="0.5", revenue="0.005"),
        make_sales_line(quantity="0.5", revenue="0.005", store_name=" "),
    ]
    assert collect_sorted(
        run_prepare_sales(spark, lines), "store_name", *SALES.measures
    ) == [("UNKNOWN STORE", 0, 0)]


def test_stock_derives_brand_from_product_name_and_buckets_by_status(spark):
    lines = [
        make_stock_line(product_name="MacBook Pro 16", quantity="6"),
        make_stock_line(
            product_name="Laptop msi Raider", inventory_status="3-Show", quantity="1"
        ),
        make_stock_line(
            product_name="Laptop MSI Titan",
            inventory_status="7-Show (Sample)",
            quantity="2",
        ),
        make_stock_line(
            product_name="Nameless machine",
            inventory_status="5-Error (New)",
            quantity="5",
        ),
        make_stock_line(inventory_status="1-new"),
    ]
    assert collect_sorted(
        run_prepare_stock(spark, lines), "brand", *STOCK.measures
    ) == [
        ("Apple", 6, 0, 0, 6),
        ("Dell", 0, 0, 0, 0),
        ("MSI", 0, 0, 3, 3),
        ("UNKNOWN", 0, 5, 0, 5),
    ]


def test_category_and_status_buckets_are_configurable(spark):
    rules = Rules(category_keyword="phone", display_statuses=["Demo"])
    phone_fields = {
        "main_category": "Phone",
        "sub_category": "Smartphone",
        "quantity": "4",
    }
    assert collect_sorted(
        run_prepare_sales(
            spark, [make_sales_line(), make_sales_line(**phone_fields)], rules
        ),
        "day_qty",
    ) == [(4,)]
    stock_lines = [
        make_stock_line(),
        make_stock_line(**phone_fields, inventory_status="Demo"),
    ]
    assert collect_sorted(
        run_prepare_stock(spark, stock_lines, rules), *STOCK.measures
    ) == [(0, 0, 4, 4)]


def test_stock_date_precedence_is_explicit_then_file_name_then_fallback(spark):
    uploads_df = make_batch(
        spark,
        make_upload(
            1, [], STOCK, file_name="s_20260301.csv", stock_date=date(2026, 2, 1)
        ),
        make_upload(2, [], STOCK, file_name="s_20260301.csv"),
        make_upload(3, [], STOCK),
    ).uploads
    assert collect_sorted(
        resolve_stock_dates(uploads_df, date(2026, 3, 9)), "stock_date", "date_source"
    ) == [
        (date(2026, 2, 1), "typed"),
        (date(2026, 3, 1), "file_name"),
        (date(2026, 3, 9), "fallback"),
    ]
    assert collect_sorted(resolve_stock_dates(uploads_df, None), "stock_date")[-1] == (
        BASE_TIMESTAMP.date(),
    )


def test_bigint_sum_overflow_fails_only_the_affected_upload(spark):
    overflow_lines = [make_sales_line(quantity="9" * 15)] * 9_300
    validated_batch = validate_batch(
        make_batch(
            spark, make_upload(1, overflow_lines), make_upload(2, [make_sales_line()])
        )
    )
    assert collect_sorted(validated_batch.violations) == [(1, "quantity_range", 1)]
    assert collect_sorted(validated_batch.rows[SALES], "upload_id") == [(2,)]
