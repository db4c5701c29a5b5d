"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shelfledger.analytics import sketches
from shelfledger.plans import analytics
from shelfledger.plans.sql import load_expected_sql
from shelfledger.schemas import FACT_SALES, SALES
from tests.builders import read_rows, collect_sorted
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int, rel_tolerance: float):
    return pytest.approx(count, rel=rel_tolerance, abs=2)


def test_selling_stores(spark, data_dir):
    stores = defaultdict(set)
    for fact in read_rows(data_dir, FACT_SALES):
        if (fact["day_qty"] or 0) > 0 and None not in (
            fact["store_id"],
            fact["brand_id"],
        ):
            stores[fact["brand_id"], fact["sale_date"]].add(fact["store_id"])
    expected = []
    for brand, day in sorted(stores):
        trailing_stores = set().union(
            *(stores.get((brand, day - timedelta(offset)), ()) for offset in range(28))
        )
        expected.append(
            (
                brand,
                day,
                approx_count(len(stores[brand, day]), 0.08),
                approx_count(len(trailing_stores), 0.08),
            )
        )
    assert collect_sorted(analytics.approx_selling_stores(spark, data_dir)) == expected


def test_store_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "id div 2 as store_id",
        "1L as brand_id",
        "date'2026-03-01' + int(id % 3) as sale_date",
        "1 as day_qty",
    )
    daily_sketches_df = sketches.selling_store_sketches(sales_df)
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_sorted(daily_sketches_df, "stores")
    )
    assert collect_sorted(sketches.selling_stores(daily_sketches_df))[-1][2:] == (
        approx_count(200_000, 0.04),
        approx_count(300_000, 0.04),
    )


def test_assortment_size(spark, data_dir):
    listings = defaultdict(list)
    for line in read_rows(data_dir, SALES.lines):
        listing = (
            (line["id_store"] or "").strip(),
            (line["product_code"] or "").strip(),
        )
        if all(listing):
            listings[
                False,
                " ".join((line["main_category"] or "").lower().split()) or "unknown",
            ].append(listing)
            listings[True, "all"].append(listing)
    assert collect_sorted(analytics.approx_assortment_size(spark, data_dir)) == [
        (
            *key,
            len(lines),
            approx_count(len({product for _, product in lines}), 0.05),
            approx_count(len(set(lines)), 0.05),
        )
        for key, lines in sorted(listings.items())
    ]


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for line in run_sql(load_expected_sql("clean_sales_lines"), data_dir).to_pylist():
        if line["qty"] > 0 and line["revenue"] > 0:
            prices[line["brand"], line["sale_date"].replace(day=1)].append(
                float(line["revenue"]) / line["qty"]
            )
    actual = collect_sorted(analytics.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(prices)
    for brand, month, count, min_price, *quantiles, max_price in actual:
        sorted_prices = sorted(prices[brand, month])
        assert (count, min_price, max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = max(1, math.floor((probability - 0.01) * count))
            max_rank = min(count, math.ceil((probability + 0.01) * count))
            assert (
                sorted_prices[min_rank - 1] <= estimate <= sorted_prices[max_rank - 1]
            )


def assert_frequent_item_estimates(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {code for code, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for code, estimate, total_lines in actual:
        assert total_lines == total
        assert exact_counts[code] >= 0.0015 * total
        assert abs(estimate - exact_counts[code]) <= math.ceil(0.0005 * total)


def test_frequent_products(spark, data_dir):
    codes = (
        (line["product_code"] or "").strip()
        for line in read_rows(data_dir, SALES.lines)
    )
    assert_frequent_item_estimates(
        collect_sorted(analytics.approx_frequent_products(spark, data_dir)),
        Counter(filter(None, codes)),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    case_expr = "case when id % 500 = 0 then 'just enough' when id % 700 = 1 then 'too rare' when id % 3 = 0 then 'hot'"
    lines_df = spark.range(0, 700_000, 1, 7).selectExpr(
        f"{case_expr} else string(id) end as product_code"
    )
    actual = collect_sorted(sketches.frequent_products(lines_df))
    assert [row[0] for row in actual] == ["hot", "just enough"]
    assert_frequent_item_estimates(
        actual, Counter(lines_df.toArrow().column(0).to_pylist())
    )
