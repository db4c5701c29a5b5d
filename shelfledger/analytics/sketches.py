"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would shuffle every row."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    percentile_approx,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from shelfledger.extracts.cleaning import clean_sales_lines
from shelfledger.functions.text import normalize_category, strip_column
from shelfledger.settings import DEFAULT_RULES, Rules

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def selling_store_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the selling stores for each brand and day."""
    return (
        sales.filter("day_qty > 0 and store_id is not null and brand_id is not null")
        .groupBy("brand_id", "sale_date")
        .agg(hll_sketch_agg("store_id", _HLL_PRECISION).alias("stores"))
    )


def selling_stores(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct selling stores per day and over the trailing `days` days, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy("brand_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "brand_id",
        "sale_date",
        hll_sketch_estimate("stores").alias("stores_day"),
        hll_sketch_estimate(hll_union_agg("stores").over(trailing_window)).alias(
            f"stores_{days}d"
        ),
    )


def assortment_size(sales_lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct products and store listings, per category and in total."""
    lines = sales_lines.withColumns(
        {"store": strip_column("id_store"), "product": strip_column("product_code")}
    )
    # Build sketches per raw category first, so that only the few distinct values need cleaning.
    raw_category_sketches = (
        lines.filter("store <> '' and product <> ''")
        .groupBy("main_category")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("product", _HLL_PRECISION).alias("products"),
            hll_sketch_agg(xxhash64("store", "product"), _HLL_PRECISION).alias(
                "listings"
            ),
        )
    )
    return (
        raw_category_sketches.withColumn(
            "category", normalize_category("main_category")
        )
        .rollup("category")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("products", "listings")
            ),
        )
        .select(isnull("category").alias("is_total"), "*")
        .fillna({"category": "all"})
    )


def price_quantiles(sales_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the exact min and max and the approximate p10, p50 and p90 unit price per brand and month."""
    qty, revenue = col("qty"), col("revenue")
    price = when((qty > 0) & (revenue > 0), revenue.cast("double") / qty)
    return (
        clean_sales_lines(sales_lines, rules)
        .select(
            "brand",
            trunc("sale_date", "month").alias("month_start"),
            price.alias("price"),
        )
        .groupBy("brand", "month_start")
        .agg(
            count("price").alias("lines"),
            F.min("price").alias("min_price"),
            percentile_approx("price", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias("at"),
            F.max("price").alias("max_price"),
        )
        .filter("lines > 0")
        .selectExpr(
            "brand",
            "month_start",
            "lines",
            "min_price",
            "at[0] p10",
            "at[1] p50",
            "at[2] p90",
            "max_price",
        )
    )


def frequent_products(sales_lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find product codes that appear on at least `min_share` of all lines, using a frequent-items sketch.

    There are no false negatives. The count error is at most `min_share` / 8 of all lines, so a
    code with a share below three quarters of `min_share` is never reported.
    """
    # The sketch's error, as a share of all lines, is at most 3.5 / max_items_tracked.
    max_items_tracked = math.ceil(3.5 * 8 / min_share)
    top_k = math.ceil(2 / min_share)
    codes = sales_lines.select(strip_column("product_code").alias("code")).filter(
        "code <> ''"
    )
    top_products = expr(f"approx_top_k(code, {top_k}, {max_items_tracked})")
    return (
        codes.agg(top_products.alias("leaders"), count("*").alias("total_lines"))
        .select(
            inline("leaders").alias("product_code", "estimated_lines"), "total_lines"
        )
        .filter(col("estimated_lines") >= col("total_lines") * min_share * 7 / 8)
    )
