"""The brand report: month-over-month sales and days of stock per brand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    dayofmonth,
    desc,
    explode,
    last_day,
    lit,
    row_number,
    when,
)

from shelfledger.functions.dates import Periods, explode_date_range
from shelfledger.functions.numbers import (
    days_of_stock,
    growth_rate,
    sum_money,
    sum_units,
)
from shelfledger.operators.grouping import union_all
from shelfledger.reports.layout import BRAND_HEADERS, REVENUE_COLUMNS, TOTAL_ROW_LABEL
from shelfledger.schemas import SALES, STOCK, STOCK_BUCKETS
from shelfledger.warehouse.star import StarSchema

SALES_METRICS = ("day_qty", "day_rev", "mtd_qty", "mtd_rev", "sp_qty", "sp_rev")


def build_brand_report(
    star: StarSchema, sales_date: date, stock_date: date | None = None
) -> DataFrame:
    """Return daily, month-to-date and same-period sales, stock and ratios per brand, plus a total row.

    Stock is read for exactly `stock_date`, which defaults to `sales_date`. A brand is included if it
    has a month-to-date sales row or a stock row, even if these sum to zero. The total row covers
    only the included brands and is present even if there are none.
    """
    snapshot = _filter_snapshot(star.stock, stock_date or sales_date)
    metrics = aggregate_period_metrics(
        star.sales, snapshot, ["brand_id"], Periods(sales_date)
    )
    return _build_single_date_report(star.with_brand(metrics), sales_date)


def build_brand_report_from_facts(
    sales: DataFrame, stock: DataFrame, sales_date: date, stock_date: date | None = None
) -> DataFrame:
    """Build the same report as `build_brand_report` from any facts with a `brand` column, such as prepared uploads."""
    metrics = aggregate_period_metrics(
        sales,
        _filter_snapshot(stock, stock_date or sales_date),
        ["brand"],
        Periods(sales_date),
    )
    return _build_single_date_report(metrics, sales_date)


def brand_report_history(star: StarSchema) -> DataFrame:
    """Build the brand report for every calendar day in the sales history, using that day's stock.

    The facts are pre-aggregated to one row per brand and day, so only aggregated sales rows are
    exploded across the two months of report dates they contribute to.
    """
    date_bounds = star.sales.agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    calendar = date_bounds.select(
        explode_date_range("first", "last").alias("report_date")
    )
    sales = (
        star.sales.groupBy("brand_id", "sale_date")
        .agg(*(F.sum(measure).alias(measure) for measure in SALES.measures))
        .withColumn(
            "report_date",
            explode_date_range("sale_date", last_day(add_months("sale_date", 1))),
        )
    )
    stock = (
        star.stock.groupBy("brand_id", "stock_date")
        .agg(*(F.sum(measure).alias(measure) for measure in STOCK.measures))
        .withColumn("report_date", col("stock_date"))
    )
    periods = Periods(col("report_date"))
    metrics = star.with_brand(
        aggregate_period_metrics(sales, stock, ["report_date", "brand_id"], periods)
    )
    return _rank_and_add_totals(
        metrics.join(calendar, "report_date", "left_semi"), calendar
    )


def build_store_brand_scorecard(
    star: StarSchema, sales_date: date, stock_date: date | None = None
) -> DataFrame:
    """Compute the brand report metrics for each store, without totals."""
    snapshot = _filter_snapshot(star.stock, stock_date or sales_date)
    metrics = aggregate_period_metrics(
        star.sales, snapshot, ["store_id", "brand_id"], Periods(sales_date)
    )
    return star.with_names(metrics).select(
        "id_store",
        "store_name",
        "brand",
        *SALES_METRICS,
        "stock_volume",
        *_ratio_columns(col("stock_volume"), sales_date.day),
        rank_by_revenue("id_store"),
    )


def aggregate_period_metrics(
    sales: DataFrame, snapshot: DataFrame, key_cols: Sequence[str], periods: Periods
) -> DataFrame:
    """Aggregate stock and all three sales periods by `key_cols`, with one scan per input and one shuffle.

    A key is kept only if it has a month-to-date sales row or a row in the snapshot.
    """
    sale_date = col("sale_date")
    facts = union_all(
        [
            sales.filter(periods.covers(sale_date)).select(
                *key_cols, sale_date, *SALES.measures
            ),
            snapshot.select(*key_cols, "stock_date", *STOCK.measures),
        ]
    )
    is_current = periods.in_month_to_date(sale_date) | col("stock_date").isNotNull()
    return (
        facts.groupBy(*key_cols)
        .agg(
            *period_sum_exprs(periods),
            *(sum_units(measure).alias(measure) for measure in STOCK.measures),
            bool_or(is_current).alias("is_current"),
        )
        .filter("is_current")
        .drop("is_current")
    )


def period_sum_exprs(periods: Periods) -> list[Column]:
    """Return the `SALES_METRICS` aggregate expressions for rows with `sale_date`, `day_qty` and `day_revenue`."""
    sale_date = col("sale_date")
    period_filters = {
        "day": periods.is_day(sale_date),
        "mtd": periods.in_month_to_date(sale_date),
        "sp": periods.in_same_period(sale_date),
    }
    agg_exprs = []
    for prefix, in_period in period_filters.items():
        agg_exprs += [
            sum_units("day_qty", in_period).alias(f"{prefix}_qty"),
            sum_money("day_revenue", in_period).alias(f"{prefix}_rev"),
        ]
    return agg_exprs


def rank_by_revenue(partition_col: str, *leading_sort_cols: str) -> Column:
    """Rank brands by descending month-to-date revenue as `position`. Expects one row per brand in each window partition."""
    window = Window.partitionBy(partition_col).orderBy(
        *leading_sort_cols, desc("mtd_rev"), "brand"
    )
    return row_number().over(window).alias("position")


def _filter_snapshot(stock: DataFrame, stock_date: date) -> DataFrame:
    return stock.filter(col("stock_date") == stock_date)


def _build_single_date_report(metrics: DataFrame, sales_date: date) -> DataFrame:
    report_date = lit(sales_date).alias("report_date")
    calendar = metrics.sparkSession.range(1, numPartitions=1).select(report_date)
    return _rank_and_add_totals(metrics.select("*", report_date), calendar).drop(
        "report_date"
    )


def _ratio_columns(stock_volume: Column, days_elapsed: Column | int) -> list[Column]:
    return [
        days_of_stock(stock_volume, col("mtd_qty"), days_elapsed).alias("stock_day"),
        growth_rate(col("mtd_rev"), col("sp_rev")).alias("growth_rate"),
    ]


def _rank_and_add_totals(metrics: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Add ratios, ranks and a total row per date. Each row is duplicated to feed both its brand and the total."""
    is_total = col("is_total")
    exploded_df = metrics.withColumn("is_total", explode(lit([False, True])))
    # Add a placeholder row per date so that even an empty report has a total row.
    combined_df = union_all(
        [exploded_df, report_dates.withColumn("is_total", lit(True))]
    )
    agg_exprs = [
        (sum_money if name in REVENUE_COLUMNS else sum_units)(name).alias(name)
        for name in (*SALES_METRICS, *STOCK.measures)
    ]
    # The total row's volume is the sum of the displayed stock buckets, even if the stored volumes differ.
    stock_volume = when(is_total, sum(map(col, STOCK_BUCKETS))).otherwise(
        col("stock_volume")
    )
    return (
        combined_df.groupBy(
            "report_date",
            is_total,
            when(is_total, TOTAL_ROW_LABEL).otherwise(col("brand")).alias("brand"),
        )
        .agg(*agg_exprs)
        .select(
            "*",
            *_ratio_columns(stock_volume, dayofmonth("report_date")),
            rank_by_revenue("report_date", "is_total"),
        )
        .select("report_date", *BRAND_HEADERS, "is_total", "position")
    )
