"""Dashboard KPIs and chart series, derived from a brand report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, lit, row_number

from shelfledger.functions.display import money_label, percent_label
from shelfledger.functions.numbers import whole_units
from shelfledger.reports.layout import BRAND_HEADERS
from shelfledger.schemas import STOCK_BUCKETS


def headline_figures(report: DataFrame) -> DataFrame:
    """Return one row of KPIs and display labels from the total row, or no rows if the report has no brands."""
    return (
        report.filter("is_total and position > 1")
        .select(
            whole_units("day_rev").alias("day_revenue"),
            whole_units("mtd_rev").alias("mtd_revenue"),
            "mtd_qty",
            total_stock_units().alias("stock_units"),
            (col("growth_rate") * 100).alias("growth_percent"),
        )
        .withColumns(
            {
                "day_label": money_label("day_revenue"),
                "mtd_label": money_label("mtd_revenue"),
                "growth_label": concat(
                    percent_label("growth_percent"), lit(" vs same period")
                ),
            }
        )
    )


def revenue_series(report: DataFrame) -> DataFrame:
    """Return each brand's rounded month-to-date revenue, display label and report position."""
    revenue = whole_units("mtd_rev")
    return report.filter("not is_total").select(
        "brand",
        revenue.alias("mtd_revenue"),
        money_label(revenue).alias("label"),
        "position",
    )


def growth_series(report: DataFrame, *report_key_cols: str) -> DataFrame:
    """Rank brands by percentage growth. `report_key_cols` identifies each report if the input has several."""
    growth_percent = col("growth_percent")
    return (
        report.filter("not is_total")
        .select(
            *report_key_cols,
            "brand",
            (col("growth_rate") * 100).alias("growth_percent"),
        )
        .withColumns(
            {
                "non_negative": growth_percent >= 0,
                "position": rank_brands_by(growth_percent, *report_key_cols),
            }
        )
    )


def stock_composition(report: DataFrame, *report_key_cols: str) -> DataFrame:
    """Unpivot the report to one row per brand and stock bucket, ranking brands by total units."""
    bucket_cols = [col(bucket).alias(BRAND_HEADERS[bucket]) for bucket in STOCK_BUCKETS]
    return (
        report.filter("not is_total")
        .withColumns(
            {
                "brand_units": total_stock_units(),
                "position": rank_brands_by(total_stock_units(), *report_key_cols),
            }
        )
        .unpivot(
            [*report_key_cols, "brand", "brand_units", "position"],
            bucket_cols,
            "stock_type",
            "units",
        )
        .select(
            *report_key_cols, "brand", "stock_type", "units", "brand_units", "position"
        )
    )


def total_stock_units() -> Column:
    """Sum the units across all three stock buckets."""
    return sum(map(col, STOCK_BUCKETS))


def rank_brands_by(metric: Column, *report_key_cols: str) -> Column:
    """Rank brands by `metric` in descending order. Each window partition has one row per brand."""
    return row_number().over(
        Window.partitionBy(*report_key_cols).orderBy(metric.desc(), "brand")
    )
