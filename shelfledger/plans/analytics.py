"""Jobs for exact and approximate analysis of sales and stock over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import inventory, sales, sketches
from shelfledger.plans.inputs import DEFAULT_SALES_DATE, DEFAULT_STOCK_DATE, JobInputs
from shelfledger.runtime import new_work_folder
from shelfledger.schemas import FACT_SALES, SALES
from shelfledger.sources.parquet import read_input, save_result


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by store and brand, including all subtotals."""
    return sales.build_monthly_rollup(JobInputs(spark, data_dir).star())


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling revenue per store over a gap-filled daily series."""
    return sales.compute_rolling_revenue(read_input(spark, data_dir, FACT_SALES))


def same_store_growth(
    spark: SparkSession, data_dir: str, *, sales_date: date = DEFAULT_SALES_DATE
) -> DataFrame:
    """Compute each brand's same-store growth, separating out stores gained and lost."""
    return sales.compute_same_store_growth(
        JobInputs(spark, data_dir).star(), sales_date
    )


def store_abc_classes(
    spark: SparkSession, data_dir: str, *, sales_date: date = DEFAULT_SALES_DATE
) -> DataFrame:
    """Rank each brand's stores and assign ABC classes by cumulative revenue share."""
    return sales.assign_abc_classes(read_input(spark, data_dir, FACT_SALES), sales_date)


def store_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in each store's sales facts."""
    return sales.find_sales_gaps(JobInputs(spark, data_dir).star())


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each store's daily revenue."""
    return sales.detect_revenue_anomalies(read_input(spark, data_dir, FACT_SALES))


def stock_cover_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales fact to the latest snapshot as of its date and compute days of stock cover."""
    return inventory.stock_cover_as_of(*JobInputs(spark, data_dir).facts())


def stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer receipts and losses from consecutive snapshots and the sales between them."""
    return inventory.compute_stock_movement(*JobInputs(spark, data_dir).facts())


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods: consecutive snapshots in which a store had no new units of a brand."""
    return inventory.find_stockout_periods(*JobInputs(spark, data_dir).facts())


def idle_stock(
    spark: SparkSession, data_dir: str, *, stock_date: date = DEFAULT_STOCK_DATE
) -> DataFrame:
    """Find new stock in stores that haven't sold the brand for 30 days."""
    return inventory.find_idle_stock(JobInputs(spark, data_dir).star(), stock_date)


def stock_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Plan transfers of new units from overstocked to understocked stores."""
    return inventory.plan_stock_transfers(
        *JobInputs(spark, data_dir).facts(), sales_date, stock_date
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock snapshot availability and completeness for each date."""
    return inventory.build_snapshot_calendar(*JobInputs(spark, data_dir).facts())


def approx_selling_stores(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Write daily sketches of the stores selling each brand, then estimate 28-day distinct counts from them."""
    daily_sketches = sketches.selling_store_sketches(
        read_input(spark, data_dir, FACT_SALES)
    )
    output_folder = output_folder or new_work_folder(spark, "sketches")
    return sketches.selling_stores(
        save_result(daily_sketches, output_folder, "selling_store_sketches")
    )


def approx_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products and store listings per category from the sales lines."""
    return sketches.assortment_size(read_input(spark, data_dir, SALES.lines))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quantiles per brand and month from the sales lines."""
    return sketches.price_quantiles(read_input(spark, data_dir, SALES.lines))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in the sales lines, with approximate line counts."""
    return sketches.frequent_products(read_input(spark, data_dir, SALES.lines))
