"""Jobs that build the reports and dashboard data from stored facts, raw uploads or saved workbooks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.plans.inputs import (
    DEFAULT_SALES_DATE,
    DEFAULT_STOCK_DATE,
    DEFAULT_RUN_DATE,
    JobInputs,
)
from shelfledger.reports import (
    brand,
    dashboard,
    drilldown,
    export,
    saved,
    store,
    workbooks,
)
from shelfledger.runtime import materialize, new_work_folder
from shelfledger.schemas import REPORT_FILES, SALES, STOCK
from shelfledger.sources.parquet import read_input, save_result
from shelfledger.sources.report_archive import ReportArchive


def latest_dates(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the latest sales and stock dates, which are the default report dates."""
    return JobInputs(spark, data_dir).star().latest_dates(today)


def brand_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date | None = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Build the daily brand report with its grand total."""
    return brand.build_brand_report(
        JobInputs(spark, data_dir).star(), sales_date, stock_date
    )


def store_report(
    spark: SparkSession, data_dir: str, *, sales_date: date = DEFAULT_SALES_DATE
) -> DataFrame:
    """Build the daily store-by-brand revenue report in long format, with store and brand totals."""
    return store.build_store_report(JobInputs(spark, data_dir).star(), sales_date)


def store_report_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    output_folder: str | None = None,
) -> DataFrame:
    """Return the store report with one row per store, and write it in wide format with two columns per brand."""
    pivot_df = materialize(
        store.build_store_report_pivot(JobInputs(spark, data_dir).star(), sales_date)
    )
    wide_df = export.format_wide_store_table(pivot_df, rounded=False)
    save_result(
        wide_df,
        output_folder or new_work_folder(spark, "reports"),
        f"store_pivot/sales_date={sales_date}",
    )
    return pivot_df


def export_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date = DEFAULT_STOCK_DATE,
    output_folder: str | None = None,
) -> DataFrame:
    """Export both reports and read back their metrics. Without a stock snapshot, write nothing and return no rows."""
    output_folder = output_folder or new_work_folder(spark, "reports")
    try:
        export.export_reports(
            JobInputs(spark, data_dir).star(), sales_date, stock_date, output_folder
        )
    except export.MissingSnapshotError:
        return spark.createDataFrame([], export.METRICS_SCHEMA)
    return export.read_exported_metrics(spark, output_folder, sales_date, stock_date)


def publish_styled_workbooks(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Write a two-sheet report workbook for every date in the history, and list the files."""
    output_folder = output_folder or new_work_folder(spark, "workbooks")
    return workbooks.publish_workbook_history(
        JobInputs(spark, data_dir).star(), output_folder
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date | None = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Return the dashboard KPIs with their display labels."""
    return dashboard.headline_figures(
        brand_report(spark, data_dir, sales_date=sales_date, stock_date=stock_date)
    )


def brand_revenue_series(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date | None = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Return chart data for month-to-date revenue per brand."""
    return dashboard.revenue_series(
        brand_report(spark, data_dir, sales_date=sales_date, stock_date=stock_date)
    )


def brand_growth_series(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date | None = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Return chart data for each brand's growth over the same period last month."""
    return dashboard.growth_series(
        brand_report(spark, data_dir, sales_date=sales_date, stock_date=stock_date)
    )


def stock_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date | None = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Return chart data for each brand's new, faulty and display units."""
    return dashboard.stock_composition(
        brand_report(spark, data_dir, sales_date=sales_date, stock_date=stock_date)
    )


def top_stores(
    spark: SparkSession, data_dir: str, *, sales_date: date = DEFAULT_SALES_DATE
) -> DataFrame:
    """Return chart data for the top stores by month-to-date revenue."""
    return store.top_stores(JobInputs(spark, data_dir).star(), sales_date)


def brand_report_backfill(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Write and return the brand report for every date in the history, partitioned by report date."""
    reports = brand.brand_report_history(JobInputs(spark, data_dir).star())
    # Each date has only one row per brand, so writing many small files dominates the cost. Spread it across all cores.
    reports = reports.repartitionByRange(
        spark.sparkContext.defaultParallelism, "report_date"
    )
    return save_result(
        reports,
        output_folder or new_work_folder(spark, "reports"),
        "brand_history",
        "report_date",
    )


def top_stores_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top stores for every date in the history, with their previous-day rank."""
    return store.top_stores_history(JobInputs(spark, data_dir).star())


def store_brand_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = DEFAULT_SALES_DATE,
    stock_date: date | None = DEFAULT_STOCK_DATE,
) -> DataFrame:
    """Compute the brand report metrics for each store."""
    return brand.build_store_brand_scorecard(
        JobInputs(spark, data_dir).star(), sales_date, stock_date
    )


def brand_report_from_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    sales_date: date = date(2026, 5, 20),
    stock_date: date = date(2026, 5, 17),
) -> DataFrame:
    """Build the brand report directly from the pending uploads, bypassing the warehouse."""
    validated = JobInputs(spark, data_dir).screened()
    return brand.build_brand_report_from_facts(
        validated.latest_rows(SALES),
        validated.latest_rows(STOCK),
        sales_date,
        stock_date,
    )


def all_category_report(
    spark: SparkSession, data_dir: str, *, sales_date: date = date(2026, 5, 20)
) -> DataFrame:
    """Build the brand sales report for every product category in the pending uploads."""
    inputs = JobInputs(spark, data_dir)
    return drilldown.build_category_report(
        inputs.batch(SALES), inputs.screened(SALES), sales_date
    )


def product_stock_cover(
    spark: SparkSession, data_dir: str, *, report_date: date = date(2026, 5, 31)
) -> DataFrame:
    """Compute sales, stock and days of stock per product code from the pending uploads."""
    inputs = JobInputs(spark, data_dir)
    return drilldown.product_stock_cover(inputs.batch(), inputs.screened(), report_date)


def brand_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly gross sales, returns and return rate from the pending uploads."""
    inputs = JobInputs(spark, data_dir)
    return drilldown.brand_returns(inputs.batch(SALES), inputs.screened(SALES))


def scan_report_archive(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Return the cells of every saved workbook with flattened headers."""
    return _load_report_archive(spark, data_dir, output_folder).cells()


def preview_saved_reports(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Return the cells of every saved workbook, formatted for display."""
    return saved.preview(_load_report_archive(spark, data_dir, output_folder))


def saved_report_dashboard(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Write the chart series for every saved workbook, and return its KPIs."""
    output_folder = output_folder or new_work_folder(spark, "archive")
    dashboards = saved.SavedDashboards.of(
        _load_report_archive(spark, data_dir, output_folder)
    )
    dashboards.save_series(output_folder)
    return dashboards.headline_figures()


def archive_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved workbook's totals still reconcile with its detail rows."""
    return saved.total_check(
        ReportArchive.decode(read_input(spark, data_dir, REPORT_FILES))
    )


def _load_report_archive(
    spark: SparkSession, data_dir: str, output_folder: str | None
) -> ReportArchive:
    """Load the saved workbooks, recording unreadable files and missing sheets in the output folder."""
    archive = ReportArchive.decode(read_input(spark, data_dir, REPORT_FILES))
    return archive.save_problems(output_folder or new_work_folder(spark, "archive"))
