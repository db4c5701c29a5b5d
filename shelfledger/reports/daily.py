"""The daily pipeline: load pending uploads and export the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfledger.extracts.batch import UploadBatch
from shelfledger.reports.export import export_reports
from shelfledger.settings import DEFAULT_RULES, Rules
from shelfledger.warehouse.loading import load_files, load_uploads
from shelfledger.warehouse.migration import create_missing_tables
from shelfledger.warehouse.tables import Warehouse


def run_daily_pipeline(
    warehouse: Warehouse,
    pending_uploads: UploadBatch | DataFrame,
    output_folder: str,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load a batch or a DataFrame of files, export both reports for the latest dates, and return the dated brand report.

    `run_date` is used as the sales date if the warehouse has no sales yet. The pipeline is idempotent.
    """
    create_missing_tables(warehouse)
    load_fn = load_uploads if isinstance(pending_uploads, UploadBatch) else load_files
    load_fn(warehouse, pending_uploads, rules=rules)
    sales_date, stock_date = warehouse.report_dates(run_date)
    star = warehouse.report_star(sales_date, stock_date)
    report = export_reports(
        star, sales_date, stock_date, output_folder, require_snapshot=False
    )
    return report.select(
        lit(sales_date).alias("sales_date"), lit(stock_date).alias("stock_date"), "*"
    )
