"""Jobs for upload data quality checks and for brand and store entity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import identity, quality, revisions
from shelfledger.plans.inputs import DEFAULT_SALES_DATE, JobInputs
from shelfledger.runtime import new_work_folder
from shelfledger.schemas import DIM_STORE, SALES, SOURCE_LOG, STOCK
from shelfledger.sources.parquet import read_input, save_result


def normalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand spelling in the sales lines to its normalized form."""
    return identity.brand_spellings(read_input(spark, data_dir, SALES.lines))


def extract_stock_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name in the stock lines to the brand derived from it."""
    return identity.derive_product_brands(read_input(spark, data_dir, STOCK.lines))


def category_filter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category pairs the laptop filter includes or excludes."""
    return quality.profile_category_filter(JobInputs(spark, data_dir).batch().lines)


def quarantine_extract_lines(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Write the lines that a load drops or treats as zero to `quarantine`, and return their invalid cells."""
    quarantined_lines = quality.get_quarantined_lines(
        JobInputs(spark, data_dir).batch().lines
    )
    saved_lines = save_result(
        quarantined_lines,
        output_folder or new_work_folder(spark, "checks"),
        "quarantine",
    )
    return quality.explode_invalid_cells(saved_lines)


def upload_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload's line outcomes and its store and date coverage."""
    return quality.profile_uploads(JobInputs(spark, data_dir).batch())


def stock_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per stock upload and inventory status, including ignored statuses."""
    return quality.summarize_stock_statuses(read_input(spark, data_dir, STOCK.lines))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate an earlier upload's content, regardless of file name."""
    return quality.find_duplicate_uploads(JobInputs(spark, data_dir).batch())


def failed_upload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed load in the log, report whether and when the same file was later loaded."""
    return quality.track_failed_upload_recovery(read_input(spark, data_dir, SOURCE_LOG))


def brand_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose brand differs between the sales and stock lines."""
    inputs = JobInputs(spark, data_dir)
    return identity.find_brand_mismatches(
        inputs.table(SALES.lines), inputs.table(STOCK.lines)
    )


def cluster_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brand spelling variants and suggest a canonical spelling for each cluster."""
    return identity.brand_spelling_groups(read_input(spark, data_dir, SALES.lines))


def link_store_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group store numbers that may refer to the same physical site."""
    inputs = JobInputs(spark, data_dir)
    return identity.resolve_store_sites(
        inputs.table(DIM_STORE), inputs.table(SALES.lines), inputs.table(STOCK.lines)
    )


def reconcile_reports(
    spark: SparkSession, data_dir: str, *, sales_date: date = DEFAULT_SALES_DATE
) -> DataFrame:
    """Reconcile each brand's stored month-to-date revenue with the brand and store reports."""
    return revisions.report_reconciliation(
        JobInputs(spark, data_dir).star(), sales_date
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes that pending sales uploads make to previously reported dates."""
    inputs = JobInputs(spark, data_dir)
    return revisions.find_restatements(inputs.star(), inputs.screened(SALES))


def sales_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay, in days, of each uploader's daily store sales."""
    inputs = JobInputs(spark, data_dir)
    return revisions.compute_arrival_delays(inputs.star(), inputs.screened(SALES))
