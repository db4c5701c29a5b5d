"""Jobs that validate, decode, clean and prepare pending uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.extracts import cleaning, preparation, validation
from shelfledger.functions.text import file_suffix
from shelfledger.operators.grouping import union_all
from shelfledger.plans.inputs import JobInputs
from shelfledger.runtime import new_work_folder
from shelfledger.schemas import LANDING_FILES, LEGACY_FILES, SALES, STOCK, UPLOADS
from shelfledger.sources.decoders import (
    CSV_SUFFIXES,
    LEGACY_SUFFIXES,
    WORKBOOK_SUFFIXES,
)
from shelfledger.sources.extract_files import (
    DecodeOptions,
    decode_extracts,
    decode_and_materialize,
    extract_cells,
    extract_lines,
    validate_files,
)
from shelfledger.sources.parquet import read_input, save_result

_LINE_COLUMNS = (
    "file_id row_no upload_type date_text id_store store_name main_category sub_category id_model product_code "
    "product_name brand_name inventory_status type_of_output quantity quantity_ex revenue"
).split()


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the file type and required columns of each pending upload."""
    results = validation.validate_uploads(read_input(spark, data_dir, UPLOADS))
    return results.select("upload_id", "upload_type", "verdict", "missing")


def resolve_stock_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stock upload's snapshot date and report the source of that date."""
    inputs = JobInputs(spark, data_dir)
    uploads = inputs.table(UPLOADS).filter(col("upload_type") == STOCK.name)
    dated_uploads = validation.resolve_stock_dates(uploads, inputs.latest_sales_date())
    return dated_uploads.select("upload_id", "name_date", "stock_date", "date_source")


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the laptop lines of all sales uploads."""
    return cleaning.clean_sales_lines(read_input(spark, data_dir, SALES.lines))


def clean_stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the laptop lines of all stock uploads, deriving brands and status buckets."""
    return cleaning.clean_stock_lines(read_input(spark, data_dir, STOCK.lines))


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each accepted sales upload into daily sales per store and brand."""
    inputs = JobInputs(spark, data_dir)
    prepared = preparation.prepare_sales(
        inputs.table(SALES.lines), inputs.table(UPLOADS)
    )
    return prepared.drop("uploaded_at", "uploaded_by")


def prepare_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each accepted stock upload into a dated snapshot per store and brand."""
    inputs = JobInputs(spark, data_dir)
    prepared = preparation.prepare_stock(
        inputs.table(STOCK.lines), inputs.table(UPLOADS), inputs.latest_sales_date()
    )
    return prepared.drop("uploaded_at", "uploaded_by")


def check_upload_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that violate the warehouse's length and range constraints."""
    return JobInputs(spark, data_dir).screened().violations


def scan_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text cells from every readable CSV file, with their file, row and column."""
    return _extract_cells_by_suffix(
        read_input(spark, data_dir, LANDING_FILES), CSV_SUFFIXES
    )


def scan_workbook_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text cells from the first sheet of every readable workbook, with their file, row and column."""
    return _extract_cells_by_suffix(
        read_input(spark, data_dir, LANDING_FILES), WORKBOOK_SUFFIXES
    )


def scan_legacy_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text cells from the first sheet of every readable legacy binary workbook in both file tables."""
    return union_all(
        _extract_cells_by_suffix(
            read_input(spark, data_dir, table), LEGACY_SUFFIXES
        ).selectExpr(f"'{table.name}' as table_name", "*")
        for table in (LEGACY_FILES, LANDING_FILES)
    )


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's validation result: unsupported type, unreadable, missing columns or valid."""
    results = validate_files(
        decode_extracts(read_input(spark, data_dir, LANDING_FILES))
    )
    return results.select("file_id", "upload_type", "verdict", "missing", "data_rows")


def scan_extracts(
    spark: SparkSession, data_dir: str, *, output_folder: str | None = None
) -> DataFrame:
    """Parse mixed-format files into one table of text lines, recording invalid files in `rejected_files`."""
    blocks = decode_and_materialize(JobInputs(spark, data_dir).landed_files())
    rejected_files = validate_files(blocks).filter("error_message is not null")
    save_result(
        rejected_files.select(
            "file_id", "upload_type", "file_name", "verdict", "error_message"
        ),
        output_folder or new_work_folder(spark, "scan"),
        "rejected_files",
    )
    return extract_lines(blocks).select(*_LINE_COLUMNS)


def _extract_cells_by_suffix(files: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    matching_files = files.filter(file_suffix("file_name").isin(*suffixes)).select(
        "file_id", "file_name", "payload"
    )
    return extract_cells(
        decode_extracts(matching_files, DecodeOptions(legacy_workbooks=True))
    )
