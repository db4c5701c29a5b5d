"""Input tables and default reporting dates for the predefined jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.extracts.batch import ValidatedBatch, UploadBatch, validate_batch
from shelfledger.runtime import new_work_folder
from shelfledger.schemas import (
    DIM_BRAND,
    DIM_STORE,
    FACT_SALES,
    FACT_STOCK,
    FEEDS,
    LANDING_FILES,
    UPLOADS,
    Feed,
    Table,
)
from shelfledger.sources.landing import LandingFolder
from shelfledger.sources.parquet import read_input
from shelfledger.warehouse.star import StarSchema
from shelfledger.warehouse.tables import WAREHOUSE_TABLES, Warehouse

DEFAULT_RUN_DATE = date(2026, 6, 16)
DEFAULT_SALES_DATE = date(2026, 3, 30)
DEFAULT_STOCK_DATE = date(2026, 3, 29)


@dataclass(frozen=True)
class JobInputs:
    """Reader for a directory containing pending uploads and the pre-load warehouse tables."""

    spark: SparkSession
    data_dir: str

    def table(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return read_input(self.spark, self.data_dir, table)

    def star(self) -> StarSchema:
        """Read the fact and dimension tables as a star schema."""
        return StarSchema(
            *map(self.table, (FACT_SALES, FACT_STOCK, DIM_STORE, DIM_BRAND))
        )

    def facts(self) -> tuple[DataFrame, DataFrame]:
        """Read the sales and stock fact tables."""
        return self.table(FACT_SALES), self.table(FACT_STOCK)

    def latest_sales_date(self) -> Column:
        """Return the latest stored sales date as a scalar subquery, the fallback for undated stock uploads."""
        return self.table(FACT_SALES).agg(F.max("sale_date")).scalar()

    def batch(self, *feeds: Feed) -> UploadBatch:
        """Read the pending uploads for the given feeds (both by default)."""
        return UploadBatch(
            self.table(UPLOADS),
            {feed: self.table(feed.lines) for feed in feeds or FEEDS},
        )

    def screened(self, *feeds: Feed) -> ValidatedBatch:
        """Prepare and validate the pending uploads using the same steps as a load."""
        return validate_batch(self.batch(*feeds), self.latest_sales_date())

    def landed_files(self, *feeds: Feed) -> DataFrame:
        """Stage pending files for the given feeds (both by default) in a landing folder and read them back."""
        landing = LandingFolder(self.spark, new_work_folder(self.spark, "landing"))
        feed_names = [feed.name for feed in feeds or FEEDS]
        file_drop = landing.receive(
            self.table(LANDING_FILES).filter(col("upload_type").isin(feed_names))
        )
        return landing.files([file_drop])

    def warehouse(self, folder: str | None = None, *tables: Table) -> Warehouse:
        """Open the warehouse in `folder`, or create one, and seed any missing `tables` from the inputs."""
        warehouse = Warehouse(
            self.spark, folder or new_work_folder(self.spark, "warehouse")
        )
        missing_tables = [
            table for table in tables or WAREHOUSE_TABLES if not warehouse.has(table)
        ]
        warehouse.populate({table: self.table(table) for table in missing_tables})
        return warehouse
