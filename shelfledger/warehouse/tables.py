"""Warehouse storage: sales partitioned by month and day, stock by snapshot date, two dimensions and the upload log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfledger.schemas import (
    DIM_BRAND,
    DIM_STORE,
    FACT_ID_COUNTERS,
    FACT_SALES,
    FACT_STOCK,
    SALES,
    STOCK,
    UPLOAD_LOG,
    Feed,
    Table,
)
from shelfledger.sources.parquet import TableFolder
from shelfledger.warehouse.star import StarSchema

WAREHOUSE_TABLES = (DIM_STORE, DIM_BRAND, FACT_SALES, FACT_STOCK, UPLOAD_LOG)


class Warehouse(TableFolder):
    """The five warehouse tables under one root. A table that doesn't exist yet reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, (*WAREHOUSE_TABLES, FACT_ID_COUNTERS))

    def star(self) -> StarSchema:
        """Return the star schema with full fact history. Raises if a change is only partially committed."""
        self.require_settled()
        return StarSchema(
            self.read(FACT_SALES),
            self.read(FACT_STOCK),
            self.read(DIM_STORE),
            self.read(DIM_BRAND),
        )

    def report_star(
        self, sales_date: date, stock_date: date | None = None
    ) -> StarSchema:
        """Return the star schema pruned to sales from the previous month through `sales_date`, and one stock snapshot."""
        self.require_settled()
        start_date = (sales_date.replace(day=1) - timedelta(1)).replace(day=1)
        sales_df = self.read(
            FACT_SALES,
            [
                start_date + timedelta(days)
                for days in range((sales_date - start_date).days + 1)
            ],
        )
        stock_df = self.read(FACT_STOCK, [stock_date or sales_date])
        return StarSchema(
            sales_df, stock_df, self.read(DIM_STORE), self.read(DIM_BRAND)
        )

    def latest_date(self, feed: Feed) -> date | None:
        """Return the latest date in a feed's facts, or None if empty. Reads only the latest non-empty partition."""
        return next(
            (
                day
                for day in self.latest_days(feed.fact)
                if not self.read(feed.fact, [day]).isEmpty()
            ),
            None,
        )

    def report_dates(self, today: date) -> tuple[date, date]:
        """Return the latest sales and stock dates as report defaults, falling back to `today` and the sales date."""
        self.require_settled()
        sales_date = self.latest_date(SALES) or today
        return sales_date, self.latest_date(STOCK) or sales_date

    def populate(
        self, table_dfs: Mapping[Table, DataFrame], staged: TableFolder | None = None
    ) -> None:
        """Load existing rows into empty tables, preserving ids, either directly or as part of a `staged` change.

        Missing columns are filled with nulls.
        """
        if non_empty_tables := [
            table.name
            for table in table_dfs
            if self.has(table) and not self.read(table).isEmpty()
        ]:
            raise ValueError(
                f"These tables already hold rows: {', '.join(non_empty_tables)}"
            )
        aligned_dfs = {
            table: df.withColumns(
                dict.fromkeys(table.columns.keys() - set(df.columns), lit(None))
            )
            for table, df in table_dfs.items()
        }
        (staged or self).write_all(aligned_dfs)
