"""Schema definitions for the input tables, the warehouse, and the sales and stock extracts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec: the partition column, its type and the SQL expression that derives it.

    If `month_column` is set, the values are dates and daily partitions are nested under monthly ones.
    """

    column: str
    type: str
    expression: str
    month_column: str | None = None

    @property
    def levels(self) -> dict[str, str]:
        """Partition columns mapped to their SQL expressions, outermost first."""
        month_level = (
            {self.month_column: f"trunc({self.expression}, 'month')"}
            if self.month_column
            else {}
        )
        return {**month_level, self.column: self.expression}

    def outer_folder(self, value: date | int) -> str:
        """Return the name of the top-level partition directory for `value`."""
        return (
            f"{self.month_column}={value.replace(day=1)}"
            if self.month_column
            else f"{self.column}={value}"
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table. Types are always declared, never inferred from the files."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    partitioning: Partitioning | None = None
    append_only: bool = False
    # Default values, as SQL literals, for columns added after the first files were written.
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def with_column(self, name: str, dtype: str) -> Table:
        """Return a copy of this table definition with an additional column."""
        return replace(self, columns={**self.columns, name: dtype})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_columns_sql = ", ".join(
            f"cast(null as {dtype}) as {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"select {null_columns_sql} where false")


BY_SALE_DAY = Partitioning("sale_date", "date", "sale_date", month_column="sale_month")

DIM_BRAND = Table("dim_brand", {"id": "bigint", "brand": "string"}, key=("brand",))

DIM_STORE = Table(
    "dim_store",
    {"id": "bigint", "id_store": "bigint", "store_name": "string"},
    key=("id_store",),
)

FACT_SALES = Table(
    "fact_sales",
    {
        "id": "bigint",
        "sale_date": "date",
        "store_id": "bigint",
        "brand_id": "bigint",
        "day_qty": "bigint",
        "day_revenue": MONEY_TYPE,
        "uploaded_at": "timestamp_ntz",
        "uploaded_by": "string",
    },
    key=("sale_date", "store_id", "brand_id"),
    partitioning=BY_SALE_DAY,
)

FACT_STOCK = Table(
    "fact_stock",
    {
        "id": "bigint",
        "stock_date": "date",
        "store_id": "bigint",
        "brand_id": "bigint",
        "new_stock": "bigint",
        "error_new_units": "bigint",
        "demo_units": "bigint",
        "stock_volume": "bigint",
        "uploaded_at": "timestamp_ntz",
        "uploaded_by": "string",
    },
    key=("stock_date", "store_id", "brand_id"),
    partitioning=Partitioning("stock_date", "date", "stock_date"),
    defaults={"error_new_units": "0L"},
)

_LOG_COLUMNS = {
    "id": "bigint",
    "upload_type": "string",
    "file_name": "string",
    "upload_date": "date",
    "uploaded_by": "string",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "status": "string",
    "error_message": "string",
    "uploaded_at": "timestamp_ntz",
}

# Upload log schemas for source systems and the warehouse. `upload_id` and `attempt` link each row to
# its submission to prevent duplicate loads; both are null on imported rows.
SOURCE_LOG = Table("upload_log", _LOG_COLUMNS)
UPLOAD_LOG = Table(
    "upload_log",
    {**_LOG_COLUMNS, "upload_id": "bigint", "attempt": "bigint"},
    append_only=True,
)

# High-water mark of the IDs assigned in each fact table, so loads don't have to scan the table for it.
FACT_ID_COUNTERS = Table(
    "fact_id_counters",
    {"table_name": "string", "last_id": "bigint"},
    key=("table_name",),
)

_RECEIPT_COLUMNS = {
    "upload_type": "string",
    "file_name": "string",
    "uploaded_by": "string",
    "uploaded_at": "timestamp_ntz",
    "stock_date": "date",
}

UPLOADS = Table(
    "uploads",
    {"upload_id": "bigint", **_RECEIPT_COLUMNS, "header_names": "array<string>"},
    key=("upload_id",),
)
RECEIPTS = Table(
    "receipts", {"file_id": "bigint", **_RECEIPT_COLUMNS}, key=("file_id",)
)
LANDING_FILES = Table(
    "landing_files", {**RECEIPTS.columns, "payload": "binary"}, key=("file_id",)
)
LEGACY_FILES = replace(LANDING_FILES, name="legacy_files")
# Pending files, referenced by location and not read until a task opens them.
STORED_FILES = Table(
    "stored_files",
    {**RECEIPTS.columns, "location": "string", "size": "bigint"},
    key=("file_id",),
)
REPORT_FILES = Table(
    "report_files",
    {
        "report_id": "bigint",
        "file_name": "string",
        "saved_at": "timestamp_ntz",
        "payload": "binary",
    },
    key=("report_id",),
)


@dataclass(frozen=True, eq=False)
class Feed:
    """An extract type, with its required headers and target fact table."""

    name: str
    # Maps required header names to column names. Missing headers are reported in this order.
    headers: Mapping[str, str]
    fact: Table
    date: str
    measures: tuple[str, ...]

    @property
    def cells(self) -> list[str]:
        """The names of the string columns in a raw extract row."""
        return list(self.headers.values())

    @property
    def key(self) -> list[str]:
        """The natural key of a fact."""
        return [self.date, "id_store", "brand"]

    @property
    def lines(self) -> Table:
        """The table definition for raw extract rows."""
        columns = {
            "upload_id": "bigint",
            "row_no": "bigint",
            **dict.fromkeys(self.cells, "string"),
        }
        return Table(f"{self.name}_extract", columns, key=("upload_id", "row_no"))


STOCK_BUCKETS = ("new_stock", "error_new_units", "demo_units")

SALES = Feed(
    name="sales",
    headers={
        "DATE": "date_text",
        "IDStore": "id_store",
        "Store Name": "store_name",
        "MainCategory": "main_category",
        "SubCategory": "sub_category",
        "Product code": "product_code",
        "Product name": "product_name",
        "Brand name": "brand_name",
        "InventoryStatus": "inventory_status",
        "TypeofOutput": "type_of_output",
        "Quantity_1": "quantity",
        "REVENUE": "revenue",
    },
    fact=FACT_SALES,
    date="sale_date",
    measures=("day_qty", "day_revenue"),
)

STOCK = Feed(
    name="stock",
    headers={
        "ID Store": "id_store",
        "Store Name": "store_name",
        "Main Category": "main_category",
        "Sub Category": "sub_category",
        "ID Model": "id_model",
        "Product code": "product_code",
        "Product name": "product_name",
        "Inventory Status": "inventory_status",
        "Quantity_1": "quantity",
        "QUANTITYEX": "quantity_ex",
    },
    fact=FACT_STOCK,
    date="stock_date",
    measures=(*STOCK_BUCKETS, "stock_volume"),
)

FEEDS = (SALES, STOCK)
