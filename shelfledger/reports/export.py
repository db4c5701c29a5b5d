"""Export the two daily reports as tables with display headers, and read their metrics back.

Each report is written to `<output>/<table>/sales_date=<date>/stock_date=<date>`, so re-exporting it
overwrites only that partition. Revenue is rounded per cell, including totals, so the rounded rows
may not sum to the rounded total.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    expr,
    lit,
    posexplode,
    transform,
)

from shelfledger.functions.numbers import whole_units
from shelfledger.operators.grouping import union_all
from shelfledger.reports import layout
from shelfledger.reports.brand import build_brand_report
from shelfledger.reports.store import build_store_report_pivot
from shelfledger.runtime import materialize, run_concurrently
from shelfledger.sources.parquet import save_result
from shelfledger.warehouse.star import StarSchema

METRICS_SCHEMA = "sheet string, position int, col_no int, row_label string, header string, amount bigint, ratio double"

_SHEET_TABLE_NAMES = {
    layout.BRAND_SHEET: "brand_level",
    layout.STORE_SHEET: "shop_level",
}


class MissingSnapshotError(LookupError):
    """Raised when there is no stock snapshot for the requested date."""


def export_reports(
    star: StarSchema,
    sales_date: date,
    stock_date: date | None,
    output_folder: str,
    *,
    require_snapshot: bool = True,
) -> DataFrame:
    """Export both reports and return the unrounded brand report.

    Raises `MissingSnapshotError` if the stock date has no snapshot, since the report would show no
    stock at all. Set `require_snapshot=False` to skip this check.
    """
    stock_date = stock_date or sales_date
    if require_snapshot and not star.has_snapshot(stock_date):
        raise MissingSnapshotError(
            f"There is no stock snapshot for {stock_date}. Load one first."
        )

    def save_table(sheet: str, table: DataFrame) -> None:
        save_result(
            table.orderBy("position"),
            output_folder,
            _table_name(sheet, sales_date, stock_date),
        )

    def save_brand_report() -> DataFrame:
        report = materialize(build_brand_report(star, sales_date, stock_date))
        save_table(layout.BRAND_SHEET, format_brand_table(report))
        return report

    def save_store_report() -> None:
        save_table(
            layout.STORE_SHEET,
            format_wide_store_table(
                materialize(build_store_report_pivot(star, sales_date)), rounded=True
            ),
        )

    brand_report, _ = run_concurrently(
        star.sales.sparkSession, save_brand_report, save_store_report
    )
    return brand_report


def format_brand_table(report: DataFrame) -> DataFrame:
    """Format a brand report with `position` first, display headers and revenue rounded to whole units."""
    columns = [
        whole_units(name) if name in layout.REVENUE_COLUMNS else col(name)
        for name in layout.BRAND_HEADERS
    ]
    return _apply_headers(report, columns, list(layout.BRAND_HEADERS.values()))


def format_wide_store_table(pivot_df: DataFrame, *, rounded: bool) -> DataFrame:
    """Expand a materialized store pivot to two columns per brand, with `position` first and the totals last."""
    total_row = pivot_df.filter("is_total").select("brands").first()
    group_labels = [*(total_row.brands if total_row else []), layout.TOTAL_GROUP]
    day_revs = array_append("day_revs", col("total_day_rev"))
    mtd_revs = array_append("mtd_revs", col("total_mtd_rev"))
    if rounded:
        day_revs = transform(day_revs, whole_units)
        mtd_revs = transform(mtd_revs, whole_units)
    revenue_cols = [
        expr(f"{array_col}[{index}]")
        for index in range(len(group_labels))
        for array_col in ("day_revs", "mtd_revs")
    ]
    headers = [
        f"{group} {label}"
        for group in group_labels
        for label in layout.STORE_REVENUE_LABELS
    ]
    with_totals_df = pivot_df.withColumns({"day_revs": day_revs, "mtd_revs": mtd_revs})
    return _apply_headers(
        with_totals_df,
        [col("store_name"), *revenue_cols],
        [layout.STORE_HEADER, *headers],
    )


def read_exported_metrics(
    spark: SparkSession, output_folder: str, sales_date: date, stock_date: date
) -> DataFrame:
    """Read both exported reports as one row per metric value, matching `METRICS_SCHEMA`."""
    return union_all(
        _unpivot_metrics(
            sheet,
            spark.read.parquet(
                f"{output_folder}/{_table_name(sheet, sales_date, stock_date)}"
            ),
        )
        for sheet in _SHEET_TABLE_NAMES
    )


def _table_name(sheet: str, sales_date: date, stock_date: date) -> str:
    return (
        f"{_SHEET_TABLE_NAMES[sheet]}/sales_date={sales_date}/stock_date={stock_date}"
    )


def _apply_headers(
    df: DataFrame, columns: Sequence[Column], headers: Sequence[str]
) -> DataFrame:
    """Alias each column with its header, and also store the header in the column metadata.

    Spark column names are case-insensitive, so colliding headers, such as those for the brands
    'UNKNOWN' and 'Unknown', are suffixed with their column number.
    """
    header_counts = Counter(header.lower() for header in headers)
    aliased_cols = [
        column.alias(
            header if header_counts[header.lower()] == 1 else f"{header} #{col_no}",
            metadata={"header": header},
        )
        for col_no, (column, header) in enumerate(zip(columns, headers), start=1)
    ]
    return df.select("position", *aliased_cols)


def _unpivot_metrics(sheet: str, table: DataFrame) -> DataFrame:
    metric_fields = {
        f"figure_{index}": field for index, field in enumerate(table.schema.fields[2:])
    }

    def build_typed_array(data_type: str) -> Column:
        elements = (
            name if field.dataType.simpleString() == data_type else "null"
            for name, field in metric_fields.items()
        )
        return expr(f"cast(array({', '.join(elements)}) as array<{data_type}>)")

    cells = arrays_zip(
        lit([field.metadata["header"] for field in metric_fields.values()]).alias(
            "header"
        ),
        build_typed_array("bigint").alias("amount"),
        build_typed_array("double").alias("ratio"),
    )
    return (
        table.toDF("position", "row_label", *metric_fields)
        .select("position", "row_label", posexplode(cells).alias("index", "cell"))
        .select(
            lit(sheet).alias("sheet"),
            "position",
            (col("index") + 2).alias("col_no"),
            "row_label",
            "cell.*",
        )
    )
