"""Publish the two-sheet report workbook for a single date or the full history.

Sheet rows are rendered as compact XML before the shuffle, then partitioned by workbook and sorted, so
the final task only expands and zips the XML. Each report is a single file. Stores beyond the XLSX row
limit overflow to additional sheets, which `sources.report_archive` reads back as one sheet.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from shelfledger.functions.numbers import whole_units
from shelfledger.operators.grouping import union_all
from shelfledger.reports import layout
from shelfledger.reports.brand import build_brand_report, brand_report_history
from shelfledger.reports.sheet_xml import (
    MAX_COLUMNS,
    MAX_ROWS,
    STYLES,
    compact_row_xml,
    sheet_header_xml,
    sheet_footer_xml,
    expand_compact_xml,
)
from shelfledger.reports.store import store_pivot_history, build_store_report_pivot
from shelfledger.runtime import materialize
from shelfledger.sources.binary import write_files
from shelfledger.sources.decoders import LABEL_ROW
from shelfledger.sources.xlsx_package import package_batches
from shelfledger.warehouse.star import StarSchema

ROWS_PER_SHEET = MAX_ROWS - LABEL_ROW

# The store sheet has two columns per brand, plus the store name and two total columns.
MAX_BRANDS = (MAX_COLUMNS - 3) // 2

# Group headers for the brand sheet, keyed by the first column of each group.
_BRAND_GROUPS = {
    "day_qty": "DAY",
    "mtd_qty": "MTD",
    "sp_qty": "SAME PERIOD",
    "new_stock": "STOCK",
}
_STORE_GROUP = "SHOP"


def publish_workbook(
    star: StarSchema,
    sales_date: date,
    stock_date: date | None,
    output_folder: str,
    file_name: str | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Write one report workbook and return its metadata row. Only a file with the same name is overwritten.

    `file_name` defaults to `report_<sales date>.xlsx`.
    """
    if file_name and ("/" in file_name or not file_name.lower().endswith(".xlsx")):
        raise ValueError(f"{file_name} is not a plain file name that ends in .xlsx.")
    metadata_cols = {
        "report_date": lit(sales_date),
        "stock_date": lit(stock_date or sales_date),
        "file_name": (
            lit(file_name) if file_name else _default_file_name(lit(sales_date))
        ),
    }
    brands = build_brand_report(star, sales_date, stock_date).withColumns(metadata_cols)
    return _publish(
        brands,
        build_store_report_pivot(star, sales_date).withColumns(metadata_cols),
        output_folder,
        rows_per_sheet,
    )


def publish_workbook_history(
    star: StarSchema, output_folder: str, rows_per_sheet: int = ROWS_PER_SHEET
) -> DataFrame:
    """Write a workbook for every calendar day in the sales history and return their metadata."""
    metadata_cols = {
        "stock_date": col("report_date"),
        "file_name": _default_file_name(col("report_date")),
    }
    brands, pivots = (
        build_history(star).withColumns(metadata_cols)
        for build_history in (brand_report_history, store_pivot_history)
    )
    return _publish(brands, pivots, output_folder, rows_per_sheet)


def _publish(
    brands: DataFrame, pivots: DataFrame, output_folder: str, rows_per_sheet: int
) -> DataFrame:
    """Write a workbook for each `file_name` in `brands`."""
    if not 0 < rows_per_sheet <= ROWS_PER_SHEET:
        raise ValueError(f"A sheet can't hold {rows_per_sheet} stores.")
    brands = materialize(brands)
    stores = pivots.withColumns(
        {
            "sheet_no": 1 + ceil(col("position") / rows_per_sheet).cast("int"),
            "place": (col("position") - 1) % rows_per_sheet + 1,
        }
    )
    workbooks = materialize(_build_workbook_metadata(brands, stores))
    if not workbooks.filter(size("brands") > MAX_BRANDS).isEmpty():
        raise ValueError(
            f"A sheet can't show more than {MAX_BRANDS} brands. Use the long store report instead."
        )
    sheet_names = [layout.BRAND_SHEET, layout.STORE_SHEET]
    package_partition = partial(
        package_batches, sheet_names=sheet_names, styles=list(STYLES.values())
    )
    files = (
        union_all(
            [
                _render_brand_sheet(brands, workbooks),
                _render_store_sheets(stores, workbooks),
            ]
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "sheet_no", asc_nulls_last("position"))
        .withColumn("xml", expand_compact_xml(col("xml")))
        .mapInArrow(package_partition, "file_name string, payload binary")
    )
    written_files = materialize(write_files(files, output_folder, "file_name"))
    return workbooks.join(written_files, "file_name").selectExpr(
        "report_date",
        "stock_date",
        "file_name",
        "sheets",
        "listed_brands",
        "listed_stores",
        "size as size_bytes",
    )


def _build_workbook_metadata(brands: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one metadata row per workbook. Total rows come last, so their positions give the row counts."""
    brand_totals = brands.filter("is_total").selectExpr(
        "file_name", "report_date", "stock_date", "position - 1 as listed_brands"
    )
    store_totals = stores.filter("is_total").selectExpr(
        "report_date", "brands", "sheet_no as sheets", "position - 1 as listed_stores"
    )
    return (
        brand_totals.join(store_totals, "report_date", "left")
        .fillna({"sheets": 2, "listed_stores": 0})
        .withColumn("brands", coalesce("brands", array()))
    )


def _render_brand_sheet(brands: DataFrame, books: DataFrame) -> DataFrame:
    name_col, *metric_cols, growth_col = layout.BRAND_HEADERS
    metric_values = (
        whole_units(metric) if metric in layout.REVENUE_COLUMNS else col(metric)
        for metric in metric_cols
    )
    cell_values = array(*(value.cast("string") for value in metric_values))
    row_xml = compact_row_xml(
        col("position"),
        col(name_col),
        cell_values,
        col("is_total"),
        percent=col(growth_col),
    )
    group_headers = lit([_BRAND_GROUPS.get(column) for column in layout.BRAND_HEADERS])
    return _pieces(
        books.withColumns({"sheet_no": lit(1), "groups": group_headers}),
        concat_ws(
            " ",
            lit("Brand report: sales of"),
            "report_date",
            lit("and stock of"),
            "stock_date",
        ),
        lit(list(layout.BRAND_HEADERS.values())),
        brands.withColumns({"sheet_no": lit(1), "xml": row_xml}),
    )


def _render_store_sheets(stores: DataFrame, books: DataFrame) -> DataFrame:
    def build_revenue_pair(day_rev: Column, mtd_rev: Column) -> Column:
        return array(whole_units(day_rev), whole_units(mtd_rev))

    brand_revenues = flatten(zip_with("day_revs", "mtd_revs", build_revenue_pair))
    cell_values = concat(
        brand_revenues, build_revenue_pair(col("total_day_rev"), col("total_mtd_rev"))
    ).cast("array<string>")
    groups = array_append("brands", layout.TOTAL_GROUP)
    group_headers = flatten(transform(groups, lambda group: array(group, lit(None))))
    column_headers = flatten(
        array_repeat(lit(list(layout.STORE_REVENUE_LABELS)), size(groups))
    )
    sheets = books.withColumn("sheet_no", explode(sequence(lit(2), "sheets")))
    return _pieces(
        sheets.withColumn("groups", array_prepend(group_headers, _STORE_GROUP)),
        concat_ws(" ", lit("Store report: sales of"), "report_date"),
        array_prepend(column_headers, layout.STORE_HEADER),
        stores.withColumn(
            "xml",
            compact_row_xml(
                col("place"), col("store_name"), cell_values, col("is_total")
            ),
        ),
    )


def _pieces(
    sheets: DataFrame, title: Column, labels: Column, rows: DataFrame
) -> DataFrame:
    """Union each sheet's XML fragments: the header (position 0), data rows and footer (null position)."""
    header_df = sheets.withColumns(
        {"position": lit(0), "xml": sheet_header_xml(title, col("groups"), labels)}
    )
    footer_df = sheets.withColumns(
        {"position": lit(None), "xml": sheet_footer_xml(col("groups"))}
    )
    return union_all(
        df.select("file_name", "sheet_no", "position", "xml")
        for df in (header_df, rows, footer_df)
    )


def _default_file_name(report_date: Column) -> Column:
    return concat(lit("report_"), date_format(report_date, "yyyyMMdd"), lit(".xlsx"))
