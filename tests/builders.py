"""Builders for small test inputs: lines, uploads, facts, CSV files and workbooks. All data is synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfledger.extracts.batch import UploadBatch
from shelfledger.schemas import (
    DIM_BRAND,
    DIM_STORE,
    FEEDS,
    LANDING_FILES,
    SALES,
    STOCK,
    UPLOADS,
    Feed,
    Table,
)
from shelfledger.warehouse.star import StarSchema

BASE_TIMESTAMP = datetime(2026, 4, 2, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
    "binary": pa.binary(),
}


def make_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return (
        spark.createDataFrame(make_arrow_table(table, rows), table.ddl)
        if rows
        else table.empty(spark)
    )


def write_tables(folder: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_sales_line(**overrides) -> dict:
    defaults = {
        "date_text": "01/04/2026",
        "id_store": "11",
        "store_name": "North Gate",
        "main_category": "Laptop",
        "sub_category": "Gaming Laptop",
        "product_code": "0042",
        "product_name": "Laptop Dell Orbit 14",
        "brand_name": "DELL",
        "inventory_status": "Sealed",
        "type_of_output": "Counter",
        "quantity": "1",
        "revenue": "500",
    }
    return defaults | overrides


def make_stock_line(**overrides) -> dict:
    defaults = {
        "id_store": "11",
        "store_name": "North Gate",
        "main_category": "20 - RTL - Laptop",
        "sub_category": "21 - RTL - Laptop",
        "id_model": "M7",
        "product_code": "0042",
        "product_name": "Laptop Dell Orbit 14",
        "inventory_status": "1-New",
        "quantity": "1",
        "quantity_ex": "9",
    }
    return defaults | overrides


def make_receipt(upload_id: int, feed: Feed) -> dict:
    """Build the metadata for an upload received `upload_id` minutes after `BASE_TIMESTAMP`."""
    return {
        "upload_type": feed.name,
        "file_name": f"{feed.name}.csv",
        "uploaded_by": f"clerk_{upload_id}",
        "uploaded_at": BASE_TIMESTAMP + timedelta(minutes=upload_id),
    }


def make_upload(
    upload_id: int, lines: Sequence[dict], feed: Feed = SALES, **overrides
) -> dict:
    numbered_lines = [
        {"upload_id": upload_id, "row_no": row_no, **line}
        for row_no, line in enumerate(lines, start=1)
    ]
    defaults = {
        "upload_id": upload_id,
        **make_receipt(upload_id, feed),
        "header_names": list(feed.headers),
        "lines": numbered_lines,
    }
    return defaults | overrides


def make_batch(spark: SparkSession, *uploads: dict) -> UploadBatch:
    lines_by_feed = {}
    for feed in FEEDS:
        if feed_uploads := [
            upload for upload in uploads if upload["upload_type"] == feed.name
        ]:
            lines_by_feed[feed] = make_df(
                spark,
                feed.lines,
                [line for upload in feed_uploads for line in upload["lines"]],
            )
    return UploadBatch(make_df(spark, UPLOADS, uploads), lines_by_feed)


def make_star_schema(
    spark: SparkSession,
    sales: Sequence[tuple],
    stock: Sequence[tuple] = (),
    names: Mapping[int, str] | None = None,
) -> StarSchema:
    """Build a star schema from (ISO date, store number, brand, *measures) tuples. Store ids are offset by 100."""
    brand_ids = {
        brand: brand_id
        for brand_id, brand in enumerate(
            sorted({row[2] for row in [*sales, *stock]}), start=1
        )
    }
    store_names = {row[1]: f"Store {row[1]}" for row in [*sales, *stock]} | dict(
        names or {}
    )

    def make_fact_df(feed: Feed, rows: Sequence[tuple]) -> DataFrame:
        records = [
            {
                "id": fact_id,
                feed.date: date.fromisoformat(day),
                "store_id": store + 100,
                "brand_id": brand_ids[brand],
            }
            | {
                name: Decimal(value) if name == "day_revenue" else value
                for name, value in zip(feed.measures, measures)
            }
            for fact_id, (day, store, brand, *measures) in enumerate(rows, start=1)
        ]
        return make_df(spark, feed.fact, records)

    stores = [
        {"id": n + 100, "id_store": n, "store_name": name}
        for n, name in store_names.items()
    ]
    return StarSchema(
        make_fact_df(SALES, sales),
        make_fact_df(STOCK, stock),
        make_df(spark, DIM_STORE, stores),
        make_df(
            spark,
            DIM_BRAND,
            [{"id": brand_id, "brand": brand} for brand, brand_id in brand_ids.items()],
        ),
    )


def make_sheet_rows(lines: Sequence[dict], feed: Feed = SALES) -> list[list]:
    """Return the feed's header row followed by one row of cell values per line."""
    return [
        list(feed.headers),
        *([line[column] for column in feed.cells] for line in lines),
    ]


def csv_bytes(rows: Sequence[Sequence]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def sheet_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows as worksheet XML with inline strings, omitting None cells."""

    def cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">'
        + "".join(
            cell_xml(f"{chr(65 + index)}{n}", value) for index, value in enumerate(row)
        )
        + "</row>"
        for n, row in enumerate(rows, start=1)
    )


def workbook_bytes(
    sheets: Mapping[str, str],
    shared_strings: str = "",
    styles: str = "",
    options: str = "",
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_ids = {name: len(sheets) - index for index, name in enumerate(sheets)}

    def relationships_xml(targets: Mapping[str, tuple[str, str]]) -> str:
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'

    tabs = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="s{n}"/>'
        for name, n in sheet_ids.items()
    )
    parts = {
        "_rels/.rels": relationships_xml(
            {"main": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_ns}">{options}<sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": relationships_xml(
            {
                f"s{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
                for n in sheet_ids.values()
            }
            | {
                "text": ("sharedStrings", "sharedStrings.xml"),
                "look": ("styles", "styles.xml"),
            }
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
    } | {
        f"xl/worksheets/sheet{n}.xml": f"<worksheet {main_xmlns}><sheetData>{sheets[name]}</sheetData></worksheet>"
        for name, n in sheet_ids.items()
    }
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as package:
        for name, content in parts.items():
            package.writestr(name, content)
    return payload.getvalue()


def make_landing_file(
    file_id: int, file_name: str, payload: bytes | None, feed: Feed = SALES, **overrides
) -> dict:
    return {
        "file_id": file_id,
        **make_receipt(file_id, feed),
        "file_name": file_name,
        "payload": payload,
    } | overrides


def make_files_df(spark: SparkSession, *files: dict) -> DataFrame:
    return make_df(spark, LANDING_FILES, files)
