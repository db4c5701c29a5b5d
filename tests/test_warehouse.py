"""Tests for warehouse loading, recovery, migration and validation."""

from __future__ import annotations

import contextlib
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from shelfledger.extracts.preparation import prepare_sales
from shelfledger.reports.daily import run_daily_pipeline
from shelfledger.schemas import (
    DIM_BRAND,
    DIM_STORE,
    FACT_SALES,
    FACT_STOCK,
    SALES,
    STOCK,
)
from shelfledger.warehouse.tables import Warehouse
from tests.builders import (
    BASE_TIMESTAMP,
    make_batch,
    make_df,
    make_sales_line,
    make_star_schema,
    make_stock_line,
    collect_sorted,
    make_upload,
)

APRIL_FIRST = date(2026, 4, 1)
INITIAL_SALES_LINES = [
    make_sales_line(brand_name="asus", quantity="2"),
    make_sales_line(brand_name="acer", quantity="3"),
]
CORRECTED_SALES_LINES = [
    make_sales_line(brand_name="asus", quantity="5"),
    make_sales_line(brand_name="hp", store_name="New Gate"),
]
UPLOAD_SEQUENCE = [
    make_upload(1, INITIAL_SALES_LINES),
    make_upload(2, INITIAL_SALES_LINES),
    make_upload(3, CORRECTED_SALES_LINES),
    make_upload(4, [make_sales_line(main_category="Phone")]),
    make_upload(5, INITIAL_SALES_LINES, header_names=list(SALES.headers)[:-1]),
    make_upload(
        6,
        [
            make_sales_line(id_store="12", brand_name="Intruder"),
            make_sales_line(brand_name="x" * 101),
        ],
    ),
]


class SimulatedCrash(Exception):
    pass


def create_populated_warehouse(spark, folder: Path) -> Warehouse:
    sales = [
        ("2026-01-05", 11, "Dell", 7, 70),
        ("2026-04-01", 11, "Dell", 8, 80),
        ("2026-04-02", 11, "Dell", 9, 90),
    ]
    star = make_star_schema(spark, sales)
    warehouse = Warehouse(spark, folder)
    orphan_df = make_df(spark, FACT_SALES, [{"id": 50, "sale_date": APRIL_FIRST}])
    warehouse.populate(
        {
            FACT_SALES: star.sales.union(orphan_df),
            DIM_STORE: star.stores,
            DIM_BRAND: star.brands,
        }
    )
    return warehouse


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def count_shuffles_by_table(job: Callable[[], object]) -> Counter[str]:
    """Run `job` and count the shuffles in the physical plans that stage and write each table."""
    counts = Counter()
    original_parquet = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        counts[Path(path).name] += plan.count(" Exchange ")
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
        job()
    return counts


def test_daily_pipeline_shuffles_corrected_snapshot_once(spark, tmp_path):
    star = make_star_schema(spark, [], [("2026-04-01", 11, "Dell", 5, 0, 0, 5)])
    warehouse = Warehouse(spark, tmp_path / "wh")
    warehouse.populate(
        {FACT_STOCK: star.stock, DIM_STORE: star.stores, DIM_BRAND: star.brands}
    )
    batch = make_batch(
        spark, make_upload(1, [make_stock_line()], STOCK, stock_date=APRIL_FIRST)
    )
    shuffles = count_shuffles_by_table(
        lambda: run_daily_pipeline(
            warehouse, batch, str(tmp_path / "reports"), APRIL_FIRST
        )
    )
    assert shuffles["fact_stock"] == 1
    assert collect_sorted(warehouse.read(FACT_STOCK), "id", "new_stock") == [(1, 1)]


def test_report_dates_default_to_today_for_empty_warehouse(spark, tmp_path):
    assert Warehouse(spark, tmp_path).report_dates(APRIL_FIRST) == (
        APRIL_FIRST,
        APRIL_FIRST,
    )


def test_populate_rejects_non_empty_table(spark, tmp_path):
    with pytest.raises(ValueError, match="dim_brand"):
        create_populated_warehouse(spark, tmp_path).populate(
            {DIM_BRAND: DIM_BRAND.empty(spark)}
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_store_join_distributes_null_keys_across_partitions(spark):
    star = make_star_schema(spark, [("2026-04-01", 1, "HP", 1, 1)])
    orphans_df = make_df(
        spark, FACT_SALES, [{"id": n, "sale_date": APRIL_FIRST} for n in range(2, 102)]
    )
    joined_rows = collect_sorted(
        star.with_store(star.sales.union(orphans_df), "left").select(
            "id_store", spark_partition_id()
        )
    )
    assert [store for store, _ in joined_rows] == [1, *[None] * 100]
    assert len({partition_id for _, partition_id in joined_rows[1:]}) == 5
