"""Tests for the analytics jobs on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from shelfledger.analytics import inventory, revisions, sales
from shelfledger.analytics.quality import track_failed_upload_recovery
from shelfledger.plans import quality, reports
from shelfledger.reports import brand, store
from shelfledger.schemas import (
    DIM_BRAND,
    DIM_STORE,
    FACT_SALES,
    FACT_STOCK,
    FEEDS,
    SOURCE_LOG,
    STOCK,
    UPLOADS,
)
from shelfledger.warehouse.star import StarSchema
from tests.builders import (
    BASE_TIMESTAMP,
    make_df,
    make_sales_line,
    make_star_schema,
    make_stock_line,
    collect_sorted,
    make_upload,
    write_tables,
)

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
APRIL = date(2026, 4, 1)
# Surrogate keys of the two brands and the three stores.
DELL, HP, ONE, TWO, THREE = 1, 2, 101, 102, 103


def march_date(day: int) -> date:
    return date(2026, 3, day)


def write_star_schema(folder: Path, star: StarSchema) -> str:
    tables = {
        FACT_SALES: star.sales,
        FACT_STOCK: star.stock,
        DIM_STORE: star.stores,
        DIM_BRAND: star.brands,
    }
    return write_tables(
        folder, {table: df.toArrow().to_pylist() for table, df in tables.items()}
    )


@pytest.fixture(scope="module")
def star(spark) -> StarSchema:
    sales_rows = [
        ("2026-02-02", 1, "Dell", 2, 200),
        ("2026-02-03", 3, "Dell", 1, 50),
        ("2026-03-01", 1, "Dell", 3, 300),
        ("2026-03-04", 1, "Dell", 1, 100),
        ("2026-03-04", 2, "Dell", 1, 100),
        ("2026-03-05", 2, "HP", -1, -100),
    ]
    stock_rows = [
        ("2026-03-01", 1, "Dell", 5, 0, 1, 6),
        ("2026-03-03", 1, "Dell", 0, 0, 1, 1),
        ("2026-03-05", 1, "Dell", 0, 1, 1, 2),
        ("2026-03-03", 2, "Dell", 0, 0, 0, 0),
        ("2026-03-05", 2, "Dell", 4, 0, 0, 4),
        ("2026-03-05", 3, "Dell", 20, 0, 0, 20),
        ("2026-03-05", 2, "HP", 2, 0, 0, 2),
    ]
    return make_star_schema(spark, sales_rows, stock_rows)


@pytest.fixture(scope="module")
def data_dir(star, tmp_path_factory) -> str:
    """Write the star schema and five uploads dated 2 April.

    The uploads are a late correction, a sales file, two copies of its corrected version, and a stock snapshot.
    """
    store_fields = {"id_store": "1", "store_name": "Store 1"}
    late_lines = [
        make_sales_line(**store_fields, date_text="4/3/2026", quantity="2"),
        make_sales_line(**store_fields, date_text="1/3/2026", brand_name="hp"),
    ]
    initial_lines = [
        make_sales_line(**store_fields),
        make_sales_line(**store_fields, brand_name="hp"),
    ]
    corrected_lines = [
        make_sales_line(id_store="1", quantity="4", revenue="2000"),
        make_sales_line(id_store="1", quantity="-1", revenue="-500"),
        *[make_sales_line(id_store="1", main_category=" Phone ", revenue="30")] * 2,
        make_sales_line(id_store="1", date_text="31/4/2026", quantity="two"),
    ]
    snapshot_lines = [
        make_stock_line(**store_fields, quantity="6"),
        make_stock_line(**store_fields, inventory_status="1-new", quantity=None),
    ]
    uploads = [
        make_upload(1, late_lines),
        make_upload(2, initial_lines),
        make_upload(3, corrected_lines),
        make_upload(4, corrected_lines[::-1], file_name="again.csv"),
        make_upload(5, snapshot_lines, STOCK, stock_date=APRIL),
    ]
    lines_by_table = {
        feed.lines: [
            line
            for upload in uploads
            if upload["upload_type"] == feed.name
            for line in upload["lines"]
        ]
        for feed in FEEDS
    }
    return write_tables(
        Path(write_star_schema(tmp_path_factory.mktemp("example"), star)),
        {UPLOADS: uploads, **lines_by_table},
    )


def test_monthly_rollup(star):
    assert collect_sorted(
        sales.build_monthly_rollup(star)
        .filter("month(month_start) = 3")
        .drop("month_start")
    ) == [
        ("all", None, None, 4, 400, 3, 1, 250),
        ("brand", None, "Dell", 5, 500, 2, 1.25, 250),
        ("brand", None, "HP", -1, -100, 1, -0.25, 0),
        ("store", 1, None, 4, 400, 2, 1, 200),
        ("store", 2, None, 0, 0, 2, 0, 0),
        ("store_brand", 1, "Dell", 4, 400, 2, 1, 200),
        ("store_brand", 2, "Dell", 1, 100, 1, 0.25, 0),
        ("store_brand", 2, "HP", -1, -100, 1, -0.25, 0),
    ]


def test_rolling_revenue(star):
    daily_rows = collect_sorted(
        sales.compute_rolling_revenue(star.sales)
        .filter(f"store_id = {ONE}")
        .drop("store_id")
    )
    assert len(daily_rows) == 31
    assert daily_rows[-4:] == [
        (march_date(1), 300, 300, 500, 300),
        (march_date(2), 0, 300, 300, 300),
        (march_date(3), 0, 300, 300, 300),
        (march_date(4), 100, 400, 400, 400),
    ]


def test_same_store_growth(star):
    expected = [("Dell", 1, 400, 200, 100, 50, 1), ("HP", 0, 0, 0, -100, 0, 0)]
    assert (
        collect_sorted(sales.compute_same_store_growth(star, march_date(5))) == expected
    )


def test_abc_class_is_b_when_preceding_share_is_exactly_80_percent(star):
    expected = [(DELL, ONE, 400, 1, 0.8, "A"), (DELL, TWO, 100, 2, 1, "B")]
    assert (
        collect_sorted(sales.assign_abc_classes(star.sales, march_date(5))) == expected
    )


def test_sales_gaps(star):
    assert collect_sorted(sales.find_sales_gaps(star)) == [
        (1, "Store 1", date(2026, 2, 3), date(2026, 2, 28), 26, False),
        (3, "Store 3", date(2026, 2, 4), march_date(5), 30, True),
    ]


def test_revenue_anomalies_exceed_six_median_absolute_deviations(spark):
    revenues = [90] * 4 + [100] * 3 + [110] * 4 + [160, 161, 39]
    star_schema = make_star_schema(
        spark,
        [
            (str(march_date(day)), 1, "HP", 1, revenue)
            for day, revenue in enumerate(revenues, start=1)
        ],
    )
    expected = [
        (ONE, march_date(13), 161, 100, 10, "high"),
        (ONE, march_date(14), 39, 100, 10, "low"),
    ]
    assert collect_sorted(sales.detect_revenue_anomalies(star_schema.sales)) == expected


def test_stock_cover_as_of(star):
    assert collect_sorted(inventory.stock_cover_as_of(star.sales, star.stock))[1:] == [
        (date(2026, 2, 3), THREE, DELL, 1, None, None, None, None),
        (march_date(1), ONE, DELL, 3, march_date(1), 6, 0, 2),
        (march_date(4), ONE, DELL, 4, march_date(3), 1, 1, 1),
        (march_date(4), TWO, DELL, 1, march_date(3), 0, 1, 0),
        (march_date(5), TWO, HP, -1, march_date(5), 2, 0, -10),
    ]


def test_stock_movement(star):
    assert collect_sorted(inventory.compute_stock_movement(star.sales, star.stock)) == [
        (ONE, DELL, march_date(1), march_date(3), 6, 1, 0, -5),
        (ONE, DELL, march_date(3), march_date(5), 1, 2, 1, 2),
        (TWO, DELL, march_date(3), march_date(5), 0, 4, 1, 5),
    ]


def test_stockout_periods(star):
    assert collect_sorted(inventory.find_stockout_periods(star.sales, star.stock)) == [
        (ONE, DELL, march_date(3), march_date(5), 2, None, 3),
        (TWO, DELL, march_date(3), march_date(3), 1, march_date(5), 0),
    ]


def test_idle_stock_uses_30_day_threshold_and_ignores_returns(star):
    assert collect_sorted(inventory.find_idle_stock(star, march_date(5))) == [
        (2, "Store 2", "HP", 2, None, None, 0),
        (3, "Store 3", "Dell", 20, date(2026, 2, 3), 30, 2),
    ]


def test_transfers_allocate_largest_surplus_first(spark):
    # Shortfalls (target - stock): 14 - 4 and 7 - 0. Surpluses (stock - target): 12 - 0 and 9 - 1.
    sales_rows = [
        ("2026-03-10", id_store, "HP", qty, 0)
        for id_store, qty in {1: 30, 2: 13, 4: 1}.items()
    ]
    stock_rows = [
        ("2026-03-29", id_store, "HP", units, 0, 0, units)
        for id_store, units in {1: 4, 3: 12, 4: 9}.items()
    ]
    star_schema = make_star_schema(spark, sales_rows, stock_rows)
    transfers_df = inventory.plan_stock_transfers(
        star_schema.sales, star_schema.stock, march_date(30), march_date(29)
    )
    assert collect_sorted(transfers_df.drop("brand_id")) == [
        (THREE, ONE, 10),
        (THREE, TWO, 2),
        (104, TWO, 5),
    ]


def test_snapshot_calendar(star):
    daily_rows = collect_sorted(
        inventory.build_snapshot_calendar(star.sales, star.stock)
    )
    assert len(daily_rows) == 32 and daily_rows[0] == (
        date(2026, 2, 2),
        True,
        False,
        None,
        1,
        0,
        1,
    )
    assert daily_rows[-4:] == [
        (march_date(2), False, False, march_date(1), 0, 0, 0),
        (march_date(3), False, True, march_date(3), 0, 2, 0),
        (march_date(4), True, False, march_date(3), 2, 0, 2),
        (march_date(5), True, True, march_date(5), 1, 3, 0),
    ]


def test_scorecard(star):
    assert collect_sorted(
        brand.build_store_brand_scorecard(star, march_date(5), march_date(5)).drop(
            "store_name"
        )
    ) == [
        (1, "Dell", 0, 0, 4, 400, 2, 200, 2, 2.5, 1, 1),
        (2, "Dell", 0, 0, 1, 100, 0, 0, 4, 20, 0, 1),
        (2, "HP", -1, -100, -1, -100, 0, 0, 2, -10, 0, 2),
        (3, "Dell", 0, 0, 0, 0, 1, 50, 20, 0, -1, 1),
    ]


def test_top_stores_history_carries_previous_rank_across_month_boundary(star):
    ranks_df = store.top_stores_history(star).filter(
        "report_date in ('2026-02-28', '2026-03-01', '2026-03-04')"
    )
    assert collect_sorted(ranks_df.drop("store_name")) == [
        (date(2026, 2, 28), 1, 200, 1, 1),
        (date(2026, 2, 28), 3, 50, 2, 2),
        (march_date(1), 1, 300, 1, 1),
        (march_date(4), 1, 400, 1, 1),
        (march_date(4), 2, 100, 2, None),
    ]


def test_reconciliation_shows_revenue_excluded_from_each_report(star):
    incomplete_star = StarSchema(
        star.sales,
        star.stock,
        star.stores.filter("id_store <> 2"),
        star.brands.filter("brand = 'Dell'"),
    )
    actual_df = revisions.report_reconciliation(incomplete_star, march_date(5))
    assert collect_sorted(actual_df) == [
        ("Dell", 500, 500, 400, 1),
        (None, -100, 0, 0, 1),
    ]


def test_backfill_overwrites_only_matching_dates(spark, data_dir, tmp_path):
    before = collect_sorted(
        reports.brand_report_backfill(
            spark, data_dir, output_folder=str(tmp_path / "out")
        )
    )
    assert [row[1:] for row in before if row[0] == march_date(3)] == [
        ("Dell", 0, 0, 3, 300, 3, 250, 0, 0, 1, 1, 0.2, False, 1),
        ("GRAND TOTAL", 0, 0, 3, 300, 3, 250, 0, 0, 1, 1, 0.2, True, 2),
    ]
    single_day_dir = write_star_schema(
        tmp_path, make_star_schema(spark, [("2026-03-03", 1, "Acer", 1, 7)])
    )
    after = collect_sorted(
        reports.brand_report_backfill(
            spark, single_day_dir, output_folder=str(tmp_path / "out")
        )
    )
    assert [row[1] for row in after if row[0] == march_date(3)] == [
        "Acer",
        "GRAND TOTAL",
    ]
    assert [row for row in after if row[0] != march_date(3)] == [
        row for row in before if row[0] != march_date(3)
    ]


def test_store_pivot_is_written_with_totals_last(spark, data_dir, tmp_path):
    reports.store_report_pivot(
        spark, data_dir, sales_date=march_date(5), output_folder=str(tmp_path)
    )
    pivot_df = spark.read.parquet(f"{tmp_path}/store_pivot/sales_date=2026-03-05")
    assert pivot_df.columns[2:] == [
        f"{group} {period} Rev"
        for group in ("Dell", "HP", "TOTAL")
        for period in ("DAY", "MTD")
    ]
    assert collect_sorted(pivot_df) == [
        (1, "Store 1", 0, 400, 0, 0, 0, 400),
        (2, "Store 2", 0, 100, -100, -100, -100, 0),
        (3, "GRAND TOTAL", 0, 500, -100, -100, -100, 400),
    ]


def test_restatements(spark, data_dir):
    expected = [
        (MARCH, "Dell", march_date(4), 0, 1, 1, 400),
        (MARCH, "HP", march_date(1), 1, 0, 1, 500),
    ]
    assert collect_sorted(quality.sales_restatements(spark, data_dir)) == expected


def test_arrival_delays_exclude_late_corrections_to_loaded_dates(spark, data_dir):
    assert collect_sorted(quality.sales_arrival_delays(spark, data_dir)) == [
        ("clerk_2", 1, 1, 1)
    ]


def test_reports_from_extracts_count_duplicate_uploads_once(spark, data_dir):
    assert collect_sorted(
        reports.brand_report_from_extracts(
            spark, data_dir, sales_date=APRIL, stock_date=APRIL
        )
    ) == [
        ("Dell", 3, 1500, 3, 1500, 0, 0, 6, 0, 0, 2, 0, False, 1),
        ("GRAND TOTAL", 4, 2000, 4, 2000, 1, 500, 6, 0, 0, 1.5, 3, True, 3),
        ("HP", 1, 500, 1, 500, 1, 500, 0, 0, 0, 0, 0, False, 2),
    ]
    assert collect_sorted(
        reports.all_category_report(spark, data_dir, sales_date=APRIL)
    ) == [
        ("laptop", "Dell", 3, 1500, 3, 1500, 0, 0, 0, 1),
        ("laptop", "HP", 1, 500, 1, 500, 1, 500, 0, 2),
        ("phone", "Dell", 2, 60, 2, 60, 0, 0, 0, 1),
    ]
    assert collect_sorted(
        reports.product_stock_cover(spark, data_dir, report_date=APRIL)
    ) == [("0042", 4, 2000, 6, 1, 1.5)]
    assert collect_sorted(
        reports.brand_returns(spark, data_dir).filter("brand = 'Dell'")
    ) == [
        (MARCH, "Dell", 2, 0, 500, 0, 0),
        (APRIL, "Dell", 4, 1, 2000, 500, 0.25),
    ]


def test_upload_quality_profiles(spark, data_dir):
    assert collect_sorted(quality.category_filter_profile(spark, data_dir)) == [
        ("sales", "Laptop", "Gaming Laptop", True, 10),
        ("sales", "Phone", "Gaming Laptop", False, 4),
        ("stock", "RTL - Laptop", "RTL - Laptop", True, 2),
    ]
    assert collect_sorted(quality.upload_quality_profile(spark, data_dir))[::2] == [
        (1, "sales", 2, 0, 0, 2, 0, 1, march_date(1), march_date(4)),
        (3, "sales", 5, 2, 1, 2, 1, 1, APRIL, APRIL),
        (5, "stock", 2, 0, 0, 2, 0, 1, None, None),
    ]
    expected_statuses = [
        (5, "1-New", "new_stock", 1, 6, 1, False),
        (5, "1-new", "ignored", 1, 0, 1, True),
    ]
    assert (
        collect_sorted(quality.stock_status_breakdown(spark, data_dir))
        == expected_statuses
    )
    assert collect_sorted(quality.duplicate_uploads(spark, data_dir)) == [
        (4, "sales", 3, 5, False)
    ]


def test_quarantine_preserves_raw_lines(spark, data_dir, tmp_path):
    invalid_cells_df = quality.quarantine_extract_lines(
        spark, data_dir, output_folder=str(tmp_path)
    )
    assert collect_sorted(invalid_cells_df.filter("upload_id > 3")) == [
        ("sales", 4, 1, "date_text", "31/4/2026", "dropped"),
        ("sales", 4, 1, "quantity", "two", "dropped"),
        ("stock", 5, 2, "quantity", None, "zeroed"),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted(
        quarantine_df,
        "upload_id",
        "row_no",
        "date_text",
        "quantity",
        "inventory_status",
        "product_code",
    ) == [
        (3, 5, "31/4/2026", "two", "Sealed", "0042"),
        (4, 1, "31/4/2026", "two", "Sealed", "0042"),
        (5, 2, None, None, "1-new", "0042"),
    ]


def test_failed_upload_is_recovered_by_next_success_of_same_file(spark):
    attempts = [
        ("a", "success"),
        ("a", "failed"),
        ("b", "failed"),
        ("a", "success"),
        ("a", "success"),
    ]
    defaults = {"upload_type": "sales", "error_message": " Timeout : after 5 s"}
    log_rows = [
        defaults
        | {
            "id": n,
            "file_name": name,
            "status": status,
            "uploaded_at": BASE_TIMESTAMP + timedelta(seconds=1.4 * n),
        }
        for n, (name, status) in enumerate(attempts)
    ]
    actual_df = track_failed_upload_recovery(make_df(spark, SOURCE_LOG, log_rows))
    expected = [(1, "Timeout", 3, 2), (2, "Timeout", None, None)]
    assert (
        collect_sorted(actual_df, "id", "error_kind", "recovered_id", "wait_seconds")
        == expected
    )
