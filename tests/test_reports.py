"""Tests for the brand and store reports on hand-computed data, including Parquet and workbook round trips."""

from __future__ import annotations

import random
import zipfile
from datetime import date
from itertools import product
from string import ascii_uppercase
from xml.etree import ElementTree

import pytest

from shelfledger.plans import reports
from shelfledger.reports import dashboard, store, workbooks
from shelfledger.reports.brand import build_brand_report
from shelfledger.reports.export import (
    MissingSnapshotError,
    export_reports,
    read_exported_metrics,
)
from shelfledger.reports.workbooks import publish_workbook
from tests.builders import make_star_schema, collect_sorted
from tests.scratch_space import measure_scratch_bytes

SALES_DATE = date(2026, 3, 30)
STOCK_DATE = date(2026, 3, 29)
QUIET_DATE = date(2025, 6, 15)


@pytest.fixture(scope="module")
def star(spark):
    sales = [
        ("2026-01-31", 1, "Asus", 9, "900"),
        ("2026-02-01", 1, "Asus", 1, "100"),
        ("2026-02-10", 1, "Dell", 5, "500"),
        ("2026-02-15", 1, "Apple", 1, "200"),
        ("2026-02-28", 2, "Asus", 3, "300"),
        ("2026-03-01", 1, "Asus", 4, "400"),
        ("2026-03-05", 1, "HP", 1, "150"),
        ("2026-03-30", 1, "HP", -1, "-150"),
        ("2026-03-30", 2, "Asus", 2, "200.50"),
        ("2026-03-30", 3, "Acer", 3, "600.50"),
        ("2026-03-31", 1, "Asus", 7, "700"),
    ]
    stock = [
        ("2026-03-29", 1, "Asus", 5, 1, 2, 8),
        ("2026-03-29", 4, "Apple", 2, 0, 0, 2),
        ("2026-03-29", 1, "HP", 0, 0, 3, 3),
        ("2026-03-30", 1, "Asus", 99, 0, 0, 99),
    ]
    return make_star_schema(
        spark, sales, stock, {1: "Alpha", 2: "Beta", 3: "Beta", 4: "Gamma"}
    )


def test_brand_report(star):
    assert [
        tuple(row)[:-2]
        for row in build_brand_report(star, SALES_DATE, STOCK_DATE)
        .orderBy("position")
        .collect()
    ] == [
        ("Acer", 3, 600.5, 3, 600.5, 0, 0, 0, 0, 0, 0, 0),
        ("Asus", 2, 200.5, 6, 600.5, 4, 400, 5, 1, 2, 40, 0.50125),
        ("Apple", 0, 0, 0, 0, 1, 200, 2, 0, 0, 0, -1),
        ("HP", -1, -150, 0, 0, 0, 0, 0, 0, 3, 0, 0),
        (
            "GRAND TOTAL",
            4,
            651,
            9,
            1201,
            5,
            600,
            7,
            1,
            5,
            pytest.approx(130 / 3),
            pytest.approx(601 / 600),
        ),
    ]


def test_stock_date_defaults_to_sales_date(star):
    assert collect_sorted(
        build_brand_report(star, SALES_DATE).filter("is_total"), "new_stock", "sp_qty"
    ) == [(99, 4)]


def test_store_report(star):
    brands = ["Acer", "Asus", "HP"]
    assert collect_sorted(store.build_store_report_pivot(star, SALES_DATE)) == [
        (1, 3, "Beta", False, brands, [600.5, 0, 0], [600.5, 0, 0], 600.5, 600.5),
        (2, 1, "Alpha", False, brands, [0, 0, -150], [0, 400, 0], -150, 400),
        (3, 2, "Beta", False, brands, [0, 200.5, 0], [0, 200.5, 0], 200.5, 200.5),
        (
            4,
            None,
            "GRAND TOTAL",
            True,
            brands,
            [600.5, 200.5, -150],
            [600.5, 600.5, 0],
            651,
            1201,
        ),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_store_report_is_unchanged_above_broadcast_threshold(star, monkeypatch):
    expected = collect_sorted(store.build_store_report(star, SALES_DATE))
    monkeypatch.setattr(store, "MAX_BROADCAST_BRANDS", 2)
    assert collect_sorted(store.build_store_report(star, SALES_DATE)) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pivot_history_matches_daily_pivots(star):
    history = collect_sorted(store.store_pivot_history(star))
    for day in (date(2026, 2, 14), SALES_DATE, date(2026, 3, 31)):
        assert [row[1:] for row in history if row[0] == day] == collect_sorted(
            store.build_store_report_pivot(star, day)
        )


def test_pivot_history_does_not_reshuffle_sales_for_each_later_day(spark):
    rng = random.Random(1)
    sales = [
        ("2026-03-01", n, f"Brand {b}", 1, rng.randrange(10**9))
        for n in range(100)
        for b in range(25)
    ]
    month_star = make_star_schema(spark, [*sales, ("2026-03-31", 1, "Brand 1", 1, 1)])
    bytes_per_cell = measure_scratch_bytes(
        spark, lambda: store.store_pivot_history(month_star).collect()
    ) / (31 * len(sales))
    assert bytes_per_cell < 20


def test_publish_workbook_raises_when_brand_limit_is_exceeded(
    star, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "MAX_BRANDS", 2)
    with pytest.raises(ValueError, match="more than 2 brands"):
        publish_workbook(star, SALES_DATE, STOCK_DATE, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_only_brand_report_has_total_row_for_date_without_data(star):
    report = build_brand_report(star, QUIET_DATE)
    assert collect_sorted(report) == [("GRAND TOTAL", *[0] * 11, True, 1)]
    assert dashboard.headline_figures(report).isEmpty()
    assert store.build_store_report(star, QUIET_DATE).isEmpty()


def test_export_rounds_cells_and_overwrites_only_matching_partitions(
    spark, star, tmp_path
):
    def read_totals(stock_date: date) -> list[tuple]:
        metrics_df = read_exported_metrics(spark, str(tmp_path), SALES_DATE, stock_date)
        return collect_sorted(
            metrics_df.filter("header = 'TOTAL MTD Rev'"), "position", "amount"
        )

    export_reports(star, SALES_DATE, STOCK_DATE, str(tmp_path))
    export_reports(star, SALES_DATE, None, str(tmp_path))
    export_reports(
        make_star_schema(spark, [], [("2026-03-30", 1, "HP", 1, 0, 0, 1)]),
        SALES_DATE,
        None,
        str(tmp_path),
    )

    assert read_totals(STOCK_DATE) == [(1, 601), (2, 400), (3, 201), (4, 1201)]
    assert read_totals(SALES_DATE) == []
    saved_df = spark.read.parquet(str(tmp_path / "brand_level")).filter(
        "BRAND = 'GRAND TOTAL'"
    )
    new_units = collect_sorted(saved_df, "sales_date", "stock_date", "New")
    assert new_units == [(SALES_DATE, STOCK_DATE, 7), (SALES_DATE, SALES_DATE, 1)]


def test_export_raises_on_missing_snapshot(star, tmp_path):
    with pytest.raises(MissingSnapshotError):
        export_reports(star, SALES_DATE, QUIET_DATE, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_group_headers_merge_across_one_to_three_letter_columns(spark, tmp_path):
    wide_star = make_star_schema(
        spark, [("2026-03-30", 1, f"Brand {n}", 1, n) for n in range(360)]
    )
    publish_workbook(wide_star, SALES_DATE, None, str(tmp_path))
    with zipfile.ZipFile(tmp_path / "report_20260330.xlsx") as package:
        merges = ElementTree.fromstring(package.read("xl/worksheets/sheet2.xml")).find(
            "{*}mergeCells"
        )
    column_names = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=size)
    ]
    group_ranges = [
        f"{column_names[n]}2:{column_names[n + 1]}2" for n in range(1, 723, 2)
    ]
    assert [merge.get("ref") for merge in merges] == ["A1:AAU1", *group_ranges]


def test_workbooks_have_merged_headers_and_number_formats(star, tmp_path):
    publish_workbook(star, SALES_DATE, STOCK_DATE, str(tmp_path))
    with zipfile.ZipFile(tmp_path / "report_20260330.xlsx") as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    brand_sheet = parts["xl/worksheets/sheet1.xml"]
    store_sheet = parts["xl/worksheets/sheet2.xml"]
    formats = [
        style.get("numFmtId") for style in parts["xl/styles.xml"].find("{*}cellXfs")
    ]

    assert [merge.get("ref") for merge in brand_sheet.find("{*}mergeCells")] == [
        "A1:L1",
        "B2:C2",
        "D2:E2",
        "F2:G2",
        "H2:L2",
    ]
    assert [merge.get("ref") for merge in store_sheet.find("{*}mergeCells")] == [
        "A1:I1",
        "B2:C2",
        "D2:E2",
        "F2:G2",
        "H2:I2",
    ]
    assert (
        brand_sheet.findtext(".//{*}t")
        == "Brand report: sales of 2026-03-30 and stock of 2026-03-29"
    )
    assert [
        formats[int(cell.get("s"))] for cell in brand_sheet.find(".//{*}row[@r='4']")
    ] == ["0", *["3"] * 10, "10"]
