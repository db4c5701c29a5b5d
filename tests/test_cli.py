"""End-to-end tests for the daily CLI workflows."""

from __future__ import annotations

import json
from datetime import date
from types import SimpleNamespace

import pytest

from shelfledger.cli import main
from shelfledger.plans import reports
from shelfledger.runtime import get_checkpoint_folder
from shelfledger.schemas import DIM_STORE, FACT_SALES, FACT_STOCK, STOCK, UPLOAD_LOG
from shelfledger.sources import decoders
from shelfledger.sources.landing import LandingFolder
from shelfledger.sources.parquet import TableFolder
from shelfledger.warehouse.tables import Warehouse
from tests import builders
from tests.builders import (
    csv_bytes,
    make_sheet_rows,
    make_sales_line,
    sheet_xml,
    make_stock_line,
    collect_sorted,
    workbook_bytes,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args) -> tuple[int, str]:
        return (
            main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)]),
            capsys.readouterr().out,
        )

    return run_cli


def test_load_report_and_check(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    stock_file = tmp_path / "stock_20260331.xlsx"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "sales.csv").write_bytes(
        csv_bytes(make_sheet_rows([make_sales_line()]))
    )
    (input_dir / "notes.txt").write_text("not an extract")
    stock_file.write_bytes(
        workbook_bytes(
            {
                "Stock": sheet_xml(
                    make_sheet_rows([make_stock_line(quantity="42")], STOCK)
                )
            }
        )
    )

    assert run("migrate") == (0, "")
    exit_code, stdout = run("load", "sales", input_dir, "--uploaded-by", "ana")
    assert (
        exit_code == 1
        and "2 files, 1 failed; 1 rows inserted, 0 updated" in stdout
        and "notes.txt" in stdout
    )
    assert run("load", "stock", stock_file, "--uploaded-by", "ana")[0] == 0

    exit_code, stdout = run("report", "--output", output_dir, "--date", "2026-04-01")
    assert exit_code == 1 and "no stock snapshot for 2026-04-01" in stdout
    exit_code, stdout = run("report", "--output", output_dir)
    assert exit_code == 0 and "|42 " in stdout
    assert (output_dir / "workbooks" / "report_20260401.xlsx").exists()
    assert (
        output_dir / "shop_level" / "sales_date=2026-04-01" / "stock_date=2026-03-31"
    ).exists()
    assert run("check", "--output", output_dir)[0] == 0
    assert (
        run(
            "report",
            "--output",
            tmp_path / "named",
            "--workbook-name",
            "board meeting.xlsx",
        )[0]
        == 0
    )
    assert [path.name for path in (tmp_path / "named" / "workbooks").iterdir()] == [
        "board meeting.xlsx"
    ]

    exit_code, stdout = run(
        "dashboard",
        output_dir / "workbooks",
        "--output",
        output_dir,
        "--preview-rows",
        "1",
    )
    assert exit_code == 0 and "report_20260401.xlsx" in stdout and "|42.0 " in stdout
    previews_df = spark.read.parquet(str(output_dir / "previews"))
    assert collect_sorted(previews_df.filter("col_no = 1"), "shown") == [
        ("Dell",),
        ("North Gate",),
    ]


def test_load_logs_every_file_and_skips_already_logged_files(
    spark, run, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    (input_dir / ".hidden").mkdir(parents=True)
    (input_dir / "_north.csv").write_bytes(
        csv_bytes(make_sheet_rows([make_sales_line()]))
    )
    (input_dir / ".hidden" / ".south.csv").write_bytes(
        csv_bytes(make_sheet_rows([make_sales_line(id_store="12")]))
    )
    (input_dir / "empty.csv").touch()
    (input_dir / "oversized.xlsx").write_bytes(
        workbook_bytes(
            {"Data": sheet_xml(make_sheet_rows([make_sales_line(id_store="13")]))}
        )
    )
    monkeypatch.setattr(decoders, "MAX_WORKBOOK_BYTES", 1_000)

    exit_code, stdout = run("load", "sales", input_dir, "--uploaded-by", "ana")
    assert exit_code == 1 and "4 files, 2 failed; 2 rows inserted" in stdout
    assert "the file is empty" in stdout and "1000 bytes at most" in stdout

    monkeypatch.delattr("shelfledger.sources.storage.Storage.open")
    exit_code, stdout = run("load", "sales", input_dir, "--uploaded-by", "ana")
    assert (
        exit_code == 1 and "0 files, 0 failed" in stdout and "4 files skipped" in stdout
    )
    assert Warehouse(spark, tmp_path / "warehouse").read(UPLOAD_LOG).count() == 4


def test_load_supports_retrying_failed_file_and_correcting_stock_date(
    spark, run, tmp_path
):
    (tmp_path / "stock.csv").write_bytes(
        csv_bytes(make_sheet_rows([make_stock_line(quantity="7")], STOCK))
    )
    (tmp_path / "strict.json").write_text(json.dumps({"max_quantity": 5}))
    load_args = [
        "load",
        "stock",
        tmp_path / "stock.csv",
        "--uploaded-by",
        "ana",
        "--stock-date",
    ]

    assert run("--rules", tmp_path / "strict.json", *load_args, "2026-04-05")[0] == 1
    for _ in range(2):
        assert run(*load_args, "2026-04-05", "--attempt", 2)[0] == 0
        assert run(*load_args, "2026-04-12")[0] == 0

    warehouse, (original_date, corrected_date) = Warehouse(
        spark, tmp_path / "warehouse"
    ), (date(2026, 4, day) for day in (5, 12))
    assert collect_sorted(warehouse.read(FACT_STOCK), "stock_date", "new_stock") == [
        (original_date, 7),
        (corrected_date, 7),
    ]
    assert collect_sorted(
        warehouse.read(UPLOAD_LOG), "id", "attempt", "upload_date", "status"
    ) == [
        (1, 1, original_date, "failed"),
        (2, 2, original_date, "success"),
        (3, 1, corrected_date, "success"),
    ]


def test_report_fails_on_partially_published_warehouse(run, tmp_path, monkeypatch):
    (tmp_path / "sales.csv").write_bytes(
        csv_bytes(make_sheet_rows([make_sales_line()]))
    )
    load_args = ["load", "sales", tmp_path / "sales.csv", "--uploaded-by", "ana"]
    original_write = TableFolder.write
    report_args = ["report", "--output", tmp_path / "output", "--without-stock"]

    def failing_write(folder, table, rows, **options):
        if isinstance(folder, Warehouse) and table is DIM_STORE:
            raise ConnectionError
        original_write(folder, table, rows, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableFolder, "write", failing_write)
        run(*load_args)
    exit_code, stdout = run(*report_args)
    assert (
        exit_code == 1
        and "is unfinished" in stdout
        and not (tmp_path / "output").exists()
    )
    assert run(*load_args)[0] == 0 and "Dell" in run(*report_args)[1]


def test_daily_run_uses_rules_file_and_is_idempotent(spark, run, tmp_path):
    lines = [
        make_sales_line(),
        make_sales_line(
            main_category="Phone", sub_category="Phone", brand_name="oneplus"
        ),
    ]
    files_df = builders.make_files_df(
        spark, builders.make_landing_file(1, "a.csv", csv_bytes(make_sheet_rows(lines)))
    )
    LandingFolder(spark, tmp_path / "landing").receive(files_df)
    (tmp_path / "rules.json").write_text(
        json.dumps({"category_keyword": "phone", "brand_spellings": ["OnePlus"]})
    )
    folder_args = ["--landing", tmp_path / "landing", "--output", tmp_path / "output"]
    daily_args = ["--rules", tmp_path / "rules.json", "daily", *folder_args]

    exit_code, stdout = run(*daily_args)
    assert exit_code == 0 and "OnePlus" in stdout and "Dell" not in stdout
    assert (tmp_path / "output" / "workbooks" / "report_20260401.xlsx").exists()
    assert run(*daily_args) == (exit_code, stdout)


def test_duplicate_landing_file_is_ingested_once(spark, run, tmp_path):
    (tmp_path / "sales.csv").write_bytes(
        csv_bytes(make_sheet_rows([make_sales_line(quantity="3")]))
    )
    landing_args = ["--landing", tmp_path / "landing"]
    for _ in range(2):
        assert (
            run(
                "drop",
                "sales",
                tmp_path / "sales.csv",
                "--uploaded-by",
                "ana",
                *landing_args,
            )[0]
            == 0
        )
    assert run("ingest", *landing_args, "--checkpoint", tmp_path / "checkpoint")[0] == 0

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert collect_sorted(
        warehouse.read(UPLOAD_LOG), "file_name", "uploaded_by", "status"
    ) == [("sales.csv", "ana", "success")]
    assert collect_sorted(warehouse.read(FACT_SALES), "day_qty") == [(3,)]


def test_builtin_jobs_are_listed_and_accept_date_overrides(
    spark, run, small_dir, tmp_path
):
    assert "top_stores [sales_date=2026-03-30]" in run("jobs")[1]
    folder_args = ["--data", small_dir, "--output", tmp_path]
    assert run("run", "top_stores", "sales_date=2026-01-09", *folder_args)[0] == 0
    expected_df = reports.top_stores(spark, small_dir, sales_date=date(2026, 1, 9))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "top_stores"))
    ) == collect_sorted(expected_df)
    with pytest.raises(SystemExit, match="no date called cutoff"):
        run("run", "top_stores", "cutoff=2026-01-09", *folder_args)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
