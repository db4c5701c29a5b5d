"""Command-line interface. Run `python -m shelfledger <command>`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from shelfledger.functions.numbers import sum_units
from shelfledger.plans.catalog import JOBS
from shelfledger.reports import saved
from shelfledger.reports.daily import run_daily_pipeline
from shelfledger.reports.export import MissingSnapshotError, export_reports
from shelfledger.reports.layout import BRAND_SHEET
from shelfledger.reports.workbooks import publish_workbook
from shelfledger.runtime import create_session
from shelfledger.schemas import FEEDS, UPLOAD_LOG
from shelfledger.settings import DEFAULT_RULES, Rules
from shelfledger.sources.database import Database
from shelfledger.sources.extract_files import DecodeOptions
from shelfledger.sources.landing import LandingFolder, read_uploads
from shelfledger.sources.parquet import TableFolder, TablesNotReadyError, save_result
from shelfledger.sources.report_archive import ReportArchive, read_report_files
from shelfledger.streaming.ingestion import start_ingestion
from shelfledger.streaming.monitoring import REPORT_READINESS
from shelfledger.streaming.sales import COUNTED_SALES, DAILY_SALES
from shelfledger.streaming.sinks import StreamConfig
from shelfledger.warehouse.audit import FAILED
from shelfledger.warehouse.dimensions import greatest_id
from shelfledger.warehouse.integrity import constraint_violations
from shelfledger.warehouse.loading import load_files
from shelfledger.warehouse.migration import import_database, migrate
from shelfledger.warehouse.tables import Warehouse

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if an upload failed, a check found violations or required data is unavailable."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (MissingSnapshotError, TablesNotReadyError) as error:
        print(error)
        return 1


def _migrate(options: argparse.Namespace) -> None:
    """Create missing tables and migrate existing files to the current schema and layout."""
    warehouse = _open_warehouse(options)
    migrate(warehouse)
    for folder in options.stream_output:
        TableFolder(
            warehouse.spark, folder, [DAILY_SALES, COUNTED_SALES, REPORT_READINESS]
        ).upgrade_layout()


def _import_database(options: argparse.Namespace) -> None:
    """Import the five warehouse tables from a relational database into an empty warehouse."""
    import_database(_open_warehouse(options), Database(**options.connection))


def _load(options: argparse.Namespace) -> int:
    """Load a CSV file or workbook, or a folder of them."""
    warehouse = _open_warehouse(options)
    feed = _FEEDS_BY_NAME[options.feed]
    files = read_uploads(
        warehouse.spark, options.path, feed, options.uploaded_by, options.stock_date
    )
    is_new = col("id") > greatest_id(warehouse.read(UPLOAD_LOG))
    has_failed = col("status") == FAILED
    decode_options = DecodeOptions(legacy_workbooks=options.legacy_workbooks)
    log_entries = load_files(
        warehouse,
        files,
        [feed],
        options.rules,
        attempt=options.attempt,
        decoding=decode_options,
    )
    file_count, failed_count, rows_inserted, rows_updated = (
        log_entries.filter(is_new)
        .agg(
            count("*"),
            count_if(has_failed),
            sum_units("rows_inserted"),
            sum_units("rows_updated"),
        )
        .first()
    )
    print(
        f"{file_count} files, {failed_count} failed; {rows_inserted} rows inserted, {rows_updated} updated"
    )
    if skipped_count := files.count() - file_count:
        print(
            f"{skipped_count} files skipped as already logged; --attempt {options.attempt + 1} applies them again"
        )
    failures = log_entries.filter(has_failed).select(
        "file_name", "error_message", (~is_new).alias("skipped")
    )
    if failures.isEmpty():
        return 0
    _show(failures)
    return 1


def _drop(options: argparse.Namespace) -> None:
    """Stage a file, or a folder of files, in a landing folder for `daily` or `ingest` to load."""
    spark = _get_session(options)
    files = read_uploads(
        spark,
        options.path,
        _FEEDS_BY_NAME[options.feed],
        options.uploaded_by,
        options.stock_date,
    )
    print(f"Received as drop {LandingFolder(spark, options.landing).receive(files)}")


def _report(options: argparse.Namespace) -> None:
    """Save the brand and store reports as tables and as a workbook."""
    warehouse = _open_warehouse(options)
    sales_date, stock_date = (
        (options.date, options.date)
        if options.date
        else warehouse.report_dates(date.today())
    )
    dates = sales_date, options.stock_date or stock_date
    star = warehouse.report_star(*dates)
    report = export_reports(
        star, *dates, options.output, require_snapshot=not options.without_stock
    )
    publish_workbook(star, *dates, f"{options.output}/workbooks", options.workbook_name)
    _show(report.orderBy("position").drop("is_total"))


def _daily(options: argparse.Namespace) -> None:
    """Load new files from a landing folder, then save the reports for the latest dates."""
    warehouse = _open_warehouse(options)
    landing = LandingFolder(warehouse.spark, options.landing)
    report = run_daily_pipeline(
        warehouse, landing.files(), options.output, date.today(), options.rules
    )
    dates = report.select("sales_date", "stock_date").first()
    publish_workbook(
        warehouse.report_star(*dates), *dates, f"{options.output}/workbooks"
    )
    _show(report.orderBy("position").drop("is_total"))


def _ingest(options: argparse.Namespace) -> None:
    """Ingest file drops from a landing folder, loading each drop once."""
    warehouse = _open_warehouse(options)
    landing = LandingFolder(warehouse.spark, options.landing)
    config = StreamConfig(options.checkpoint, options.every)
    start_ingestion(landing, warehouse, config, options.rules).awaitTermination()


def _check(options: argparse.Namespace) -> int:
    """Write out the warehouse rows that violate a key, foreign key, length or measure constraint."""
    result = constraint_violations(_open_warehouse(options).star(), options.rules)
    violations = save_result(result, options.output, "constraint_violations")
    _show(
        violations.groupBy("table_name", "rule_name")
        .count()
        .orderBy("table_name", "rule_name")
    )
    return int(not violations.isEmpty())


def _dashboard(options: argparse.Namespace) -> None:
    """Write the headline metrics, chart series and cell previews for saved report workbooks."""
    files = read_report_files(_get_session(options), options.path)
    archive = ReportArchive.decode(files, options.brand_tab).save_problems(
        options.output
    )
    save_result(
        saved.preview(archive, options.preview_rows), options.output, "previews"
    )
    dashboards = saved.SavedDashboards.of(archive)
    dashboards.save_series(options.output)
    headlines = files.drop("location").join(dashboards.headline_figures(), "report_id")
    _show(
        save_result(headlines, options.output, "headlines")
        .orderBy(desc("saved_at"))
        .drop("top_stores")
    )


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the built-in jobs and their date parameters."""
    for name, job in JOBS.items():
        dates = "".join(
            f" [{parameter}={default}]"
            for parameter, default in _get_default_dates(job).items()
        )
        print(f"{name}{dates}\n    {job.__doc__}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables and save the result under the job name."""
    job = JOBS[options.job]
    dates = dict(options.dates)
    if options.rules is not DEFAULT_RULES:
        raise SystemExit("The ready-made jobs use the default rules.")
    if unknown_params := dates.keys() - _get_default_dates(job).keys():
        raise SystemExit(
            f"{options.job} has no date called {', '.join(sorted(unknown_params))}."
        )
    folders = {"output_folder": options.output, "warehouse_folder": options.warehouse}
    folder_kwargs = {
        name: folder
        for name, folder in folders.items()
        if name in inspect.signature(job).parameters
    }
    _show(
        save_result(
            job(_get_session(options), options.data, **dates, **folder_kwargs),
            options.output,
            options.job,
        )
    )


def _get_default_dates(job: Callable) -> dict[str, date]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, date)
    }


def _get_session(options: argparse.Namespace) -> SparkSession:
    return create_session(f"shelfledger {options.command}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    if not options.warehouse:
        raise SystemExit(f"The command {options.command} needs --warehouse.")
    return Warehouse(_get_session(options), options.warehouse)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_rules(path: str) -> Rules:
    return Rules(**_read_json(path))


def _parse_named_date(text: str) -> tuple[str, date]:
    name, _, iso_date = text.partition("=")
    return name, date.fromisoformat(iso_date)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Load and report retail sales and stock."
    )
    parser.add_argument("--warehouse", help="the warehouse folder")
    parser.add_argument(
        "--rules",
        type=_load_rules,
        default=DEFAULT_RULES,
        help="a JSON file with fields of Rules",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=f"the {folder} folder"
            )
        return subparser

    load = add_command("load", _load)
    load.add_argument(
        "--attempt",
        type=int,
        default=1,
        help="2, 3, ... to apply files again that are already logged",
    )
    load.add_argument(
        "--legacy-workbooks",
        action="store_true",
        help="decode .xls files instead of failing them",
    )
    for upload in (load, add_command("drop", _drop, "landing")):
        upload.add_argument("feed", choices=_FEEDS_BY_NAME)
        upload.add_argument("path")
        upload.add_argument("--uploaded-by", required=True)
        upload.add_argument(
            "--stock-date",
            type=date.fromisoformat,
            help="default: the date in each file's name",
        )

    add_command("daily", _daily, "landing", "output")

    ingest = add_command("ingest", _ingest, "landing", "checkpoint")
    ingest.add_argument(
        "--every", help="such as '5 minutes'; default: load what is there and stop"
    )

    report = add_command("report", _report, "output")
    report.add_argument(
        "--date", type=date.fromisoformat, help="default: the latest sales date"
    )
    report.add_argument(
        "--stock-date",
        type=date.fromisoformat,
        help="default: --date, or else the latest snapshot",
    )
    report.add_argument(
        "--without-stock",
        action="store_true",
        help="show zeros if that date has no snapshot",
    )
    report.add_argument("--workbook-name", help="default: report_<sales date>.xlsx")

    dashboard = add_command("dashboard", _dashboard, "output")
    dashboard.add_argument("path", help="a report workbook, or a folder of them")
    dashboard.add_argument(
        "--brand-tab", default=BRAND_SHEET, help="the tab that holds the brand report"
    )
    dashboard.add_argument("--preview-rows", type=int, help="default: every row")

    add_command("check", _check, "output")

    migration = add_command("migrate", _migrate)
    migration.add_argument(
        "--stream-output",
        nargs="*",
        default=[],
        help="output folders of streams to upgrade too",
    )

    importer = add_command("import-database", _import_database)
    importer.add_argument(
        "connection",
        type=_read_json,
        help="a JSON file with the JDBC url and properties",
    )

    add_command("jobs", _list_jobs)

    runner = add_command("run", _run_job, "data", "output")
    runner.add_argument("job", choices=JOBS, metavar="job")
    runner.add_argument(
        "dates", nargs="*", type=_parse_named_date, help="such as sales_date=2026-03-30"
    )
    return parser


if __name__ == "__main__":
    raise SystemExit(main())
