"""Tests for the streaming jobs, covering restarts, late-arriving data and micro-batch replays."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfledger.schemas import (
    FACT_SALES,
    FACT_STOCK,
    SALES,
    SOURCE_LOG,
    UPLOADS,
    Table,
)
from shelfledger.sources.parquet import TableFolder
from shelfledger.streaming import sales, stock
from shelfledger.streaming.ingestion import start_ingestion
from shelfledger.streaming.monitoring import (
    REPORT_READINESS,
    UPLOAD_HEALTH,
    start_report_readiness,
    start_upload_health,
)
from shelfledger.streaming.sinks import StreamConfig, read_stream
from tests import builders
from tests.builders import (
    BASE_TIMESTAMP,
    make_batch,
    csv_bytes,
    make_sheet_rows,
    make_landing_file,
    make_sales_line,
    make_stock_line,
    collect_sorted,
    make_upload,
)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_file_atomically(path: Path, table: Table, rows: list[dict]) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(builders.make_arrow_table(table, rows), path.with_name(".draft"))
    path.with_name(".draft").rename(path)


def run_deliveries_with_replay(
    spark,
    folder: Path,
    start_query,
    sources: list[Table],
    deliveries: list[list[list[dict]]],
    output_table: Table,
):
    """Run a job once per delivery and return the rows of `output_table` after each run.

    Also assert that replaying the last micro-batch leaves the output unchanged.
    """

    def run_query() -> list[tuple]:
        streams = [read_stream(spark, folder / table.name, table) for table in sources]
        start_query(
            *streams, str(folder / "output"), StreamConfig(str(folder / "checkpoint"))
        ).awaitTermination()
        return collect_sorted(
            TableFolder(spark, folder / "output", [output_table]).read(output_table)
        )

    states = []
    for index, delivery in enumerate(deliveries):
        for table, rows in zip(sources, delivery):
            write_file_atomically(folder / table.name / f"{index}.parquet", table, rows)
        states.append(run_query())
    delete_last_commit(folder / "checkpoint")
    assert run_query() == states[-1]
    return states


def make_stock_level_row(day: int, brand_id: int | None, new_stock: int | None) -> dict:
    return {
        "stock_date": date(2026, 3, day),
        "store_id": 1,
        "brand_id": brand_id,
        "new_stock": new_stock,
    }


def test_daily_sales_sums_lines_of_latest_accepted_upload(spark, tmp_path):
    older = make_upload(1, [make_sales_line(quantity="9")] * 2)
    newer = make_upload(2, [make_sales_line(), make_sales_line(store_name="Last")])
    rejected = make_upload(3, [make_sales_line(quantity="50")], file_name="sales.txt")
    uploads = make_batch(spark, older, newer, rejected).uploads
    late_lines = older["lines"][1:] + newer["lines"][:1] + rejected["lines"]
    deliveries = [[older["lines"][:1]], [newer["lines"][1:]], [late_lines]]

    def start_query(lines, *sink_args):
        return sales.start_daily_sales(lines, lambda: uploads, *sink_args)

    states = run_deliveries_with_replay(
        spark, tmp_path, start_query, [SALES.lines], deliveries, sales.DAILY_SALES
    )
    assert [[(row[3], row[4], row[7]) for row in state] for state in states] == [
        [(1, 9, "North Gate")],
        [(2, 1, "Last")],
        [(2, 2, "Last")],
    ]


def test_monthly_totals_retract_superseded_values(spark, tmp_path):
    star = builders.make_star_schema(
        spark, [("2026-01-05", 11, "Dell", 7, 70), ("2026-01-06", 11, "Dell", 1, 10)]
    )
    late = make_upload(
        1,
        [
            make_sales_line(date_text="5/1/2026", quantity="100"),
            make_sales_line(date_text="9/1/2026"),
        ],
    )
    correction = make_upload(
        2, [make_sales_line(date_text="5/1/2026", quantity="2", revenue="20")]
    )
    failed = make_upload(3, [make_sales_line(date_text="6/1/2026", quantity="3e9")])
    lines = make_batch(spark, late, correction, failed).lines[SALES]

    def start_query(uploads, *sink_args):
        return sales.start_brand_months(uploads, lambda: lines, star, *sink_args)

    assert run_deliveries_with_replay(
        spark,
        tmp_path,
        start_query,
        [UPLOADS],
        [[[correction]], [[failed, late]]],
        sales.BRAND_MONTHS,
    ) == [
        [(date(2026, 1, 1), "Dell", 3, 30, 2, date(2026, 1, 6))],
        [(date(2026, 1, 1), "Dell", 4, 530, 3, date(2026, 1, 9))],
    ]


def test_monthly_totals_include_lines_added_while_stream_is_running(spark, tmp_path):
    output = TableFolder(spark, tmp_path / "output", [sales.BRAND_MONTHS])

    def write_upload(upload: dict) -> None:
        write_file_atomically(
            tmp_path / "lines" / f"{upload['upload_id']}.parquet",
            SALES.lines,
            upload["lines"],
        )
        write_file_atomically(
            tmp_path / "uploads" / f"{upload['upload_id']}.parquet", UPLOADS, [upload]
        )

    write_upload(
        make_upload(
            1, [make_sales_line(quantity="2"), make_sales_line(date_text="2/4/2026")]
        )
    )
    query = sales.start_brand_months(
        read_stream(spark, tmp_path / "uploads", UPLOADS),
        lambda: spark.read.parquet(str(tmp_path / "lines")),
        builders.make_star_schema(spark, []),
        str(output.root),
        StreamConfig(str(tmp_path / "checkpoint"), interval="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        unaffected_files = set(
            (tmp_path / "output").glob("counted_sales/*/sale_date=2026-04-02/*.parquet")
        )
        write_upload(make_upload(2, [make_sales_line(quantity="40")]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(output.read(sales.BRAND_MONTHS), "qty") == [(41,)]
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_stock_positions_use_latest_snapshot_and_ignore_older_ones(spark, tmp_path):
    deliveries = [
        [[make_stock_level_row(1, 1, 5), make_stock_level_row(1, 2, 5)]],
        [[make_stock_level_row(8, 1, 2), make_stock_level_row(9, None, 1)]],
        [[make_stock_level_row(8, 3, None), make_stock_level_row(1, 3, 9)]],
    ]
    states = run_deliveries_with_replay(
        spark,
        tmp_path,
        stock.start_stock_positions,
        [FACT_STOCK],
        deliveries,
        stock.STOCK_POSITIONS,
    )
    assert [
        (stock_date.day, *metrics[:3]) for [(_, stock_date, *metrics)] in states
    ] == [(1, 2, 0, 10), (8, 1, 0, 2), (8, 2, 1, 2)]


@pytest.mark.parametrize("batches", [1, 2])
def test_new_checkpoint_is_rejected_to_prevent_double_counting(
    spark, tmp_path, batches
):
    deliveries = [
        [[make_stock_level_row(1, brand_id, 5)]] for brand_id in range(batches)
    ]
    run_deliveries_with_replay(
        spark,
        tmp_path,
        stock.start_stock_positions,
        [FACT_STOCK],
        deliveries,
        stock.STOCK_POSITIONS,
    )
    stock_stream = read_stream(spark, tmp_path / FACT_STOCK.name, FACT_STOCK)
    new_config = StreamConfig(str(tmp_path / "fresh"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stock.start_stock_positions(
            stock_stream, str(tmp_path / "output"), new_config
        ).awaitTermination()


def test_stock_alerts_are_emitted_exactly_once(spark, tmp_path):
    deliveries = [
        [
            [
                make_stock_level_row(2, 1, None),
                make_stock_level_row(1, 1, 3),
                make_stock_level_row(1, 2, 0),
            ]
        ],
        [
            [
                make_stock_level_row(9, 1, 4),
                make_stock_level_row(5, 1, -1),
                make_stock_level_row(9, 2, 0),
            ]
        ],
    ]
    stockout = (1, 1, date(2026, 3, 2), "out", 0, date(2026, 3, 1), 3)
    restock = (1, 1, date(2026, 3, 9), "restocked", 4, date(2026, 3, 5), -1)

    def start_query(_stream, *sink_args):
        return stock.start_stock_alerts(spark, tmp_path / FACT_STOCK.name, *sink_args)

    assert run_deliveries_with_replay(
        spark, tmp_path, start_query, [FACT_STOCK], deliveries, stock.STOCK_ALERTS
    ) == [[stockout], [stockout, restock]]


@pytest.mark.parametrize("files_per_batch", [1, 2, 10])
def test_stock_alerts_are_independent_of_batch_size(spark, tmp_path, files_per_batch):
    input_dir = tmp_path / "inbox"
    output = TableFolder(spark, tmp_path / "output", [stock.STOCK_ALERTS])

    def write_and_process_files(start_index: int, *files: list[dict]) -> list[tuple]:
        for index, rows in enumerate(files, start=start_index):
            write_file_atomically(input_dir / f"{index}.parquet", FACT_STOCK, rows)
            os.utime(
                input_dir / f"{index}.parquet",
                (BASE_TIMESTAMP.timestamp() + index,) * 2,
            )
        config = StreamConfig(str(tmp_path / "checkpoint"))
        stock.start_stock_alerts(
            spark, input_dir, str(output.root), config, files_per_batch
        ).awaitTermination()
        return [
            (stock_date.day, alert)
            for stock_date, alert in collect_sorted(
                output.read(stock.STOCK_ALERTS), "stock_date", "alert"
            )
        ]

    assert write_and_process_files(
        0,
        [make_stock_level_row(2, 1, 0)],
        [make_stock_level_row(3, 1, 4)],
        [make_stock_level_row(1, 1, 3)],
    ) == [(2, "out"), (3, "restocked")]
    if files_per_batch == 10:
        assert write_and_process_files(
            3, [make_stock_level_row(2, 1, 0), make_stock_level_row(9, 1, 0)]
        ) == [(2, "out"), (3, "restocked"), (9, "out")]
        with pytest.raises(StreamingQueryException, match="after that of a later date"):
            write_and_process_files(4, [make_stock_level_row(5, 1, 0)])


def test_upload_health_includes_late_log_rows(spark, tmp_path):
    attempt = {"uploaded_at": BASE_TIMESTAMP, "status": "success"}
    year_later = BASE_TIMESTAMP + timedelta(365)
    deliveries = [
        [[attempt, attempt | {"uploaded_at": year_later, "rows_updated": 2}]],
        [[attempt | {"status": "failed"}, {}]],
    ]
    states = run_deliveries_with_replay(
        spark, tmp_path, start_upload_health, [SOURCE_LOG], deliveries, UPLOAD_HEALTH
    )
    assert states[-1] == [
        (BASE_TIMESTAMP.date(), "unknown", 2, 1, 1, 0, 0, 0.5),
        (year_later.date(), "unknown", 1, 0, 0, 0, 2, 0),
    ]


def test_report_is_ready_once_sales_and_stock_have_arrived(spark, tmp_path):
    day, (early, noon, late) = date(2026, 3, 1), (
        datetime(2026, 3, 2, hour) for hour in (6, 12, 18)
    )

    def make_fact(uploaded_at: datetime | None, store_id: int = 1) -> dict:
        return {
            "sale_date": day,
            "stock_date": day,
            "store_id": store_id,
            "uploaded_at": uploaded_at,
        }

    deliveries = [
        [[make_fact(late), make_fact(late, 2)], [make_fact(None)]],
        [[], [make_fact(noon)]],
        [[make_fact(early)], []],
    ]
    sources = [FACT_SALES, FACT_STOCK]
    states = run_deliveries_with_replay(
        spark, tmp_path, start_report_readiness, sources, deliveries, REPORT_READINESS
    )
    assert states == [[], [(1, day, late, noon, late)], [(1, day, early, noon, noon)]]
