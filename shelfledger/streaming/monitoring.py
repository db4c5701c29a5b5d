"""Streaming jobs that monitor daily upload health and report readiness per store and date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shelfledger.operators.grouping import union_all
from shelfledger.runtime import materialize
from shelfledger.schemas import Partitioning, Table
from shelfledger.sources.parquet import TableFolder
from shelfledger.streaming.sinks import StreamConfig, upsert
from shelfledger.warehouse.audit import FAILED, SUCCESS

UPLOAD_HEALTH = Table(
    "upload_health",
    {
        "log_date": "date",
        "upload_type": "string",
        **dict.fromkeys(
            ("attempts", "failures", "empty_loads", "rows_inserted", "rows_updated"),
            "bigint",
        ),
        "failure_rate": "double",
    },
    key=("log_date", "upload_type"),
    partitioning=Partitioning("log_year", "int", "year(log_date)"),
)

REPORT_READINESS = Table(
    "report_readiness",
    {
        "store_id": "bigint",
        "report_date": "date",
        **dict.fromkeys(("sales_at", "stock_at", "ready_at"), "timestamp_ntz"),
    },
    key=("report_date", "store_id"),
    partitioning=Partitioning(
        "report_date", "date", "report_date", month_column="report_month"
    ),
)

# State table with a row for every store and date that has received sales or stock data.
FIRST_ARRIVALS = replace(REPORT_READINESS, name="first_arrivals")


def start_upload_health(
    log: DataFrame, output_folder: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain `UPLOAD_HEALTH`: counts of attempts, failures and merged rows per day and upload type."""
    status = col("status")
    inserted = zeroifnull("rows_inserted")
    updated = zeroifnull("rows_updated")
    daily_metrics_df = (
        log.filter("uploaded_at is not null")
        .fillna({"upload_type": "unknown"})
        .groupBy(col("uploaded_at").cast("date").alias("log_date"), "upload_type")
        .agg(
            count("*").alias("attempts"),
            count_if(status == FAILED).alias("failures"),
            count_if((status == SUCCESS) & (inserted == 0) & (updated == 0)).alias(
                "empty_loads"
            ),
            F.sum(inserted).alias("rows_inserted"),
            F.sum(updated).alias("rows_updated"),
        )
        .withColumn("failure_rate", expr("failures / attempts"))
    )
    return run.start(
        daily_metrics_df,
        lambda batch_df, _: upsert(output_folder, UPLOAD_HEALTH, batch_df),
    )


def start_report_readiness(
    sales: DataFrame, stock: DataFrame, output_folder: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain `REPORT_READINESS`: the (store, date) pairs for which both sales and stock have arrived.

    Either feed can be arbitrarily late, so streaming state could never be evicted. First arrival times
    are stored in a table instead, and each micro-batch reads only the dates it affects.
    """
    folder = TableFolder(
        sales.sparkSession, output_folder, [FIRST_ARRIVALS, REPORT_READINESS]
    )

    def get_first_arrivals(df: DataFrame) -> DataFrame:
        min_timestamps = (
            F.min(column).alias(column) for column in ("sales_at", "stock_at")
        )
        return materialize(df.groupBy(*FIRST_ARRIVALS.key).agg(*min_timestamps))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = get_first_arrivals(batch_df)
        with folder.change() as staged:
            merged_df = get_first_arrivals(
                union_all([folder.read_touched(FIRST_ARRIVALS, batch_df), batch_df])
            )
            is_ready = isnotnull("sales_at") & isnotnull("stock_at")
            merged_df = merged_df.withColumn(
                "ready_at", when(is_ready, greatest("sales_at", "stock_at"))
            )
            staged.write_all(
                {
                    FIRST_ARRIVALS: merged_df,
                    REPORT_READINESS: merged_df.filter(is_ready),
                }
            )

    arrivals_df = union_all(
        [
            sales.selectExpr(
                "store_id", "sale_date as report_date", "uploaded_at as sales_at"
            ),
            stock.selectExpr(
                "store_id", "stock_date as report_date", "uploaded_at as stock_at"
            ),
        ]
    )
    return run.start(arrivals_df.filter("store_id is not null"), process_batch)
