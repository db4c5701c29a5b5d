"""Streaming ingestion of files from the landing folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfledger.schemas import SALES, Table
from shelfledger.settings import DEFAULT_RULES, Rules
from shelfledger.sources.landing import LandingFolder
from shelfledger.sources.parquet import TableFolder
from shelfledger.streaming.sinks import StreamConfig
from shelfledger.warehouse.loading import load_files
from shelfledger.warehouse.tables import Warehouse

_FALLBACK_DATE_TABLE = Table(
    "fallback_stock_date", {"stock_date": "date"}, key=("stock_date",)
)


def start_ingestion(
    landing: LandingFolder,
    warehouse: Warehouse,
    run: StreamConfig,
    rules: Rules = DEFAULT_RULES,
    max_drops_per_batch: int = 1_000,
) -> StreamingQuery:
    """Ingest file drops from the landing folder, loading each file exactly once.

    The stream contains only the names of completed drops; each micro-batch runs a regular batch load
    of their files. Retries are idempotent because files already in the upload log are skipped.
    Invalid files are logged as failed and do not stop the stream.
    """
    fallback_date = lit(_fallback_stock_date(warehouse, run))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        drops = [row.drop for row in batch_df.collect()]
        load_files(
            warehouse,
            landing.files(drops),
            rules=rules,
            fallback_stock_date=fallback_date,
        )

    return run.start(landing.new_drops(max_drops_per_batch), process_batch)


def _fallback_stock_date(warehouse: Warehouse, run: StreamConfig) -> date | None:
    """Return the latest sales date as of the stream's first start.

    The date is persisted so that snapshot dates do not depend on micro-batch boundaries.
    """
    state_folder = TableFolder(
        warehouse.spark, run.checkpoint_folder, [_FALLBACK_DATE_TABLE]
    )
    with state_folder.change() as staged:
        if not state_folder.has(_FALLBACK_DATE_TABLE):
            latest_date = lit(warehouse.latest_date(SALES)).alias("stock_date")
            staged.write(
                _FALLBACK_DATE_TABLE,
                warehouse.spark.range(1, numPartitions=1).select(latest_date),
                arrange=False,
            )
    return state_folder.read(_FALLBACK_DATE_TABLE).first().stock_date
