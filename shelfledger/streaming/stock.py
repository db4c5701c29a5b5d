"""Streaming jobs that derive current stock per store and stock-out alerts from snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shelfledger.analytics.inventory import STORE_BRAND_KEYS
from shelfledger.functions.numbers import sum_units
from shelfledger.operators.grouping import union_all
from shelfledger.runtime import materialize, materialize_with_metrics
from shelfledger.schemas import FACT_STOCK, STOCK, Partitioning, Table
from shelfledger.sources.parquet import TableFolder
from shelfledger.streaming.sinks import LatestTotalsSink, StreamConfig, read_stream

# Hash-partition by store so that a batch with few stores rewrites only part of the table.
_BY_STORE_BUCKET = Partitioning("store_bucket", "int", "pmod(hash(store_id), 8)")

STOCK_POSITIONS = Table(
    "stock_positions",
    {
        "store_id": "bigint",
        "stock_date": "date",
        **dict.fromkeys(("brands", "brands_out", *STOCK.measures), "bigint"),
    },
    key=("store_id",),
    partitioning=_BY_STORE_BUCKET,
)

_STOCK_LEVEL = {"store_id": "bigint", "brand_id": "bigint", "stock_date": "date"}

LAST_LEVELS = Table(
    "last_levels",
    {**_STOCK_LEVEL, "new_stock": "bigint"},
    tuple(STORE_BRAND_KEYS),
    _BY_STORE_BUCKET,
)

# Stock levels already processed for alerts, used to distinguish duplicates from late-arriving rows.
COUNTED_LEVELS = Table(
    "counted_levels",
    _STOCK_LEVEL,
    tuple(_STOCK_LEVEL),
    FACT_STOCK.partitioning,
    append_only=True,
)

STOCK_ALERTS = Table(
    "stock_alerts",
    {
        **_STOCK_LEVEL,
        "alert": "string",
        "new_stock": "bigint",
        "previous_date": "date",
        "previous_stock": "bigint",
    },
    key=tuple(_STOCK_LEVEL),
    append_only=True,
)


def start_stock_positions(
    stock: DataFrame, output_folder: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain each store's latest snapshot in `STOCK_POSITIONS`. Rows may arrive out of order.

    Rows from the same snapshot are summed across batches. A newer snapshot fully replaces an older one.
    """
    sink = LatestTotalsSink(STOCK_POSITIONS, version=["stock_date"])
    count_columns = {
        "brands": lit(1),
        "brands_out": (zeroifnull("new_stock") <= 0).cast("int"),
    }
    agg_exprs = [
        sum_units(name).alias(name) for name in (*count_columns, *STOCK.measures)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots_df = (
            batch_df.withColumns(count_columns)
            .groupBy("store_id", "stock_date")
            .agg(*agg_exprs)
        )
        sink.add(output_folder, snapshots_df, agg_exprs, batch_id)

    return run.start(
        stock.dropna(subset=STORE_BRAND_KEYS).select(
            "store_id", "stock_date", *STOCK.measures
        ),
        process_batch,
    )


def start_stock_alerts(
    spark: SparkSession,
    stock_folder: str,
    output_folder: str,
    run: StreamConfig,
    max_files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append to `STOCK_ALERTS` whenever a store runs out of a brand's new units or is restocked.

    Deliveries must arrive in `stock_date` order, but files within a delivery can be in any order: each
    micro-batch also reads rows up to its latest date from pending files, so it covers complete dates.
    Previously processed rows are skipped, so a replayed batch emits no duplicate alerts. Any other row
    older than the latest level for its store and brand fails the job, since alerts cannot be retracted.
    """
    folder = TableFolder(
        spark, output_folder, [LAST_LEVELS, COUNTED_LEVELS, STOCK_ALERTS]
    )
    mtime = unix_micros("_metadata.file_modification_time")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        min_mtime, max_date = batch_df.agg(
            F.min("saved_at"), F.max("stock_date")
        ).first()
        stock_df = spark.read.schema(FACT_STOCK.ddl).parquet(str(stock_folder))
        eligible_df = stock_df.filter(
            (mtime >= min_mtime) & (col("stock_date") <= max_date)
        ).dropna(subset=STORE_BRAND_KEYS)
        levels_df = materialize(
            eligible_df.groupBy(*_STOCK_LEVEL).agg(
                sum_units("new_stock").alias("new_stock")
            )
        )
        with folder.change() as staged:
            new_df = materialize(
                levels_df.join(
                    folder.read_touched(COUNTED_LEVELS, levels_df),
                    list(_STOCK_LEVEL),
                    "left_anti",
                )
            )
            history_df = _with_previous_level(
                folder.read_touched(LAST_LEVELS, new_df), new_df
            )
            history_df, metrics = materialize_with_metrics(
                history_df, late="count_if(is_known and previous_date is not null)"
            )
            if metrics["late"]:
                raise ValueError(
                    f"Stock of {metrics['late']} stores and brands arrived after that of a later date."
                )
            transitions_df = history_df.filter(
                "(new_stock > 0) <> (previous_stock > 0)"
            )
            alerts_df = transitions_df.withColumn(
                "alert", expr("if(new_stock > 0, 'restocked', 'out')")
            )
            staged.write_all(
                {
                    STOCK_ALERTS: alerts_df,
                    LAST_LEVELS: history_df.filter("is_last"),
                    COUNTED_LEVELS: new_df,
                }
            )

    stream_df = read_stream(spark, stock_folder, FACT_STOCK, max_files_per_batch)
    return run.start(
        stream_df.select("stock_date", mtime.alias("saved_at")), process_batch
    )


def _with_previous_level(
    last_levels_df: DataFrame, new_levels_df: DataFrame
) -> DataFrame:
    """Union stored and new levels, adding the previous level and an `is_last` flag per store and brand."""
    by_date = Window.partitionBy(*STORE_BRAND_KEYS).orderBy("stock_date")
    return union_all(
        [last_levels_df.withColumn("is_known", lit(True)), new_levels_df]
    ).withColumns(
        {
            "previous_date": lag("stock_date").over(by_date),
            "previous_stock": lag("new_stock").over(by_date),
            "is_last": lead("stock_date").over(by_date).isNull(),
        }
    )
