"""Streaming file sources and sinks for Parquet tables.

Spark may replay a micro-batch after a failure, so every sink here is idempotent.
No job uses a watermark, because corrections must be applied however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.streaming import StreamingQuery

from shelfledger.operators.grouping import union_all
from shelfledger.runtime import materialize
from shelfledger.schemas import Table
from shelfledger.sources.parquet import TableFolder


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job."""

    checkpoint_folder: str
    # Trigger interval, e.g. "5 minutes". If unset, the job processes all available data and stops.
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch's new or changed rows and its id, resuming from the checkpoint."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The streaming session disables adaptive query execution (AQE), including its skew handling.
            # A union with an empty DataFrame rebinds the batch to the caller's session.
            process_batch(
                union_all(
                    [stream_df.sparkSession.range(0).limit(0).select(), batch_df]
                ),
                batch_id,
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(on_batch)
        )
        return writer.start(checkpointLocation=f"{self.checkpoint_folder}/progress")


def read_stream(
    spark: SparkSession, folder: str, table: Table, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(str(folder))
    )


def upsert(output_folder: str, table: Table, updates_df: DataFrame) -> None:
    """Upsert `updates_df`, which must have one row per key, rewriting only the affected partitions."""
    updates_df = materialize(table.conform(updates_df))
    folder = TableFolder(updates_df.sparkSession, output_folder, [table])
    with folder.change() as staged:
        unchanged_df = folder.read_touched(table, updates_df).join(
            updates_df, list(table.key), "left_anti"
        )
        staged.write(table, union_all([unchanged_df, updates_df]))


@dataclass(frozen=True)
class LatestTotalsSink:
    """A sink that stores totals for only the latest version of each key, such as an upload or a snapshot.

    Rows of the same version are aggregated across batches. A newer version replaces the totals and an
    older one is ignored, so the table is the only state required. A streaming aggregation would have to
    retain every version indefinitely, because there is no watermark to evict state.
    """

    table: Table
    version: Sequence[str]

    def add(
        self,
        output_folder: str,
        batch_df: DataFrame,
        agg_exprs: Sequence[Column],
        batch_id: int,
    ) -> None:
        """Merge a batch's partial aggregates, one row per key and version, into the table using `agg_exprs`.

        Summing is not idempotent, so the batch and stream ids are stored with the totals to detect replays.
        """
        spark = batch_df.sparkSession
        key_columns = list(self.table.key)
        last_batch_table = Table(
            f"{self.table.name}_last_batch", {"id": "bigint", "stream_id": "string"}
        )
        # Spark stores the query id in the checkpoint, so it is stable across restarts.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        folder = TableFolder(spark, output_folder, [self.table, last_batch_table])
        with folder.change() as staged:
            last_batch = folder.read(last_batch_table).first()
            if last_batch and last_batch.stream_id != stream_id:
                raise ValueError(
                    f"{self.table.name} in {output_folder} was written under another checkpoint."
                )
            if last_batch and last_batch.id >= batch_id:
                return
            batch_df = materialize(self.table.conform(batch_df))
            existing_df = folder.read_touched(self.table, batch_df)
            latest_first = Window.partitionBy(*key_columns).orderBy(
                *map(desc, self.version)
            )
            latest_df = (
                union_all(
                    [existing_df.join(batch_df, key_columns, "left_semi"), batch_df]
                )
                .withColumn("age", rank().over(latest_first))
                .filter("age = 1")
                .groupBy(*key_columns, *self.version)
                .agg(*agg_exprs)
            )
            merged_df = union_all(
                [existing_df.join(batch_df, key_columns, "left_anti"), latest_df]
            )
            batch_metadata_df = spark.sql(
                "select ? as id, ? as stream_id", args=[batch_id, stream_id]
            )
            staged.write_all(
                {self.table: merged_df, last_batch_table: batch_metadata_df}
            )
