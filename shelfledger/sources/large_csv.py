"""Split stored CSV files into byte ranges so that multiple tasks can decode one file.

Quoted fields may contain line breaks, so a split's first record boundary can't be found in isolation.
A quick first pass computes each split's final quote state for both initial states (outside or inside
quotes). Chaining these transitions gives each split's actual initial state. The `csv_text` decoder
then reads splits and entire files the same way, so splitting doesn't affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfledger.functions.text import file_suffix
from shelfledger.operators.grouping import union_all
from shelfledger.operators.lookup import join_aggregate
from shelfledger.sources.binary import decode_files
from shelfledger.sources.csv_text import quote_states_after
from shelfledger.sources.decoders import CSV_SUFFIXES


@dataclass(frozen=True)
class SplitOptions:
    """Minimum and maximum split sizes in bytes. Within these bounds, a CSV file gets one split per core."""

    least_bytes: int = 2**18
    most_bytes: int = 16 * 2**20

    def needed(self) -> Column:
        """Return a predicate matching stored CSV files that are large enough to split."""
        is_large = zeroifnull("size") > self.least_bytes
        return is_large & file_suffix("file_name").isin(*CSV_SUFFIXES)

    def cut(self, files_df: DataFrame, tasks: int) -> DataFrame:
        """Return one row per file split, described by `span`. Unsplit files have a null `span`."""
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        split_size = least(
            greatest(ceil(col("size") / parallelism), lit(self.least_bytes)),
            lit(self.most_bytes),
        )
        ranges_df = (
            files_df.filter(self.needed())
            .select(struct("*").alias("file"), "location", split_size.alias("step"))
            .withColumn(
                "start", explode(sequence(lit(0), col("file.size") - 1, "step"))
            )
            .withColumn("end", col("start") + col("step"))
        )
        transitions_df = decode_files(
            ranges_df,
            _scan_quote_states,
            "from_outside boolean, from_inside boolean",
            tasks,
        )
        splits_df = _propagate_quote_state(transitions_df).select(
            "file.*", struct("start", "end", "in_quotes").alias("span")
        )
        return union_all([files_df.filter(~self.needed()), splits_df])


def merge_splits(blocks_df: DataFrame) -> DataFrame:
    """Convert materialized split blocks to file-level row numbering, or to one error block per failed file."""
    is_last = expr("problem is not null or data_rows is not null")
    blocks_df = blocks_df.withColumn("start", col("span.start")).drop("span")
    file_window = Window.partitionBy("file_id")
    split_stats_df = blocks_df.filter(is_last & isnotnull("start")).select(
        "file_id",
        "start",
        (
            F.sum("data_rows").over(file_window.orderBy("start")) - col("data_rows")
        ).alias("earlier_rows"),
        F.sum("data_rows").over(file_window).alias("file_rows"),
        min_by("problem", when(isnotnull("problem"), col("start")))
        .over(file_window)
        .alias("file_problem"),
    )
    # The last block of the first split carries the file-level row count or error.
    is_summary = is_last & (zeroifnull("start") == 0)
    is_readable = isnull("file_problem")
    merged_columns = {
        "problem": coalesce("file_problem", "problem"),
        "rows": when(is_readable, col("rows")),
        "rows_before": col("rows_before") + zeroifnull("earlier_rows"),
        "data_rows": when(is_summary & is_readable, coalesce("file_rows", "data_rows")),
    }
    joined_df = join_aggregate(blocks_df, split_stats_df, ["file_id", "start"], "left")
    return (
        joined_df.filter(is_readable | is_summary)
        .withColumns(merged_columns)
        .drop(*split_stats_df.columns[1:])
    )


def _scan_quote_states(span: dict, content: BinaryIO) -> Iterator[dict]:
    yield quote_states_after(content, span["start"], span["end"])


def _propagate_quote_state(transitions_df: DataFrame) -> DataFrame:
    """Add an `in_quotes` column indicating whether each split starts inside a quoted field.

    A split either preserves the quote state, toggles it, or resets it to a value independent of its initial
    state. Each initial state is therefore the last reset value, inverted once per toggling split since then.
    """
    preceding_window = (
        Window.partitionBy("file.file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = col("flips")
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") - toggle_count
    )
    state = (
        zeroifnull(last(reset_offset, ignorenulls=True).over(preceding_window))
        + toggle_count
    )
    toggles_df = transitions_df.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(preceding_window)
    )
    return toggles_df.withColumn("in_quotes", state % 2 == 1)
