"""Skew-resistant row numbers, running totals and previous-value lookups.

A window function processes a whole group in one task. These operators instead range-partition the
rows evenly, compute within each partition, and propagate one summary row per partition to later
partitions. A skewed group simply spans many partitions.

`order_by` must uniquely identify each row in a group for results to be deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelfledger.operators.lookup import join_aggregate
from shelfledger.runtime import materialize, row_index_in_partition

_HELPER_COLUMNS = ("_group", "_slice", "_place", "_carry")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the 1-based row number in each `within` group, sorted by `order_by`."""
    # Reuse each row's index within its partition to avoid a window shuffle.
    partitioned = _range_partition(df, order_by, within).withColumn(name, lit(1))
    if within:
        with_offsets = join_aggregate(
            partitioned, _row_number_offsets(partitioned), ["_group", "_slice"]
        )
        return with_offsets.withColumn(name, col("_place") + col("_carry")).drop(
            *_HELPER_COLUMNS
        )
    return _add_partition_offsets(
        partitioned.withColumn(name, col("_place") + 1), partitioned, [name]
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of each amount per `within` group, including the current row. Nulls count as 0."""
    partitioned = _range_partition(
        df.withColumns({name: zeroifnull(amount) for name, amount in amounts.items()}),
        order_by,
        within,
    )
    local_totals = partitioned.withColumns(
        {
            name: F.sum(name).over(_partition_window(Window.currentRow))
            for name in amounts
        }
    )
    return _add_partition_offsets(local_totals, partitioned, list(amounts))


def with_previous_non_null(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each expression's last non-null value before the current row in its `within` group."""

    def get_carried_value(name: str) -> Column:
        return when(
            col(f"_carry.{name}._group") == col("_group"), col(f"_carry.{name}.{name}")
        )

    partitioned = _range_partition(df.withColumns(dict(values)), order_by, within)
    result = partitioned.withColumns(
        {
            name: last(name, ignorenulls=True).over(_partition_window(-1))
            for name in values
        }
    )
    if partitioned.rdd.getNumPartitions() > 1:
        result = result.join(
            broadcast(_partition_carry_values(partitioned, list(values))), "_slice"
        )
        result = result.withColumns(
            {name: coalesce(col(name), get_carried_value(name)) for name in values}
        )
    return result.drop(*_HELPER_COLUMNS)


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Range-partition, sort and index `df`. Range bounds are sampled, so materialize to keep them stable."""
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_place": row_index_in_partition()}
    )
    return materialize(
        indexed_df.withColumn("_group", struct(*within) if within else lit(0))
    )


def _partition_window(frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy("_slice", "_group")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _add_partition_offsets(
    totals: DataFrame, partitioned: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add offsets to convert partition-local running totals into running totals over the whole group."""
    if partitioned.rdd.getNumPartitions() > 1:
        totals = totals.join(
            broadcast(_running_total_offsets(partitioned, columns)),
            ["_group", "_slice"],
            "left",
        )
        totals = totals.withColumns(
            {name: col(name) + zeroifnull(f"_carry.{name}") for name in columns}
        )
    return totals.drop(*_HELPER_COLUMNS)


def _running_total_offsets(partitioned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each group's totals over the preceding partitions.

    Only a partition's first group can have rows in earlier ones, so there is at most one row per partition.
    """
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in columns)
    )
    return (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_group",
            "_slice",
            when(count("*").over(preceding_window) > 0, totals).alias("_carry"),
        )
        .filter("_carry is not null")
    )


def _row_number_offsets(partitioned: DataFrame) -> DataFrame:
    """Compute the offset, per group and partition, from a partition-local index to the group's row number."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("size").over(preceding_window)) + 1 - col("first_place")
    partition_stats = partitioned.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.min("_place").alias("first_place")
    )
    return partition_stats.select("_group", "_slice", offset.alias("_carry"))


def _partition_carry_values(
    partitioned: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per partition with each column's last preceding non-null value and that value's group."""
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_non_null = (
        max_by(
            struct("_group", name), when(col(name).isNotNull(), col("_place"))
        ).alias(name)
        for name in columns
    )
    carry_values = struct(
        *(
            last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in columns
        )
    )
    return (
        partitioned.groupBy("_slice")
        .agg(*last_non_null)
        .select("_slice", carry_values.alias("_carry"))
    )
