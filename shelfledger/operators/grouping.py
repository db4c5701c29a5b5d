"""Helpers for per-key deduplication, aggregation and DataFrame unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the last row when sorted ascending by `order_by`.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*key_cols).agg(latest.alias("_last")).select(*key_cols, "_last.*")


def get_mode_per_key(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's mode of `value_col` (the smallest value on ties) and its row count as `rows`."""
    return (
        df.groupBy(*key_cols, value_col)
        .count()
        .groupBy(*key_cols)
        .agg(
            min_by(value_col, struct(-col("count"), value_col)).alias(value_col),
            F.sum("count").alias("rows"),
        )
    )
