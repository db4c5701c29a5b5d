"""Simulate executor loss in a local session by dropping shuffle output and cached blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


def assert_survives_lost_executors(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that the job returns the same rows if all executors are lost just before each checkpoint and the final stage."""
    baseline_df = job()
    expected = _collect_row_counts(baseline_df)
    original_checkpoint = type(baseline_df).checkpoint
    with patch.object(
        type(baseline_df),
        "checkpoint",
        lambda df: original_checkpoint(_simulate_executor_loss(df)),
    ):
        recomputed_df = _simulate_executor_loss(job())
    assert expected and _collect_row_counts(recomputed_df) == expected


def _simulate_executor_loss(df: DataFrame) -> DataFrame:
    """Run all stages except the last and discard their output, forcing the next action to recompute them."""
    df._jdf.queryExecution().executedPlan().execute()
    jsc = df.sparkSession.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return df


def _collect_row_counts(df: DataFrame) -> Counter[str]:
    return Counter(map(repr, df.collect()))
