"""Tests that jobs which number, rank or link rows are deterministic when their stages are recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from shelfledger.plans import quality, reports
from shelfledger.runtime import materialize
from tests.lost_executors import assert_survives_lost_executors


@pytest.mark.parametrize("job", [reports.store_report, quality.link_store_identities])
def test_executor_loss_does_not_change_results(spark, small_dir, job):
    assert_survives_lost_executors(spark, lambda: job(spark, small_dir))


def test_executor_loss_recomputes_completed_stages(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("long", useArrow=False)
    def count_calls(value: int) -> int:
        call_count.add(1)
        return value

    numbers_df = spark.range(10).select(count_calls("id").alias("number"))
    assert_survives_lost_executors(spark, lambda: materialize(numbers_df.distinct()))
    # Each row is evaluated three times: in the baseline run, before the executor loss and after it.
    assert call_count.value == 3 * 10
