"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from shelfledger.extracts.preparation import prepare_sales
from shelfledger.plans import analytics, extracts, quality, reports
from shelfledger.runtime import broadcast_if_small, materialize
from shelfledger.schemas import FACT_SALES

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_brand_report_scans_each_fact_table_once_with_date_filter_pushdown(
    spark, small_dir, explain
):
    plan = explain(reports.brand_report(spark, small_dir))
    assert plan.count("fact_sales.parquet") == plan.count("fact_stock.parquet") == 1
    assert "GreaterThanOrEqual(sale_date,2026-02-01)" in plan
    assert "EqualTo(stock_date,2026-03-29)" in plan
    assert "store_id" not in plan and "uploaded_by" not in plan


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (extracts.clean_sales_lines, 0),
        (extracts.prepare_sales, 1),
        (analytics.stock_movement, 2),
        (analytics.sales_anomalies, 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, small_dir, explain, job, expected
):
    plan = explain(job(spark, small_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        extracts.prepare_sales,
        extracts.prepare_stock,
        reports.brand_report,
        quality.upload_quality_profile,
    ],
)
def test_generated_code_stays_below_jit_method_limit(spark, small_dir, explain, job):
    df = job(spark, small_dir)
    df.collect()
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))))
        < JIT_METHOD_LIMIT
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, explain, max_rows, join):
    assert join in explain(
        spark.range(100).join(
            broadcast_if_small(materialize(spark.range(10)), max_rows), "id"
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("cell", ["repeat('x', 200)", "array(repeat('x', 200))"])
@pytest.mark.parametrize(
    ("max_bytes", "join"), [(3_000, "BroadcastHashJoin"), (2_000, "SortMergeJoin")]
)
def test_large_values_count_toward_broadcast_size_limit(
    spark, explain, cell, max_bytes, join
):
    right_df = broadcast_if_small(
        spark.range(10).selectExpr("id", f"{cell} as cell"), max_bytes=max_bytes
    )
    assert join in explain(spark.range(100).join(right_df, "id"))
