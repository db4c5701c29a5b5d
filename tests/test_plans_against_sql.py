"""Tests comparing each job with its reference SQL query, if it has one, on sample, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfledger.plans import sql
from shelfledger.plans.catalog import JOBS
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = [
    name for name in JOBS if (Path(sql.__file__).parent / f"{name}.sql").exists()
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(
        JOBS[name](spark, small_dir).toArrow(), sql.load_expected_sql(name), small_dir
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_edge_case_tables(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, sql.load_expected_sql(name), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir).toArrow()
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, sql.load_expected_sql(name), empty_dir)
    else:
        assert result.num_rows == 0
