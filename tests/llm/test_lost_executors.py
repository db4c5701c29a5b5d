"""Tests that the corpus operators and pipeline return the same rows when stages are recomputed after executor loss."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shelfledger.llm import queries
from shelfledger.llm.metric_tree import TreeSettings, exact_neighbours
from shelfledger.llm.sharding import assign_shards
from tests.llm.corpus import make_documents_df
from tests.lost_executors import assert_survives_lost_executors

# The pipeline covers quality scoring, near-duplicate detection, pseudonymization, mixing and packing.
JOBS = [
    corpus_pipeline.run,
    queries.nearest_neighbours,
    queries.repeated_passages,
    queries.stratified_shards,
    queries.page_main_texts,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_output_is_unchanged_after_executor_loss(spark, small_dir, job):
    assert_survives_lost_executors(spark, lambda: job(spark, small_dir))


def test_multi_round_neighbour_search_is_unchanged_after_executor_loss(
    spark, small_dir
):
    vectors_df = queries.read_table(spark, small_dir, "embeddings")
    settings = TreeSettings(shard_rows=50)
    assert_survives_lost_executors(
        spark, lambda: exact_neighbours(vectors_df, vectors_df, 3, settings=settings)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shard_slots_of_duplicate_rows_are_unchanged_after_executor_loss(spark):
    docs_df = make_documents_df(
        spark, [(i % 7, f"text {i % 11}", "web") for i in range(500)]
    )
    assert_survives_lost_executors(spark, lambda: assign_shards(docs_df, 4))
