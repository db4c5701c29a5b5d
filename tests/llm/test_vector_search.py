"""Tests for approximate and exact vector search, checked against brute force."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm.length_classes import NormBucketIndex
from shelfledger.llm.metric_tree import MetricTree, TreeSettings, exact_neighbours
from shelfledger.llm.prefix_forest import (
    ForestSettings,
    PrefixForest,
    approximate_neighbours,
)
from tests.builders import collect_sorted
from tests.llm.corpus import make_df, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
INVALID_VECTOR_ROWS = [
    (-10, None),
    (-20, [1, None]),
    (-30, [1, math.nan]),
    (-40, [-math.inf, 1]),
    (None, [1, 1]),
]


def generate_vectors(
    distribution: str, num_rows: int, dimensions: int = 32
) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.standard_normal((num_rows, dimensions))
    if distribution == "clustered":
        points = (
            0.05 * points
            + rng.standard_normal((20, dimensions))[rng.integers(20, size=num_rows)]
        )
    elif distribution == "uneven lengths":
        points *= rng.lognormal(size=(num_rows, 1))
    elif distribution == "many copies":
        points[::3] = points[0]
    return points.astype(np.float32)


def brute_force_knn(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda row: (-scores[row], row)
        )[:k]
        neighbours += [
            (query_id, rank, row, scores[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return neighbours


DISTRIBUTIONS = ["even", "clustered", "uneven lengths", "many copies"]
INDEX_FACTORIES = [
    partial(PrefixForest, settings=ForestSettings()),
    partial(MetricTree, settings=TreeSettings(16)),
]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("shard_rows", [2_000, 150], ids=["one wave", "three waves"])
def test_prefix_forest_meets_recall_target_with_exact_scores(spark, shape, shard_rows):
    matrix = generate_vectors(shape, 3_000).astype(np.float64)
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    settings = ForestSettings(shard_rows=shard_rows, block_queries=50)
    actual = collect_sorted(
        approximate_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, settings
        )
    )
    expected = brute_force_knn(matrix, range(0, 3_000, 20), 20)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], rel=1e-12
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("shard_rows", [600, 75], ids=["one wave", "three waves"])
def test_metric_tree_matches_brute_force(spark, shape, shard_rows):
    matrix = generate_vectors(shape, 1_500, 6)
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    settings = TreeSettings(
        leaf_entries=4, fan_out=4, shard_rows=shard_rows, block_queries=30
    )
    # The coarse quantization scale produces many tied scores.
    neighbours_df = exact_neighbours(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), 10, scale=2, settings=settings
    )
    assert collect_sorted(neighbours_df) == brute_force_knn(
        np.floor(2 * matrix).astype(np.int64), range(0, 1_500, 25), 10
    )


def test_both_indexes_prune_most_rows_of_clustered_data():
    matrix = generate_vectors("clustered", 4_000)
    matrix = np.floor(
        1024 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).astype(np.int64)
    for index in (
        PrefixForest(matrix, ForestSettings()),
        MetricTree(matrix, TreeSettings(leaf_entries=16)),
    ):
        assert len(list(index.search(matrix[:50], 10))) == 50
        assert index.rows_scored < 0.25 * 50 * len(matrix)


@pytest.mark.parametrize("build", INDEX_FACTORIES)
def test_score_threshold_from_other_shards_reduces_rows_scored_and_returned(build):
    matrix = generate_vectors("clustered", 16_000)
    matrix = np.floor(
        1024 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).astype(np.int64)
    # The shard has fewer than k rows per cluster, so without a threshold the search must scan other clusters.
    k = 150
    queries = matrix[-50:]
    shard = matrix[:2_000]
    thresholds = np.sort(queries @ matrix[2_000:].T, axis=1)[:, -k]
    baseline_index = build(shard)
    thresholded_index = build(shard)
    assert all(len(rows) == k for rows, _ in baseline_index.search(queries, k))

    actual = [rows for rows, _ in thresholded_index.search(queries, k, thresholds)]
    expected = [
        np.flatnonzero(shard @ query >= threshold)
        for query, threshold in zip(queries, thresholds)
    ]
    assert np.concatenate(list(map(np.isin, expected, actual))).mean() >= 0.95
    assert (
        sum(map(len, actual)) < 0.25 * 50 * k
        and thresholded_index.rows_scored < 0.5 * baseline_index.rows_scored
    )


@pytest.mark.parametrize("build", INDEX_FACTORIES)
def test_large_norm_outlier_does_not_prevent_pruning(build):
    matrix = generate_vectors("clustered", 4_000)
    matrix = np.floor(
        1024 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).astype(np.int64)
    matrix[-1] *= 100
    index = NormBucketIndex(matrix, build)
    expected = np.argsort(-matrix[:50] @ matrix.T, kind="stable")[:, :10]
    assert (
        np.mean(
            [
                np.isin(top_k, rows)
                for top_k, (rows, _) in zip(expected, index.search(matrix[:50], 10))
            ]
        )
        >= 0.95
    )
    assert index.rows_scored < 0.25 * 50 * len(matrix)


def test_search_handles_squared_norm_underflow_and_overflow(spark):
    float64_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )
    vectors_df = make_df(
        spark,
        float64_schema,
        [(1, [2.0**-600, 0]), (2, [2.0**600, 0]), (3, [1, 1]), (4, [-1, 1])],
    )
    neighbours_df = approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 2
    )
    assert collect_sorted(neighbours_df, "rank", "vec_id", "score") == [
        (1, 2, 1.0),
        (2, 3, 2.0**-600),
    ]


def test_search_handles_invalid_and_edge_case_rows(spark):
    rows = [
        (1, [1, 0]),
        (2, [0.5, 1]),
        (2, [0.5, 1]),
        (3, [0.5, -1]),
        (4, [0, 0]),
        (5, [1, 1, 1]),
        (6, []),
        (7, []),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows + INVALID_VECTOR_ROWS)
    )
    queries_df = vectors_df.filter("vec_id not in (2, 3) or vec_id is null")
    assert collect_sorted(approximate_neighbours(vectors_df, queries_df, 5)) == [
        (1, 1, 2, 0.5),
        (1, 2, 3, 0.5),
    ]
    assert collect_sorted(exact_neighbours(vectors_df, queries_df, 2, scale=2)) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (4, 1, 1, 0),
        (4, 2, 2, 0),
        (6, 1, 7, 0),
        (7, 1, 6, 0),
    ]


def test_score_threshold_is_not_applied_until_query_has_k_results(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(n, [1, -n]) for n in range(1, 9)])
    query_df = vectors_df.filter("vec_id = 1")
    expected = [(1, 9 - n, n, 1 + n) for n in range(8, 1, -1)]
    assert (
        collect_sorted(
            approximate_neighbours(
                vectors_df, query_df, 10, ForestSettings(shard_rows=1)
            )
        )
        == expected
    )
    assert (
        collect_sorted(
            exact_neighbours(vectors_df, query_df, 10, 1, TreeSettings(shard_rows=1))
        )
        == expected
    )


def test_large_scores_are_exact_up_to_int64_max(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(1, [2.0**31, 1]), (2, [2.0**31, 2]), (3, [2.0**31, 3]), (4, [1e30, 0])],
    )
    neighbours_df = exact_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, scale=1
    )
    assert collect_sorted(neighbours_df, "rank", "vec_id", "score") == [
        (1, 4, 2**63 - 1),
        (2, 3, 2**62 + 3),
        (3, 2, 2**62 + 2),
    ]


@pytest.mark.parametrize("search", [approximate_neighbours, exact_neighbours])
def test_empty_vectors_or_queries_return_no_results(spark, search):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(1, [1]), (2, [1])])
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert (
        collect_sorted(search(vectors_df, empty_df, 3))
        == collect_sorted(search(empty_df, vectors_df, 3))
        == []
    )
