"""Tests comparing the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from shelfledger.operators.components import find_components_by_key
from shelfledger.operators.grouping import get_latest_per_key, get_mode_per_key
from shelfledger.operators.lookup import join_aggregate, join_lookup
from shelfledger.operators.matching import allocate_fifo
from shelfledger.operators.ordered import (
    with_row_number,
    with_previous_non_null,
    with_running_totals,
)
from shelfledger.runtime import FORCE_SKEW_JOIN_SETTING
from tests.builders import collect_sorted
from tests.conftest import session_settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    groups = ["hot"] * 12 + ["a", "z", None]
    rows = [
        (n, rng.choice(groups), rng.randrange(3), n if rng.random() < 0.01 else None)
        for n in range(900)
    ]
    return spark.createDataFrame(rows, "id long, team string, score long, rare long")


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_window_function(skewed, within):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*within).orderBy(*order_by)
    actual_df = with_running_totals(
        skewed, order_by, {"place": lit(1), "total": col("rare")}, within
    )
    expected_df = skewed.select(
        "*", row_number().over(window), zeroifnull(F.sum("rare").over(window))
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_previous_non_null_carries_across_all_null_partitions(skewed, within):
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("score", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_previous_non_null(
        skewed,
        ["score", "id"],
        {"last_id": col("id"), "last_rare": col("rare")},
        within,
    )
    expected_df = skewed.select(
        "*",
        last("id").over(preceding_window),
        last("rare", ignorenulls=True).over(preceding_window),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_hot_key_is_ranked_across_multiple_partitions(skewed):
    ranked_df = with_row_number(skewed, ["id"], "place", ["team"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in ranked_df.collect() if row.team == "hot"}) > 1


def test_global_row_numbers_match_window_function(skewed):
    order_by = [desc("score"), "id"]
    expected_df = skewed.select("*", row_number().over(Window.orderBy(*order_by)))
    assert collect_sorted(with_row_number(skewed, order_by, "place")) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("max_broadcast_rows", [3, 2], ids=["broadcast", "salted"])
def test_lookup_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, skewed, max_broadcast_rows
):
    teams_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3)], "team string, floor int"
    )
    actual_df = join_lookup(
        skewed.repartition(4),
        teams_df,
        "team",
        ["id"],
        max_broadcast_rows=max_broadcast_rows,
    )
    assert collect_sorted(actual_df) == collect_sorted(skewed.join(teams_df, "team"))
    assert (
        len(
            {
                partition_id
                for team, partition_id in actual_df.select(
                    "team", spark_partition_id()
                ).collect()
                if team == "hot"
            }
        )
        > 1
    )


def test_skew_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(spark):
    df = spark.range(0, 20_000, 1, 8).selectExpr("id", "if(id % 10 > 0, 0, id) as key")
    counts_df = df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        FORCE_SKEW_JOIN_SETTING: "false",
    }
    with session_settings(spark, low_threshold_conf):
        actual_df = join_aggregate(df, counts_df, "key", max_broadcast_rows=0)
        assert spark.conf.get(FORCE_SKEW_JOIN_SETTING) == "true"
        rows_with_partition_id = actual_df.withColumn(
            "task", spark_partition_id()
        ).collect()
    assert sorted(row[:-1] for row in rows_with_partition_id) == collect_sorted(
        df.join(counts_df, "key")
    )
    assert len({row.task for row in rows_with_partition_id if row.key == 0}) > 1


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [("a", 1, "old"), ("a", 2, None), (None, 1, "x")]
    df = spark.createDataFrame(versions, "key string, turn int, value string")
    assert collect_sorted(get_latest_per_key(df, ["key"], ["turn"])) == [
        ("a", 2, None),
        (None, 1, "x"),
    ]


def test_mode_per_key_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (2, "a"), (2, "b"), (2, "b")], "key int, value string"
    )
    assert collect_sorted(get_mode_per_key(df, ["key"], "value")) == [
        (1, "a", 2),
        (2, "b", 3),
    ]


def test_connected_components_of_long_shuffled_chain_hub_and_isolated_nodes(spark):
    chain = random.Random(2).sample(range(400), 400)
    edges = [
        (node, f"link {index + step}")
        for index, node in enumerate(chain)
        for step in (0, 1)
    ]
    edges += [(node, "hub") for node in range(1000, 3000)] * 2 + [
        (5000, None),
        (5001, None),
        (5002, "own"),
    ]
    actual = dict(
        collect_sorted(
            find_components_by_key(
                spark.createDataFrame(edges, "node long, key string"), "node", "key"
            )
        )
    )
    isolated_nodes = {node: node for node in (5000, 5001, 5002)}
    assert (
        actual
        == dict.fromkeys(chain, 0)
        | dict.fromkeys(range(1000, 3000), 1000)
        | isolated_nodes
    )


def test_fifo_allocation_matches_unit_by_unit_pairing(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2]), party, rng.randrange(-4, 5)) for party in range(300)
    ] + [(3, 900, 5)]

    def build_unit_queue(group: int, sign: int) -> list[int]:
        return [
            party
            for team, party, balance in rows
            if team == group
            for _ in range(sign * balance)
        ]

    pair_counts = Counter(
        (group, *pair)
        for group in (1, 2, 3)
        for pair in zip(build_unit_queue(group, 1), build_unit_queue(group, -1))
    )
    balances_df = spark.createDataFrame(rows, "team int, party int, balance long")
    actual_df = allocate_fifo(balances_df, ["team"], "party", "balance", ["party"])
    assert collect_sorted(actual_df) == sorted(
        (*pair, units) for pair, units in pair_counts.items()
    )


def test_fifo_allocation_does_not_enumerate_units(spark):
    balances_df = spark.createDataFrame(
        [(1, 1, 10**15), (1, 2, -(10**14))], "team int, party int, balance long"
    )
    assert collect_sorted(
        allocate_fifo(balances_df, ["team"], "party", "balance", ["party"])
    ) == [(1, 1, 2, 10**14)]
