"""Tests that shards are balanced, have contiguous slots and are stratified by source."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from shelfledger.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)

DOC_COUNTS_BY_SOURCE = {"web": 2_003, "books": 500, None: 131, "rare": 3}
ROWS = [
    (doc_id, "text", source)
    for doc_id, source in enumerate(Counter(DOC_COUNTS_BY_SOURCE).elements())
]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_shard_matches_corpus_source_distribution(spark):
    sharded_df = assign_shards(make_documents_df(spark, ROWS), 7)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "InArrow" not in get_physical_plan(sharded_df)
    assignments = collect_sorted(sharded_df, "shard", "slot", "source", "doc_id")
    assert sorted(row[3] for row in assignments) == list(range(len(ROWS)))
    for shard in range(7):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert len(shard_rows) - len(ROWS) // 7 in (0, 1)
        for window in (shard_rows, shard_rows[100:160]):
            counts = Counter(row[2] for row in window)
            assert all(
                abs(counts[source] - num_docs * len(window) / len(ROWS)) < 3
                for source, num_docs in DOC_COUNTS_BY_SOURCE.items()
            )


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(rows: list, num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted(
            assign_shards(make_documents_df(spark, rows, num_partitions), 4, seed),
            "shard",
            "slot",
            "doc_id",
        )

    assert (
        collect_assignments(ROWS, 3, seed=1)
        == collect_assignments(ROWS[::-1], 5, seed=1)
        != collect_assignments(ROWS, 3, seed=2)
    )


def test_handles_edge_case_rows_and_more_shards_than_documents(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        (2, "x" * 10**6, "a"),
        (3, "twice", "b"),
        (3, "twice", "b"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    sharded_df = assign_shards(docs_df, 40)
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        docs_df.drop("shard", "slot")
    )
    assignments = set(collect_sorted(sharded_df, "shard", "slot"))
    assert len(assignments) == 5 and all(
        0 <= shard < 40 and slot == 0 for shard, slot in assignments
    )
    assert sharded_df.columns == docs_df.columns


@pytest.mark.usefixtures("as_on_a_cluster")
def test_null_id_and_duplicate_rows_get_unique_slots(spark):
    def collect_assignments(rows: list, num_partitions: int) -> list[tuple]:
        docs_df = make_documents_df(spark, rows, num_partitions).withColumn(
            "notes", create_map(lit("text"), "text")
        )
        return collect_sorted(
            assign_shards(docs_df, 6), "shard", "slot", "doc_id", "text", "source"
        )

    rows = [(n, "single", "web") for n in range(300)] + [
        (None, f"text {n}", None) for n in range(300)
    ]
    rows += [(7, "again", "books")] * 300
    assignments = collect_assignments(rows, 3)
    assert [row[:2] for row in assignments] == [
        divmod(position, 150) for position in range(900)
    ]
    assert Counter(row[2:] for row in assignments) == Counter(rows)
    assert set(Counter((row[0], row[4]) for row in assignments).values()) == {50}
    assert collect_assignments(rows[::-1], 5) == assignments


def test_empty_input_returns_no_shards(spark):
    assert collect_sorted(assign_shards(make_documents_df(spark, []), 3)) == []


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, ROWS), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(ROWS) // 3))
