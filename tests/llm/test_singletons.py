"""Tests for finding fingerprints that occur exactly once, checked against a brute-force count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfledger.llm.singletons import (
    Fingerprints,
    partition_into_buckets,
    find_singletons,
)
from shelfledger.llm.support import prepare_python_tasks
from shelfledger.llm.words import mix64

NUM_POSITIONS = 300


def occurrences(owner: int) -> Fingerprints:
    """Generate random fingerprints for `owner`, with every third value set to the same hot key."""
    values = np.random.default_rng(owner).integers(1, 10**5, NUM_POSITIONS)
    values[::3] = 0
    return Fingerprints(
        mix64(values.astype(np.uint64)),
        values,
        np.full(NUM_POSITIONS, owner),
        np.arange(NUM_POSITIONS),
    )


@pytest.mark.parametrize(
    "expected_records", [0, 500_000_000], ids=["few buckets", "many buckets"]
)
def test_singletons_are_independent_of_bucket_count(spark, expected_records):
    prepare_python_tasks(spark)
    inputs = [occurrences(owner) for owner in range(100)]
    value_counts = Counter(
        value for fingerprints in inputs for value in fingerprints.value
    )
    expected = {
        (owner, pos)
        for fingerprints in inputs
        for _, value, owner, pos in zip(*fingerprints)
        if value_counts[value] == 1
    }

    owners_df = spark.range(100, numPartitions=3)
    singletons_df = find_singletons(
        owners_df,
        lambda batch: (inputs[n] for n in batch["id"].to_pylist()),
        expected_records,
    )
    assert sorted(singletons_df.collect()) == sorted(expected)


def test_chunks_are_batched_when_bucket_count_exceeds_chunk_size():
    bucketed = pa.Table.from_batches(
        partition_into_buckets(map(occurrences, range(1_000)), buckets=2_000)
    )
    values = pc.list_flatten(bucketed["value"]).to_numpy()
    # The 1,000 chunks are partitioned in two batches, each with one row per bucket and one record for the hot key.
    assert len(bucketed) == 2 * 2_000 and np.count_nonzero(values == 0) == 2
