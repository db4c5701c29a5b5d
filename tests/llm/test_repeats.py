"""Tests for repeated fingerprint range detection, checked against a brute-force count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelfledger.llm.repeats import find_repeated_ranges, salt_hot_fingerprints
from shelfledger.llm.singletons import Fingerprints
from shelfledger.llm.support import prepare_python_tasks
from tests.llm.test_singletons import occurrences


@pytest.mark.parametrize(
    "expected_records", [0, 300_000_000], ids=["few buckets", "many buckets"]
)
def test_repeated_ranges_are_independent_of_bucket_count(spark, expected_records):
    prepare_python_tasks(spark)
    inputs = [occurrences(owner) for owner in range(100)]
    value_counts = Counter(
        value for fingerprints in inputs for value in fingerprints.value
    )
    expected = []
    for owner, fingerprints in enumerate(inputs):
        positions = [
            pos
            for pos, value in enumerate(fingerprints.value)
            if value_counts[value] > 1
        ]
        starts, ends = (
            [
                pos
                for pos in positions
                if {pos + step, pos + 2 * step}.isdisjoint(positions)
            ]
            for step in (-1, 1)
        )
        expected.append((owner, starts, ends))

    owners_df = spark.range(100, numPartitions=3).toDF("owner")
    ranges_df = find_repeated_ranges(
        owners_df,
        lambda batch: (inputs[n] for n in batch[0].to_pylist()),
        expected_records,
        2,
    )
    assert sorted(ranges_df.collect()) == expected


def test_salting_leaves_only_two_hot_fingerprint_records_in_original_bucket():
    hot_values = np.full(1_000, 7)
    owners = np.arange(-1_000, 0)
    salted = salt_hot_fingerprints(
        Fingerprints(
            hot_values.astype(np.uint64), hot_values, owners, np.zeros(1_000, np.int64)
        )
    )
    assert np.count_nonzero(salted.route == 7) == 2 and len(set(salted.route)) == 999
    assert np.array_equal(salted.place < 0, salted.route != 7)
