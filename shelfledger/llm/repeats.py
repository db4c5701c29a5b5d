"""Find the position ranges in each owner whose fingerprints are duplicated in the corpus.

Records are packed into binary values and shuffled twice: to a bucket by fingerprint, then, if
duplicated, to a block by owner. Spark handles one row per packed group and per owner, never one per
record. When a task sees a fingerprint many times, two records are enough for its bucket to detect the
duplicate. The rest are flagged as duplicates and partitioned by owner, so a very common passage does
not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.llm.singletons import (
    RECORDS_PER_BUCKET,
    Fingerprints,
    buffer_for_shuffle,
)
from shelfledger.llm.words import to_binary_array, flatten_binary_array, run_start_mask

# The second shuffle carries fewer and smaller records, so it needs fewer partitions.
_BUCKETS_PER_BLOCK = 3


def find_repeated_ranges(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Iterator[Fingerprints]],
    expected_records: int,
    max_gap: int,
    value_type: type = np.int64,
) -> DataFrame:
    """Return one row per `owner` with duplicate fingerprints, with their position ranges in `firsts` and `lasts`.

    Positions at most `max_gap` apart are merged into one range. `expected_records` is only used to size
    the buckets. A hash collision within a bucket makes a unique fingerprint look duplicated. The false
    positive rate is 1 in 10^13 for `int64` and 1 in 4,000 for `int32`, regardless of corpus size.
    """
    min_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(min_partitions, expected_records // RECORDS_PER_BUCKET)
    n_blocks = max(min_partitions, n_buckets // _BUCKETS_PER_BLOCK)

    def bucket_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints in buffer_for_shuffle(
            (chunk for batch in batches for chunk in fingerprint_fn(batch)), n_buckets
        ):
            partition_keys, values, owners, positions = salt_hot_fingerprints(
                fingerprints
            )
            yield _pack_by_partition(
                partition_keys,
                n_buckets,
                value=values.astype(value_type, copy=False),
                owner=owners,
                place=positions,
            )

    def select_duplicates(records: pa.Table) -> pa.Table:
        owners, positions = _decode_occurrences(records)
        is_duplicate = (positions < 0) | _duplicate_mask(
            flatten_binary_array(records["value"], value_type)
        )
        owners = owners[is_duplicate]
        positions = positions[is_duplicate]
        return pa.table(
            _pack_by_partition(
                owners.view(np.uint64),
                n_blocks,
                owner=owners,
                place=np.maximum(positions, ~positions),
            )
        )

    def build_ranges(records: pa.Table) -> pa.Table:
        return _merge_into_ranges(*_decode_occurrences(records), max_gap)

    # A record's partition depends on the records before it, so input order must be deterministic across task retries.
    sorted_df = df.sortWithinPartitions("owner")
    bucketed_df = sorted_df.mapInArrow(
        bucket_fingerprints, "part long, value binary, owner binary, place binary"
    )
    duplicates_df = bucketed_df.groupBy("part").applyInArrow(
        select_duplicates, "part long, owner binary, place binary"
    )
    return duplicates_df.groupBy("part").applyInArrow(
        build_ranges, "owner long, firsts array<int>, lasts array<int>"
    )


def salt_hot_fingerprints(fingerprints: Fingerprints) -> Fingerprints:
    """Re-key a fingerprint's third and later records by owner, and flag them by bitwise-inverting their positions."""
    order = np.argsort(fingerprints.route)
    matches_previous = ~run_start_mask(
        fingerprints.route[order], fingerprints.value[order]
    )
    excess_indices = order[1:][matches_previous[1:] & matches_previous[:-1]]
    partition_keys = fingerprints.route.copy()
    positions = fingerprints.place.astype(np.int32)
    partition_keys[excess_indices], positions[excess_indices] = (
        fingerprints.owner[excess_indices].view(np.uint64),
        ~positions[excess_indices],
    )
    return Fingerprints(
        partition_keys, fingerprints.value, fingerprints.owner, positions
    )


def _pack_by_partition(
    partition_keys: np.ndarray, n_partitions: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per non-empty partition (`part`), with one binary value per column."""
    partition_ids = (partition_keys % np.uint64(n_partitions)).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    packed_columns = (
        to_binary_array(column[order], np.append(group_starts, len(order)))
        for column in columns.values()
    )
    return pa.record_batch(
        [pa.array(partition_ids[order[group_starts]], pa.int64()), *packed_columns],
        ["part", *columns],
    )


def _decode_occurrences(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return flatten_binary_array(records["owner"], np.int64), flatten_binary_array(
        records["place"], np.int32
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    matches_previous = ~run_start_mask(values[order])
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[matches_previous | np.roll(matches_previous, -1)]] = True
    return is_duplicate


def _merge_into_ranges(
    owners: np.ndarray, positions: np.ndarray, max_gap: int
) -> pa.Table:
    # Dictionary-encode the owners so that owner and position fit in a single sort key.
    encoded_owners = pa.array(owners).dictionary_encode()
    keys = np.sort(encoded_owners.indices.to_numpy().astype(np.int64) << 32 | positions)
    is_range_start = np.append(True, np.diff(keys) > max_gap)
    starts = keys[is_range_start]
    ends = keys[np.roll(is_range_start, -1)]
    offsets = pa.array(
        np.searchsorted(starts >> 32, np.arange(len(encoded_owners.dictionary) + 1)),
        pa.int32(),
    )
    bounds = (
        pa.ListArray.from_arrays(offsets, pa.array(bound.astype(np.int32)))
        for bound in (starts, ends)
    )
    return pa.table([encoded_owners.dictionary, *bounds], ["owner", "firsts", "lasts"])
