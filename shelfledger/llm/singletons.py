"""Find the fingerprints that occur exactly once in a corpus.

Searching for singletons rather than duplicates lets each task deduplicate its fingerprints before the
shuffle, so a very common passage does not become a hot key. Records are shuffled as arrays, one row
per bucket, which is much cheaper than one row per record. Each task's buffer grows with the number of
buckets to keep those arrays long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfledger.llm.words import run_start_mask

RECORDS_PER_BUCKET = 1_000_000
# A task flushes its buffer once it holds this many records per bucket, or about 50 MB in total.
_RECORDS_PER_ROW = 128
_MAX_BUFFERED_RECORDS = 2_000_000
_DUPLICATE_MARKER = -1


class Fingerprints(NamedTuple):
    """Fingerprint occurrences, each at position `place` within an `owner`.

    `route` is the 64-bit partition key that selects the bucket; `value` is compared within that bucket.
    """

    route: np.ndarray
    value: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def find_singletons(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Iterator[Fingerprints]],
    expected_records: int,
    value_type: str = "bigint",
) -> DataFrame:
    """Return the `owner` and `place` of each fingerprint that occurs exactly once.

    `expected_records` is only used to size the buckets. A hash collision within a bucket hides a singleton.
    The false negative rate is 1 in 10^13 for `bigint` and 1 in 4,000 for `int`, regardless of corpus size.
    """
    buckets = max(
        4 * df.sparkSession.sparkContext.defaultParallelism,
        expected_records // RECORDS_PER_BUCKET,
    )

    def bucket_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return partition_into_buckets(
            (chunk for batch in batches for chunk in fingerprint_fn(batch)), buckets
        )

    bucketed_df = df.mapInArrow(
        bucket_fingerprints,
        f"bucket long, value array<{value_type}>, owner array<long>, place array<int>",
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _find_bucket_singletons, "owner long, place int"
    )


def partition_into_buckets(
    chunks: Iterable[Fingerprints], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's fingerprints as shuffle rows: a `bucket` with lists of `value`, `owner` and `place`."""
    for fingerprints in buffer_for_shuffle(chunks, buckets):
        yield _pack_by_bucket(_deduplicate_fingerprints(fingerprints), buckets)


def buffer_for_shuffle(
    chunks: Iterable[Fingerprints], buckets: int
) -> Iterator[Fingerprints]:
    """Concatenate consecutive chunks until they fill one packed row per bucket or reach the buffer limit."""
    for batch in _batch_parts(
        chunks, min(buckets * _RECORDS_PER_ROW, _MAX_BUFFERED_RECORDS)
    ):
        yield (
            batch[0]
            if len(batch) == 1
            else Fingerprints(*map(np.concatenate, zip(*batch)))
        )


def _batch_parts(
    chunks: Iterable[Fingerprints], records: int
) -> Iterator[list[Fingerprints]]:
    """Group consecutive chunks into batches of at least `records` records. The last batch may be smaller."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk.route)
        if count >= records:
            yield buffer
            buffer, count = [], 0
    if count:
        yield buffer


def _deduplicate_fingerprints(fingerprints: Fingerprints) -> Fingerprints:
    """Keep one record per fingerprint, preserving input order, and flag those that had duplicates."""
    order = np.argsort(fingerprints.route)
    is_first = run_start_mask(fingerprints.route[order], fingerprints.value[order])
    positions = fingerprints.place.astype(np.int32)
    positions[order[:-1][~is_first[1:]]] = _DUPLICATE_MARKER
    keep_mask = np.zeros(len(order), bool)
    keep_mask[order[is_first]] = True
    return Fingerprints(
        fingerprints.route[keep_mask],
        fingerprints.value[keep_mask],
        fingerprints.owner[keep_mask],
        positions[keep_mask],
    )


def _pack_by_bucket(fingerprints: Fingerprints, buckets: int) -> pa.RecordBatch:
    bucket_ids = (fingerprints.route % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    columns = _collect_lists_by_key(
        bucket_ids[order].astype(np.int64),
        fingerprints.value[order],
        fingerprints.owner[order],
        fingerprints.place[order],
    )
    return pa.record_batch(columns, ["bucket", "value", "owner", "place"])


def _find_bucket_singletons(records: pa.Table) -> pa.Table:
    values, owners, positions = (
        pc.list_flatten(records[name]).to_numpy()
        for name in ("value", "owner", "place")
    )
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_singleton = np.zeros(len(order), bool)
    is_singleton[order] = is_first & np.append(is_first[1:], True)
    is_singleton &= positions != _DUPLICATE_MARKER
    return pa.table({"owner": owners[is_singleton], "place": positions[is_singleton]})


def _collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Group consecutive equal keys into one row each, collecting every column into a list."""
    group_starts = np.flatnonzero(run_start_mask(keys))
    offsets = pa.array(np.append(group_starts, len(keys)), pa.int32())
    return [
        pa.array(keys[group_starts]),
        *(pa.ListArray.from_arrays(offsets, pa.array(column)) for column in columns),
    ]
