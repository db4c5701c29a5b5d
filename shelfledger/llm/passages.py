"""Corpus-wide removal of repeated passages using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences give every residue. For any
two copies of a passage, some shift smaller than the period aligns both with cover positions. Hashing a
short anchor only at cover positions (about a quarter of all positions) therefore finds every long repeat.
Each shared anchor is then extended to the full windows containing it, and only those are compared.
Occurrences are counted, never joined pairwise. See Burkhardt and Kärkkäinen, "Fast Lightweight Suffix
Array Construction and Checking" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfledger.llm.repeats import find_repeated_ranges
from shelfledger.llm.singletons import Fingerprints
from shelfledger.llm.support import prepare_python_tasks
from shelfledger.llm.words import WordSpans, iter_chunk_slices, concat_ranges
from shelfledger.operators.lookup import join_aggregate
from shelfledger.runtime import materialize

# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_AVG_WORD_BYTES = 6
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(
            pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
        ),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, single_spaced: bool = False
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and repeats are detected on the original input.
    Returns one row per input row with `doc_id`, the remaining `text`, `n_words`, `n_removed` and
    `removed_spans`. Each span is removed with its trailing whitespace; other whitespace is preserved.
    With `single_spaced`, the remaining words are instead joined by single spaces.

    Null text stays null and has zero words. Nothing is removed from texts shorter than the window.
    Duplicate rows count as repeats of each other. IDs may be null or non-unique, and other columns
    are ignored.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    prepare_python_tasks(docs.sparkSession)
    cover = _DifferenceCover(window)
    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("doc_id", "text").alias("owner")
    )
    duplicates, distinct_bytes = _find_exact_duplicates(texts)
    est_words = distinct_bytes // _AVG_WORD_BYTES

    # All three passes reuse the same shuffle output, so the texts are shuffled only once.
    flagged = texts.join(duplicates.hint("shuffle_hash"), "owner", "left")
    deduped = flagged.where("is_first_copy is not false")
    # 32-bit hashes are enough for anchors: a collision only causes extra window comparisons.
    anchors = find_repeated_ranges(
        deduped,
        cover.hash_anchors,
        int(est_words * cover.density),
        cover.period,
        np.int32,
    )
    with_anchors = texts.join(anchors.hint("shuffle_hash"), "owner")
    windows = find_repeated_ranges(with_anchors, cover.hash_windows, est_words, window)
    with_repeats = flagged.join(windows.hint("shuffle_hash"), "owner", "left")
    result = with_repeats.mapInArrow(
        partial(cover.cut, single_spaced=single_spaced),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return result.withColumn("text", col("text").cast("string"))


def _find_exact_duplicates(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return `owner` and `is_first_copy` for exact duplicates, and the total byte size of all distinct texts.

    Every window of a duplicated text is a repeat, so only one copy is hashed, to find matches in other texts.
    """
    key_cols = {
        "digest": xxhash64("text"),
        "check": xxhash64(lit(1), "text"),
        "size": octet_length("text"),
    }
    digests = materialize(texts.withColumns(key_cols).select("owner", *key_cols))
    groups = digests.groupBy(*key_cols).agg(
        count("*").alias("copies"), F.min("owner").alias("first_owner")
    )
    matched = join_aggregate(
        digests, groups.where("copies > 1").drop("copies"), list(key_cols)
    )
    duplicates = matched.selectExpr(
        "owner", "owner = first_owner as is_first_copy"
    ).distinct()
    return duplicates, groups.agg(F.sum("size")).first()[0] or 0


@dataclass(frozen=True)
class _DifferenceCover:
    """Anchor hashing, window hashing and span removal for one window length. Word indices span a whole chunk."""

    window: int

    @property
    def period(self) -> int:
        """The cover period. Longer periods give fewer but shorter anchors, which match by chance more often."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, self.window * 2 // 3)
        )

    @property
    def anchor_length(self) -> int:
        return self.window - self.period + 1

    @property
    def density(self) -> float:
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    def hash_anchors(self, batch: pa.RecordBatch) -> Iterator[Fingerprints]:
        for chunk, words in _iter_word_chunks(batch):
            row_indices, positions = self._anchors(words)
            hashes = words.run_hashes(
                words.bounds[row_indices] + positions, self.anchor_length
            )
            short_hashes = (hashes >> np.uint64(32)).astype(np.int32)
            yield Fingerprints(
                hashes, short_hashes, chunk["owner"].to_numpy()[row_indices], positions
            )

    def hash_windows(self, batch: pa.RecordBatch) -> Iterator[Fingerprints]:
        for chunk, words in _iter_word_chunks(batch):
            row_indices, positions = self._extend_shared_anchors(chunk, words)
            window_starts = words.bounds[row_indices] + positions
            routing_hash, value_hash = (
                words.run_hashes(window_starts, self.window, variant)
                for variant in (0, 1)
            )
            yield Fingerprints(
                routing_hash,
                value_hash.view(np.int64),
                chunk["owner"].to_numpy()[row_indices],
                positions,
            )

    def cut(
        self, batches: Iterator[pa.RecordBatch], single_spaced: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in _iter_word_chunks(batch):
                yield _remove_spans(
                    chunk, words, *self._repeated_spans(chunk, words), single_spaced
                )

    def _anchors(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's row index and position within its text, skipping texts shorter than the window."""
        cover = np.array(DIFFERENCE_COVERS[self.period])
        num_starts = np.where(
            words.counts >= self.window, words.counts - self.anchor_length + 1, 0
        )
        positions = np.add.outer(
            np.arange(0, num_starts.max(), self.period), cover
        ).ravel()
        counts = np.searchsorted(positions, num_starts)
        return (
            np.repeat(np.arange(len(num_starts)), counts),
            positions[concat_ranges(np.zeros_like(counts), counts)],
        )

    def _extend_shared_anchors(
        self, chunk: pa.RecordBatch, words: WordSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every window that contains a repeated anchor."""
        row_indices, starts, lasts = _flatten_ranges(chunk)
        min_starts = np.maximum(starts - self.period + 1, 0)
        counts = (
            np.minimum(lasts, words.counts[row_indices] - self.window) + 1 - min_starts
        )
        return np.repeat(row_indices, counts), concat_ranges(min_starts, counts)

    def _repeated_spans(
        self, chunk: pa.RecordBatch, words: WordSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start and exclusive end word indices of the spans to remove."""
        is_dup = chunk["is_first_copy"].is_valid().to_numpy(zero_copy_only=False) & (
            words.counts >= self.window
        )
        row_indices, starts, lasts = _flatten_ranges(chunk)
        starts, ends = (
            (words.bounds[row_indices] + pos)[~is_dup[row_indices]]
            for pos in (starts, lasts + self.window)
        )
        starts, ends = np.append(starts, words.bounds[:-1][is_dup]), np.append(
            ends, words.bounds[1:][is_dup]
        )
        return np.sort(starts), np.sort(ends)


def _iter_word_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, WordSpans]]:
    for chunk_slice in iter_chunk_slices(batch["text"]):
        yield batch[chunk_slice], WordSpans.of(batch["text"][chunk_slice])


def _flatten_ranges(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each range's row index and its first and last positions within the text."""
    row_indices = np.repeat(
        np.arange(len(chunk)),
        pc.list_value_length(chunk["firsts"]).fill_null(0).to_numpy(),
    )
    return (
        row_indices,
        pc.list_flatten(chunk["firsts"]).to_numpy(),
        pc.list_flatten(chunk["lasts"]).to_numpy(),
    )


def _remove_spans(
    chunk: pa.RecordBatch,
    words: WordSpans,
    starts: np.ndarray,
    ends: np.ndarray,
    single_spaced: bool,
) -> pa.RecordBatch:
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    span_bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    word_offsets = np.append(words.starts, len(words.data))
    byte_starts, byte_ends = (
        (word_offsets[idx] - words.text_starts[row_indices]).tolist()
        for idx in (starts, ends)
    )
    for row in np.flatnonzero(np.diff(span_bounds)):
        row_spans = slice(span_bounds[row], span_bounds[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[row_spans]], [*byte_starts[row_spans], None]
        )
        texts[row] = b"".join(texts[row][start:end] for start, end in retained_ranges)
    cleaned = (
        _normalize_whitespace(pa.array(texts, pa.binary())) if single_spaced else texts
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices], ends - starts], ["first_word", "n_words"]
    )
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    span_lists = pa.ListArray.from_arrays(pa.array(span_bounds, pa.int32()), spans)
    return pa.record_batch(
        [chunk["doc_id"], cleaned, words.counts, n_removed, span_lists],
        schema=_RESULT_SCHEMA,
    )


def _normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Trim each text and collapse runs of ASCII whitespace to a single space."""
    validity, offsets, data = pc.ascii_trim_whitespace(
        texts.view(pa.string())
    ).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1]).copy()
    data[(data >= 0x09) & (data <= 0x0D)] = 0x20
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    offsets = (offsets - np.searchsorted(extra_spaces, offsets)).astype(np.int32)
    buffers = [
        validity,
        pa.py_buffer(offsets),
        pa.py_buffer(np.delete(data, extra_spaces)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)
