"""Vectorized word splitting for batches of texts, with offsets and 64-bit hashes in NumPy arrays.

A word is a run of bytes other than ASCII whitespace. No Python object is allocated per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks of about this size; a chunk's working arrays use roughly 20x as much memory.
CHUNK_BYTES = 2**20

# The constants of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at `text_starts[t]` and contains words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split one or more texts into words. Null texts are treated as empty."""
        # Trailing spaces separate the texts and keep a full-lane read in bounds at any word.
        padding, empty = (
            pa.scalar(value, pa.large_binary()) for value in (b" " * _LANE_BYTES, b"")
        )
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), padding, empty, null_handling="replace"
        )
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, offsets[:-1], np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO)
        for offset in range(0, _LONG_WORD_BYTES, _LANE_BYTES):
            active_words = np.flatnonzero(lengths > offset) if offset else slice(None)
            lane = (
                lanes[self.starts[active_words] + offset]
                & _LANE_MASKS[np.minimum(lengths[active_words] - offset, _LANE_BYTES)]
            )
            hashes[active_words] = mix64(hashes[active_words] ^ lane)
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def run_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int, variant: int = 0
    ) -> np.ndarray:
        """Return a polynomial rolling hash of each word n-gram. Variants 0 and 1 collide independently."""
        factors = _MIX_MULTIPLIERS[variant], pow(_MIX_MULTIPLIERS[variant], -1, 2**64)
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), factor, np.uint64)) for factor in factors
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        data = self.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in spans]


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes. Texts are never split, and each adds 256 bytes of overhead."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 256
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(cumulative_bytes // chunk_bytes)), len(values)]
    ):
        yield slice(int(start), int(end))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice `offsets[i]:offsets[i + 1]` of a flat, contiguous array into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Unpack an Arrow binary array into a flat NumPy array of `dtype`."""
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)
