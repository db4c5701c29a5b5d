"""Shingle sets and their HyperMinHash sketches.

A sketch partitions a set's hashes into buckets and stores each bucket's minimum in a 16-bit register:
its leading-zero count and the ten bits after the leading one. See Yu and Weber, "HyperMinHash:
MinHash in LogLog Space" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.words import (
    GOLDEN_RATIO,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    run_start_mask,
)

BUCKET_BITS = 8
MANTISSA_BITS = 10
NUM_REGISTERS = 2**BUCKET_BITS
EMPTY_REGISTER = 0

# Number of hash bits that a double can represent exactly.
_FRACTION_BITS = 53
# The order in which each empty register probes the others for a value during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        NUM_REGISTERS, NUM_REGISTERS
    )
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of a batch of texts, grouped by text and sorted ascending within each."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Shingle the ASCII-lowercased texts. A text with too few words yields one shingle, or none if it has no words."""
        words = WordSpans.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        set_ids = np.repeat(np.arange(len(texts)), shingle_counts)
        hashes = words.run_hashes(
            concat_ranges(words.bounds[:-1], shingle_counts), lengths[set_ids]
        )
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes, set_ids)
        return cls(
            hashes[distinct_mask],
            np.bincount(set_ids[distinct_mask], minlength=len(texts)),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def registers(self) -> np.ndarray:
        """Return the sketch registers, one row per set."""
        set_ids = self.owners
        buckets = self.hashes >> np.uint64(64 - BUCKET_BITS)
        min_indices = np.flatnonzero(run_start_mask(buckets, set_ids))
        fraction = (self.hashes[min_indices] << np.uint64(BUCKET_BITS)) >> np.uint64(
            64 - _FRACTION_BITS
        )
        mantissa, bit_length = np.frexp(np.maximum(fraction, 1).astype(np.float64))
        leading_zeros = _FRACTION_BITS - bit_length
        mantissa_bits = ((2 * mantissa - 1) * 2**MANTISSA_BITS).astype(np.int32)
        registers = np.full((len(self.sizes), NUM_REGISTERS), EMPTY_REGISTER, np.uint16)
        registers[set_ids[min_indices], buckets[min_indices]] = (
            leading_zeros + 1
        ) << MANTISSA_BITS | mantissa_bits
        return registers

    def intersections(self, other: ShingleSets, chunk_size: int = 4096) -> np.ndarray:
        """Return the pairwise intersection sizes between these sets and those in `other`."""
        common_hashes = np.intersect1d(self.hashes, other.hashes)
        sides = [
            (len(sets.sizes), *sets._incidences(common_hashes))
            for sets in (self, other)
        ]
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(common_hashes), chunk_size):
            width = min(chunk_size, len(common_hashes) - start)
            left, right = (_incidence_matrix(*side, start, width) for side in sides)
            counts += (left @ right.T).astype(np.int64)
        return counts

    def _incidences(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set and shingle indices of every occurrence of the sorted `shingles`, ordered by shingle."""
        order = np.argsort(self.hashes)
        starts, ends = (
            np.searchsorted(self.hashes[order], shingles, side)
            for side in ("left", "right")
        )
        return self.owners[order[concat_ranges(starts, ends - starts)]], np.repeat(
            np.arange(len(shingles)), ends - starts
        )


def _incidence_matrix(
    height: int, rows: np.ndarray, columns: np.ndarray, start: int, width: int
) -> np.ndarray:
    chunk = slice(*np.searchsorted(columns, [start, start + width]))
    matrix = np.zeros((height, width), np.float32)
    matrix[rows[chunk], columns[chunk] - start] = 1
    return matrix


@dataclass(frozen=True)
class LSHBanding:
    """LSH parameters. Candidate pairs match in all `rows` registers of a band, then pass a Jaccard estimate filter."""

    bands: int
    rows: int
    least_estimate: float

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> LSHBanding:
        """Return the most selective banding whose two stages each miss at most `miss_rate` of pairs at `similarity`."""
        match_pmf = (
            math.comb(NUM_REGISTERS, matches)
            * similarity**matches
            * (1 - similarity) ** (NUM_REGISTERS - matches)
            for matches in range(NUM_REGISTERS + 1)
        )
        min_matches = sum(tail <= miss_rate for tail in accumulate(match_pmf))
        for rows in range(16, 0, -1):
            for bands in range(1, NUM_REGISTERS // rows + 1):
                if (1 - similarity**rows) ** bands <= miss_rate:
                    return cls(bands, rows, (min_matches - 1) / NUM_REGISTERS)
        raise ValueError(
            f"{NUM_REGISTERS} registers are too few for a similarity as low as {similarity}."
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per sketch and band."""
        banded = _densify(registers, self.bands * self.rows).reshape(
            len(registers), self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO)
        for row in range(self.rows):
            keys = mix64(keys ^ banded[:, :, row])
        return keys.view(np.int64)


def _densify(registers: np.ndarray, width: int) -> np.ndarray:
    """Fill empty registers among the first `width` from non-empty ones, so short texts don't all collide on them."""
    dense = registers[:, :width].astype(np.uint64)
    sketch_ids, positions = np.nonzero(
        (dense == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for attempt in range(NUM_REGISTERS):
        if not len(sketch_ids):
            break
        probes = _DENSIFICATION_ORDER[positions, attempt]
        values = registers[sketch_ids, probes]
        found = values != EMPTY_REGISTER
        dense[sketch_ids[found], positions[found]] = (probes[found] + 1) << 16 | values[
            found
        ]
        sketch_ids = sketch_ids[~found]
        positions = positions[~found]
    return dense


def estimate_similarities(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of every left/right sketch pair, correcting for random register collisions."""
    match_counts, nonempty_counts = np.empty((2, len(left), len(right)))
    right_nonempty = right != EMPTY_REGISTER
    for row, sketch in enumerate(left):
        match_counts[row] = ((right == sketch) & right_nonempty).sum(
            axis=1, dtype=np.uint16
        )
        nonempty_counts[row] = (right_nonempty | (sketch != EMPTY_REGISTER)).sum(
            axis=1, dtype=np.uint16
        )
    expected_collisions = (
        NUM_REGISTERS
        / 2**MANTISSA_BITS
        * _leading_zero_probabilities(left_sizes)
        @ _leading_zero_probabilities(right_sizes).T
    )
    return (match_counts - expected_collisions) / np.maximum(nonempty_counts, 1)


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a register records 0, 1, 2, ... leading zeros."""
    survival_probs = np.exp(
        np.outer(
            sizes, np.log1p(-(0.5 ** np.arange(_FRACTION_BITS + 1)) / NUM_REGISTERS)
        )
    )
    return np.diff(survival_probs, axis=1)
