"""Searching vectors of very different lengths by inner product.

Both indexes stretch all their vectors to the length of the longest. Beside one very long vector, all
others then look alike and none can be skipped. Vectors are therefore indexed in classes of similar
length, and a query stops at the first class that is too short to beat what it has found. See Yan et
al., "Norm-Ranging LSH for Maximum Inner Product Search" (2018).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
from numpy.typing import ArrayLike

# For each query, row numbers and their scores, best first.
Answers = Iterator[tuple[np.ndarray, np.ndarray]]

# Each class has half the length of the one before it. The last takes all that are shorter still.
_CLASSES = 32
# Lengths are rounded, so a class must fall short by this factor before it is skipped.
_MARGIN = 1 + 1e-9


class ShardIndex(Protocol):
    """An index over the rows of one matrix."""

    rows_scored: int

    def search(
        self, queries: np.ndarray, k: int, floors: ArrayLike = -np.inf
    ) -> Answers:
        """Each query's best `k` rows; of equal scores, the earlier. Rows that score below its floor may be left out."""


class LengthClasses:
    """One index for each class of a shard's vectors, built when a query first reaches it."""

    def __init__(
        self, vectors: np.ndarray, build_index: Callable[[np.ndarray], ShardIndex]
    ):
        self._vectors = vectors
        self._build_index = build_index
        self._lengths = lengths_of(vectors)
        limits = self._lengths.max() / 2.0 ** np.arange(1, _CLASSES)
        classes = (self._lengths[:, None] <= limits).sum(axis=1)
        self._members = [
            np.flatnonzero(classes == number) for number in np.unique(classes)
        ]
        self._indexes: list[ShardIndex] = []

    @property
    def rows_scored(self) -> int:
        """How many inner products all searches have computed."""
        return sum(index.rows_scored for index in self._indexes)

    def search(
        self, queries: np.ndarray, k: int, floors: ArrayLike = -np.inf
    ) -> Answers:
        """For each query, the best `k` rows found in any class and their inner products."""
        best = list(self._search_class(0, queries, k, floors))
        query_lengths = lengths_of(queries)
        for number in range(1, len(self._members)):
            floors = np.fmax(
                floors,
                [scores[-1] if len(scores) == k else -np.inf for _, scores in best],
            )
            asking = np.flatnonzero(
                query_lengths * self._lengths[self._members[number]].max() * _MARGIN
                >= floors
            )
            if not len(asking):
                break
            for query, (rows, scores) in zip(
                asking, self._search_class(number, queries[asking], k, floors[asking])
            ):
                best[query] = best_rows(
                    np.append(best[query][0], rows),
                    np.append(best[query][1], scores),
                    k,
                )
        return iter(best)

    def _search_class(
        self, number: int, queries: np.ndarray, k: int, floors: ArrayLike
    ) -> Answers:
        members = self._members[number]
        if number == len(self._indexes):
            self._indexes.append(self._build_index(self._vectors[members]))
        return (
            (members[rows], scores)
            for rows, scores in self._indexes[number].search(queries, k, floors)
        )


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    """Each row's Euclidean length, also where the squares of its components would overflow or vanish."""
    return np.hypot.reduce(vectors.astype(np.float64), axis=1, initial=0)


def best_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores and their rows, best first, and earlier rows first among equals."""
    if len(rows) > k:
        contends = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[contends], scores[contends]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
