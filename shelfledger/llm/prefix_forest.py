"""Approximate nearest neighbours by inner product, from a forest of hash prefixes.

Each tree is a sorted array of 64-bit strings of hyperplane signs. A query descends to its longest
prefix match, and then ascends in all trees together, scoring the rows that each shorter prefix adds
(Bawa et al., "LSH Forest", 2005). It stops once a row better than its k-th best would have been met
with the wanted probability (Aumüller et al., "PUFFINN", 2019), so recall needs no tuning to the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.length_classes import Answers, best_rows, lengths_of
from shelfledger.llm.vector_search import finite_vectors, search_in_blocks
from shelfledger.llm.words import ranges

_BITS = 64
# The bits that a prefix of each length leaves open.
_OPEN_BITS = np.array(
    [2 ** (_BITS - depth) - 1 for depth in range(_BITS + 1)], np.uint64
)
_ROWS_AT_ONCE = 256
_ROWS_SCORED_AT_ONCE = 1024


@dataclass(frozen=True)
class ForestSettings:
    """Each true neighbour is found with probability `recall` at least. More `trees` score fewer rows for it."""

    recall: float = 0.95
    trees: int = 64
    seed: int = 0
    shard_rows: int = 16_384
    block_queries: int = 16_384


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Each query's `k` largest inner products found: `query_id`, `rank` (from 1), `vec_id` and the exact `score`.

    Ties go to the smaller id, and a query never finds its own id. With `k` candidates or fewer, it
    finds them all. A row takes no part if its id or vector is null, or the vector is zero or has a
    null or non-finite component. Repeated rows count once, and other columns are ignored.
    """
    has_direction = F.exists("embedding", lambda component: component != 0)
    vectors, queries = (
        finite_vectors(rows).filter(has_direction) for rows in (vectors, queries)
    )
    build = partial(PrefixForest, settings=settings)
    return search_in_blocks(
        vectors,
        queries,
        build,
        k,
        pa.float64(),
        settings.shard_rows,
        settings.block_queries,
    )


class PrefixForest:
    """The forest over one shard."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self._vectors = vectors.astype(np.float64)
        self._settings = settings
        random = np.random.default_rng(settings.seed)
        self._planes = random.standard_normal(
            (vectors.shape[1] + 1, settings.trees * _BITS), np.float32
        )
        # One more component gives all vectors the same length, so that the angle orders inner products.
        norms = lengths_of(self._vectors)
        self._radius = norms.max()
        self._scaled = (self._vectors / self._radius).astype(np.float32)
        strings = self._hash(self._scaled, np.sqrt(1 - (norms / self._radius) ** 2))
        self._rows = np.argsort(strings, axis=1)
        self._strings = np.take_along_axis(strings, self._rows, axis=1)
        self.rows_scored = 0

    def search(
        self, queries: np.ndarray, k: int, floors: ArrayLike = -math.inf
    ) -> Answers:
        """For each query, the best `k` rows found that may reach its floor, and their inner products."""
        # A score that has overflowed tells no angle.
        floors = np.broadcast_to(
            np.where(np.isfinite(floors), floors, -math.inf), len(queries)
        )
        for first in range(0, len(queries), _ROWS_AT_ONCE):
            some = slice(first, first + _ROWS_AT_ONCE)
            yield from self._search_together(
                queries[some].astype(np.float64), k, floors[some]
            )

    def _search_together(
        self, queries: np.ndarray, k: int, floors: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        norms = lengths_of(queries)
        directions = (queries / norms[:, None]).astype(np.float32)
        to_beat = floors / norms / self._radius
        strings = self._hash(directions, np.zeros(len(queries)))
        # The stretch of each tree that each query has gathered, which is empty at first.
        low = self._places(strings, "left")
        high = low.copy()
        depths = self._longest_prefixes(strings, low, low)
        candidates = [
            _Candidates(self._scaled, direction, k, least)
            for direction, least in zip(directions, to_beat)
        ]
        active = np.arange(len(queries))
        while len(active):
            own = strings[:, active]
            open_bits = _OPEN_BITS[depths]
            wider_low = self._places(own & ~open_bits, "left")
            wider_high = self._places(own | open_bits, "right")
            firsts = np.concatenate([wider_low, high[:, active]]).T
            lengths = np.concatenate([low[:, active], wider_high]).T - firsts
            depths = self._longest_prefixes(own, wider_low, wider_high)
            # While the trees offer only a few rows, a query goes on ascending before it looks at them.
            is_due = self._may_stop(to_beat[active], depths) | (
                (wider_high - wider_low).mean(axis=0) >= k / 2
            )
            for due, query in zip(np.flatnonzero(is_due), active[is_due]):
                candidates[query].add(
                    self._rows.take(ranges(firsts[due], lengths[due]))
                )
                to_beat[query] = candidates[query].to_beat
            low[:, active[is_due]], high[:, active[is_due]] = (
                wider_low[:, is_due],
                wider_high[:, is_due],
            )

            goes_on = ~self._may_stop(to_beat[active], depths)
            active, depths = active[goes_on], depths[goes_on]

        self.rows_scored += sum(np.count_nonzero(found.seen) for found in candidates)
        return [
            best_rows(found.rows, self._scores(found.rows, query), k)
            for found, query in zip(candidates, queries)
        ]

    def _hash(self, vectors: np.ndarray, last_components: np.ndarray) -> np.ndarray:
        """One string per tree (rows) and unit vector (columns)."""
        unit = np.column_stack([vectors, last_components]).astype(np.float32)
        parts = np.array_split(unit, math.ceil(len(unit) / _ROWS_AT_ONCE))
        return (
            np.concatenate(
                [np.packbits(part @ self._planes > 0, axis=1) for part in parts]
            )
            .view(np.uint64)
            .T.copy()
        )

    def _places(self, strings: np.ndarray, side: str) -> np.ndarray:
        """Where strings would be inserted in their trees, counting through all trees."""
        places = np.stack(
            [
                np.searchsorted(tree, own, side)
                for tree, own in zip(self._strings, strings)
            ]
        )
        return places + self._tree_starts()

    def _tree_starts(self) -> np.ndarray:
        return np.arange(self._settings.trees)[:, None] * len(self._vectors)

    def _longest_prefixes(
        self, strings: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Per query, its longest match outside its stretches, which is right next to one; -1 if no row is left."""
        beside = np.stack([low - 1, high])
        starts = self._tree_starts()
        exists = (beside >= starts) & (beside < starts + len(self._vectors))
        differences = self._strings.take(beside, mode="clip") ^ strings
        least = differences.min(axis=(0, 1), where=exists, initial=_OPEN_BITS[0])
        return np.where(
            exists.any(axis=(0, 1)), (least[:, None] <= _OPEN_BITS[1:]).sum(axis=1), -1
        )

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products in double precision. Each is summed from left to right, so equal vectors tie exactly."""
        return np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]

    def _may_stop(self, cosines: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Whether no row is left, or one at such an angle shares a longer prefix in some tree often enough."""
        same_bit = 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi
        return (depths < 0) | (
            1 - (1 - same_bit ** (depths + 1)) ** self._settings.trees
            >= self._settings.recall
        )


class _Candidates:
    """The rows that one query has seen, and those among them that may be in its best k.

    They compete in single precision, so every row within the rounding error of the k-th stays.
    """

    def __init__(self, scaled: np.ndarray, direction: np.ndarray, k: int, least: float):
        self._scaled = scaled
        self._direction = direction
        self._k = k
        self._rounding = 2 * (len(direction) + 2) * np.finfo(np.float32).eps
        self._cosines = np.empty(0, np.float32)
        self.rows, self.seen, self.to_beat = (
            np.empty(0, np.intp),
            np.zeros(len(scaled), bool),
            least - self._rounding,
        )

    def add(self, rows: np.ndarray) -> None:
        """Score those of the rows that are new."""
        before = self.seen.copy()
        self.seen[rows] = True
        new = np.flatnonzero(self.seen != before)
        pieces = (
            new[first : first + _ROWS_SCORED_AT_ONCE]
            for first in range(0, len(new), _ROWS_SCORED_AT_ONCE)
        )
        scored = (self._scaled.take(some, axis=0) @ self._direction for some in pieces)
        cosines = np.concatenate([self._cosines, *scored])
        if len(cosines) >= self._k:
            self.to_beat = max(
                self.to_beat, np.partition(cosines, -self._k)[-self._k] - self._rounding
            )
        close = np.flatnonzero(cosines >= self.to_beat)
        self.rows, self._cosines = (
            np.concatenate([self.rows, new])[close],
            cosines[close],
        )
