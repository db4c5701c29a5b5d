"""Exact top-k search by integer inner product, best first through an M-tree.

One more component gives all vectors of a shard the same length, so that a larger inner product is a
smaller Euclidean distance. Each entry of a page stores its distance to the page's routing vector and
the radius that covers its subtree. By the triangle inequality these rule out entries before any
product is computed. See Ciaccia, Patella and Zezula, "M-tree" (1997).
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from shelfledger.llm.length_classes import Answers, best_rows
from shelfledger.llm.vector_search import finite_vectors, search_in_blocks

_MAX_SCORE = 2**63 - 1
# Distances are rounded, so a bound must fail by this share of the vectors' lengths before it prunes.
_SLACK = 1e-6


@dataclass(frozen=True)
class TreeSettings:
    """Sizes of pages, shards and query blocks. They change the speed, never the result."""

    leaf_entries: int = 128
    fan_out: int = 16
    shard_rows: int = 16_384
    block_queries: int = 16_384


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1024,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Each query's `k` highest inner products: `query_id`, `rank` (from 1), `vec_id` and `score`.

    Every component x counts as the integer floor(`scale` * x), so scores are exact; one beyond 64 bits
    stays at that limit. Ties go to the smaller id, and a query never finds its own id. A row takes no
    part if its id or vector is null, or a component is null or not finite. Repeated rows count once,
    and other columns are ignored.
    """
    integers = transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    vectors, queries = (
        finite_vectors(rows).withColumn("embedding", integers)
        for rows in (vectors, queries)
    )
    build = partial(MetricTree, settings=settings)
    return search_in_blocks(
        vectors,
        queries,
        build,
        k,
        pa.int64(),
        settings.shard_rows,
        settings.block_queries,
    )


@dataclass(frozen=True)
class _Page:
    """Entries as parallel arrays. Those of a leaf have no children and cover only themselves."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: tuple[_Page, ...] = ()


class MetricTree:
    """A balanced, bulk-loaded M-tree over one shard of integer vectors."""

    def __init__(self, vectors: np.ndarray, settings: TreeSettings):
        self._vectors = vectors
        self._settings = settings
        squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._length = math.sqrt(squares.max())
        self._points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        rows = np.arange(len(vectors))
        self._root_router = self._most_central(rows)
        self._root = self._load(rows, self._root_router)
        self.rows_scored = 0

    def search(
        self, queries: np.ndarray, k: int, floors: ArrayLike = -math.inf
    ) -> Answers:
        """For each query, the best `k` rows that reach its floor, and their inner products."""
        floors = np.broadcast_to(floors, len(queries))
        return (
            self._search_one(query, k, floor) for query, floor in zip(queries, floors)
        )

    def _search_one(
        self, query: np.ndarray, k: int, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        query_length = float(np.linalg.norm(query))
        may_overflow = query_length * self._length > _MAX_SCORE / 2
        # Scores at the limit no longer tell distances, so nothing is pruned where they can occur.
        slack = math.inf if may_overflow else _SLACK * (query_length + self._length)

        def distance(scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(query_length**2 + self._length**2 - 2.0 * scores, 0)
            )

        rows, scores, reach = (
            np.empty(0, np.intp),
            np.empty(0, np.int64),
            distance(floor) + slack,
        )
        arrival = count()
        to_root = distance(
            self._score(np.array([self._root_router]), query, may_overflow)
        )[0]
        waiting = [(0.0, next(arrival), to_root, self._root)]
        while waiting and waiting[0][0] <= reach:
            _, _, to_router, page = heapq.heappop(waiting)
            entries = np.flatnonzero(
                np.abs(to_router - page.parent_distances) - page.radii <= reach
            )
            found = self._score(page.rows[entries], query, may_overflow)
            if page.children:
                for entry, to_entry in zip(entries, distance(found).tolist()):
                    at_least = to_entry - page.radii[entry]
                    heapq.heappush(
                        waiting,
                        (at_least, next(arrival), to_entry, page.children[entry]),
                    )
            elif (good := found >= floor).any():
                rows, scores = best_rows(
                    np.append(rows, page.rows[entries[good]]),
                    np.append(scores, found[good]),
                    k,
                )
                if len(rows) == k:
                    floor = scores[-1]
                    reach = distance(scores[-1]) + slack
        return rows, scores

    def _score(
        self, rows: np.ndarray, query: np.ndarray, may_overflow: bool
    ) -> np.ndarray:
        self.rows_scored += len(rows)
        if may_overflow:
            return np.clip(
                self._vectors[rows] @ query.astype(object), -_MAX_SCORE, _MAX_SCORE
            ).astype(np.int64)
        return self._vectors.take(rows, axis=0) @ query

    def _load(self, rows: np.ndarray, router: int) -> _Page:
        if len(rows) <= self._settings.leaf_entries:
            return _Page(rows, self._distances(rows, router), np.zeros(len(rows)))
        groups = self._halve(rows)
        while (
            2 * len(groups) <= self._settings.fan_out
            and min(map(len, groups)) > self._settings.leaf_entries
        ):
            groups = [half for group in groups for half in self._halve(group)]
        routers = np.array([self._most_central(group) for group in groups])
        radii = np.array(
            [self._distances(group, own).max() for group, own in zip(groups, routers)]
        )
        return _Page(
            routers,
            self._distances(routers, router),
            radii,
            tuple(map(self._load, groups, routers)),
        )

    def _halve(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split rows between two far-apart poles. Halves are equal even if all vectors are the same."""
        from_first_pole = self._distances(
            rows, rows[self._distances(rows, rows[0]).argmax()]
        )
        from_second_pole = self._distances(rows, rows[from_first_pole.argmax()])
        return np.array_split(
            rows[np.argsort(from_first_pole - from_second_pole, kind="stable")], 2
        )

    def _most_central(self, rows: np.ndarray) -> int:
        points = self._points[rows]
        return rows[np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()]

    def _distances(self, rows: np.ndarray, other: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[other], axis=1)
