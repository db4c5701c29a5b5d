"""Distributed top-k search that runs blocks of queries against shards of vectors.

Vectors are hash-partitioned into shards by id, so a vector shared by many rows does not become a hot
key. Each task indexes one shard and searches it for one block of queries, and Spark merges the results.

Shards are searched in waves of increasing size. Each query uses its k-th best score so far as a lower
bound, so later shards prune more rows and return only candidates that can still reach the top k. The
number of candidates per query therefore grows logarithmically, not linearly, with the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfledger.llm.length_classes import NormBucketIndex, ShardIndex
from shelfledger.llm.support import explode_range, prepare_python_tasks
from shelfledger.runtime import materialize

_TILE_KEYS = ("dimensions", "shard", "block")
# Tiles are small but compute-heavy, so each gets its own task. Above this limit, a task processes several tiles.
_MAX_TASKS = 100_000
# Each wave multiplies the total number of shards searched by this factor.
_WAVE_GROWTH_FACTOR = 4
# A block with fewer queries than this doesn't justify replicating a shard and its index.
_SMALL_BLOCK_SIZE = 512


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows where both are non-null and every component is finite."""

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component.cast("double")) < math.inf, lit(False))

    valid_df = df.where(col("vec_id").isNotNull() & forall("embedding", is_finite))
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray], ShardIndex],
    k: int,
    score_type: pa.DataType,
    rows_per_shard: int,
    queries_per_block: int,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Self-matches are excluded, and only vectors of the same dimension are compared. Rows with the same
    id and dimension are deduplicated, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one neighbour.")
    prepare_python_tasks(vectors.sparkSession)
    n_shards = max(1, math.ceil(vectors.count() / rows_per_shard))
    n_queries = max(1, queries.count())
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        (shard, matrix), (block, query_matrix) = _deduplicate_and_sort(
            shard
        ), _deduplicate_and_sort(block)
        min_scores = block["floor"].fill_null(-math.inf).to_numpy()
        # Fetch k + 1 neighbours, since the query may match itself.
        row_indices, scores = zip(
            *NormBucketIndex(matrix, build_index).search(
                query_matrix, k + 1, min_scores
            )
        )
        query_ids = np.repeat(
            block["vec_id"].to_numpy(), [len(matches) for matches in row_indices]
        )
        return pa.table(
            [
                query_ids,
                shard["vec_id"].take(np.concatenate(row_indices)),
                np.concatenate(scores),
            ],
            schema=schema,
        )

    def search_wave(wave: range, wave_queries: DataFrame) -> DataFrame:
        # Each block replicates the vectors, so only split blocks further to use otherwise idle cores.
        n_blocks = max(
            math.ceil(n_queries / queries_per_block),
            min(n_cores // len(wave), n_queries // _SMALL_BLOCK_SIZE),
        )
        n_tasks = min(2 * len(wave) * n_blocks, _MAX_TASKS)
        wave_vectors = vectors.withColumn(
            "shard", _hash_bucket(n_shards) - wave.start
        ).where(f"shard between 0 and {len(wave) - 1}")
        vector_tiles = _group_by_tile(
            wave_vectors.withColumn("block", explode_range(n_blocks)), n_tasks
        )
        query_tiles = _group_by_tile(
            wave_queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
                "shard", explode_range(len(wave))
            ),
            n_tasks,
        )
        return (
            vector_tiles.cogroup(query_tiles)
            .applyInArrow(search_tile, from_arrow_schema(schema))
            .where("vec_id <> query_id")
        )

    first_wave, *later_waves = _iter_shard_waves(n_shards)
    top_k_df = _top_k_per_query(
        search_wave(first_wave, queries.withColumn("floor", lit(-math.inf))), k
    )
    for wave in later_waves:
        top_k_df = materialize(top_k_df)
        min_scores = top_k_df.where(col("rank") == k).selectExpr(
            "query_id as vec_id", "double(score) as floor"
        )
        top_k_df = _top_k_per_query(
            top_k_df.drop("rank").unionByName(
                search_wave(wave, queries.join(min_scores, "vec_id", "left"))
            ),
            k,
        )
    return top_k_df


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start, end = 0, _WAVE_GROWTH_FACTOR
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * _WAVE_GROWTH_FACTOR


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), n_buckets)


def _group_by_tile(df: DataFrame, n_tasks: int) -> GroupedData:
    # Queries and vectors often come from the same table. Re-alias the columns to avoid ambiguous references.
    aliased_df = df.toDF(*df.columns).withColumn("dimensions", size("embedding"))
    return aliased_df.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _deduplicate_and_sort(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate and sort rows by id, returning the embeddings separately as a matrix."""
    matrix = pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)
    all_ids = table["vec_id"].to_numpy()
    unique_ids, row_indices = np.unique(all_ids, return_index=True)
    if len(unique_ids) < len(all_ids):
        order = np.lexsort((*matrix.T[::-1], all_ids))
        row_indices = order[np.searchsorted(all_ids[order], unique_ids)]
    return table.drop_columns("embedding").take(row_indices), matrix[row_indices]
