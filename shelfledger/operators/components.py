"""Connected components of nodes linked by shared keys.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and long chains
converge in a polylogarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shelfledger.operators.lookup import join_aggregate
from shelfledger.runtime import materialize

EDGES_PER_TASK = 250_000


def find_components_by_key(
    node_keys: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Return one row per node with its `component`, the smallest node reachable through shared keys.

    Null keys create no edges. Nodes that share a key are linked to the smallest of them rather than
    pairwise, so a key shared by n nodes produces O(n) edges.
    """
    node_keys = materialize(
        node_keys.select(
            col(node_col).alias("high"), col(key_col).alias("key")
        ).distinct()
    )
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("high").alias("low"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    components = find_connected_components(
        join_aggregate(node_keys, shared_keys, "key").filter("high <> low")
    )
    return (
        node_keys.select("high")
        .distinct()
        .join(components, "high", "left")
        .select(col("high").alias(node_col), coalesce("low", "high").alias("component"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite `high` -> `low` edges so that each points to its component's root (the smallest node).

    The result has one edge per non-root node.
    """
    edges = materialize(edges.select("high", "low"))
    # Each iteration runs many short jobs, so avoid spreading a small graph over many partitions.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_TASK,
    )
    edges = edges.coalesce(num_partitions)
    while not _has_converged(edges, num_partitions):
        edges = _small_star(_large_star(edges, num_partitions), num_partitions)
    return edges


def _min_neighbours(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Return the smallest neighbour of each `high` node.

    The result is materialized so that joins reshuffle it and Spark can split skewed partitions.
    """
    return materialize(
        edges.groupBy("high").agg(F.min("low").alias("least")).coalesce(num_partitions)
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges, num_partitions).withColumnRenamed(
        "high", "low"
    )
    updated_edges = edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )
    return materialize(updated_edges.coalesce(num_partitions))


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges, num_partitions), "high").coalesce(
        num_partitions
    )
    return materialize(
        joined.select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
        .coalesce(num_partitions)
    )


def _has_converged(edges: DataFrame, num_partitions: int) -> bool:
    """Check for convergence: every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return (
        degrees.filter("is_high = 1 and edges > 1").coalesce(num_partitions).isEmpty()
    )
