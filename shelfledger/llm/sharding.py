"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in each shard.

The rows of each source are put in a seeded random order and spaced evenly over the interval [0, 1).
Sorting all rows by that fraction interleaves the sources, so any contiguous range contains each source
in proportion. Only keys are ranked; full rows are shuffled once, in the join to their shard assignments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from shelfledger.llm.support import unique_column_name
from shelfledger.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

ROWS_PER_SLICE = 500_000
MIN_SLICES = 256


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position in the shard) columns. Shard sizes differ by at most one row.

    The result depends only on the rows and the seed, not on the partitioning. Null is a valid source
    or key value. Rows with the same source and `key`, including exact duplicates, each get their own slot.
    Those rows are shuffled twice, so for a mixture it is cheaper to add `epoch` to the key.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    id_col = unique_column_name(docs, "identity")
    keyed_df, ids_df, total_rows = _add_unique_key(docs, key, id_col)

    strata_df = ids_df.withColumn("stratum", struct("identity.source"))
    ranked_df = _rank_within_strata(
        strata_df.withColumn("fraction", _uniform_hash(seed, "identity")), total_rows
    )
    # Give each source a random offset; otherwise small sources would cluster in the middle shards.
    fraction = (col("rank") + _uniform_hash(seed, "stratum")) / col("stratum_rows")
    interleaved_df = materialize(
        ranked_df.select(
            "identity", lit(0).alias("stratum"), fraction.alias("fraction")
        )
    )

    shard = expr(f"rank * {n_shards:d} div {max(total_rows, 1)}")
    slot = expr(f"rank - (shard * {total_rows} + {n_shards - 1}) div {n_shards:d}")
    assignment_col = unique_column_name(docs, "place")
    assignment = struct(
        "identity", col("shard").cast("int").alias("shard"), slot.alias("slot")
    ).alias(assignment_col)
    assignments_df = (
        _rank_within_strata(interleaved_df, total_rows)
        .withColumn("shard", shard)
        .select(assignment)
    )
    joined_df = keyed_df.join(
        assignments_df, col(id_col) == col(assignment_col)["identity"]
    )
    return joined_df.withColumns(
        {field: col(assignment_col)[field] for field in ("shard", "slot")}
    ).drop(assignment_col, id_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet dataset partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _add_unique_key(
    docs: DataFrame, key: Sequence[str], name: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return `docs` with a unique struct key in column `name`, the keys alone as `identity`, and the row count."""
    natural_key = struct(
        "source", *(col(column).alias(f"key_{i}") for i, column in enumerate(key))
    )
    counts_df = docs.groupBy(natural_key.alias(name)).count()
    keys_df, metrics = materialize_with_metrics(
        counts_df, total="zeroifnull(sum(count))", repeated="count_if(count > 1)"
    )

    keyed_df = docs.withColumn(name, natural_key)
    default_id = (
        col(name)
        .withField("content", lit(0).cast("long"))
        .withField("copy", lit(0).cast("long"))
    )
    ids_df = keys_df.filter("count = 1").select(default_id.alias("identity"))
    if not metrics["repeated"]:
        return keyed_df.withColumn(name, default_id), ids_df, metrics["total"]

    duplicate_keys_df = broadcast_if_small(keys_df.filter("count > 1").select(name))
    duplicates_df = _number_duplicates(
        keyed_df.join(duplicate_keys_df, name, "semi"), name, metrics["total"]
    )
    unique_df = (
        keyed_df.join(duplicate_keys_df, name, "anti")
        .select(keyed_df["*"])
        .withColumn(name, default_id)
    )
    return (
        unique_df.unionByName(duplicates_df),
        ids_df.union(duplicates_df.select(name)),
        metrics["total"],
    )


def _number_duplicates(df: DataFrame, name: str, total_rows: int) -> DataFrame:
    """Extend the struct column `name` with a row hash (`content`) and a sequence number per hash (`copy`).

    Only exact duplicates are numbered in arbitrary order, so the result is still deterministic.
    """
    content_key = col(name).withField("content", xxhash64(to_json(struct("*"))))
    hashed_df = df.select(struct("*").alias("row"), content_key.alias("stratum"))
    materialized_df = materialize(
        hashed_df.withColumn("identity", monotonically_increasing_id())
    )
    ranked_df = _rank_within_strata(
        materialized_df.withColumn("fraction", _uniform_hash(0, "identity")), total_rows
    )
    numbered_row = col("row").withField(
        name, col("stratum").withField("copy", col("rank"))
    )
    return ranked_df.select(numbered_row.alias("row")).select("row.*")


def _uniform_hash(seed: int, column: str) -> Column:
    """Hash the seed and the column's value to a uniform number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(column), column), 11) / 2**53


def _rank_within_strata(df: DataFrame, total_rows: int) -> DataFrame:
    """Add a zero-based `rank` by `fraction` within each `stratum`, and the stratum size as `stratum_rows`.

    `total_rows` is an upper bound on the row count. Fractions are uniform, so equal-width slices split a
    stratum of any size evenly. Rows are ranked within their slice, then offset by the row count of earlier slices.
    """
    n_slices = max(MIN_SLICES, total_rows // ROWS_PER_SLICE)
    sliced_df = df.withColumn("slice", floor(col("fraction") * n_slices))
    stratum_window = Window.partitionBy("stratum")
    counts_df = sliced_df.groupBy("stratum", "slice").count()
    slice_offset = (
        F.sum("count").over(stratum_window.orderBy("slice")) - col("count")
    ).alias("before")
    offsets_df = counts_df.select(
        "stratum",
        "slice",
        slice_offset,
        F.sum("count").over(stratum_window).alias("stratum_rows"),
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("stratum", "slice").orderBy("fraction", "identity")
    )
    return sliced_df.join(offsets_df, ["stratum", "slice"]).withColumn(
        "rank", col("before") + rank_in_slice - 1
    )
