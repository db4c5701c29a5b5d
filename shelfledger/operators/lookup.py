"""Inner and left lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from shelfledger.runtime import (
    MAX_BROADCAST_ROWS,
    FORCE_SKEW_JOIN_SETTING,
    is_broadcastable,
    materialize,
)

# Number of salt buckets per key. Spark's skew join handling splits any bucket that is still too large.
NUM_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a narrow lookup table that has one row per `join_key` and is cheap to count.

    A small table is broadcast to avoid shuffling `df`. A large one is replicated once per salt
    bucket, and `df` is salted with a hash of its `spread_by` columns.
    """
    if is_broadcastable(lookup_df, max_broadcast_rows):
        return df.join(broadcast(lookup_df), join_key, how)
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), NUM_SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a narrow aggregate, grouped by `join_key`, that may be too large to replicate for salting.

    A direct join would reuse the aggregate's partitioning, which prevents Spark from splitting skewed
    partitions. Once materialized, the aggregate is either broadcast or reshuffled, which allows the split.
    The shuffle path forces skew join optimization on for the whole session, even one created externally.
    """
    aggregate_df = materialize(aggregate_df)
    if is_broadcastable(aggregate_df, max_broadcast_rows):
        return df.join(broadcast(aggregate_df), join_key, how)
    df.sparkSession.conf.set(FORCE_SKEW_JOIN_SETTING, "true")
    return df.join(aggregate_df, join_key, how)
