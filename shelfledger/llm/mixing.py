"""Temperature-based source mixing.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the original distribution and
0 weights all sources equally. The exponent is found by bisection. The weight sets the source's token
budget, which is filled epoch by epoch from seeded permutations of its document blocks.

The result is one cutoff per source, so documents are filtered and repeated without shuffling their text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfledger.llm.support import explode_range, unique_column_name
from shelfledger.llm.words import WORD_PATTERN
from shelfledger.operators.ordered import with_running_totals
from shelfledger.runtime import broadcast_if_small, materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mixture whose token budget is `budget_share` times the corpus token count.

    Weights are flattened just enough to reach `target_entropy`, a fraction of the entropy of uniform
    weights. If that would repeat a source more than `max_epochs` times, `max_epochs` takes precedence.
    """

    target_entropy: float = 0.99
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("The target entropy is a share from 0 to 1.")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and within the repetition limit."
            )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
    with_order: bool = True,
) -> DataFrame:
    """Return the mixture, one row per document occurrence. `with_order` adds `epoch` (0-based) and `block_order`.

    Those two columns define each source's read order. Its token total is within half a document of its
    budget. `tokens` gives a document's size and defaults to its word count. Every document counts as at
    least one token, even if null or empty. A null source is treated like any other. Rows with the same
    source and id all count and are kept or dropped together; a null id falls back to the text. The result
    is independent of partitioning.

    Text is not shuffled, so copies of a document are adjacent. For training, see `mix_in_reading_order`.
    """
    order_col = unique_column_name(docs, "use")
    order_fields = {field: col(order_col)[field] for field in ("epoch", "block_order")}
    return (
        _resample_documents(docs, settings, tokens, order_col)
        .withColumns(order_fields if with_order else {})
        .drop(order_col)
    )


def mix_in_reading_order(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return the rows of `mix_sources` with only the input columns, already ordered for writing or packing.

    A single shuffle distributes the blocks across partitions. Within each, all sources advance through their
    permuted blocks and epochs at the same rate, so a document repeats only after the rest of its epoch.
    """
    order_col = unique_column_name(docs, "use")
    block_col = unique_column_name(docs, "block")
    order = col(order_col)
    rebalanced = (
        _resample_documents(docs, settings, tokens, order_col)
        .withColumn(block_col, order["block_order"])
        .hint("rebalance", block_col)
    )
    return rebalanced.sortWithinPartitions(
        order["progress"], block_col, _sampling_key(docs, col(block_col))
    ).drop(order_col, block_col)


def compute_mixture_weights(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return per `source` its `documents` and `tokens`, and the `weight` and token `budget` that `mix_sources` targets."""
    agg_exprs = count("*").alias("documents"), F.sum(_token_count(tokens)).alias(
        "tokens"
    )
    source_totals = materialize(docs.groupBy("source").agg(*agg_exprs))
    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct totals, regardless of the number of sources.
    histogram = source_totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes = histogram["tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    exponent = find_exponent(sizes, counts, settings) if len(sizes) else 1.0
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ counts)
    budget = F.round(weight * settings.budget_share * float(sizes @ counts)).cast(
        "long"
    )
    return source_totals.withColumns({"weight": weight, "budget": budget})


def find_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, settings: MixSettings
) -> float:
    """Find the mixing exponent for a corpus in which `source_counts[i]` sources have `tokens[i]` tokens each."""
    total_tokens = float(tokens @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        unnormalized = (tokens / total_tokens) ** exponent
        return unnormalized / (unnormalized @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(
            weights * np.log(weights)
        ) @ source_counts < settings.target_entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            compute_weights(exponent) * settings.budget_share * total_tokens / tokens
        ).max() <= settings.max_epochs

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_max_epochs),
    )


def _resample_documents(
    docs: DataFrame, settings: MixSettings, tokens: Column | None, order_col: str
) -> DataFrame:
    """Return one row per occurrence, with a struct of `epoch`, `block_order` and `progress` (0 to 1) through its source."""
    stratum = struct("source")
    sample_key = _sampling_key(docs, lit(settings.seed))
    doc_sizes = materialize(
        docs.select(
            stratum.alias("stratum"),
            sample_key.alias("draw"),
            _token_count(tokens).alias("tokens"),
        )
    )
    weights = compute_mixture_weights(
        doc_sizes.select("stratum.source", "tokens"), settings, col("tokens")
    )
    budgets = weights.select(
        stratum.alias("stratum"),
        ceil(col("documents") / settings.block_documents).alias("blocks"),
        expr("budget div tokens").alias("full_epochs"),
        expr("budget % tokens").alias("left"),
    )
    plan_col = unique_column_name(docs, "plan")
    plans = budgets.join(
        _compute_cutoffs(doc_sizes, budgets, settings.seed), "stratum", "left"
    ).select(struct("*").alias(plan_col))

    plan = col(plan_col)
    last_epoch_block = _block_order(
        settings.seed, plan, plan["full_epochs"], sample_key
    )
    last_epoch_position = struct(
        last_epoch_block.alias("block"), sample_key.alias("draw")
    )
    num_copies = plan["full_epochs"] + when(
        last_epoch_position <= plan["cut_off"], 1
    ).otherwise(0)
    epoch = col(order_col)
    block_order = _block_order(settings.seed, plan, epoch, sample_key)
    last_epoch_fraction = zeroifnull(
        _epoch_progress(plan["cut_off"]["block"]) + 1 / plan["blocks"]
    )
    progress = (epoch + _epoch_progress(block_order)) / (
        plan["full_epochs"] + least(last_epoch_fraction, lit(1))
    )
    order = struct(
        epoch.alias("epoch"),
        block_order.alias("block_order"),
        progress.alias("progress"),
    )
    docs_with_plan = docs.join(
        broadcast_if_small(materialize(plans)), stratum == plan["stratum"]
    )
    return (
        docs_with_plan.filter(num_copies > 0)
        .withColumn(order_col, explode_range(num_copies))
        .withColumn(order_col, order)
        .drop(plan_col)
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies `predicate`. Return 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _token_count(tokens: Column | None) -> Column:
    raw_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    return greatest(raw_count.cast("long"), lit(1))


def _sampling_key(docs: DataFrame, seed: Column) -> Column:
    """Return a seeded hash per document. Null ids fall back to the text so they don't form one indivisible block."""
    fallback_cols = (
        [when(isnull("doc_id"), col("text"))] if "text" in docs.columns else []
    )
    return xxhash64(seed, "doc_id", *fallback_cols)


def _block_order(seed: int, plan: Column, epoch: Column, sample_key: Column) -> Column:
    """Return a sort key that permutes a source's blocks differently in each epoch."""
    return xxhash64(lit(seed), plan["stratum"], epoch, pmod(sample_key, plan["blocks"]))


def _epoch_progress(block_order: Column) -> Column:
    """Estimate the fraction of an epoch's blocks that precede this one, given that their sort keys are uniform."""
    return block_order / 2.0**64 + 0.5


def _compute_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return the block and sampling key of the last selected document per source with tokens `left` after full epochs.

    Tokens are summed per block first; only the block where the budget runs out is examined per document.
    """
    plan = struct("stratum", "blocks")
    block_order = _block_order(seed, plan, col("full_epochs"), col("draw"))
    docs_with_block = (
        doc_sizes.join(broadcast_if_small(budgets), "stratum")
        .filter("left > 0")
        .withColumn("block", block_order)
    )
    block_totals = materialize(
        docs_with_block.groupBy("stratum", "block", "left").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    running_totals = with_running_totals(
        block_totals, ["block"], {"spent": col("tokens")}, within=["stratum"]
    )
    boundary_blocks = running_totals.filter(
        "spent - tokens < left and left <= spent"
    ).selectExpr("stratum", "block", "left - (spent - tokens) as room")

    boundary_docs = docs_with_block.join(
        broadcast_if_small(materialize(boundary_blocks)), ["stratum", "block"]
    )
    key_totals = boundary_docs.groupBy("stratum", "block", "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    midpoint = (
        F.sum("tokens").over(Window.partitionBy("stratum").orderBy("draw"))
        - col("tokens") / 2
    )
    flagged_keys = key_totals.withColumn(
        "taken", when(midpoint <= col("room"), col("draw"))
    )
    # A null `draw` sorts first, so it excludes the entire boundary block.
    cutoff = struct(F.max("block").alias("block"), F.max("taken").alias("draw"))
    return flagged_keys.groupBy("stratum").agg(cutoff.alias("cut_off"))
