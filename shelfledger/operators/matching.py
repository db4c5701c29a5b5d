"""FIFO allocation of supply to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from shelfledger.operators.ordered import with_previous_non_null, with_running_totals


def allocate_fifo(
    balances: DataFrame,
    within: Sequence[str],
    party_col: str,
    balance_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Allocate units from parties with a positive balance (supply) to those with a negative one (demand).

    In each `within` group, both sides are sorted by `order_by`, and the i-th supply unit is matched to
    the i-th demand unit until either side is exhausted. Returns the `within` columns, `giver`,
    `receiver` and `units`.

    Each party covers an interval of its side's cumulative units. Every transfer begins at the start of
    an interval, so a single sweep over the interval starts finds them all without a pairwise join.
    """
    quantity = F.abs(balance_col)
    cumulative = with_running_totals(
        balances.filter(col(balance_col) != 0).withColumn(
            "_gives", col(balance_col) > 0
        ),
        order_by,
        {"_end": quantity},
        within=[*within, "_gives"],
    )
    is_supply = col("_gives")
    start = col("_start")
    current_interval = col("_own")
    intervals = cumulative.select(
        *within,
        is_supply,
        (col("_end") - quantity).alias("_start"),
        struct(party_col, "_end").alias("_own"),
    )
    candidates = with_previous_non_null(
        intervals,
        [start, is_supply],
        {
            "_giver": when(is_supply, current_interval),
            "_receiver": when(~is_supply, current_interval),
        },
        within,
    )
    supply = when(is_supply, current_interval).otherwise(col("_giver"))
    demand = when(~is_supply, current_interval).otherwise(col("_receiver"))
    return candidates.filter(
        (supply["_end"] > start) & (demand["_end"] > start)
    ).select(
        *within,
        supply[party_col].alias("giver"),
        demand[party_col].alias("receiver"),
        (least(supply["_end"], demand["_end"]) - start).alias("units"),
    )
