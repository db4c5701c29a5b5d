"""Stockout risk prediction for new stock, per store and brand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, log1p, zeroifnull

from shelfledger.analytics.inventory import (
    STORE_BRAND_KEYS,
    timeline_window,
    cumulative_units_sold,
    build_timeline,
)
from shelfledger.models.linear import fit_logistic
from shelfledger.runtime import materialize


def predict_stockouts(
    sales: DataFrame, stock: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the `risk` that each store-brand pair with new stock on `cutoff` has none `horizon_days` later.

    Every earlier snapshot whose outcome was known by the cutoff is a training example. Data after
    the cutoff is used only to populate `ran_out` for evaluation.
    """
    window = timeline_window()
    on_hand = col("new_stock")

    def trailing_units_sold(days: int) -> Column:
        return greatest(cumulative_units_sold(0) - cumulative_units_sold(-days), lit(0))

    features = {
        "log_held": log(on_hand),
        "log_sold_lately": log1p(trailing_units_sold(horizon_days)),
        "log_sold_usually": log1p(trailing_units_sold(8 * horizon_days)),
        "log_usually_held": log1p(greatest(avg(on_hand).over(window), lit(0))),
        "share_out": avg((on_hand <= 0).cast("int")).over(window),
    }
    label = F.max(on_hand).over(window.rangeBetween(horizon_days, horizon_days)) <= 0
    history = build_timeline(
        sales.filter(col("sale_date") <= cutoff),
        stock.filter(col("stock_date") <= cutoff),
    )
    in_stock = materialize(
        history.withColumns({**features, "label": label})
        .filter(on_hand > 0)
        .drop("qty", "stock_volume")
    )
    risk = fit_logistic(in_stock.filter("label is not null"), list(features))

    actuals = (
        stock.filter(col("stock_date") == cutoff + timedelta(horizon_days))
        .groupBy(*STORE_BRAND_KEYS)
        .agg((F.sum(zeroifnull(on_hand)) <= 0).alias("ran_out"))
    )
    return (
        in_stock.filter(col("day") == cutoff)
        .select(*STORE_BRAND_KEYS, on_hand, risk.alias("risk"))
        .join(actuals, STORE_BRAND_KEYS, "left")
    )
