"""Demand models: exponential smoothing, regression forecasting and price elasticity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    log,
    map_from_entries,
    max_by,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    struct,
    when,
)

from shelfledger.analytics.inventory import STORE_BRAND_KEYS
from shelfledger.functions.numbers import sum_units
from shelfledger.models.linear import fit_linear
from shelfledger.runtime import materialize
from shelfledger.warehouse.star import StarSchema

# The forecast buckets history into periods as long as its horizon. Its features are the mean sales over
# the last 1, 3 and 12 periods and over all periods. It trains on every period up to the cutoff.
_WINDOW_MULTIPLIERS = (1, 3, 12)


def estimate_smoothed_demand(sales: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate intermittent daily demand per store and brand using Croston's method.

    Demand sizes and the intervals between sales are smoothed separately. The recurrence is unrolled
    into a weighted sum to avoid iterating over the history row by row.
    """
    history_window = Window.partitionBy(*STORE_BRAND_KEYS).orderBy("sale_date")
    row_num = col("place")
    # The second sale initializes the recurrence, so its coefficient is 1 rather than `alpha`.
    weight = when(row_num == 2, 1.0).when(row_num > 2, alpha) * F.pow(
        lit(1 - alpha), col("days") - row_num
    )
    return (
        sales.filter("day_qty > 0")
        .dropna(subset=STORE_BRAND_KEYS)
        .groupBy(*STORE_BRAND_KEYS, "sale_date")
        .agg(F.sum("day_qty").alias("size"))
        .withColumns(
            {
                "gap": datediff("sale_date", lag("sale_date").over(history_window)),
                "place": row_number().over(history_window),
                "days": count("*").over(Window.partitionBy(*STORE_BRAND_KEYS)),
            }
        )
        .filter("days >= 2")
        .groupBy(*STORE_BRAND_KEYS)
        .agg(
            count("*").alias("selling_days"),
            F.sum(weight * col("size")).alias("demand_size"),
            F.sum(weight * col("gap")).alias("demand_gap"),
            (F.sum(weight * col("size")) / F.sum(weight * col("gap"))).alias(
                "daily_rate"
            ),
            F.max("sale_date").alias("last_sale_date"),
        )
    )


def forecast_demand(
    sales: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast units per store and brand for the `horizon_days` after `cutoff`, using only data up to it.

    A linear regression combines short- and long-term moving averages. Sales are small counts, so the
    forecast is the Poisson median for the predicted mean, which minimizes absolute error.
    `actual_qty` and the naive `baseline_qty` (the previous period) are included for evaluation.
    """
    # Period 0 ends on the cutoff, period 1 precedes it, and period -1 is the forecast period.
    period = col("period")
    sales_history = (
        sales.dropna(subset=STORE_BRAND_KEYS)
        .groupBy(
            *STORE_BRAND_KEYS,
            floor(datediff(lit(cutoff), "sale_date") / horizon_days).alias("period"),
        )
        .agg(sum_units("day_qty").alias("qty"))
        .groupBy(*STORE_BRAND_KEYS)
        .agg(
            map_from_entries(collect_list(struct(period, "qty"))).alias("sold"),
            F.max(period).alias("first"),
        )
        .filter("first >= 0")
    )
    # Average only over earlier periods to avoid leakage, going back no further than the pair's first period.
    period_window = Window.partitionBy(*STORE_BRAND_KEYS).orderBy(period.desc())
    frame_starts = {
        **{f"mean_of_{span}": -span for span in _WINDOW_MULTIPLIERS},
        "mean_of_all": Window.unboundedPreceding,
    }
    features = {
        name: avg("label").over(period_window.rowsBetween(start, -1))
        for name, start in frame_starts.items()
    }
    examples = materialize(
        sales_history.withColumn("period", explode(sequence(lit(-1), "first")))
        .select(
            *STORE_BRAND_KEYS, period, expr("zeroifnull(sold[period])").alias("label")
        )
        .withColumns({**features, "baseline_qty": lag("label").over(period_window)})
        .dropna()
    )
    predicted_mean = fit_linear(
        examples.filter(period >= 0), list(features), untrained=col("mean_of_all")
    )
    # The Poisson median is within 1 of mean + 1/3, and is 0 when the mean is below ln 2.
    median = when(
        predicted_mean > log(lit(2.0)), floor(predicted_mean + 1 / 3)
    ).otherwise(0)
    forecast = median.cast("double").alias("forecast_qty")
    return examples.filter(period == -1).select(
        *STORE_BRAND_KEYS, forecast, col("label").alias("actual_qty"), "baseline_qty"
    )


def estimate_price_elasticity(
    star: StarSchema, min_days: int = 30, min_spread_percent: int = 1
) -> DataFrame:
    """Estimate each brand's price elasticity by regressing log daily units on log average price.

    A brand needs at least `min_days` selling days and a price spread above `min_spread_percent`.
    """
    daily_sales = star.with_brand(
        star.sales.filter("day_qty > 0 and day_revenue > 0")
        .groupBy("brand_id", "sale_date")
        .agg(F.sum("day_qty").alias("qty"), F.sum("day_revenue").alias("revenue"))
        .withColumn("price", col("revenue").cast("double") / col("qty"))
    )
    log_qty, log_price = log("qty"), log("price")
    qty_varies = F.max("qty") > F.min("qty")
    return (
        daily_sales.groupBy("brand")
        .agg(
            count("*").alias("days"),
            when(qty_varies, regr_slope(log_qty, log_price))
            .otherwise(0.0)
            .alias("elasticity"),
            when(qty_varies, regr_intercept(log_qty, log_price))
            .otherwise(F.max(log_qty))
            .alias("intercept"),
            when(qty_varies, regr_r2(log_qty, log_price)).alias("r_squared"),
            max_by(struct("revenue", "qty"), "price").alias("dearest"),
            min_by(struct("revenue", "qty"), "price").alias("cheapest"),
        )
        .filter(col("days") >= min_days)
        # Cross-multiply to avoid rounding errors when the spread is exactly at the threshold.
        .filter(
            f"dearest.revenue * cheapest.qty * 100 > cheapest.revenue * dearest.qty * {100 + min_spread_percent}"
        )
        .drop("dearest", "cheapest")
    )
