"""Sales analytics over time and across stores.

Window functions run over rows pre-aggregated to daily or monthly grain, so partition size depends
on the date range rather than on a store's sales volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    trunc,
    when,
    zeroifnull,
)

from shelfledger.functions.dates import Periods, explode_date_range
from shelfledger.functions.numbers import growth_rate, safe_divide, sum_money, sum_units
from shelfledger.operators.lookup import join_aggregate
from shelfledger.operators.ordered import with_running_totals
from shelfledger.runtime import materialize
from shelfledger.warehouse.star import StarSchema


def build_monthly_rollup(star: StarSchema) -> DataFrame:
    """Aggregate monthly sales by store and brand, with all subtotals, revenue share and prior-month revenue."""
    # Encode days of the month as a bitmask, so distinct days roll up with bitwise OR instead of a distinct count.
    day_bit = expr("shiftleft(1L, dayofmonth(sale_date))")
    monthly_sales = star.sales.groupBy(
        trunc("sale_date", "month").alias("month_start"), "store_id", "brand_id"
    ).agg(
        F.sum("day_qty").alias("qty"),
        F.sum("day_revenue").alias("revenue"),
        bit_or(day_bit).alias("days"),
    )
    grains = {
        "store_brand": ["id_store", "brand"],
        "store": ["id_store"],
        "brand": ["brand"],
        "all": [],
    }
    rollup = materialize(
        star.with_names(monthly_sales)
        .groupingSets(
            [["month_start", *key] for key in grains.values()],
            "month_start",
            "id_store",
            "brand",
        )
        .agg(
            get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
            sum_units("qty").alias("qty"),
            sum_money("revenue").alias("revenue"),
            bit_count(bit_or("days")).cast("bigint").alias("selling_days"),
        )
    )
    # Small enough to broadcast: one row per month.
    month_totals = broadcast(
        rollup.filter("grain = 'all'").selectExpr(
            "month_start", "revenue as month_revenue"
        )
    )
    store_brand_window = Window.partitionBy("id_store", "brand").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(store_brand_window) == add_months(
        "month_start", -1
    )
    return rollup.join(month_totals, "month_start").select(
        "month_start",
        "grain",
        "id_store",
        "brand",
        "qty",
        "revenue",
        "selling_days",
        safe_divide(col("revenue"), col("month_revenue")).alias("revenue_share"),
        zeroifnull(
            when(is_consecutive_month, lag("revenue").over(store_brand_window))
        ).alias("previous_revenue"),
    )


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute 7-day, 28-day and month-to-date revenue for every calendar day in each store's history."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    month_window = Window.partitionBy("store_id", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    gap_filled = (
        _aggregate_daily_store_revenue(sales)
        .withColumn(
            "until",
            coalesce(lead("sale_date").over(store_window) - 1, col("sale_date")),
        )
        .select(
            "store_id",
            "sale_date",
            "day_rev",
            explode_date_range("sale_date", "until").alias("day"),
        )
        .selectExpr(
            "store_id", "day as sale_date", "if(day = sale_date, day_rev, 0) as day_rev"
        )
    )

    def sum_trailing_revenue(days: int) -> Column:
        return col("to_date") - zeroifnull(lag("to_date", days).over(store_window))

    return (
        gap_filled.withColumn("to_date", F.sum("day_rev").over(store_window))
        .withColumns(
            {"rev_7d": sum_trailing_revenue(7), "rev_28d": sum_trailing_revenue(28)}
        )
        .withColumn("mtd_rev", F.sum("day_rev").over(month_window))
        .drop("to_date")
    )


def compute_same_store_growth(star: StarSchema, sales_date: date) -> DataFrame:
    """Compute same-store growth per brand, plus revenue from stores selling in only the current or prior period."""
    periods = Periods(sales_date)
    day = col("sale_date")
    is_current = periods.in_month_to_date(day)
    store_brand_totals = (
        star.sales.filter(periods.covers(day))
        .groupBy("store_id", "brand_id")
        .agg(
            sum_money("day_revenue", is_current).alias("mtd_rev"),
            sum_money("day_revenue", ~is_current).alias("sp_rev"),
            bool_or(is_current).alias("sells_now"),
            bool_or(~is_current).alias("sold_before"),
        )
    )
    store_window = Window.partitionBy("store_id")
    has_current_sales = col("sells_now")
    has_prior_sales = col("sold_before")
    is_comparable = has_current_sales & has_prior_sales
    return (
        star.with_names(store_brand_totals)
        .withColumns(
            {
                "sells_now": bool_or(has_current_sales).over(store_window),
                "sold_before": bool_or(has_prior_sales).over(store_window),
            }
        )
        .groupBy("brand")
        .agg(
            count_if(is_comparable).alias("comparable_stores"),
            sum_money("mtd_rev", is_comparable).alias("comparable_mtd_rev"),
            sum_money("sp_rev", is_comparable).alias("comparable_sp_rev"),
            sum_money("mtd_rev", ~has_prior_sales).alias("gained_rev"),
            sum_money("sp_rev", ~has_current_sales).alias("lost_rev"),
        )
        .withColumn(
            "comparable_growth",
            growth_rate(col("comparable_mtd_rev"), col("comparable_sp_rev")),
        )
    )


def assign_abc_classes(
    sales: DataFrame, sales_date: date, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each brand's stores by month-to-date revenue and classify by the combined share of higher-ranked stores."""
    store_revenue = materialize(
        sales.dropna(subset=["store_id", "brand_id"])
        .filter(Periods(sales_date).in_month_to_date(col("sale_date")))
        .groupBy("brand_id", "store_id")
        .agg(sum_money("day_revenue").alias("mtd_rev"))
        .filter("mtd_rev > 0")
    )
    ranked = with_running_totals(
        store_revenue,
        [desc("mtd_rev"), "store_id"],
        {"store_rank": lit(1), "so_far": col("mtd_rev")},
        ["brand_id"],
    )
    brand_totals = store_revenue.groupBy("brand_id").agg(
        F.sum("mtd_rev").alias("total")
    )
    preceding_rev_x100 = (col("so_far") - col("mtd_rev")) * 100
    total = col("total")
    return join_aggregate(ranked, brand_totals, "brand_id").select(
        "brand_id",
        "store_id",
        "mtd_rev",
        col("store_rank").cast("int"),
        safe_divide(col("so_far"), total).alias("cumulative_share"),
        when(preceding_rev_x100 < total * a_percent, "A")
        .when(preceding_rev_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_sales_gaps(star: StarSchema, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` days after a store's first sale, indicating a missing upload or a closure."""
    store_days = materialize(star.sales.select("store_id", "sale_date").distinct())
    next_sale = lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    gaps = store_days.select(
        "store_id",
        (col("sale_date") + 1).alias("gap_start"),
        coalesce(next_sale - 1, store_days.agg(F.max("sale_date")).scalar()).alias(
            "gap_end"
        ),
        next_sale.isNull().alias("ongoing"),
    ).withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
    return star.with_store(gaps.filter(col("gap_days") >= min_days)).select(
        "id_store", "store_name", "gap_start", "gap_end", "gap_days", "ongoing"
    )


def detect_revenue_anomalies(
    sales: DataFrame, mad_threshold: int = 6, min_days: int = 14
) -> DataFrame:
    """Find days whose revenue is more than `mad_threshold` median absolute deviations from the store's median.

    Uses lower medians, so every figure is an exact observed amount with no interpolation.
    """
    deviation = F.abs(col("day_rev") - col("median_rev"))
    store_days = _with_lower_median(
        _aggregate_daily_store_revenue(sales), col("day_rev"), "median_rev"
    )
    return (
        _with_lower_median(
            store_days.filter(col("days") >= min_days), deviation, "spread"
        )
        .filter((col("spread") > 0) & (deviation > col("spread") * mad_threshold))
        .select("store_id", "sale_date", "day_rev", "median_rev", "spread")
        .withColumn(
            "direction",
            when(col("day_rev") > col("median_rev"), "high").otherwise("low"),
        )
    )


def _aggregate_daily_store_revenue(sales: DataFrame) -> DataFrame:
    store_sales = sales.filter("store_id is not null")
    return store_sales.groupBy("store_id", "sale_date").agg(
        sum_money("day_revenue").alias("day_rev")
    )


def _with_lower_median(store_days: DataFrame, value: Column, name: str) -> DataFrame:
    """Add each store's day count as `days` and its lower median of `value` as column `name`."""
    store_window = Window.partitionBy("store_id")
    row_number = F.row_number().over(store_window.orderBy(value))
    ranked = store_days.withColumns(
        {"place": row_number, "days": count("*").over(store_window)}
    )
    return ranked.withColumn(
        name, F.max(when(expr("place = (days + 1) div 2"), value)).over(store_window)
    )
