"""Inventory analytics: stock cover, stock movement, stockouts, idle stock and transfers.

As-of lookups and between-snapshot aggregations use windows over one timeline per store and
brand instead of range joins. A timeline has at most one row per date, so each window partition
is bounded by the date range.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    expr,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from shelfledger.functions.dates import Periods, explode_date_range
from shelfledger.functions.numbers import days_of_stock, sum_units
from shelfledger.operators.grouping import union_all
from shelfledger.operators.lookup import join_aggregate
from shelfledger.operators.matching import allocate_fifo
from shelfledger.runtime import materialize
from shelfledger.warehouse.star import StarSchema

STORE_BRAND_KEYS = ["store_id", "brand_id"]

_STOCK_LEVEL_COLUMNS = ["new_stock", "stock_volume"]


def build_timeline(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Aggregate sales and stock facts to one row per store, brand and `day`, dropping facts missing either id.

    `qty` is null on days with no sales row; `new_stock` and `stock_volume` are null on days with no
    stock row. A null measure on an existing row is treated as 0.
    """
    facts = union_all(
        [
            sales.selectExpr(
                *STORE_BRAND_KEYS, "sale_date as day", "day_qty as qty"
            ).fillna(0, ["qty"]),
            stock.selectExpr(
                *STORE_BRAND_KEYS, "stock_date as day", *_STOCK_LEVEL_COLUMNS
            ).fillna(0, _STOCK_LEVEL_COLUMNS),
        ]
    )
    sums = (F.sum(measure).alias(measure) for measure in ("qty", *_STOCK_LEVEL_COLUMNS))
    return (
        facts.dropna(subset=STORE_BRAND_KEYS)
        .groupBy(*STORE_BRAND_KEYS, "day")
        .agg(unix_date("day").alias("day_number"), *sums)
    )


def timeline_window() -> WindowSpec:
    """Return a window partitioned by store and brand and ordered by day, so range frames are measured in days."""
    return Window.partitionBy(*STORE_BRAND_KEYS).orderBy("day_number")


def cumulative_units_sold(offset_days: int) -> Column:
    """Return the running total of units sold per store and brand, through `offset_days` after the current row."""
    return zeroifnull(
        F.sum("qty").over(
            timeline_window().rangeBetween(Window.unboundedPreceding, offset_days)
        )
    )


def stock_cover_as_of(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Match each sales fact to the latest store-brand snapshot as of its date, and compute days of stock."""
    month_window = Window.partitionBy(*STORE_BRAND_KEYS, trunc("day", "month")).orderBy(
        "day"
    )
    snapshot_day = when(col("stock_volume").isNotNull(), col("day"))
    cover_days = days_of_stock(col("stock_volume"), col("mtd_qty"), dayofmonth("day"))
    return (
        build_timeline(sales, stock)
        .withColumns(
            {
                "stock_date": F.max(snapshot_day).over(timeline_window()),
                "stock_volume": last("stock_volume", ignorenulls=True).over(
                    timeline_window()
                ),
            }
        )
        .filter("qty is not null")
        .withColumn("mtd_qty", F.sum("qty").over(month_window))
        .select(
            col("day").alias("sale_date"),
            *STORE_BRAND_KEYS,
            "mtd_qty",
            "stock_date",
            "stock_volume",
            datediff("day", "stock_date").alias("age_days"),
            when(col("stock_date").isNotNull(), cover_days).alias("stock_day"),
        )
    )


def compute_stock_movement(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Infer receipts between consecutive snapshots from stock change and sales; negative values mean shrinkage."""
    return (
        build_timeline(sales, stock)
        .withColumn("sold_to_date", cumulative_units_sold(0))
        .filter("stock_volume is not null")
        .select(
            *STORE_BRAND_KEYS,
            lag("day").over(timeline_window()).alias("from_date"),
            col("day").alias("to_date"),
            lag("stock_volume").over(timeline_window()).alias("opening"),
            col("stock_volume").alias("closing"),
            (col("sold_to_date") - lag("sold_to_date").over(timeline_window())).alias(
                "sold"
            ),
        )
        .filter("from_date is not null")
        .withColumn("implied_receipts", expr("closing - opening + sold"))
    )


def find_stockout_periods(
    sales: DataFrame, stock: DataFrame, demand_days: int = 28
) -> DataFrame:
    """Find runs of snapshots with no new stock, with the restock date and units sold in the prior `demand_days`."""
    return (
        build_timeline(sales, stock)
        .withColumn(
            "prior_qty",
            cumulative_units_sold(-1) - cumulative_units_sold(-1 - demand_days),
        )
        .filter("new_stock is not null")
        # Gaps and islands: the running count of in-stock snapshots is constant within a stockout period.
        .withColumn("spell", count_if(col("new_stock") > 0).over(timeline_window()))
        .withColumn("next_day", lead("day").over(timeline_window()))
        .filter("new_stock <= 0")
        .groupBy(*STORE_BRAND_KEYS, "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("snapshots"),
            max_by("next_day", "day").alias("restocked_date"),
            min_by("prior_qty", "day").alias("prior_qty"),
        )
        .drop("spell")
    )


def find_idle_stock(
    star: StarSchema, stock_date: date, idle_days: int = 30
) -> DataFrame:
    """Find new stock in stores that haven't sold the brand in `idle_days`, with the count of stores that have."""
    sales = star.sales.filter((col("day_qty") > 0) & (col("sale_date") <= stock_date))
    last_sales = materialize(
        sales.groupBy(*STORE_BRAND_KEYS).agg(F.max("sale_date").alias("last_sale_date"))
    )
    is_recent = col("last_sale_date") > stock_date - timedelta(idle_days)
    selling_store_counts = (
        star.with_store(last_sales.filter(is_recent))
        .groupBy("brand_id")
        .agg(count("*").alias("sellers"))
    )
    idle_stock = (
        star.stock.filter((col("stock_date") == stock_date) & (col("new_stock") > 0))
        .join(last_sales, STORE_BRAND_KEYS, "left")
        .filter(isnull("last_sale_date") | ~is_recent)
    )
    return join_aggregate(
        star.with_names(idle_stock), selling_store_counts, "brand_id", "left"
    ).select(
        "id_store",
        "store_name",
        "brand",
        "new_stock",
        "last_sale_date",
        datediff(lit(stock_date), "last_sale_date").alias("idle_days"),
        zeroifnull("sellers").alias("selling_stores"),
    )


def plan_stock_transfers(
    sales: DataFrame,
    stock: DataFrame,
    sales_date: date,
    stock_date: date,
    cover_days: int = 14,
) -> DataFrame:
    """Plan transfers of new stock per brand, matching the largest surpluses to the largest shortfalls.

    A store's target stock is `cover_days` of demand at its month-to-date sales rate. Stock below the target
    is a shortfall; stock above both the target and its month-to-date units sold is a surplus.
    """
    facts = union_all(
        [
            sales.filter(Periods(sales_date).in_month_to_date(col("sale_date"))).select(
                *STORE_BRAND_KEYS, "day_qty"
            ),
            stock.filter(col("stock_date") == stock_date).select(
                *STORE_BRAND_KEYS, "new_stock"
            ),
        ]
    )
    on_hand = col("held")
    target_stock = expr(
        f"({cover_days} * sold + {sales_date.day - 1}) div {sales_date.day}"
    )
    reserve = greatest("sold", target_stock)
    balances = (
        facts.dropna(subset=STORE_BRAND_KEYS)
        .groupBy(*STORE_BRAND_KEYS)
        .agg(
            greatest(sum_units("new_stock"), lit(0)).alias("held"),
            greatest(sum_units("day_qty"), lit(0)).alias("sold"),
        )
        .select(
            *STORE_BRAND_KEYS,
            when(on_hand > reserve, on_hand - reserve)
            .when(on_hand < target_stock, on_hand - target_stock)
            .alias("balance"),
        )
    )
    transfers = allocate_fifo(
        balances,
        ["brand_id"],
        "store_id",
        "balance",
        [F.abs("balance").desc(), "store_id"],
    )
    return transfers.withColumnsRenamed(
        {"giver": "from_store_id", "receiver": "to_store_id"}
    )


def build_snapshot_calendar(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Build a daily calendar of snapshot availability, store coverage and the latest snapshot as of each day."""
    facts = union_all(
        [
            sales.selectExpr(
                "sale_date as report_date",
                "store_id",
                "true as sells",
                "false as stocks",
            ),
            stock.selectExpr(
                "stock_date as report_date",
                "store_id",
                "false as sells",
                "true as stocks",
            ),
        ]
    )
    count_conditions = {
        "selling_stores": "sells",
        "stocked_stores": "stocks",
        "stores_without_stock": "sells and not stocks",
    }
    daily_coverage = materialize(
        facts.groupBy("report_date", "store_id")
        .agg(bool_or("sells").alias("sells"), bool_or("stocks").alias("stocks"))
        .groupBy("report_date")
        .agg(
            bool_or("sells").alias("has_sales"),
            bool_or("stocks").alias("has_snapshot"),
            *(
                count_if(expr(f"store_id is not null and {condition}")).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    calendar = daily_coverage.select(
        explode_date_range(F.min("report_date"), F.max("report_date")).alias(
            "report_date"
        )
    )
    last_snapshot = F.max(when(col("has_snapshot"), col("report_date"))).over(
        Window.orderBy("report_date")
    )
    return (
        calendar.join(daily_coverage, "report_date", "left")
        .fillna(
            {
                "has_sales": False,
                "has_snapshot": False,
                **dict.fromkeys(count_conditions, 0),
            }
        )
        .select(
            "report_date",
            "has_sales",
            "has_snapshot",
            last_snapshot.alias("last_snapshot_date"),
            *count_conditions,
        )
    )
