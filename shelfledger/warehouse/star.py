"""The reporting star schema: sales and stock facts with store and brand dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    datediff,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from shelfledger.functions.dates import Periods
from shelfledger.operators.lookup import join_lookup
from shelfledger.schemas import SALES, MONEY_TYPE, Feed


@dataclass(frozen=True)
class StarSchema:
    """Fact tables and the dimensions they reference by surrogate key.

    `store_id` is a store's surrogate key and `id_store` is its natural key in the source files.

    A store has at most one fact per date and brand, so a regular join is sufficient. A brand's facts grow
    with the number of stores, so to avoid skew they are never shuffled by brand alone.
    """

    sales: DataFrame
    stock: DataFrame
    stores: DataFrame
    brands: DataFrame

    def with_brand(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `brand` by joining on `brand_id`. Unmatched rows are dropped unless `how` is 'left'."""
        brands_df = self.brands.withColumnRenamed("id", "brand_id")
        if "store_id" in df.columns:
            return join_lookup(df, brands_df, "brand_id", ["store_id"], how)
        return df.join(brands_df, "brand_id", how)

    def with_store(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `id_store` and the current `store_name` by joining on `store_id`. `how` works as in `with_brand`."""
        if how == "inner":
            return df.join(self.stores.withColumnRenamed("id", "store_id"), "store_id")
        # Null store ids never match, so they can be salted with a row hash to avoid skew.
        salted_key = coalesce("store_id", xxhash64(*df.columns))
        join_condition = (salted_key == col("_store_id")) & isnotnull("store_id")
        return df.join(
            self.stores.withColumnRenamed("id", "_store_id"), join_condition, how
        ).drop("_store_id")

    def with_names(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the columns of both dimensions."""
        return self.with_store(self.with_brand(df, how), how)

    def named_facts(self, feed: Feed) -> DataFrame:
        """Return a feed's fact table with natural keys in place of surrogate keys."""
        facts_df = self.sales if feed is SALES else self.stock
        return self.with_names(facts_df).select(
            *feed.key, *feed.measures, "uploaded_by", "uploaded_at"
        )

    def sales_on_dates_of(self, df: DataFrame) -> DataFrame:
        """Return the sales facts whose `sale_date` appears in `df`."""
        # Distinct dates are few enough to collect. Unlike a join, a literal IN list enables file pruning.
        dates = [
            day.isoformat() for (day,) in df.select("sale_date").distinct().collect()
        ]
        return self.sales.filter(
            col("sale_date").isin([expr(f"date'{day}'") for day in dates])
        )

    def named_sales_on_dates_of(self, df: DataFrame) -> DataFrame:
        """Return the natural key and measures of the sales facts whose `sale_date` appears in `df`."""
        return self.with_names(self.sales_on_dates_of(df)).select(
            *SALES.key, *SALES.measures
        )

    def sales_in_periods(self, sales_date: date) -> DataFrame:
        """Return the sales facts for the `sales_date` report, with dimension columns and a period label."""
        periods = Periods(sales_date)
        date_col = col("sale_date")
        return self.with_names(self.sales.filter(periods.covers(date_col))).select(
            col("id").alias("fact_id"),
            "sale_date",
            when(periods.in_month_to_date(date_col), "mtd")
            .otherwise("same_period")
            .alias("period_name"),
            periods.is_day(date_col).alias("is_day"),
            "id_store",
            "store_name",
            "brand",
            zeroifnull("day_qty").alias("day_qty"),
            zeroifnull("day_revenue").cast(MONEY_TYPE).alias("day_revenue"),
        )

    def has_snapshot(self, stock_date: date) -> bool:
        """Return whether any stock rows exist for exactly `stock_date`."""
        return not self.stock.filter(col("stock_date") == stock_date).isEmpty()

    def latest_sales_date(self) -> Column:
        """Return the latest sales date as a scalar subquery, which is null if there are no sales."""
        return self.sales.agg(F.max("sale_date")).scalar()

    def latest_dates(self, today: date) -> DataFrame:
        """Return a single row with the default report dates and the number of days stock lags behind sales."""
        sales_date = col("sales_date")
        return (
            self.stock.agg(collect_set("stock_date").alias("snapshot_dates"))
            .withColumn("sales_date", coalesce(self.latest_sales_date(), lit(today)))
            .withColumn("stock_date", coalesce(array_max("snapshot_dates"), sales_date))
            .select(
                sales_date,
                "stock_date",
                datediff(sales_date, "stock_date").alias("stock_lag_days"),
                array_contains("snapshot_dates", sales_date).alias("same_day_snapshot"),
            )
        )
