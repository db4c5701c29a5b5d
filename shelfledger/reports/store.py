"""Store reports: daily and month-to-date (MTD) revenue by store and brand, and top store rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from shelfledger.functions.dates import Periods, explode_date_range
from shelfledger.functions.display import money_label
from shelfledger.functions.numbers import sum_money, whole_units
from shelfledger.operators.grouping import union_all
from shelfledger.operators.ordered import with_row_number
from shelfledger.reports.layout import TOP_STORE_COUNT, TOTAL_ROW_LABEL
from shelfledger.runtime import materialize
from shelfledger.schemas import MONEY_SUM_TYPE
from shelfledger.warehouse.star import StarSchema

# Maximum brand count for broadcasting the per-date brand lists. Above this, use a shuffle join.
MAX_BROADCAST_BRANDS = 1_000


def build_store_report_pivot(star: StarSchema, sales_date: date) -> DataFrame:
    """Return one row per store with MTD sales plus a total row, or no rows if there are no MTD sales.

    `brands` lists the brands with sales in descending revenue order. `day_revs` and `mtd_revs` are
    aligned with that list, with 0 where a store has no sales for a brand.
    """
    periods = Periods(sales_date)
    date_col = col("sale_date")
    brand_metrics = (
        star.with_brand(star.sales.filter(periods.in_month_to_date(date_col)))
        .groupBy("store_id", "brand")
        .agg(
            sum_money("day_revenue", periods.is_day(date_col)).alias("day_rev"),
            sum_money("day_revenue").alias("mtd_rev"),
        )
    )
    brand_metrics = brand_metrics.withColumn("report_date", periods.report_date)
    stores = materialize(
        star.with_store(
            _collect_brand_metrics(brand_metrics, "report_date", "store_id")
        )
    )
    totals = _build_total_rows(
        stores.select("report_date", inline("sold"))
        .groupBy("report_date", "brand")
        .agg(
            sum_money("day_rev").alias("day_rev"), sum_money("mtd_rev").alias("mtd_rev")
        )
    )
    return _build_dense_pivots(star, _rank_stores(stores, totals), totals).drop(
        "report_date"
    )


def store_pivot_history(star: StarSchema) -> DataFrame:
    """Build the store pivot for every calendar day in the sales history, keyed by `report_date`.

    A sale contributes to every later day of its month. To limit shuffle volume, stores are ranked on
    totals only, and brand metrics are shuffled once per month instead of once per day.
    """
    sales = star.with_brand(star.sales)
    last_date = star.latest_sales_date()
    stores = _expand_to_report_dates(
        star.with_store(_aggregate_daily_revenue(sales, "store_id")),
        ["store_id"],
        last_date,
    ).selectExpr(
        "report_date",
        "store_id",
        "id_store",
        "store_name",
        "day_rev as total_day_rev",
        "mtd_rev as total_mtd_rev",
    )
    totals = _build_total_rows(
        _expand_to_report_dates(
            _aggregate_daily_revenue(star.with_store(sales), "brand"),
            ["brand"],
            last_date,
        )
    )
    ranked_df = (
        _rank_stores(stores, totals)
        .withColumn("month", trunc("report_date", "month"))
        .join(
            _collect_store_months(sales, last_date).hint("merge"),
            ["store_id", "month"],
            "left",
        )
    )
    return _build_dense_pivots(
        star,
        ranked_df.withColumn(
            "sold", coalesce("sold", _brand_metrics_as_of(col("report_date")))
        ),
        totals,
    )


def build_store_report(star: StarSchema, sales_date: date) -> DataFrame:
    """Unpivot the store report to long format. Totals have a null `brand` or `id_store` and are positioned last."""

    def append_total(array_col: str, total: Column) -> Column:
        return concat(array_col, array(total)).alias(array_col)

    cells = arrays_zip(
        append_total("brands", lit(None)),
        append_total("day_revs", col("total_day_rev")),
        append_total("mtd_revs", col("total_mtd_rev")),
    )
    return (
        build_store_report_pivot(star, sales_date)
        .select(
            "position",
            "id_store",
            "store_name",
            posexplode(cells).alias("index", "cell"),
        )
        .selectExpr(
            "position as store_position",
            "index + 1 as brand_position",
            "id_store",
            "store_name",
            "cell.brands as brand",
            "cell.day_revs as day_rev",
            "cell.mtd_revs as mtd_rev",
        )
    )


def top_stores(
    star: StarSchema, sales_date: date, count: int = TOP_STORE_COUNT
) -> DataFrame:
    """Return the top `count` stores by MTD revenue. `position` orders them from lowest to highest revenue."""
    sales = star.with_brand(
        star.sales.filter(Periods(sales_date).in_month_to_date(col("sale_date")))
    )
    stores = star.with_store(
        sales.groupBy("store_id").agg(sum_money("day_revenue").alias("mtd_rev"))
    )
    rank_window = Window.orderBy(*_store_rank_order("mtd_rev"))
    remaining_rows_window = rank_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        stores.orderBy(*_store_rank_order("mtd_rev"))
        .limit(count)
        .select(
            "id_store",
            "store_name",
            whole_units("mtd_rev").alias("mtd_revenue"),
            money_label(whole_units("mtd_rev")).alias("label"),
            row_number().over(rank_window).alias("store_rank"),
            F.count("*").over(remaining_rows_window).cast("int").alias("position"),
        )
    )


def top_stores_history(star: StarSchema, count: int = TOP_STORE_COUNT) -> DataFrame:
    """Return the top stores for every calendar day in the sales history, with their previous day's rank.

    Spark limits each task to `count` stores per date before the shuffle for the ranking window.
    """
    revenue = sum_money("day_revenue").alias("day_rev")
    daily_df = materialize(
        star.with_store(
            star.with_brand(star.sales).groupBy("store_id", "sale_date").agg(revenue)
        )
    )
    rank_window = Window.partitionBy("report_date").orderBy(
        *_store_rank_order("mtd_rev")
    )
    top_stores_df = (
        _expand_to_report_dates(
            daily_df, ["store_id"], daily_df.agg(F.max("sale_date")).scalar()
        )
        .select(
            "report_date",
            "id_store",
            "store_name",
            "mtd_rev",
            row_number().over(rank_window).alias("store_rank"),
        )
        .filter(col("store_rank") <= count)
    )
    store_window = Window.partitionBy("id_store").orderBy("report_date")
    ranked_previous_day = (
        lag("report_date").over(store_window) == col("report_date") - 1
    )
    return top_stores_df.withColumn(
        "previous_rank", when(ranked_previous_day, lag("store_rank").over(store_window))
    )


def _store_rank_order(revenue: str) -> list[Column | str]:
    return [desc(revenue), "store_name", "id_store"]


def _aggregate_daily_revenue(sales: DataFrame, *key: str) -> DataFrame:
    return sales.groupBy(*key, "sale_date").agg(
        sum_money("day_revenue").alias("day_rev")
    )


def _build_mtd_intervals(
    days: DataFrame, key: list[str], last_date: Column
) -> DataFrame:
    """Add the running total `mtd_rev` and its inclusive end date `until` to each key's daily revenue.

    An interval ends at the earliest of the day before the key's next sale, month end and `last_date`.
    """
    month_window = Window.partitionBy(*key, trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    end_date = least(
        lead("sale_date").over(month_window) - 1, last_day("sale_date"), last_date
    )
    return days.withColumns(
        {
            "mtd_rev": F.sum("day_rev").over(month_window).cast(MONEY_SUM_TYPE),
            "until": end_date,
        }
    )


def _expand_to_report_dates(
    days: DataFrame, key: list[str], last_date: Column
) -> DataFrame:
    """Expand daily revenue to one row per key and `report_date`, forward-filling `mtd_rev` and zero-filling `day_rev`."""
    return (
        _build_mtd_intervals(days, key, last_date)
        .withColumn("report_date", explode_date_range("sale_date", "until"))
        .withColumn("day_rev", expr("if(report_date = sale_date, day_rev, 0)"))
    )


def _collect_store_months(sales: DataFrame, last_date: Column) -> DataFrame:
    """Collect MTD intervals (at most one per brand and day) into `spells` per store and `month`, in a single shuffle."""
    key = ["store_id", "month"]
    store_sales = (
        sales.filter("store_id is not null")
        .withColumn("month", trunc("sale_date", "month"))
        .repartition(*key)
    )
    intervals = _build_mtd_intervals(
        _aggregate_daily_revenue(store_sales, *key, "brand"), [*key, "brand"], last_date
    )
    interval = struct("brand", "day_rev", "mtd_rev", "sale_date", "until")
    return intervals.groupBy(*key).agg(collect_list(interval).alias("spells"))


def _brand_metrics_as_of(day: Column) -> Column:
    """Return a store's brand metrics as of `day`, from that month's intervals in `spells`."""

    def to_metrics(interval: Column) -> Column:
        day_rev = when(interval["sale_date"] == day, interval["day_rev"]).otherwise(0)
        return struct(
            interval["brand"].alias("brand"),
            day_rev.alias("day_rev"),
            interval["mtd_rev"].alias("mtd_rev"),
        )

    return transform(
        F.filter(
            "spells",
            lambda interval: day.between(interval["sale_date"], interval["until"]),
        ),
        to_metrics,
    )


def _build_total_rows(brand_totals: DataFrame) -> DataFrame:
    """Build the total row for each report date from the per-brand `day_rev` and `mtd_rev`."""
    return materialize(
        _collect_brand_metrics(brand_totals, "report_date").withColumn(
            "store_name", lit(TOTAL_ROW_LABEL)
        )
    )


def _rank_stores(stores: DataFrame, totals: DataFrame) -> DataFrame:
    combined_df = union_all([stores, totals]).withColumn("is_total", isnull("id_store"))
    return with_row_number(
        combined_df,
        ["is_total", *_store_rank_order("total_mtd_rev")],
        "position",
        within=["report_date"],
    )


def _build_dense_pivots(
    star: StarSchema, ranked_df: DataFrame, totals: DataFrame
) -> DataFrame:
    """Convert the sparse brand metrics in `sold` to dense pivot arrays, filling missing brands with zero."""
    sort_keys = transform(
        "sold",
        lambda metrics: struct(-metrics["mtd_rev"], metrics["brand"].alias("brand")),
    )
    brand_lists = totals.select(
        "report_date", sort_array(sort_keys)["brand"].alias("brands")
    )
    if star.brands.count() <= MAX_BROADCAST_BRANDS:
        brand_lists = broadcast(brand_lists)

    def build_metric_array(metric: str) -> Column:
        return transform(
            col("in_order")[metric],
            lambda amount: coalesce(amount, lit(0).cast(MONEY_SUM_TYPE)),
        )

    return (
        ranked_df.withColumn("sold", map_from_arrays("sold.brand", "sold"))
        .join(brand_lists, "report_date")
        .withColumn("in_order", transform("brands", lambda brand: col("sold")[brand]))
        .select(
            "report_date",
            col("position").cast("int"),
            "id_store",
            "store_name",
            "is_total",
            "brands",
            build_metric_array("day_rev").alias("day_revs"),
            build_metric_array("mtd_rev").alias("mtd_revs"),
            "total_day_rev",
            "total_mtd_rev",
        )
    )


def _collect_brand_metrics(brand_metrics: DataFrame, *key: str) -> DataFrame:
    """Aggregate to one row per key, with revenue totals and a `sold` array of at most one entry per brand."""
    return brand_metrics.groupBy(*key).agg(
        collect_list(struct("brand", "day_rev", "mtd_rev")).alias("sold"),
        sum_money("day_rev").alias("total_day_rev"),
        sum_money("mtd_rev").alias("total_mtd_rev"),
    )
