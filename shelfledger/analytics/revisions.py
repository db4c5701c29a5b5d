"""Report reliability checks: reconciliation, restatements and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    struct,
    trunc,
    zeroifnull,
)

from shelfledger.extracts.batch import ValidatedBatch
from shelfledger.functions.dates import Periods
from shelfledger.functions.numbers import sum_money, sum_units
from shelfledger.schemas import SALES
from shelfledger.warehouse.star import StarSchema


def report_reconciliation(star: StarSchema, sales_date: date) -> DataFrame:
    """Reconcile each brand's stored month-to-date revenue against the brand and store reports.

    The store report excludes facts with an unknown store, so its totals can be lower than the brand
    report's. Facts with an unknown brand are excluded from both and appear here with a null `brand`.
    """
    store_brand_totals = (
        star.sales.filter(Periods(sales_date).in_month_to_date(col("sale_date")))
        .groupBy("store_id", "brand_id")
        .agg(F.sum("day_revenue").alias("revenue"), count("*").alias("facts"))
    )
    has_brand = col("brand").isNotNull()
    has_store = col("id_store").isNotNull()
    return (
        star.with_names(store_brand_totals, "left")
        .groupBy("brand")
        .agg(
            sum_money("revenue").alias("stored_rev"),
            sum_money("revenue", has_brand).alias("brand_report_rev"),
            sum_money("revenue", has_brand & has_store).alias("store_report_rev"),
            sum_units("facts", ~has_store).alias("facts_without_store"),
        )
    )


def find_restatements(star: StarSchema, batch: ValidatedBatch) -> DataFrame:
    """Summarize, per month and brand, the facts `batch` adds or changes up to the latest loaded sales date.

    Reports saved for `first_date` or later become stale once the batch is loaded.
    """
    late_rows = batch.latest_rows(SALES).filter(
        col("sale_date") <= star.latest_sales_date()
    )
    existing_facts = star.named_sales_on_dates_of(batch.rows[SALES]).select(
        *SALES.key, struct(*SALES.measures).alias("old")
    )
    is_added = isnull("old")
    qty_change, revenue_change = (
        col(measure) - zeroifnull(f"old.{measure}") for measure in SALES.measures
    )
    return (
        late_rows.join(existing_facts, SALES.key, "left")
        .filter(is_added | (qty_change != 0) | (revenue_change != 0))
        .groupBy(trunc("sale_date", "month").alias("month_start"), "brand")
        .agg(
            F.min("sale_date").alias("first_date"),
            count_if(is_added).alias("added_facts"),
            count_if(~is_added).alias("changed_facts"),
            sum_units(qty_change).alias("qty_change"),
            sum_money(revenue_change).alias("revenue_change"),
        )
    )


def compute_arrival_delays(star: StarSchema, batch: ValidatedBatch) -> DataFrame:
    """Count store-days per uploader and first-arrival delay (`delay_days`), with the cumulative share.

    This shows how long a daily report should wait to be, say, 99% complete. Store-days already in
    `star` arrived earlier, so new uploads of them are treated as corrections and excluded.
    """
    store_day_keys = ["sale_date", "id_store"]
    existing_store_days = star.with_store(
        star.sales_on_dates_of(batch.rows[SALES])
    ).select(*store_day_keys)
    first_upload = F.min(struct("uploaded_at", "upload_id", "uploaded_by")).alias(
        "first"
    )
    delays = (
        batch.rows[SALES]
        .groupBy(*store_day_keys)
        .agg(first_upload)
        .join(existing_store_days, store_day_keys, "left_anti")
        .groupBy(
            "first.uploaded_by",
            datediff("first.uploaded_at", "sale_date").alias("delay_days"),
        )
        .agg(count("*").alias("store_days"))
    )
    # Each uploader has one row per distinct delay, so the window partition is bounded by the date range.
    uploader_window = Window.partitionBy("uploaded_by")
    cumulative_share = F.sum("store_days").over(
        uploader_window.orderBy("delay_days")
    ) / F.sum("store_days").over(uploader_window)
    return delays.withColumn("share_arrived", cumulative_share)
