"""Reports built from the raw uploads because they need a finer grain than the warehouse stores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    ifnull,
    lit,
    trunc,
    try_sum,
    when,
)

from shelfledger.extracts.batch import ValidatedBatch, UploadBatch
from shelfledger.extracts.cleaning import (
    clean_sales_lines,
    clean_stock_lines,
    parse_sales_lines,
)
from shelfledger.extracts.preparation import UPLOAD_ORDER, filter_accepted_uploads
from shelfledger.functions.dates import Periods
from shelfledger.functions.numbers import (
    days_of_stock,
    growth_rate,
    safe_divide,
    sum_money,
    sum_units,
)
from shelfledger.functions.text import normalize_category
from shelfledger.operators.grouping import get_latest_per_key, union_all
from shelfledger.operators.lookup import join_lookup
from shelfledger.reports.brand import SALES_METRICS, period_sum_exprs, rank_by_revenue
from shelfledger.reports.dashboard import total_stock_units
from shelfledger.schemas import SALES, STOCK
from shelfledger.settings import DEFAULT_RULES, Rules


def build_category_report(
    batch: UploadBatch,
    validated: ValidatedBatch,
    sales_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the brand report's sales metrics for every category, ranking brands within each.

    As in a warehouse load, only the latest upload is used for each date, store, category and brand.
    """
    periods = Periods(sales_date)
    sale_date_col = col("sale_date")
    key_cols = [*SALES.key, "category"]
    valid_uploads = filter_accepted_uploads(batch.uploads, SALES).join(
        validated.violations, "upload_id", "left_anti"
    )
    daily_sales = (
        parse_sales_lines(
            batch.lines[SALES],
            rules,
            normalize_category("main_category").alias("category"),
        )
        .filter(periods.covers(sale_date_col))
        .groupBy("upload_id", *key_cols)
        .agg(try_sum("qty").alias("day_qty"), F.sum("revenue").alias("day_revenue"))
    )
    valid_sales = join_lookup(
        daily_sales,
        valid_uploads.select(*UPLOAD_ORDER),
        "upload_id",
        spread_by=key_cols,
    )
    return (
        get_latest_per_key(valid_sales, key_cols, UPLOAD_ORDER)
        .groupBy("category", "brand")
        .agg(
            *period_sum_exprs(periods),
            bool_or(periods.in_month_to_date(sale_date_col)).alias("is_current"),
        )
        .filter("is_current")
        .select(
            "category",
            "brand",
            *SALES_METRICS,
            growth_rate(col("mtd_rev"), col("sp_rev")).alias("growth_rate"),
            rank_by_revenue("category"),
        )
    )


def product_stock_cover(
    batch: UploadBatch,
    validated: ValidatedBatch,
    report_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute month-to-date sales, stock and days of stock per product code ('' if the code is null).

    Only the source lines of facts that a load would keep are included, so the metrics reconcile
    with the brand report.
    """
    product_code = ifnull("product_code", lit("")).alias("product_code")
    sales_join_keys = ["upload_id", *SALES.key]
    stock_join_keys = ["upload_id", "id_store", "brand"]
    is_month_to_date = Periods(report_date).in_month_to_date(col("sale_date"))
    latest_sales = validated.latest_rows(SALES).filter(is_month_to_date)
    latest_stock = validated.latest_rows(STOCK).filter(col("stock_date") == report_date)
    product_sales = (
        clean_sales_lines(batch.lines[SALES], rules)
        .filter(is_month_to_date)
        .groupBy(*sales_join_keys, product_code)
        .agg(try_sum("qty").alias("qty"), F.sum("revenue").alias("revenue"))
        .join(latest_sales, sales_join_keys, "left_semi")
    )
    product_stock = (
        clean_stock_lines(batch.lines[STOCK], rules)
        .groupBy(*stock_join_keys, product_code)
        .agg(
            try_sum("new_stock").alias("new_stock"),
            try_sum(total_stock_units()).alias("volume"),
        )
        .join(latest_stock, stock_join_keys, "left_semi")
        .groupBy("product_code", "id_store")
        .agg(F.sum("new_stock").alias("new_stock"), F.sum("volume").alias("volume"))
    )
    return (
        union_all([product_sales, product_stock])
        .groupBy("product_code")
        .agg(
            sum_units("qty").alias("mtd_qty"),
            sum_money("revenue").alias("mtd_rev"),
            sum_units("volume").alias("stock_volume"),
            count_if(col("new_stock") > 0).alias("stocked_stores"),
        )
        .withColumn(
            "stock_day",
            days_of_stock(col("stock_volume"), col("mtd_qty"), report_date.day),
        )
    )


def brand_returns(
    batch: UploadBatch, validated: ValidatedBatch, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute gross sales and returns per month and brand, which the fact table stores only as net values.

    Only the source lines of facts that a load would keep are included, so duplicate uploads are not double-counted.
    """
    join_keys = ["upload_id", *SALES.key]
    qty = col("qty")
    revenue = col("revenue")
    return (
        clean_sales_lines(batch.lines[SALES], rules)
        .groupBy(*join_keys)
        .agg(
            try_sum(when(qty > 0, qty)).alias("sold_qty"),
            try_sum(when(qty < 0, -qty)).alias("returned_qty"),
            sum_money(revenue, revenue > 0).alias("gross_rev"),
            sum_money(-revenue, revenue < 0).alias("refunded_rev"),
        )
        .join(validated.latest_rows(SALES), join_keys, "left_semi")
        .groupBy(trunc("sale_date", "month").alias("month_start"), "brand")
        .agg(
            *(sum_units(name).alias(name) for name in ("sold_qty", "returned_qty")),
            *(sum_money(name).alias(name) for name in ("gross_rev", "refunded_rev")),
        )
        .withColumn("return_rate", safe_divide(col("returned_qty"), col("sold_qty")))
    )
