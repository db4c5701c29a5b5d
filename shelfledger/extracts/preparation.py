"""Aggregate each upload's lines to one row per date, store and brand.

Uploads are never summed together: later uploads overwrite earlier ones. Lines are aggregated before
the join to the uploads table, which reduces shuffle volume for large uploads and high-volume stores.

A quantity sum that overflows a bigint becomes null instead of failing the job. The storage limit
checks then reject only the affected upload.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, try_add, try_sum

from shelfledger.extracts.cleaning import clean_sales_lines, clean_stock_lines
from shelfledger.extracts.validation import OK, resolve_stock_dates, validate_uploads
from shelfledger.operators.lookup import join_lookup
from shelfledger.schemas import SALES, STOCK, STOCK_BUCKETS, MONEY_SUM_TYPE, Feed
from shelfledger.settings import DEFAULT_RULES, Rules

# The order in which uploads are applied.
UPLOAD_ORDER = ("uploaded_at", "upload_id")


def filter_accepted_uploads(uploads: DataFrame, feed: Feed) -> DataFrame:
    """Return the uploads for `feed` that pass file and header validation."""
    return validate_uploads(uploads).filter(
        (col("upload_type") == feed.name) & (col("verdict") == OK)
    )


def aggregate_sales_lines(
    clean_lines: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Sum net quantity and revenue per upload, date, store and brand, keeping the last line's store name."""
    return clean_lines.groupBy("upload_id", *SALES.key).agg(
        _last_store_name(),
        try_sum("qty").alias("day_qty"),
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("day_revenue"),
        *extra_aggregates,
    )


def aggregate_stock_lines(clean_lines: DataFrame) -> DataFrame:
    """Sum each stock bucket and total stock per upload, store and brand, keeping the last line's store name."""
    return (
        clean_lines.groupBy("upload_id", "id_store", "brand")
        .agg(
            _last_store_name(),
            *(try_sum(bucket).alias(bucket) for bucket in STOCK_BUCKETS),
        )
        .withColumn(
            "stock_volume",
            try_add(try_add("new_stock", "error_new_units"), "demo_units"),
        )
    )


def prepare_sales(
    lines: DataFrame, uploads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily sales for each accepted upload, with its `uploaded_at` and `uploaded_by`."""
    accepted = filter_accepted_uploads(uploads, SALES).select(
        "upload_id", "uploaded_at", "uploaded_by"
    )
    return join_lookup(
        aggregate_sales_lines(clean_sales_lines(lines, rules)),
        accepted,
        "upload_id",
        spread_by=SALES.key,
    )


def prepare_stock(
    lines: DataFrame,
    uploads: DataFrame,
    fallback_date: date | Column | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the dated stock snapshot for each accepted upload, with its `uploaded_at` and `uploaded_by`."""
    dated_uploads = resolve_stock_dates(
        filter_accepted_uploads(uploads, STOCK), fallback_date
    )
    accepted = dated_uploads.select(
        "upload_id", "stock_date", "uploaded_at", "uploaded_by"
    )
    stock_totals = aggregate_stock_lines(clean_stock_lines(lines, rules))
    return join_lookup(
        stock_totals, accepted, "upload_id", spread_by=["id_store", "brand"]
    ).select(
        "upload_id",
        *STOCK.key,
        "store_name",
        *STOCK.measures,
        "uploaded_at",
        "uploaded_by",
    )


def _last_store_name() -> Column:
    return max_by("store_name", "row_no").alias("store_name")
