"""Change history for a batch of uploads, which the warehouse tables lose when they are overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from shelfledger.extracts.batch import ValidatedBatch
from shelfledger.extracts.preparation import UPLOAD_ORDER
from shelfledger.operators.grouping import get_latest_per_key, union_all
from shelfledger.operators.ordered import with_row_number, with_previous_non_null
from shelfledger.schemas import SALES, MONEY_TYPE
from shelfledger.warehouse.star import StarSchema


def sales_change_feed(star: StarSchema, batch: ValidatedBatch) -> DataFrame:
    """Return the before and after values and the change type (`outcome`) for each applied sales row."""
    measures = struct("day_qty", "day_revenue")
    old = col("old")
    versions_df = with_previous_non_null(
        _sales_versions(star, batch, SALES.key),
        UPLOAD_ORDER,
        {"old": measures},
        within=SALES.key,
    )
    return versions_df.filter("upload_id is not null").select(
        "upload_id",
        *SALES.key,
        when(old.isNull(), "inserted")
        .when(old == measures, "unchanged")
        .otherwise("changed")
        .alias("outcome"),
        old["day_qty"].alias("old_qty"),
        old["day_revenue"].alias("old_revenue"),
        col("day_qty").alias("new_qty"),
        col("day_revenue").alias("new_revenue"),
    )


def find_stale_sales_keys(star: StarSchema, batch: ValidatedBatch) -> DataFrame:
    """Return facts that remain after `batch` but are missing from the latest upload for their store and date.

    Loads never delete rows, so these are probably rows that a corrected file was meant to remove.
    """
    store_day_keys = ["sale_date", "id_store"]
    latest_df = get_latest_per_key(
        _sales_versions(star, batch, store_day_keys), SALES.key, UPLOAD_ORDER
    )
    # Each (store, date) window partition holds only one row per brand.
    last_upload_id = F.max(struct(*UPLOAD_ORDER)).over(
        Window.partitionBy(*store_day_keys)
    )["upload_id"]
    return (
        latest_df.withColumn("last_upload_id", last_upload_id)
        .filter("upload_id is distinct from last_upload_id")
        .select(*SALES.key, "last_upload_id", *SALES.measures)
    )


def store_name_history(stores_df: DataFrame, batch: ValidatedBatch) -> DataFrame:
    """Return each store's name history (SCD Type 2) with validity ranges, starting from the stored name."""
    names_df = union_all(
        [stores_df.select("id_store", "store_name"), batch.store_names()]
    )
    renames_df = with_previous_non_null(
        names_df,
        UPLOAD_ORDER,
        {"previous_name": col("store_name")},
        within=["id_store"],
    ).filter("store_name is distinct from previous_name")
    versions_df = with_row_number(
        renames_df, UPLOAD_ORDER, "version", within=["id_store"]
    )
    next_versions_df = versions_df.selectExpr(
        "id_store", "version - 1 as version", "uploaded_at as valid_to"
    )
    return versions_df.join(
        next_versions_df, ["id_store", "version"], "left"
    ).selectExpr(
        "id_store",
        "int(version) as version",
        "store_name",
        "upload_id",
        "uploaded_at as valid_from",
        "valid_to",
    )


def _sales_versions(
    star: StarSchema, batch: ValidatedBatch, join_keys: list[str]
) -> DataFrame:
    """Union the applied sales rows with the existing facts that match them on `join_keys`.

    Existing facts have null upload columns, so they sort first.
    """
    uploaded_df = batch.rows[SALES].select(*SALES.key, *SALES.measures, *UPLOAD_ORDER)
    existing_df = star.named_sales_on_dates_of(uploaded_df).join(
        uploaded_df.select(*join_keys).distinct(), join_keys
    )
    return union_all([uploaded_df, existing_df]).withColumns(
        {
            "day_qty": zeroifnull("day_qty"),
            "day_revenue": zeroifnull("day_revenue").cast(MONEY_TYPE),
        }
    )
