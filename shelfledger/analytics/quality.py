"""Data quality reports on the effects of the cleaning rules and on duplicate or failed uploads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    ifnull,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from shelfledger.extracts.batch import UploadBatch
from shelfledger.extracts.cleaning import clean_stock_lines, in_category
from shelfledger.extracts.preparation import UPLOAD_ORDER
from shelfledger.functions.dates import parse_sale_date
from shelfledger.functions.numbers import is_number, parse_store_number, sum_units
from shelfledger.functions.text import WHITE_SPACE_PATTERN, strip, strip_category_code
from shelfledger.operators.grouping import union_all
from shelfledger.operators.lookup import join_aggregate
from shelfledger.operators.ordered import with_previous_non_null
from shelfledger.runtime import materialize
from shelfledger.schemas import SALES, STOCK, Feed
from shelfledger.settings import DEFAULT_RULES, Rules
from shelfledger.warehouse.audit import FAILED, SUCCESS

# A line with an invalid key is dropped; an invalid measure is treated as zero.
_KEY_COLUMNS = ("date_text", "id_store")
_MEASURE_COLUMNS = ("quantity", "revenue")


def profile_category_filter(
    lines: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count lines per feed, category and subcategory, and flag the groups that pass the category filter."""
    category_columns = ("main_category", "sub_category")

    def count_categories(feed: Feed) -> DataFrame:
        clean = (
            strip_category_code
            if feed is STOCK
            else lambda name: ifnull(strip(name), lit(""))
        )
        # Aggregate first so that only the distinct raw values need cleaning.
        raw_counts = lines[feed].groupBy(*category_columns).count()
        return raw_counts.select(
            _upload_type_column(feed),
            *(clean(name).alias(name) for name in category_columns),
            "count",
        )

    return (
        union_all(map(count_categories, lines))
        .groupBy("upload_type", *category_columns)
        .agg(in_category(rules).alias("kept"), F.sum("count").alias("lines"))
    )


def get_quarantined_lines(
    lines: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return in-category raw lines that fail validation, with their `invalid_cells` and the `effect` on a load."""

    def get_validation_error(name: str) -> Column:
        cell = col(name)
        is_valid = (
            parse_sale_date(cell).isNotNull()
            if name == "date_text"
            else is_number(cell)
        )
        return when(
            ~is_valid, struct(lit(name).alias("column_name"), cell.alias("raw_text"))
        )

    def get_invalid_lines(feed: Feed) -> DataFrame:
        errors = [
            get_validation_error(name)
            for name in (*_KEY_COLUMNS, *_MEASURE_COLUMNS)
            if name in feed.cells
        ]
        return (
            lines[feed]
            .filter(in_category(rules) & coalesce(*errors).isNotNull())
            .select(
                _upload_type_column(feed),
                *feed.lines.columns,
                array_compact(array(*errors)).alias("invalid_cells"),
            )
        )

    has_invalid_key = arrays_overlap(
        "invalid_cells.column_name", lit(list(_KEY_COLUMNS))
    )
    return union_all(map(get_invalid_lines, lines)).withColumn(
        "effect", when(has_invalid_key, "dropped").otherwise("zeroed")
    )


def explode_invalid_cells(quarantined_lines: DataFrame) -> DataFrame:
    """Explode the output of `get_quarantined_lines` into one row per invalid cell."""
    return quarantined_lines.select(
        "upload_type", "upload_id", "row_no", inline("invalid_cells"), "effect"
    )


def profile_uploads(batch: UploadBatch, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Break down each upload's line count into out-of-category, dropped and kept, and count duplicates."""

    def profile_by_store(feed: Feed) -> DataFrame:
        sale_date = (
            parse_sale_date(col("date_text"))
            if feed is SALES
            else lit(None).cast("date")
        )
        is_in_category = col("wanted")
        # Aggregate identical lines first, so each is parsed once and heavily duplicated input shrinks early.
        parsed_lines = (
            batch.lines[feed]
            .groupBy("upload_id", *feed.cells)
            .count()
            .withColumn("wanted", in_category(rules))
            .select(
                "upload_id",
                "count",
                is_in_category,
                when(is_in_category, sale_date).alias("sale_date"),
                when(is_in_category, parse_store_number(col("id_store"))).alias(
                    "store"
                ),
            )
        )
        is_valid = col("store").isNotNull() & (
            col("sale_date").isNotNull() if feed is SALES else lit(True)
        )
        return parsed_lines.groupBy(
            "upload_id",
            _upload_type_column(feed),
            when(is_valid, col("store")).alias("kept_store"),
        ).agg(
            F.sum("count").alias("lines"),
            sum_units("count", ~is_in_category).alias("other_goods"),
            sum_units("count", is_in_category & ~is_valid).alias("dropped"),
            sum_units("count", is_valid).alias("kept"),
            F.sum(col("count") - 1).alias("repeats"),
            F.min(when(is_valid, col("sale_date"))).alias("first_date"),
            F.max(when(is_valid, col("sale_date"))).alias("last_date"),
        )

    upload_keys = ["upload_id", "upload_type"]
    count_columns = ["lines", "other_goods", "dropped", "kept", "repeats"]
    profiles = (
        union_all(map(profile_by_store, batch.lines))
        .groupBy(*upload_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            count("kept_store").alias("stores"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return (
        batch.own_uploads()
        .select(*upload_keys)
        .join(profiles, upload_keys, "left")
        .fillna(0, [*count_columns, "stores"])
    )


def summarize_stock_statuses(
    stock_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum units per upload and inventory status. `near_miss` flags statuses ignored only due to case or whitespace."""
    status = col("inventory_status")
    buckets = rules.status_buckets
    bucket = coalesce(
        *(when(status.isin(statuses), name) for name, statuses in buckets.items())
    )
    normalized_statuses = [
        "".join(known_status.lower().split())
        for statuses in buckets.values()
        for known_status in statuses
    ]
    return (
        clean_stock_lines(stock_lines, rules)
        .groupBy("upload_id", status)
        .agg(
            ifnull(bucket, lit("ignored")).alias("bucket"),
            count("*").alias("lines"),
            F.sum("qty").alias("units"),
            count_distinct("id_store").alias("stores"),
            (
                bucket.isNull()
                & regexp_replace(lower(status), WHITE_SPACE_PATTERN, "").isin(
                    normalized_statuses
                )
            ).alias("near_miss"),
        )
    )


def find_duplicate_uploads(batch: UploadBatch) -> DataFrame:
    """Find uploads with the same lines as an earlier upload, in any order, and match each to its original.

    An upload's fingerprint is its line count and the sums of three 64-bit hashes of its lines.
    The sums are order-independent and aggregated map-side, so raw lines are never shuffled.
    A fingerprint collision is far less likely than a hardware fault.
    """
    seeds = range(3)

    def compute_fingerprints(feed: Feed) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(f"{name}, isnull({name})" for name in feed.cells)
        hash_sums = (
            expr(
                f"sum(cast(xxhash64({seed}, {hash_inputs}) as decimal(28,0))) as sum_{seed}"
            )
            for seed in seeds
        )
        return (
            batch.lines[feed]
            .groupBy("upload_id")
            .agg(_upload_type_column(feed), count("*").alias("lines"), *hash_sums)
        )

    uploads = batch.uploads.select(*UPLOAD_ORDER, "upload_type", "file_name")
    fingerprints = materialize(
        union_all(map(compute_fingerprints, batch.lines)).join(
            uploads, ["upload_id", "upload_type"]
        )
    )
    fingerprint_columns = ["upload_type", "lines", *(f"sum_{seed}" for seed in seeds)]
    originals = (
        fingerprints.groupBy(*fingerprint_columns)
        .agg(
            F.min(struct(*UPLOAD_ORDER, "file_name")).alias("original"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return (
        join_aggregate(fingerprints, originals, fingerprint_columns)
        .filter("upload_id <> original.upload_id")
        .selectExpr(
            "upload_id",
            "upload_type",
            "original.upload_id as original_upload_id",
            "lines",
            "file_name = original.file_name as same_name",
        )
    )


def track_failed_upload_recovery(audit_log: DataFrame) -> DataFrame:
    """Return each failed load with the next successful load of the same file and the time to recovery."""
    file_keys = ["upload_type", "file_name"]
    attempts = audit_log.filter(col("status").isin(SUCCESS, FAILED)).select(
        "id",
        *file_keys,
        "status",
        "uploaded_at",
        strip(regexp_extract("error_message", r"^[^:\r\n]*", 0)).alias("error_kind"),
    )
    has_required_fields = (
        col("upload_type").isNotNull()
        & col("file_name").isNotNull()
        & col("uploaded_at").isNotNull()
    )
    success = when(col("status") == SUCCESS, struct("id", "uploaded_at"))
    # In descending time order, the previous non-null value is the next successful load.
    matched = with_previous_non_null(
        attempts,
        [desc("uploaded_at"), desc("id")],
        {"recovery": success},
        within=file_keys,
    )
    recovery = when(has_required_fields, col("recovery"))
    return matched.filter(col("status") == FAILED).select(
        "id",
        *file_keys,
        col("uploaded_at").alias("failed_at"),
        "error_kind",
        recovery["id"].alias("recovered_id"),
        (recovery["uploaded_at"] - col("uploaded_at"))
        .cast("bigint")
        .alias("wait_seconds"),
    )


def _upload_type_column(feed: Feed) -> Column:
    return lit(feed.name).alias("upload_type")
