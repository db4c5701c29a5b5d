"""Validate a batch of uploads to determine which uploads and rows to load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
)

from shelfledger.extracts.limits import find_limit_violations, summarize_stores
from shelfledger.extracts.preparation import UPLOAD_ORDER, prepare_sales, prepare_stock
from shelfledger.extracts.validation import resolve_stock_dates, validate_uploads
from shelfledger.operators.grouping import get_latest_per_key, union_all
from shelfledger.runtime import (
    broadcast_if_small,
    map_concurrently,
    materialize,
    materialize_with_metrics,
)
from shelfledger.schemas import SALES, Feed
from shelfledger.settings import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class UploadBatch:
    """Pending uploads and their raw lines. Uploads whose feed has no entry in `lines` are ignored."""

    uploads: DataFrame
    lines: Mapping[Feed, DataFrame]

    def own_uploads(self) -> DataFrame:
        """Return the uploads that belong to this batch's feeds."""
        return self.uploads.filter(
            col("upload_type").isin([feed.name for feed in self.lines])
        )


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch after validation, preparation and storage limit checks."""

    # All uploads, each with its resolved `stock_date` and an `error_message` that is null if it is valid.
    uploads: DataFrame
    # Prepared rows from the valid uploads, and their summary per upload and store.
    rows: Mapping[Feed, DataFrame]
    stores: DataFrame
    # Storage limit violations in the rejected uploads.
    violations: DataFrame

    def latest_rows(self, feed: Feed) -> DataFrame:
        """Deduplicate by date, store and brand, keeping the row from the latest upload."""
        return get_latest_per_key(
            self.rows[feed].drop("store_name", "uploaded_by"), feed.key, UPLOAD_ORDER
        )

    def store_names(self) -> DataFrame:
        """Return the store name for each valid upload and store."""
        return self.stores.select("id_store", *UPLOAD_ORDER, "store_name")


def validate_batch(
    batch: UploadBatch,
    fallback_stock_date: date | Column | None = None,
    rules: Rules = DEFAULT_RULES,
) -> ValidatedBatch:
    """Prepare each upload independently and reject the invalid ones. Raw lines are read only once."""

    def validate_feed(feed: Feed) -> tuple[DataFrame, DataFrame, DataFrame]:
        if feed is SALES:
            prepared = materialize(
                prepare_sales(batch.lines[feed], batch.uploads, rules)
            )
        else:
            prepared = materialize(
                prepare_stock(
                    batch.lines[feed], batch.uploads, fallback_stock_date, rules
                )
            )
        store_summary = materialize(summarize_stores(prepared, feed, rules))
        return (
            prepared,
            store_summary,
            find_limit_violations(prepared, store_summary, rules),
        )

    rows, summaries, feed_violations = zip(
        *map_concurrently(batch.uploads.sparkSession, validate_feed, batch.lines)
    )
    violations, metrics = materialize_with_metrics(
        union_all(feed_violations), violations="count(*)"
    )
    uploads = resolve_stock_dates(
        validate_uploads(batch.own_uploads()), fallback_stock_date
    )
    if not metrics["violations"]:
        return ValidatedBatch(
            uploads, dict(zip(batch.lines, rows)), union_all(summaries), violations
        )
    failed_ids = broadcast_if_small(violations.select("upload_id"))
    return ValidatedBatch(
        _with_limit_errors(uploads, violations),
        {
            feed: prepared.join(failed_ids, "upload_id", "left_anti")
            for feed, prepared in zip(batch.lines, rows)
        },
        union_all(summaries).join(failed_ids, "upload_id", "left_anti"),
        violations,
    )


def _with_limit_errors(uploads: DataFrame, violations: DataFrame) -> DataFrame:
    # `violations` has at most one row per upload and rule.
    rule_names = array_join(sort_array(collect_list("rule_name")), ", ")
    messages = violations.groupBy("upload_id").agg(
        concat(lit("Storage limits exceeded: "), rule_names).alias("limit_message")
    )
    return (
        uploads.join(messages, "upload_id", "left")
        .withColumn("error_message", coalesce("error_message", "limit_message"))
        .drop("limit_message")
    )
