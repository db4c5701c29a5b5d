"""Streaming jobs that maintain daily sales and monthly brand totals. Uploads may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, trunc, try_sum
from pyspark.sql.streaming import StreamingQuery

from shelfledger.extracts.batch import UploadBatch, validate_batch
from shelfledger.extracts.cleaning import clean_sales_lines
from shelfledger.extracts.preparation import (
    UPLOAD_ORDER,
    filter_accepted_uploads,
    aggregate_sales_lines,
)
from shelfledger.functions.numbers import sum_money, sum_units
from shelfledger.operators.grouping import get_latest_per_key, union_all
from shelfledger.operators.lookup import join_lookup
from shelfledger.runtime import materialize
from shelfledger.schemas import BY_SALE_DAY, SALES, MONEY_SUM_TYPE, Table
from shelfledger.settings import DEFAULT_RULES, Rules
from shelfledger.sources.parquet import TableFolder
from shelfledger.streaming.sinks import LatestTotalsSink, StreamConfig
from shelfledger.warehouse.star import StarSchema

_UPLOADED_SALES = {
    "sale_date": "date",
    "id_store": "bigint",
    "brand": "string",
    "upload_id": "bigint",
    "day_qty": "bigint",
    "day_revenue": MONEY_SUM_TYPE,
    "uploaded_at": "timestamp_ntz",
}

# `last_row_no` tracks the source line of the store name, since a later line in the same upload can override it.
DAILY_SALES = Table(
    "daily_sales",
    {**_UPLOADED_SALES, "store_name": "string", "last_row_no": "bigint"},
    tuple(SALES.key),
    BY_SALE_DAY,
)

# Uploaded values currently included in the totals, stored so they can be retracted when superseded.
COUNTED_SALES = Table("counted_sales", _UPLOADED_SALES, tuple(SALES.key), BY_SALE_DAY)

BRAND_MONTHS = Table(
    "brand_months",
    {
        "month_start": "date",
        "brand": "string",
        "qty": "bigint",
        "revenue": MONEY_SUM_TYPE,
        "fact_rows": "bigint",
        "last_sale_date": "date",
    },
    key=("month_start", "brand"),
)


def start_daily_sales(
    lines_df: DataFrame,
    read_uploads: Callable[[], DataFrame],
    output_folder: str,
    run: StreamConfig,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain `DAILY_SALES` from a stream of raw sales lines, rereading the uploads for each micro-batch.

    Lines from the same upload are summed across batches. A newer upload supersedes an older one,
    and a late-arriving older upload never overwrites newer data.
    """
    sink = LatestTotalsSink(DAILY_SALES, version=UPLOAD_ORDER)
    agg_exprs = [
        *(try_sum(measure).alias(measure) for measure in SALES.measures),
        max_by("store_name", "last_row_no").alias("store_name"),
        F.max("last_row_no").alias("last_row_no"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = filter_accepted_uploads(read_uploads(), SALES).select(
            *UPLOAD_ORDER
        )
        totals_df = aggregate_sales_lines(
            batch_df, F.max("row_no").alias("last_row_no")
        )
        sink.add(
            output_folder,
            join_lookup(totals_df, accepted_df, "upload_id", spread_by=SALES.key),
            agg_exprs,
            batch_id,
        )

    return run.start(
        clean_sales_lines(lines_df, rules).drop("product_code"), process_batch
    )


def start_brand_months(
    uploads_df: DataFrame,
    read_lines: Callable[[], DataFrame],
    star: StarSchema,
    output_folder: str,
    run: StreamConfig,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain `BRAND_MONTHS` from a stream of uploads whose sales lines are already stored.

    `read_lines` is called for each micro-batch because a DataFrame's file listing is fixed at creation.
    Totals are initialized from the facts in `star`, which must not change afterwards. Each batch
    applies only the delta between the superseded rows and their replacements.
    """
    folder = TableFolder(
        uploads_df.sparkSession, output_folder, [COUNTED_SALES, BRAND_MONTHS]
    )
    with folder.change() as staged:
        if not folder.has(BRAND_MONTHS):
            initial_df = star.named_facts(SALES).select(
                *_contribution_columns("day_qty", "day_revenue", "1")
            )
            staged.write(BRAND_MONTHS, _sum_contributions(initial_df))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # Filter on the id range so predicate pushdown can skip row groups with no lines from these uploads.
        min_id, max_id = batch_df.agg(F.min("upload_id"), F.max("upload_id")).first()
        candidates_df = read_lines().filter(col("upload_id").between(min_id, max_id))
        lines_df = join_lookup(
            candidates_df,
            batch_df.select("upload_id").distinct(),
            "upload_id",
            spread_by=["row_no"],
        )
        new_df = materialize(
            validate_batch(
                UploadBatch(batch_df, {SALES: lines_df}), rules=rules
            ).latest_rows(SALES)
        )
        with folder.change() as staged:
            counted_df = folder.read_touched(COUNTED_SALES, new_df)
            updates_df = materialize(
                _filter_newer_records(
                    new_df,
                    union_all([counted_df, star.named_sales_on_dates_of(new_df)]),
                )
            )
            deltas_df = updates_df.select(
                *_contribution_columns(
                    "day_qty - zeroifnull(old.day_qty)",
                    "day_revenue - zeroifnull(old.day_revenue)",
                    "int(old is null)",
                )
            )
            staged.write_all(
                {
                    BRAND_MONTHS: _sum_contributions(
                        union_all([folder.read(BRAND_MONTHS), deltas_df])
                    ),
                    COUNTED_SALES: union_all(
                        [
                            counted_df.join(updates_df, SALES.key, "left_anti"),
                            updates_df.drop("old"),
                        ]
                    ),
                }
            )

    return run.start(uploads_df, process_batch)


def _filter_newer_records(incoming_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return incoming rows newer than every known version of their key, with the previous measures in `old`."""
    current_df = get_latest_per_key(versions_df, SALES.key, UPLOAD_ORDER).select(
        *SALES.key,
        struct(*SALES.measures).alias("old"),
        struct(*UPLOAD_ORDER).alias("old_order"),
    )
    is_newer = isnull("old") | (struct(*UPLOAD_ORDER) > col("old_order"))
    return (
        incoming_df.join(current_df, SALES.key, "left")
        .filter(is_newer)
        .drop("old_order")
    )


def _contribution_columns(qty: str, revenue: str, fact_rows: str) -> list[Column]:
    """Build the columns a sales row contributes to its monthly brand totals from three SQL expressions."""
    measure_exprs = {
        "qty": qty,
        "revenue": revenue,
        "fact_rows": fact_rows,
        "last_sale_date": "sale_date",
    }
    month = trunc("sale_date", "month").alias("month_start")
    return [
        month,
        "brand",
        *(F.expr(expr).alias(name) for name, expr in measure_exprs.items()),
    ]


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy(*BRAND_MONTHS.key).agg(
        sum_units("qty").alias("qty"),
        sum_money("revenue").alias("revenue"),
        F.sum("fact_rows").alias("fact_rows"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
