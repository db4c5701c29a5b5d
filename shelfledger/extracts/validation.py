"""Validate upload metadata and resolve stock dates before any lines are read."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    size,
    when,
)

from shelfledger.functions.dates import date_in_file_name
from shelfledger.functions.text import file_suffix
from shelfledger.schemas import FEEDS, STOCK

ACCEPTED_SUFFIXES = (".csv", ".xlsx", ".xlsm", ".xls")

OK = "ok"
UNSUPPORTED_TYPE = "unsupported_type"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validate the sales and stock uploads, adding `verdict`, `missing` and `error_message`.

    The checks are, in order: the extension of `file_name`; a decoding error in `problem`, if that
    column exists; and the required columns in `header_names`, matched exactly.
    """
    required = coalesce(
        *(
            when(col("upload_type") == feed.name, lit(list(feed.headers)))
            for feed in FEEDS
        )
    )
    missing_headers = array_except(required, coalesce("header_names", array()))
    decode_error = (
        col("problem") if "problem" in uploads.columns else lit(None).cast("string")
    )
    status = col("verdict")
    return (
        uploads.filter(col("upload_type").isin([feed.name for feed in FEEDS]))
        .withColumn(
            "verdict",
            when(~file_suffix("file_name").isin(*ACCEPTED_SUFFIXES), UNSUPPORTED_TYPE)
            .when(decode_error.isNotNull(), UNREADABLE)
            .when(size(missing_headers) > 0, MISSING_COLUMNS)
            .otherwise(OK),
        )
        .withColumn(
            "missing",
            when(status == MISSING_COLUMNS, array_join(missing_headers, ", ")),
        )
        .withColumn(
            "error_message",
            when(
                status == UNSUPPORTED_TYPE,
                f"Unsupported file type: expected {', '.join(ACCEPTED_SUFFIXES)}",
            )
            .when(status == UNREADABLE, concat(lit("Unreadable file: "), decode_error))
            .when(
                status == MISSING_COLUMNS,
                concat(lit("Missing required columns: "), "missing"),
            ),
        )
    )


def resolve_stock_dates(
    uploads: DataFrame, fallback_date: date | Column | None
) -> DataFrame:
    """Resolve the `stock_date` of each stock upload, and add `name_date` and `date_source`.

    The order of precedence is the user-supplied date, the date in the file name, `fallback_date` (usually
    the latest stored sales date), then the upload date. Other upload types get a null `stock_date`.
    """
    user_date = col("stock_date")
    name_date = col("name_date")
    resolved = coalesce(
        user_date,
        name_date,
        lit(fallback_date).cast("date"),
        col("uploaded_at").cast("date"),
    )
    source = (
        when(user_date.isNotNull(), "typed")
        .when(name_date.isNotNull(), "file_name")
        .otherwise("fallback")
    )
    return uploads.withColumn("name_date", date_in_file_name("file_name")).withColumns(
        {
            "date_source": source,
            "stock_date": when(col("upload_type") == STOCK.name, resolved),
        }
    )
