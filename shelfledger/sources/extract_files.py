"""Read CSV and workbook extracts into cells, validation results and line records.

Each file has its own header, so cells are mapped by header name and kept as strings. The input is a
DataFrame of files matching `schemas.LANDING_FILES` or `schemas.STORED_FILES`.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    get,
    posexplode,
    try_element_at,
    when,
    zeroifnull,
)

from shelfledger.extracts.batch import UploadBatch
from shelfledger.extracts.validation import OK, validate_uploads
from shelfledger.runtime import materialize
from shelfledger.schemas import FEEDS, Feed
from shelfledger.sources.binary import decode_files
from shelfledger.sources.decoders import decode_extract
from shelfledger.sources.large_csv import SplitOptions, merge_splits

_BLOCK_SCHEMA = "header_names array<string>, rows_before bigint, rows array<array<string>>, data_rows bigint"


@dataclass(frozen=True)
class DecodeOptions:
    """Options for splitting stored CSV files and reading legacy .xls workbooks (unreadable unless enabled)."""

    spans: SplitOptions = SplitOptions()
    legacy_workbooks: bool = False


def decode_extracts(
    files_df: DataFrame, decoding: DecodeOptions = DecodeOptions()
) -> DataFrame:
    """Decode each file into row blocks in a single task, inferring the format from its extension."""
    return decode_files(
        files_df,
        partial(decode_extract, legacy=decoding.legacy_workbooks),
        _BLOCK_SCHEMA,
    )


def decode_and_materialize(
    files_df: DataFrame,
    columns: Collection[str] | None = None,
    decoding: DecodeOptions = DecodeOptions(),
) -> DataFrame:
    """Materialize blocks as in `decode_extracts`, splitting large stored CSVs and optionally selecting `columns`."""
    decode = partial(decode_extract, columns=columns, legacy=decoding.legacy_workbooks)
    if "location" not in files_df.columns:
        return materialize(decode_files(files_df, decode, _BLOCK_SCHEMA))
    split_options = decoding.spans
    total_bytes, needs_split = files_df.agg(
        zeroifnull(F.sum("size")), bool_or(split_options.needed())
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        total_bytes // split_options.most_bytes,
        min(parallelism, 1 + total_bytes // split_options.least_bytes),
    )
    blocks_df = materialize(
        decode_files(
            split_options.cut(files_df, tasks) if needs_split else files_df,
            decode,
            _BLOCK_SCHEMA,
            tasks,
        )
    )
    return merge_splits(blocks_df) if needs_split else blocks_df


def validate_files(blocks_df: DataFrame) -> DataFrame:
    """Return one row per sales or stock file, with its `verdict` and, if valid, its `data_rows` count."""
    validated_df = validate_uploads(_file_summaries(blocks_df))
    return validated_df.withColumn(
        "data_rows", when(col("verdict") == OK, col("data_rows"))
    )


def extract_cells(blocks_df: DataFrame) -> DataFrame:
    """Explode each readable file into one row per data row and header column."""
    return (
        _explode_numbered_rows(blocks_df, "header_names")
        .select(
            "file_id",
            "row_no",
            "cells",
            posexplode("header_names").alias("index", "column_name"),
        )
        .select(
            "file_id",
            "row_no",
            (col("index") + 1).alias("col_no"),
            "column_name",
            get("cells", "index").alias("cell"),
        )
    )


def extract_lines(blocks_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the data rows of each valid file, mapped to the line columns of `feeds`.

    For duplicate header names, the leftmost is used. Columns outside the file's own feed are null.
    """
    positions: dict[str, list[Column]] = {}
    for feed in feeds:
        matches_feed = col("upload_type") == feed.name
        for header, column in feed.headers.items():
            positions.setdefault(column, []).append(
                when(matches_feed, array_position("header_names", header))
            )
    indexed_df = (
        validate_uploads(blocks_df)
        .filter(
            (col("verdict") == OK)
            & col("upload_type").isin([feed.name for feed in feeds])
        )
        .withColumns(
            {
                column: coalesce(*exprs).cast("int")
                for column, exprs in positions.items()
            }
        )
    )
    return _explode_numbered_rows(indexed_df, "upload_type", *positions).select(
        "file_id",
        "row_no",
        "upload_type",
        *(try_element_at("cells", column).alias(column) for column in positions),
    )


def batch_from_files(
    files_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    decoding: DecodeOptions = DecodeOptions(),
) -> UploadBatch:
    """Decode the files for `feeds` once and return a batch with one upload per file."""
    feed_files_df = files_df.filter(
        col("upload_type").isin([feed.name for feed in feeds])
    )
    blocks_df = decode_and_materialize(
        feed_files_df, {name for feed in feeds for name in feed.headers}, decoding
    )
    return UploadBatch(
        _file_summaries(blocks_df).withColumnRenamed("file_id", "upload_id"),
        {
            feed: extract_lines(blocks_df, [feed]).withColumnRenamed(
                "file_id", "upload_id"
            )
            for feed in feeds
        },
    )


def _file_summaries(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.filter("problem is not null or data_rows is not null").drop(
        "rows_before", "rows"
    )


def _explode_numbered_rows(blocks_df: DataFrame, *kept: str) -> DataFrame:
    exploded_df = blocks_df.select(
        "file_id", "rows_before", *kept, posexplode("rows").alias("place", "cells")
    )
    return exploded_df.withColumn("row_no", col("rows_before") + col("place") + 1)
