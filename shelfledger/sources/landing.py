"""Landing zone for uploaded files awaiting ingestion."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, split_part, substr, url_decode

from shelfledger.operators.grouping import get_latest_per_key
from shelfledger.schemas import RECEIPTS, STORED_FILES, Feed
from shelfledger.sources.binary import list_files, write_files
from shelfledger.sources.filesystem import HadoopPath

_RECEIPTS_WITH_SIZE = RECEIPTS.with_column("size", "bigint")


def read_uploads(
    spark: SparkSession,
    path: str,
    feed: Feed,
    uploaded_by: str,
    stock_date: date | None = None,
) -> DataFrame:
    """Read a file, or every file in a plain directory, as uploads from a single user.

    The modification time is used as the upload time, so saving a file again creates a new upload.
    """
    return STORED_FILES.conform(
        list_files(spark, path).withColumns(
            {
                "file_id": col("version_id"),
                "upload_type": lit(feed.name),
                "uploaded_by": lit(uploaded_by),
                "uploaded_at": col("modified_at"),
                "stock_date": lit(stock_date),
            }
        )
    )


def read_submissions(folder: str, receipts_df: DataFrame) -> DataFrame:
    """Read uploads from multiple users by joining receipts to the files in a plain directory.

    Each receipt has the `schemas.RECEIPTS` columns and a `path` relative to `folder`. A receipt
    with no matching file is treated as an empty file.
    """
    spark = receipts_df.sparkSession
    encoded_path = substr("location", lit(len(HadoopPath(spark, folder).uri) + 2))
    files_df = list_files(spark, folder).select(
        url_decode(encoded_path).alias("path"), "location", "size"
    )
    return STORED_FILES.conform(
        receipts_df.select(*RECEIPTS.columns, "path").join(files_df, "path", "left")
    )


class LandingFolder:
    """A landing directory that receives files from multiple uploaders in batches called drops.

    A drop consists of the raw files at `files/<drop>/<file_id>`, the Parquet table `receipts/<drop>`
    with each file's original name, uploader and upload time, and the marker `ready/<drop>` containing
    the drop ID. The marker is written last, so a partial drop is never read. Files are stored by ID so
    a reused name can't overwrite an earlier upload. Uploads are deduplicated by file ID across drops.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, root)

    def receive(self, files_df: DataFrame) -> str:
        """Write `schemas.LANDING_FILES` payloads, or copy `STORED_FILES`, to a new drop and return its ID."""
        drop_id = uuid.uuid4().hex
        receipts_df = _RECEIPTS_WITH_SIZE.conform(
            write_files(files_df, f"{self.root}/files/{drop_id}", "file_id")
        )
        receipts_df.write.parquet(f"{self.root}/receipts/{drop_id}")
        (self.root / "ready" / drop_id).publish(drop_id.encode())
        return drop_id

    def files(self, drop_ids: Sequence[str] | None = None) -> DataFrame:
        """List the files in the given drops, or in all complete drops, as `STORED_FILES`. Only receipts are read."""
        paths = (
            [self.root / "receipts"]
            if drop_ids is None
            else [self.root / "receipts" / drop_id for drop_id in drop_ids]
        )
        if not paths or not all(
            folder.exists() for folder in (self.root / "ready", self.root / "receipts")
        ):
            return STORED_FILES.empty(self.spark)
        # List markers before receipts, so every included drop is fully written by the time its receipts are listed.
        ready_df = (
            self.spark.read.text(str(self.root / "ready")).toDF("drop")
            if drop_ids is None
            else None
        )
        reader = self.spark.read.schema(_RECEIPTS_WITH_SIZE.ddl).option(
            "recursiveFileLookup", True
        )
        folder_name = split_part("_metadata.file_path", lit("/"), lit(-2))
        receipts_df = reader.parquet(*map(str, paths)).withColumn("drop", folder_name)
        if ready_df is not None:
            receipts_df = receipts_df.join(ready_df, "drop", "left_semi")
        location = concat_ws("/", lit((self.root / "files").uri), "drop", "file_id")
        return STORED_FILES.conform(
            get_latest_per_key(receipts_df, ["file_id"], ["drop"]).withColumn(
                "location", location
            )
        )

    def new_drops(self, max_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of `drop` IDs, oldest first."""
        ready_path = self.root / "ready"
        ready_path.make_folder()
        markers_df = self.spark.readStream.option(
            "maxFilesPerTrigger", max_per_batch
        ).text(str(ready_path))
        return markers_df.select(col("value").alias("drop"))
