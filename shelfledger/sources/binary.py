"""List, decode and write files in parallel, using DataFrames with one row per file.

Each row either stores the file's bytes in `payload` or references them by `location` and `size`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.runtime import materialize, register_pickle_by_value
from shelfledger.sources.decoders import Decoder, decode_batches
from shelfledger.sources.filesystem import HadoopPath
from shelfledger.sources.storage import LISTING_SCHEMA, list_batches, write_batches

CONTENT_COLUMNS = ("payload", "location", "size")

register_pickle_by_value(__package__)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files currently at or under `path`: `location`, `size`, `file_name`, `modified_at` and `version_id`.

    `version_id` changes when a file is modified. Files are not opened, and subdirectories are listed in parallel.
    """
    root = HadoopPath(spark, path)
    schema = from_arrow_schema(LISTING_SCHEMA)
    if not root.exists():
        raise FileNotFoundError(str(root))
    files = (
        spark.range(1, numPartitions=1)
        .select(lit(root.uri).alias("location"))
        .mapInArrow(partial(list_batches, recursive=False), schema)
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(partial(list_batches, recursive=True), schema)
        .where("size is not null")
        .withColumn("version_id", xxhash64("location", "modified_at"))
    )
    return materialize(
        files.withColumn("modified_at", col("modified_at").cast("timestamp_ntz"))
    )


def decode_files(
    files: DataFrame,
    decode: Decoder,
    block_schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Decode each file into one row per block, dropping the content columns and passing the rest through.

    The input is repartitioned to `num_partitions` if given, and otherwise gets at least one partition
    per core. Each block holds a bounded number of cells.
    """
    default_parallelism = files.sparkSession.sparkContext.defaultParallelism
    if num_partitions or files.rdd.getNumPartitions() < default_parallelism:
        files = files.repartition(num_partitions or default_parallelism)
    passthrough_schema = files.drop(*CONTENT_COLUMNS).schema
    decoded_schema = StructType.fromDDL(f"problem string, {block_schema}")
    decode_partition = partial(
        decode_batches,
        decode=decode,
        kept=passthrough_schema.names,
        fields=to_arrow_schema(decoded_schema),
    )
    return files.mapInArrow(
        decode_partition, StructType(passthrough_schema.fields + decoded_schema.fields)
    )


def write_files(files: DataFrame, folder: str, name_column: str) -> DataFrame:
    """Write each file to `<folder>/<name>` when the result is evaluated, replacing its content columns with `size`.

    Writes are idempotent across task retries. A null payload produces an empty file.
    """
    output_dir = HadoopPath(files.sparkSession, folder)
    passthrough_schema = files.drop(*CONTENT_COLUMNS).schema
    output_dir.make_folder()
    write_partition = partial(
        write_batches,
        folder=output_dir.uri,
        name=name_column,
        kept=passthrough_schema.fieldNames(),
    )
    return files.mapInArrow(write_partition, passthrough_schema.add("size", "long"))
