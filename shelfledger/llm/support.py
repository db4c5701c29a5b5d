"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from shelfledger.runtime import broadcast_if_small, materialize, get_checkpoint_folder
from shelfledger.sources.filesystem import HadoopPath

_PACKAGE_NAME = __name__.partition(".")[0]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipping_lock = threading.Lock()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Configure a session for operators that run Python on the executors.

    Spark sends Python 10,000 rows per Arrow batch, so both the JVM and the worker buffer tens of megabytes
    of documents. Set a small byte limit on batches unless the session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    with _shipping_lock:
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, via PYTHONPATH in local mode or else a zip in the checkpoint folder.

    Unlike pickled code, imported modules keep their caches across tasks.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        paths = [
            str(Path(__file__).parents[2]),
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, paths))
        )
        return
    if any(path.endswith(f"/{_PACKAGE_NAME}.zip") for path in sc.listFiles):
        return
    target = HadoopPath(spark, get_checkpoint_folder(spark)) / f"{_PACKAGE_NAME}.zip"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(_PACKAGE_NAME), _PACKAGE_NAME)
    target.publish(buffer.getvalue())
    sc.addPyFile(str(target))


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for child in folder.iterdir():
        if child.is_dir():
            _add_sources(archive, child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            archive.writestr(f"{prefix}/{child.name}", child.read_bytes())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `semi` or `anti` join on `doc_id`, broadcasting small id sets to avoid a shuffle."""
    join_key = unique_column_name(docs, "listed_id")
    lookup_df = broadcast_if_small(
        materialize(ids_df.select(col("doc_id").alias(join_key)))
    )
    return docs.join(lookup_df, col("doc_id") == col(join_key), how)


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer in [0, count). `count` must be positive."""
    return explode(sequence(lit(0).cast("long"), lit(count) - 1))
