"""Persist results and models across Spark applications. Existing files are never overwritten."""

from __future__ import annotations

import io
import logging
from collections.abc import Callable, Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.filesystem import HadoopPath

_COMMIT_MARKER = "_FINISHED"
_ARRAYS_FILE = "arrays.npz"

log = logging.getLogger(__name__)


def write_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the Parquet table in `folder`, computing and writing it first unless an earlier run committed it.

    Each attempt writes to its own subfolder, so partial output from an interrupted run is neither read nor deleted.
    """
    root = HadoopPath(spark, folder)
    attempt_paths = [
        root / name for name in root.child_names() if name.startswith("attempt-")
    ]
    for attempt_path in attempt_paths:
        if (attempt_path / _COMMIT_MARKER).exists():
            log.info("Reusing %s", attempt_path)
            return spark.read.parquet(str(attempt_path))
    attempt_number = 1 + max(
        (int(str(attempt_path).rpartition("-")[2]) for attempt_path in attempt_paths),
        default=0,
    )
    df, attempt_path = compute(), root / f"attempt-{attempt_number}"
    df.write.parquet(str(attempt_path))
    (attempt_path / _COMMIT_MARKER).touch()
    return spark.read.schema(df.schema).parquet(str(attempt_path))


def save_arrays(
    spark: SparkSession, folder: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Save a model's named arrays to `folder`. Raise `FileExistsError` if it already contains a model."""
    target = HadoopPath(spark, folder) / _ARRAYS_FILE
    buffer = io.BytesIO()
    if target.exists():
        raise FileExistsError(str(target))
    np.savez(buffer, **arrays)
    target.publish(buffer.getvalue())


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. Pickle is disabled, so loading cannot execute code."""
    (content,) = (
        spark.read.format("binaryFile")
        .load(f"{folder}/{_ARRAYS_FILE}")
        .select("content")
        .first()
    )
    return dict(np.load(io.BytesIO(content), allow_pickle=False))
