"""Measure a job's scratch disk usage in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from shelfledger.runtime import get_checkpoint_folder


def measure_scratch_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the total size in bytes of the shuffle and checkpoint files it leaves on disk."""
    existing_files = _get_scratch_file_sizes(spark)
    job()
    return sum(
        size
        for path, size in _get_scratch_file_sizes(spark).items()
        if path not in existing_files
    )


def _get_scratch_file_sizes(spark: SparkSession) -> dict[Path, int]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for folder in [*local_dirs, urlparse(get_checkpoint_folder(spark)).path]:
        for path in Path(folder).rglob("*"):
            # Spark may delete files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size if path.is_file() else 0
    return sizes
