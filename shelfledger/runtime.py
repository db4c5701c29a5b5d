"""Helpers for Spark session setup, checkpointing, broadcasting and concurrent job submission."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Split skewed join partitions even if that requires an extra shuffle.
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    FORCE_SKEW_JOIN_SETTING: "true",
    # Even a small load writes one file per day, so keep partitions small enough to use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk instead of in the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load generates more classes than the default codegen cache holds, forcing recompilation on every load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def create_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="shelfledger-")
            )
        return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute SQL aggregates in the same pass. Aggregate results must be bounded in size."""
    observation = Observation()
    metrics = (expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metrics)), observation.get


def is_broadcastable(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Return whether `df` is within the broadcast row and byte limits. Scans `df`, so it should be cheap to read."""
    row_size_sql = " + ".join(
        ["0L", *(_estimated_size_sql(name, dtype) for name, dtype in df.dtypes)]
    )
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"zeroifnull(sum({row_size_sql}))"
    ).first()
    return row_count <= max_rows and size_bytes <= max_bytes


def _estimated_size_sql(name: str, dtype: str) -> str:
    """Return SQL estimating a value's size: an 8-byte slot plus variable-length data (JSON length for nested types)."""
    if dtype.startswith(("array", "map", "struct")):
        return f"8 + zeroifnull(octet_length(to_json(`{name}`)))"
    return (
        f"8 + zeroifnull(octet_length(`{name}`))"
        if dtype in ("string", "binary")
        else "8"
    )


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint to a materialized `df` if it is within both limits; otherwise leave it to a shuffle join."""
    return broadcast(df) if is_broadcastable(df, max_rows, max_bytes) else df


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition. Materialize it unless row order is deterministic."""
    # `monotonically_increasing_id` stores the row index in its lower 33 bits.
    return monotonically_increasing_id() % 2**33


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` concurrently to a small number of items and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
