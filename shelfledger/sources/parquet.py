"""Staged multi-table commits for a directory of Parquet tables.

Plain Parquet has no transactions, so each commit is fully written to a staging directory, marked
as ready, and only then copied into the tables. The copy is idempotent, so a job that fails at any
point has either changed nothing or can be rolled forward by `TableFolder.recover`.

A directory must have only one writer at a time. `TableFolder.require_settled` prevents readers
from starting while a commit is partially applied.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfledger.runtime import map_concurrently
from shelfledger.schemas import Partitioning, Table
from shelfledger.sources.filesystem import ManagedFolder, HadoopPath

_STAGING_FOLDER = "_staging"
_READY_MARKER = "_READY"
_RECOVERED_MARKER = "_RECOVERED"
# Marks a staged table that overwrites the entire target table, not just the partitions it has rows for.
_FULL_OVERWRITE_MARKER = "_WHOLE"

log = logging.getLogger(__name__)


class TablesNotReadyError(RuntimeError):
    """The tables can't be used until a pending commit completes or their layout is upgraded."""


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the file or directory `<folder>/<table>.parquet` with the declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")


def save_result(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to the table `<folder>/<name>` and read the table back.

    A rerun overwrites the table or, with `partition_by`, only the partitions present in `rows`.
    """
    path = f"{folder}/{name}"
    _overwrite_writer(rows, [partition_by] if partition_by else []).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.select(*rows.columns) if partition_by else saved_df


class TableFolder:
    """Parquet tables under a common root, each in a subdirectory named after the table."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[Table]):
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self.tables = tuple(tables)

    def has(self, table: Table) -> bool:
        """Return whether the table's directory exists."""
        return (self.root / table.name).exists()

    def latest_days(self, table: Table) -> Iterator[date]:
        """Iterate over a table's partition dates, latest first. Month directories are listed lazily."""
        base_path = self.root / table.name
        layout = table.partitioning
        parents = [base_path]
        if layout.month_column:
            parents = (
                base_path / f"{layout.month_column}={month}"
                for month in _list_partition_values(base_path, layout.month_column)
            )
        return (
            date.fromisoformat(day)
            for parent in parents
            for day in _list_partition_values(parent, layout.column)
        )

    def read(
        self,
        table: Table,
        partitions: Iterable | None = None,
        *,
        apply_defaults: bool = True,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing. If given, only `partitions` are scanned.

        Columns missing from older files take their default value. Nulls in newer files are preserved.
        """
        base_path = self.root / table.name
        layout = self._layout(table)
        if partitions is None:
            paths = [str(base_path)] if base_path.exists() else []
        else:
            partitions = list(partitions)
            partition_paths = (
                base_path / name
                for name in sorted(set(map(layout.outer_folder, partitions)))
            )
            paths = [str(path) for path in partition_paths if path.exists()]
        if not paths:
            return table.empty(self.spark)
        schema = (
            table.with_column(layout.column, layout.type) if layout else table
        ).ddl
        if apply_defaults and table.defaults:
            schema = StructType.fromDDL(schema)
            for name, default in table.defaults.items():
                schema[name].metadata = {"EXISTS_DEFAULT": default}
        df = (
            self.spark.read.schema(schema)
            .option("basePath", str(base_path))
            .parquet(*paths)
        )
        if partitions and layout.month_column:
            date_literals = ", ".join(f"date'{day}'" for day in partitions)
            df = df.filter(f"{layout.column} in ({date_literals})")
        return df.selectExpr(*table.columns)

    def read_touched(self, table: Table, incoming_df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by `incoming_df`."""
        # Collects only one value per partition: a date or a bucket number.
        affected_partitions = (
            incoming_df.selectExpr(table.partitioning.expression).distinct().collect()
        )
        return self.read(table, [value for (value,) in affected_partitions])

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        arrange: bool = True,
        whole: bool = False,
    ) -> None:
        """Append `rows` to an append-only table; otherwise overwrite the affected partitions, or all if `whole`.

        With `arrange`, rows are first rebalanced evenly across tasks, splitting skewed partitions.
        Each file is sorted by the table's key, which lets readers skip row groups.
        """
        rows = table.conform(rows)
        layout = self._layout(table)
        partition_exprs = table.partitioning.levels if table.partitioning else {}
        if partition_exprs:
            rows = rows.withColumns(
                {
                    column: expr(expression)
                    for column, expression in partition_exprs.items()
                }
            )
        if arrange:
            rows = rows.hint("rebalance", *partition_exprs)
        rows = rows.sortWithinPartitions(*dict.fromkeys([*partition_exprs, *table.key]))
        partition_columns = list(layout.levels) if layout else []
        writer = _overwrite_writer(rows, partition_columns, whole)
        (writer.mode("append") if table.append_only else writer).parquet(
            f"{self.root}/{table.name}"
        )

    def write_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        map_concurrently(
            self.spark,
            lambda table: self.write(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def change(self) -> AbstractContextManager[TableFolder]:
        """Return a context manager that yields a staging area and commits its contents on successful exit.

        Any interrupted commit is recovered first, so read the tables inside the `with` block.
        """
        self.recover()
        self._require_current_layout()
        return self._staging()

    def recover(self) -> None:
        """Roll forward any commit that an earlier run fully staged but didn't finish publishing."""
        for folder in self._unfinished_changes():
            log.warning("Completing the interrupted change in %s", folder)
            self._publish(
                _StagedTables(self.spark, str(folder), self.tables), again=True
            )
            (folder / _RECOVERED_MARKER).touch()

    def require_settled(self) -> None:
        """Raise `TablesNotReadyError` if a commit is incomplete or a table has an outdated layout."""
        if self._unfinished_changes():
            raise TablesNotReadyError(
                f"A change to {self.root} is unfinished. Wait for it or, if it was interrupted, run it again."
            )
        self._require_current_layout()

    def upgrade_layout(self) -> None:
        """Migrate tables partitioned only by month to daily partitions. Rerunning is a no-op."""
        self.recover()
        for table in filter(self._is_stored_by_month, self.tables):
            with self._staging() as staged:
                staged.write(table, self.read(table))
                (staged.root / table.name / _FULL_OVERWRITE_MARKER).touch()

    def _layout(self, table: Table) -> Partitioning | None:
        return table.partitioning

    def _is_stored_by_month(self, table: Table) -> bool:
        """Check for data files directly under a month partition. All months share a layout, so one check suffices."""
        base_path = self.root / table.name
        layout = self._layout(table)
        months = (
            _list_partition_values(base_path, layout.month_column)
            if layout and layout.month_column
            else []
        )
        names = (
            (base_path / f"{layout.month_column}={months[0]}").child_names()
            if months
            else []
        )
        return any(name.endswith(".parquet") for name in names)

    def _require_current_layout(self) -> None:
        if outdated := [
            table.name for table in self.tables if self._is_stored_by_month(table)
        ]:
            raise TablesNotReadyError(
                f"{', '.join(outdated)} in {self.root} is stored by month. Run migrate first."
            )

    def _unfinished_changes(self) -> list[HadoopPath]:
        folders = (
            self.root / _STAGING_FOLDER / name
            for name in (self.root / _STAGING_FOLDER).child_names()
        )
        return [
            folder
            for folder in folders
            if (folder / _READY_MARKER).exists()
            and not (folder / _RECOVERED_MARKER).exists()
        ]

    @contextmanager
    def _staging(self) -> Iterator[TableFolder]:
        folder = ManagedFolder(
            self.spark, f"{self.root}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        )
        staged = _StagedTables(self.spark, str(folder), self.tables)
        try:
            yield staged
        except Exception:
            folder.remove()
            raise
        (folder / _READY_MARKER).touch()
        self._publish(staged)
        # Delete the marker first so a partially deleted staging directory is never treated as complete.
        folder.remove_file(_READY_MARKER)
        folder.remove()

    def _publish(self, staged: TableFolder, again: bool = False) -> None:
        """Copy staged tables to their targets. Append-only tables act as audit logs, so they are written last."""

        def publish_table(table: Table) -> None:
            df = staged.read(table)
            full_overwrite = (
                staged.root / table.name / _FULL_OVERWRITE_MARKER
            ).exists()
            if again and not full_overwrite and self._is_stored_by_month(table):
                raise TablesNotReadyError(
                    f"Complete the change in {staged.root} with the version that began it."
                )
            if again and table.append_only:
                df = df.join(self.read(table), list(table.key), "left_anti")
            self.write(table, df, arrange=False, whole=full_overwrite)

        changed_tables = [table for table in self.tables if staged.has(table)]
        map_concurrently(
            self.spark,
            publish_table,
            [table for table in changed_tables if not table.append_only],
        )
        map_concurrently(
            self.spark,
            publish_table,
            [table for table in changed_tables if table.append_only],
        )


class _StagedTables(TableFolder):
    """Staging tables, stored unpartitioned in a few large files because they are read only once."""

    def _layout(self, table: Table) -> None:
        return None


def _list_partition_values(folder: HadoopPath, column: str) -> list[str]:
    """Return the partition values of `column` under `folder`, in descending lexicographic order."""
    return [
        name.partition("=")[2]
        for name in reversed(folder.child_names())
        if name.startswith(f"{column}=")
    ]


def _overwrite_writer(
    rows: DataFrame, partition_columns: Sequence[str], whole: bool = False
) -> DataFrameWriter:
    mode = "dynamic" if partition_columns and not whole else "static"
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_columns)
    )
