"""Atomic multi-table commits on plain files.

Spark writes every change to a new directory. A small numbered manifest then lists the directories that make up each
table, and the latest manifest is the current version. A job's tables therefore change atomically, readers get
snapshot isolation, and existing data is never overwritten or deleted.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.sql import commas, alias_columns
from roadledger.sources.folder import Folder, format_numbered_name
from roadledger.sources.lock import DEFAULT_LEASE, Lock, StoreBusyError, exclusive
from roadledger.sources.scratch import (
    NO_SUCCESS_MARKER,
    new_scratch_path,
    scratch_scope,
)
from roadledger.sources.table import Table, TableSource

_log = logging.getLogger(__name__)

# How long a micro-batch or a finished mining run waits for the lock before failing.
LOCK_WAIT_TIMEOUT = timedelta(minutes=30)

SMALL_WRITE_BYTES = 64 * 2**20

_VERSIONS_DIR = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Store(TableSource):
    """One version of the tables under a root directory, plus this instance's uncommitted changes.

    Attributes:
        version: The number of the manifest that was opened or last committed; 0 for a new store.
        notes: Metadata that a job needs after a restart, committed together with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, lease: timedelta = DEFAULT_LEASE
    ):
        """Open the latest version. A lock not renewed within ``lease`` is considered stale."""
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._lease = lease
        self._lock: Lock | None = None
        self.refresh()

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def reopened(self) -> "Store":
        """Return an independent instance of this store at its latest version."""
        return Store(self.spark, self.root, self._lease)

    def snapshot(self) -> "Store":
        """Return a point-in-time view for reading the tables, unaffected by later changes to this instance."""
        view = copy.copy(self)
        view._paths = dict(self._paths)
        return view

    def refresh(self) -> None:
        """Load the latest version, discarding uncommitted changes."""
        latest = self._folder.newest(_VERSIONS_DIR)
        self.version = latest.number if latest else 0
        manifest = (
            json.loads(
                self._folder.read_text(
                    format_numbered_name(_VERSIONS_DIR, self.version)
                )
            )
            if latest
            else {}
        )
        self._paths: dict[str, dict[str, int]] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def commit(self) -> None:
        """Publish every change since the last commit as one new version."""
        if self._lock and self._lock.has_lapsed:
            raise StoreBusyError(
                f"The lock on {self.root} could not be renewed, so another run may have taken over."
            )
        manifest = json.dumps(
            {"tables": self._paths, "notes": self.notes}, indent=1, sort_keys=True
        )
        if not self._folder.create(
            format_numbered_name(_VERSIONS_DIR, self.version + 1), manifest
        ):
            raise StoreBusyError(
                f"Another run changed {self.root} after version {self.version}."
            )
        self.version += 1
        _log.info("Committed version %d of %s", self.version, self.root)

    @contextmanager
    def run(self, wait: timedelta = timedelta(0)) -> Iterator[None]:
        """Hold the write lock for the duration of the block, starting from the latest version.

        On exit, uncommitted changes are discarded and scratch tables written inside the block are deleted.
        Blocks may nest; the outermost holds the lock.

        Raises:
            StoreBusyError: Another run still holds the lock after ``wait``.
        """
        if self._lock:
            yield
            return
        with exclusive(self._folder, self._lease, wait) as lock, scratch_scope(
            self.spark
        ):
            self._lock = lock
            try:
                self.refresh()
                yield
            finally:
                self._lock = None
                self.refresh()

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._scan(table, self._paths_of(table)).selectExpr(*table.columns)

    def read_after(self, table: Table, watermark: int) -> DataFrame:
        """Read rows whose incremental column exceeds ``watermark``, skipping the files of earlier appends."""
        paths = [
            path
            for path, max_value in self._paths_of(table).items()
            if max_value > watermark
        ]
        return (
            self._scan(table, paths)
            .selectExpr(*table.columns)
            .filter(f"{table.rising or table.surrogate} > {watermark}")
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table has any files."""
        return bool(self._paths_of(table))

    def highest(self, table: Table) -> int:
        """Return the high-water mark of the table's incremental column, or 0 if there is none."""
        return max(self._paths_of(table).values(), default=0)

    def locations(self) -> dict[str, list[str]]:
        """Return the directories and files of every table in this version, for external readers."""
        return {
            name: [f"{self.root}/{name}/{path}" for path in paths]
            for name, paths in sorted(self._paths.items())
        }

    def superseded(self) -> list[str]:
        """List data directories unreferenced by this version. Safe to delete once no run or older reader is active."""
        referenced = {
            f"{name}/{path.partition('/')[0]}"
            for name, paths in self._paths.items()
            for path in paths
        }
        return [
            f"{self.root}/{folder}"
            for folder in self._folder.names("*/write=*")
            if folder not in referenced
        ]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the rows as written."""
        paths, row_count = self._write(table, df)
        if row_count:
            self._paths[table.name] = self._paths_of(table) | paths
        return self._scan(table, paths if row_count else ()).selectExpr(*table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._paths[table.name], _ = self._write(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_values: Iterable[int | None]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        replaced = self._partitions(table, partition_values)
        retained = {
            path: max_value
            for path, max_value in self._paths_of(table).items()
            if path not in replaced
        }
        self._paths[table.name] = retained | self._write(table, df)[0]

    def take_partition(self, table: Table, partition_value: int | None) -> DataFrame:
        """Remove one partition from the table and return its rows."""
        removed = self._partitions(table, [partition_value])
        self._paths[table.name] = {
            path: max_value
            for path, max_value in self._paths_of(table).items()
            if path not in removed
        }
        return self._scan(table, removed).selectExpr(*table.columns)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace files containing a key in ``updates_df`` with ``merge_fn(their rows, updates_df)`` (copy-on-write).

        The new files are range-partitioned by key, so later updates to adjacent keys touch few of them.
        For unpartitioned tables only. ``updates_df`` is evaluated more than once.
        """
        matched_files = self._files_with_keys(table, updates_df)
        merged_df = merge_fn(
            self._scan(table, matched_files).selectExpr(*table.columns),
            table.conform(updates_df),
        )
        paths = dict(self._paths_of(table))
        for folder in {file.partition("/")[0] for file in matched_files} & paths.keys():
            paths |= dict.fromkeys(
                self._listing(table, f"{folder}/part-*"), paths.pop(folder)
            )
        self._paths[table.name] = {
            path: max_value
            for path, max_value in paths.items()
            if path not in matched_files
        }
        self.append(table, merged_df.repartitionByRange(*table.key))

    def compact(
        self, table: Table, merge_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the table's small writes into one, range-partitioned by key. Large writes are left untouched.

        Rows are unchanged unless ``merge_fn`` is given to merge partial rows by key.
        """
        paths = self._paths_of(table)
        small_paths = {
            path
            for path in paths
            if self._folder.size(f"{table.name}/{path}") < SMALL_WRITE_BYTES
        }
        if len({path.partition("/")[0] for path in small_paths}) > 1:
            range_columns = filter(None, (table.partition_by, *table.primary_key))
            self._paths[table.name] = {
                path: max_value
                for path, max_value in paths.items()
                if path not in small_paths
            }
            df = self._scan(table, small_paths)
            self.append(
                table,
                (merge_fn(df) if merge_fn else df).repartitionByRange(*range_columns),
            )

    def clear(self, *tables: Table) -> None:
        """Truncate the tables."""
        for table in tables:
            self._paths.pop(table.name, None)

    def _paths_of(self, table: Table) -> dict[str, int]:
        """Return the table's directories or files, each mapped to its high-water mark for the incremental column."""
        return self._paths.get(table.name, {})

    def _partitions(self, table: Table, values: Iterable[int | None]) -> set[str]:
        suffixes = tuple(
            f"/{table.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        )
        return {path for path in self._paths_of(table) if path.endswith(suffixes)}

    def _scan(self, table: Table, paths: Iterable[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        locations = [f"{base_path}/{path}" for path in sorted(paths)]
        if not locations:
            return table.empty(self.spark)
        return (
            self.spark.read.schema(table.ddl)
            .option("basePath", base_path)
            .parquet(*locations)
        )

    def _write(self, table: Table, df: DataFrame) -> tuple[dict[str, int], int]:
        folder = f"write=w{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = alias_columns(
            count="count(*)", highest=f"max({table.rising or table.surrogate or 0})"
        )
        writer = (
            table.conform(df)
            .observe(observation, *metric_exprs)
            .write.options(**NO_SUCCESS_MARKER)
        )
        writer.parquet(
            f"{self.root}/{table.name}/{folder}", partitionBy=table.partition_by
        )
        paths = (
            self._listing(table, f"{folder}/*=*") if table.partition_by else [folder]
        )
        metrics = observation.get
        _log.info("Wrote %d rows of %s", metrics["count"], table.name)
        return dict.fromkeys(paths, metrics["highest"] or 0), metrics["count"]

    def _listing(self, table: Table, pattern: str) -> list[str]:
        return [
            name.partition("/")[2]
            for name in self._folder.names(f"{table.name}/{pattern}")
        ]

    def _files_with_keys(self, table: Table, updates_df: DataFrame) -> set[str]:
        """Return the table's files that contain a key in ``updates_df``, using null-safe matching.

        Only row groups that overlap the range of the first key column in ``updates_df`` are read.
        """
        if not self.holds(table):
            return set()
        key_expr = f"struct({commas(table.key)}) AS key"
        first_key = F.col(table.key[0])
        predicate = (
            first_key.between(
                *updates_df.agg(F.min(first_key), F.max(first_key)).first()
            )
            | first_key.isNull()
        )
        existing_df = self._scan(table, self._paths_of(table)).filter(predicate)
        existing_df = existing_df.selectExpr(
            key_expr, "substring_index(_metadata.file_path, '/', -2) AS file"
        )
        matched_df = existing_df.join(
            table.conform(updates_df).selectExpr(key_expr), "key", "left_semi"
        )
        return {row.file for row in matched_df.select("file").distinct().collect()}
