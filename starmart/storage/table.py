"""Parquet tables updated with the write-audit-publish pattern.

Overwriting Parquet in place can leave a partially written table. Instead, each write goes to a new
directory and a small state file lists the table's active paths, so readers see changes atomically.
Those paths are plain Parquet and hold the current values. Files are never deleted, and a table
supports only one writer at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Iterator, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_concurrently
from starmart.storage.files import RevisionStore, escape_glob, list_child_names
from starmart.storage.schema import TableSpec, conform

# The data file a row was read from, relative to the table: `data/write=.../partition=.../name`.
FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -4)"

# Overlapping writes lets one job use the cores left idle while another finishes its last tasks.
_MAX_CONCURRENT_WRITES = 2


@dataclass(frozen=True)
class Change:
    """Rows to add to a table, the directories or files they replace, and the insert and update counts.

    Each DataFrame in `more_rows` is written by a separate job, and all are published atomically.
    """

    rows: DataFrame | None = None
    replaces: Collection[str] = ()
    inserted: int = 0
    updated: int = 0
    more_rows: Sequence[DataFrame] = ()


@dataclass(frozen=True)
class TableState:
    """A table's active paths, the highest surrogate key ever assigned, and commit metadata (`note`)."""

    paths: list[str] = field(default_factory=list)
    last_key: int = 0
    note: dict = field(default_factory=dict)


class Table:
    """A snapshot of a table taken when it was opened, plus changes published through this instance."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{location}/{spec.name}"
        self._revisions = RevisionStore(spark, f"{self.path}/state")
        self.revision = self._revisions.newest()
        stored_state = (
            self._revisions.read(self.revision)
            if self.revision
            else {"schema": spec.ddl}
        )
        if (schema := stored_state.pop("schema")) != spec.ddl:
            raise ValueError(
                f"{self.path} holds ({schema}), not the declared ({spec.ddl})"
            )
        self.state = TableState(**stored_state)

    @property
    def is_empty(self) -> bool:
        return not self.state.paths

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        return self if self.revision else self.publish(self.state)

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active directories and files relative to `path`, optionally filtered by partition."""
        return [
            path
            for path in self.state.paths
            if partitions is None or _parse_partition_value(path) in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self.read_paths(self.paths(partitions))

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given directories or files of the table."""
        return self._scan(paths).drop(self.spec.partitioning.name)

    def read_with_partition(self) -> DataFrame:
        """Read the table with its partition column, so filters on that column can prune partitions."""
        return self._scan(self.paths())

    def write(self, change: Change) -> TableState:
        """Write a change's files and return the draft state that `publish` makes visible."""
        write_jobs = [
            partial(self._write_rows, df)
            for df in (change.rows, *change.more_rows)
            if df is not None
        ]
        new_paths = [
            path
            for paths in run_concurrently(
                self.spark, write_jobs, _MAX_CONCURRENT_WRITES
            )
            for path in paths
        ]
        paths = [*self._paths_without(set(change.replaces)), *new_paths]
        return TableState(paths, self.state.last_key + change.inserted, self.state.note)

    def preview(self, draft: TableState) -> Table:
        """Return a view of the table as it will be once the draft is published."""
        table = copy(self)
        table.state = draft
        return table

    def rows_added_by(self, draft: TableState) -> DataFrame | None:
        """Read a draft's newly written rows for auditing, or return None if it added no files."""
        current_paths = set(self.state.paths)
        new_paths = [
            path
            for path in draft.paths
            if path not in current_paths
            and posixpath.dirname(path) not in current_paths
        ]
        return self.read_paths(new_paths) if new_paths else None

    def publish(self, draft: TableState, note: dict | None = None) -> Table:
        """Make a draft visible to readers, storing `note` as commit metadata for crash recovery."""
        state = draft if note is None else replace(draft, note=note)
        self._revisions.write(
            self.revision + 1, {"schema": self.spec.ddl, **asdict(state)}
        )
        self.revision += 1
        self.state = state
        return self

    def commit(self, change: Change, note: dict | None = None) -> Table:
        """Apply a change atomically."""
        return self.publish(self.write(change), note)

    def replace(self, rows: DataFrame, note: dict | None = None) -> Table:
        """Overwrite the table's contents with `rows`."""
        return self.commit(Change(rows, replaces=self.paths()), note)

    def superseded_paths(self) -> list[str]:
        """List unreferenced directories and files for a retention job to expire between loads."""
        active_paths = set(self.state.paths)
        partially_active_dirs = {posixpath.dirname(path) for path in active_paths}
        partition_dirs = [
            directory
            for write_dir in self._children("data")
            for directory in self._children(write_dir)
        ]
        files = [
            file
            for directory in partition_dirs
            if directory in partially_active_dirs
            for file in self._children(directory)
        ]
        candidate_paths = sorted({*partition_dirs, *files} - partially_active_dirs)
        return [
            f"{self.path}/{path}"
            for path in candidate_paths
            if path not in active_paths
        ]

    def _scan(self, paths: Collection[str]) -> DataFrame:
        partitioning = self.spec.partitioning
        reader = self.spark.read.schema(
            f"{self.spec.ddl}, write string, {partitioning.name} {partitioning.type}"
        )
        if not paths:
            return reader.parquet().filter("false").drop("write")
        reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(
            *[escape_glob(f"{self.path}/{path}") for path in paths]
        ).drop("write")

    def _write_rows(self, rows: DataFrame) -> list[str]:
        partitioning = self.spec.partitioning
        write_dir = f"data/write={self.revision + 1:08d}-{uuid4().hex[:8]}"
        rows = conform(rows, self.spec).withColumn(
            partitioning.name, partitioning.column
        )
        if partitioning.sorted_by:
            rows = rows.sortWithinPartitions(partitioning.name, *partitioning.sorted_by)
        rows.write.partitionBy(partitioning.name).parquet(
            f"{self.path}/{write_dir}", compression=self.spec.compression
        )
        return self._children(write_dir)

    def _paths_without(self, replaced_paths: set[str]) -> Iterator[str]:
        """Yield the paths not replaced, expanding partially replaced directories into their remaining files."""
        affected_dirs = {posixpath.dirname(path) for path in replaced_paths}
        for path in self.state.paths:
            yield from (
                entry
                for entry in (self._children(path) if path in affected_dirs else [path])
                if entry not in replaced_paths
            )

    def _children(self, directory: str) -> list[str]:
        names = list_child_names(self.spark, f"{self.path}/{directory}")
        return [
            f"{directory}/{name}"
            for name in sorted(names)
            if not name.startswith(("_", "."))
        ]


def _parse_partition_value(path: str) -> str:
    return path.split("/")[2].partition("=")[2]
