"""The control table: one row per load process, with its watermark and latest run status."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.operators.marks import INITIAL_WATERMARK
from starmart.storage.files import RevisionStore

CONTROL_TABLE = "load_control"
OK, FAILED, SKIPPED = "OK", "FAILED", "SKIPPED"

_TIMESTAMP_COLUMNS = ("last_run_at", "mark")
_CONTROL_SCHEMA = (
    "process string, last_run_at timestamp_ntz, mark timestamp_ntz, rows_inserted bigint, rows_updated bigint, "
    "bad_rows bigint, rows_taken bigint, status string, message string"
)


@dataclass(frozen=True)
class ProcessState:
    """One control table row. `last_run_at` and the watermark (`mark`) advance only when a load succeeds."""

    process: str
    last_run_at: datetime = INITIAL_WATERMARK
    mark: datetime = INITIAL_WATERMARK
    rows_inserted: int = 0
    rows_updated: int = 0
    bad_rows: int | None = 0
    rows_taken: int = 0
    status: str = OK
    message: str | None = None

    def held_back(
        self, status: str, message: str, bad_rows: int | None = None
    ) -> ProcessState:
        """Return the state after a load that wrote nothing, preserving the last run time and watermark."""
        reset_state = ProcessState(self.process, self.last_run_at, self.mark)
        return replace(reset_state, bad_rows=bad_rows, status=status, message=message)

    def to_json(self) -> dict:
        return asdict(self) | {
            name: getattr(self, name).isoformat() for name in _TIMESTAMP_COLUMNS
        }

    @classmethod
    def from_json(cls, row: dict) -> ProcessState:
        return cls(
            **row
            | {name: datetime.fromisoformat(row[name]) for name in _TIMESTAMP_COLUMNS}
        )


class LoadControl:
    """The control table of one warehouse. Its few rows are stored as JSON, so accessing it triggers no Spark job."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._revisions = RevisionStore(spark, f"{location}/{CONTROL_TABLE}")
        self._writing = Lock()

    def state(self, process: str) -> ProcessState | None:
        """Return the process's state, or None if it has no row."""
        return self._load()[1].get(process)

    def mark(self, process: str) -> datetime | None:
        """Return the process's watermark, or None if it has no row."""
        state = self.state(process)
        return state and state.mark

    def seed(self, processes: Iterable[str]) -> None:
        """Insert a row with the initial watermark for each process that has none."""
        with self._writing:
            revision, states = self._load()
            if new_states := {
                name: ProcessState(name) for name in processes if name not in states
            }:
                self._store(revision + 1, states | new_states)

    def record(self, state: ProcessState) -> None:
        """Upsert a process's row. Concurrent loads can safely share one `LoadControl`."""
        with self._writing:
            revision, states = self._load()
            self._store(revision + 1, states | {state.process: state})

    def read(self) -> DataFrame:
        """Return a snapshot of the control table as a DataFrame."""
        rows_json = json.dumps([state.to_json() for state in self._load()[1].values()])
        return self._spark.tvf.inline(
            F.from_json(lit(rows_json), f"array<struct<{_CONTROL_SCHEMA}>>")
        )

    def _load(self) -> tuple[int, dict[str, ProcessState]]:
        revision = self._revisions.newest()
        rows = self._revisions.read(revision) if revision else []
        return revision, {row["process"]: ProcessState.from_json(row) for row in rows}

    def _store(self, revision: int, states: dict[str, ProcessState]) -> None:
        self._revisions.write(revision, [state.to_json() for state in states.values()])
