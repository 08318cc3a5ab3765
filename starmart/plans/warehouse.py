"""Access to the data tables and control table stored under a warehouse location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmart.operators.joins import union_all
from starmart.plans.control import CONTROL_TABLE, LoadControl
from starmart.plans.model import DIMENSIONS, FACT_SALES, STAR_TABLES
from starmart.storage.schema import (
    RUN_TIME,
    Field,
    Partitioning,
    TableSpec,
    conform,
    fields,
)
from starmart.storage.table import Change, Table

# Format the run timestamp as 20 digits (year through microsecond), both in SQL and with `strftime`.
_RUN_PARTITIONING = Partitioning(
    "run", "rpad(regexp_replace(string(run_at), '[^0-9]', ''), 20, '0')"
)
_RUN_FORMAT = "%Y%m%d%H%M%S%f"


class Star(Protocol):
    """Interface for reading the tables of the star schema."""

    def read(self, spec: TableSpec) -> DataFrame: ...


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the star schema, unaffected by later loads."""

    tables: Mapping[TableSpec, DataFrame]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.tables[spec]


def run_log_table(table_name: str, /, **column_types: str) -> TableSpec:
    """Build the spec for a log table partitioned by run."""
    run_at = Field("run_at", "timestamp_ntz", default=RUN_TIME)
    return TableSpec(
        table_name, (run_at, *fields(**column_types)), partitioning=_RUN_PARTITIONING
    )


def violations_log(spec: TableSpec) -> TableSpec:
    """Return the spec for the log of a table's column rule violations."""
    return run_log_table(
        f"{spec.name}_violations", id="bigint", column_name="string", rule="string"
    )


DROPPED_LINES = run_log_table(
    "fact_sales_dropped", line_id="bigint", order_id="bigint", reason="string"
)
REMOVED_FACTS = TableSpec(
    "fact_sales_removed",
    (
        *FACT_SALES.fields,
        Field("removed_at", "timestamp_ntz", default=RUN_TIME),
        Field("reason", "string"),
    ),
    id=FACT_SALES.key,
)
LOGS = (DROPPED_LINES, REMOVED_FACTS, *map(violations_log, STAR_TABLES))


class Warehouse:
    """A stateless handle to a warehouse location. Every call reads the current state from storage."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.control = LoadControl(spark, location)

    def table(self, spec: TableSpec) -> Table:
        """Open a table for reading and writing."""
        return Table(self.spark, self.location, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot. Later loads do not affect the returned rows."""
        return self.table(spec).read()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables in the star schema.

        The fact table is opened first. Loads write it last, so the snapshot keeps referential
        integrity even during a concurrent load. The fact table also includes its partition
        column, `order_year`, to allow partition pruning.
        """
        fact_df = self.table(FACT_SALES).read_with_partition()
        return Snapshot(
            {FACT_SALES: fact_df, **{spec: self.read(spec) for spec in DIMENSIONS}}
        )

    def create_views(self) -> None:
        """Register snapshots of the star schema, log and control tables as temp views named after the tables."""
        for spec, df in self.snapshot().tables.items():
            df.createOrReplaceTempView(spec.name)
        for spec in LOGS:
            self.read(spec).createOrReplaceTempView(spec.name)
        self.control.read().createOrReplaceTempView(CONTROL_TABLE)

    def log(self, spec: TableSpec, run_at: datetime, entries: DataFrame | None) -> None:
        """Write a run's entries to a `run_log_table`, overwriting any from an earlier attempt at that run."""
        table = self.table(spec)
        existing_paths = table.paths([run_at.strftime(_RUN_FORMAT)])
        if entries is not None:
            table.commit(
                Change(conform(entries, spec, run_at), replaces=existing_paths)
            )
        elif existing_paths:
            table.commit(Change(replaces=existing_paths))

    def status(self, specs: Sequence[TableSpec] = STAR_TABLES) -> DataFrame:
        """Return the control row and `row_count` for each of the given tables."""
        rows = union_all(
            self.read(spec).selectExpr(f"'{spec.name}' as process") for spec in specs
        )
        row_counts = rows.groupBy("process").agg(count("*").alias("row_count"))
        states = self.control.read().filter(
            col("process").isin([spec.name for spec in specs])
        )
        return states.join(row_counts, "process", "left").fillna({"row_count": 0})
