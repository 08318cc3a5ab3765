"""Incremental loads. Each extracts the rows changed since its watermark and merges them into one table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit

from starmart.operators.constraints import (
    all_references_exist,
    build_violation_condition,
    find_orphan_references,
    column_violations,
    raise_on_violations,
)
from starmart.operators.joins import filter_by_ids
from starmart.operators.marks import INITIAL_WATERMARK, is_after_watermark
from starmart.operators.merge import (
    STORED,
    Batch,
    audit_keys,
    insert_absent,
    stage_batch,
    upsert,
)
from starmart.operators.versions import (
    SOURCE_MODIFIED_AT,
    add_versions,
    is_versioned,
    stage_versions,
)
from starmart.plans import dimensions, facts, model, parking, removals
from starmart.plans.control import FAILED, ProcessState
from starmart.plans.dimensions import DROP_REASON
from starmart.plans.warehouse import DROPPED_LINES, Warehouse, violations_log
from starmart.session import run_concurrently
from starmart.sources.catalog import EXTRACT_DAY, MODIFIED
from starmart.sources.changes import Candidates, ChangeScope, filter_recent_extracts
from starmart.sources.deletions import without_deleted
from starmart.sources.source import PrefilteredSource, Source
from starmart.storage.schema import TableSpec, conform
from starmart.storage.scratch import Scratch
from starmart.storage.table import Change, Table, TableState

# Load metadata staged with each extracted row, in addition to the target table's columns.
_METADATA_COLUMNS = {SOURCE_MODIFIED_AT: "timestamp_ntz", DROP_REASON: "string"}
# Rows subject to column constraints. A missing measure both drops the line and counts as a violation.
_VALIDATION_FILTER = (
    f"({DROP_REASON} is null or {DROP_REASON} = '{facts.MISSING_MEASURE}')"
)


@dataclass(frozen=True)
class LoadRun:
    """Context for one run of the loads. Strict mode rejects a batch if any row violates a column constraint."""

    source: Source
    warehouse: Warehouse
    at: datetime
    strict: bool = False


class Load(ABC):
    """Base class for table loads. `perform` runs the shared steps; subclasses define the extract and merge logic."""

    spec: TableSpec
    scope: ChangeScope | None
    late_changes: bool
    # Extra columns to stage that are not in the target schema.
    carried: Sequence[str] = ()

    def perform(self, table: Table, run: LoadRun, state: ProcessState) -> ProcessState:
        """Load the table and return the control row to record.

        The batch is staged once, so its rows and the new watermark come from the same source read.
        The table is published last, with the control row as its commit note. A run that fails before
        publishing can be rerun, and one that fails afterwards is recovered from the note.
        """
        with Scratch(table.spark, self.spec.compression) as scratch:
            candidates = self.candidates(run, state, scratch)
            batch = self.stage(
                table,
                self.take(candidates.source, run, state),
                run.at,
                scratch,
                candidates.ids,
            )
            if run.strict and batch.totals.bad_rows:
                self.log_violations(run, batch)
                return state.held_back(
                    FAILED,
                    f"see {violations_log(self.spec).name}",
                    batch.totals.bad_rows,
                )

            change = self.merge(table, batch, run.at)
            steps = [
                partial(self.write_and_audit, run.warehouse, table, change),
                partial(self.log_violations, run, batch),
                partial(self.set_aside, run, state, batch.staged),
            ]
            draft, *_ = run_concurrently(table.spark, steps)

        watermark = max(state.mark, batch.totals.newest_stamp or state.mark)
        counts = (
            change.inserted,
            change.updated,
            batch.totals.bad_rows,
            batch.totals.taken,
        )
        new_state = ProcessState(state.process, run.at, watermark, *counts)
        table.publish(draft, note=new_state.to_json())
        return new_state

    def candidates(
        self, run: LoadRun, state: ProcessState, scratch: Scratch
    ) -> Candidates:
        """Return the subset of the source to scan in this run, or the full source if there is no scope."""
        if self.scope is None or state.mark == INITIAL_WATERMARK:
            return Candidates(run.source)
        is_changed = is_after_watermark(MODIFIED, state.mark)
        if self.late_changes:
            is_changed |= col(EXTRACT_DAY) > state.last_run_at.date()
        return self.scope.matching(
            run.source, is_changed, scratch, also=self.waiting_ids(run, state)
        )

    def waiting_ids(self, run: LoadRun, state: ProcessState) -> DataFrame | None:
        """Return the IDs pending retry from earlier runs, whether or not their rows have changed."""
        return None

    @abstractmethod
    def take(self, source: Source, run: LoadRun, state: ProcessState) -> DataFrame:
        """Extract this run's rows, with `source_modified_at` and, if rows can be dropped, `drop_reason`."""

    def stage(
        self,
        table: Table,
        extracted_df: DataFrame,
        run_at: datetime,
        scratch: Scratch,
        ids: DataFrame | None = None,
    ) -> Batch:
        """Stage the extracted rows and compute the `newest_stamp`, `taken` (changed rows) and `bad_rows` metrics.

        Rows are staged as is so that oversized values can be reported. The rows to merge are conformed to the schema.
        """
        input_columns = set(extracted_df.columns)
        staging_df = extracted_df.selectExpr(
            *[
                name
                for name in self.spec.columns
                if name in input_columns and name not in _METADATA_COLUMNS
            ],
            *[
                name if name in input_columns else f"cast(null as {dtype}) as {name}"
                for name, dtype in _METADATA_COLUMNS.items()
            ],
            *self.carried,
        )
        metric_exprs = [
            f"max({SOURCE_MODIFIED_AT}) as newest_stamp",
            f"count({SOURCE_MODIFIED_AT}) as taken",
            f"count_if({_VALIDATION_FILTER} and {build_violation_condition(self.spec, input_columns)}) as bad_rows",
        ]
        stage_fn = (
            partial(stage_versions, by_content=self.late_changes)
            if is_versioned(self.spec)
            else stage_batch
        )
        batch = stage_fn(
            table,
            staging_df,
            scratch,
            accept=f"{DROP_REASON} is null",
            totals=metric_exprs,
            ids=ids,
        )
        return replace(
            batch,
            rows=conform(batch.rows, self.spec, run_at, keep=[STORED, *self.carried]),
        )

    @abstractmethod
    def merge(self, table: Table, batch: Batch, run_at: datetime) -> Change:
        """Build the change that merges the batch into the table."""

    def write_and_audit(
        self, warehouse: Warehouse, table: Table, change: Change
    ) -> TableState:
        """Write and audit a change, then return the unpublished draft."""
        draft = table.write(change)
        self.audit(warehouse, table, draft)
        return draft

    def audit(self, warehouse: Warehouse, table: Table, draft: TableState) -> None:
        """Validate the draft before publishing, and raise if a check fails."""
        audit_keys(table, draft)

    def log_violations(self, run: LoadRun, batch: Batch) -> None:
        """Log the batch's column constraint violations."""
        violations_df = (
            column_violations(batch.staged.filter(_VALIDATION_FILTER), self.spec)
            if batch.totals.bad_rows
            else None
        )
        run.warehouse.log(violations_log(self.spec), run.at, violations_df)

    def set_aside(
        self, run: LoadRun, state: ProcessState, staged_df: DataFrame
    ) -> None:
        """Record the staged rows that were dropped from the load."""


@dataclass(frozen=True)
class DimensionLoad(Load):
    """Load a dimension as SCD Type 2 if it is versioned, or as SCD Type 1 (overwrite) otherwise.

    With `late_changes`, a run also picks up members extracted since the last run with an old or null timestamp,
    or all members if there is no scope. Such a member gets a version only if it is new or an attribute differs.
    """

    spec: TableSpec
    members: Callable[[Source], DataFrame]
    scope: ChangeScope | None = None
    overwritten: Sequence[str] | None = None
    late_changes: bool = False

    def take(self, source: Source, run: LoadRun, state: ProcessState) -> DataFrame:
        members_df = self.members(source)
        return (
            members_df
            if self.late_changes
            else members_df.filter(is_after_watermark(SOURCE_MODIFIED_AT, state.mark))
        )

    def merge(self, table: Table, batch: Batch, run_at: datetime) -> Change:
        if is_versioned(self.spec):
            return add_versions(table, batch, run_at.date())
        return upsert(table, batch, self.overwritten)


class CalendarLoad(DimensionLoad):
    """Load the date dimension without a watermark. Each run inserts the missing dates needed to cover its orders."""

    def candidates(
        self, run: LoadRun, state: ProcessState, scratch: Scratch
    ) -> Candidates:
        return Candidates(
            prune_source_to_missing_dates(
                run.source, run.warehouse.table(self.spec), scratch
            )
        )

    def take(self, source: Source, run: LoadRun, state: ProcessState) -> DataFrame:
        return self.members(source)

    def merge(self, table: Table, batch: Batch, run_at: datetime) -> Change:
        return insert_absent(table, batch)


def prune_source_to_missing_dates(
    source: Source, date_table: Table, scratch: Scratch
) -> Source:
    """Filter the source to the orders that determine which dates are missing from the date dimension.

    Usually these are the few orders that extend the date range, and no other orders are shuffled. All orders
    are needed only if the dimension has gaps, or an order falls before its range or years after it.
    """
    if date_table.is_empty:
        return source
    min_date, max_date, date_count = (
        date_table.read().agg(F.min("date"), F.max("date"), count("*")).first()
    )
    table_name = "salesorderheader"
    is_out_of_range = ~col("orderdate").cast("date").between(min_date, max_date)
    candidate_ids_df = scratch.keep(
        source.rows(table_name).filter(is_out_of_range).select("salesorderid")
    )
    extracts_df = filter_by_ids(
        filter_recent_extracts(source.rows(table_name), is_out_of_range),
        "salesorderid",
        candidate_ids_df,
        hot=False,
    )
    new_dates_df = scratch.keep(
        source.with_rows({table_name: extracts_df})
        .latest(table_name)
        .filter(is_out_of_range)
        .select("orderdate")
    )
    (min_new_date,) = new_dates_df.agg(F.min("orderdate").cast("date")).first()
    is_append_only = min_new_date is None or (
        max_date < min_new_date
        and min_new_date.year <= (max_date + timedelta(days=1)).year
    )
    return (
        source.with_rows({table_name: new_dates_df})
        if is_append_only and date_count == (max_date - min_date).days + 1
        else source
    )


@dataclass(frozen=True)
class SalesLoad(Load):
    """Load the sales fact table. By default, dropped lines are logged, advance the watermark and are not retried.

    With `retry_dropped`, dropped lines are quarantined and retried on every later run until they load. With
    `late_changes`, a run also picks up every line or order extracted since the last run, even if its timestamp
    is old or null. With `deletions`, it first deletes the facts of deleted lines and orders, and does not reload
    them. The options can be combined; the last two require an archive of extracts.
    """

    retry_dropped: bool = False
    late_changes: bool = False
    deletions: bool = False

    spec = model.FACT_SALES
    scope = facts.LINE_SCOPE
    carried = facts.ORDER_AMOUNTS

    def perform(self, table: Table, run: LoadRun, state: ProcessState) -> ProcessState:
        with facts.size_tasks_for_source(run.source):
            if self.deletions:
                write_fn = partial(self.write_and_audit, run.warehouse, table)
                removals.remove_deleted_facts(
                    run.source, run.warehouse, table, run.at, write_fn
                )
            return super().perform(table, run, state)

    def candidates(
        self, run: LoadRun, state: ProcessState, scratch: Scratch
    ) -> Candidates:
        if state.mark == INITIAL_WATERMARK:
            return Candidates(PrefilteredSource(run.source, scratch))
        return super().candidates(run, state, scratch)

    def waiting_ids(self, run: LoadRun, state: ProcessState) -> DataFrame | None:
        return (
            parking.get_quarantined_line_ids(run.warehouse, state.last_run_at)
            if self.retry_dropped
            else None
        )

    def take(self, source: Source, run: LoadRun, state: ProcessState) -> DataFrame:
        lines_df = facts.build_fact_candidates(
            without_deleted(source) if self.deletions else source, run.warehouse
        )
        should_process = is_after_watermark(SOURCE_MODIFIED_AT, state.mark)
        if self.late_changes:
            should_process |= (
                greatest("line_extracted_on", "order_extracted_on")
                > state.last_run_at.date()
            )
        if self.retry_dropped:
            lines_df = lines_df.join(
                self.waiting_ids(run, state).withColumn("is_parked", lit(True)),
                "line_id",
                "left",
            )
            should_process |= col("is_parked")
        return lines_df.filter(should_process)

    def stage(
        self,
        table: Table,
        extracted_df: DataFrame,
        run_at: datetime,
        scratch: Scratch,
        ids: DataFrame | None = None,
    ) -> Batch:
        """Stage rows without the derived amounts, which are recomputed from their inputs when needed."""

        def derive_amounts(df: DataFrame) -> DataFrame:
            return conform(
                facts.with_amounts(df), self.spec, keep=[STORED, *self.carried]
            )

        batch = super().stage(
            table, extracted_df.drop(*facts.DERIVED_AMOUNTS), run_at, scratch, ids
        )
        return replace(
            batch,
            staged=facts.with_amounts(batch.staged),
            rows=derive_amounts(batch.rows),
            derive=derive_amounts,
        )

    def merge(self, table: Table, batch: Batch, run_at: datetime) -> Change:
        return upsert(table, batch, [*facts.REFRESHED_MEASURES, "updated_at"])

    def audit(self, warehouse: Warehouse, table: Table, draft: TableState) -> None:
        def audit_foreign_keys() -> None:
            if (written_df := table.rows_added_by(draft)) is not None:
                dimension_keys = {
                    spec.key: warehouse.read(spec).select(spec.key)
                    for spec in model.DIMENSIONS
                }
                if not all_references_exist(written_df, dimension_keys):
                    raise_on_violations(
                        find_orphan_references(written_df, dimension_keys),
                        "fact_sales would refer to missing dimension rows",
                    )

        run_concurrently(
            warehouse.spark, [audit_foreign_keys, partial(audit_keys, table, draft)]
        )

    def set_aside(
        self, run: LoadRun, state: ProcessState, staged_df: DataFrame
    ) -> None:
        if self.retry_dropped:
            parking.update_quarantine(
                run.warehouse, staged_df, run.at, state.last_run_at
            )
        else:
            dropped_df = staged_df.filter(isnotnull(DROP_REASON)).withColumnRenamed(
                DROP_REASON, "reason"
            )
            run.warehouse.log(DROPPED_LINES, run.at, dropped_df)


CALENDAR = CalendarLoad(model.DIM_DATE, dimensions.calendar)
# The territory and offer tables are so small that change detection would cost more than a full scan.
TERRITORIES = DimensionLoad(model.DIM_TERRITORY, dimensions.territories)
PROMOTIONS = DimensionLoad(
    model.DIM_PROMOTION,
    dimensions.promotions,
    overwritten=("description", "discount_rate"),
)
PRODUCTS = DimensionLoad(model.DIM_PRODUCT, dimensions.products, ChangeScope("product"))
CUSTOMERS = DimensionLoad(
    model.DIM_CUSTOMER,
    dimensions.customers,
    ChangeScope(
        "salescustomer",
        contributors={"person": "personid", "store": "storeid"},
        details={"personcontact": "personid", "entityaddress": "customerid"},
    ),
)
SALESPEOPLE = DimensionLoad(
    model.DIM_SALESPERSON,
    dimensions.salespeople,
    ChangeScope("salesperson", {"person": "businessentityid"}),
)
SALES = SalesLoad()
SALES_WITH_RETRY = SalesLoad(retry_dropped=True)
SALES_WITH_LATE_CHANGES = SalesLoad(late_changes=True)

DIMENSION_LOADS = (CALENDAR, TERRITORIES, PROMOTIONS, PRODUCTS, CUSTOMERS, SALESPEOPLE)
ALL_LOADS = (*DIMENSION_LOADS, SALES)


def with_dimension_loads(sales_load: SalesLoad) -> tuple[Load, ...]:
    """Return the dimension loads followed by the given fact load, all using its `late_changes` setting."""
    return (
        *(
            replace(load, late_changes=sales_load.late_changes)
            for load in DIMENSION_LOADS
        ),
        sales_load,
    )
