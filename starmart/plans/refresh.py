"""Warehouse refresh, with a single entry point for initial loads, incremental loads and restarts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from starmart.operators.marks import INITIAL_WATERMARK
from starmart.plans import model
from starmart.plans.control import FAILED, OK, SKIPPED, LoadControl, ProcessState
from starmart.plans.loads import (
    ALL_LOADS,
    DIMENSION_LOADS,
    DimensionLoad,
    Load,
    LoadRun,
    SalesLoad,
)
from starmart.plans.warehouse import Warehouse
from starmart.session import bounded_tasks, run_concurrently
from starmart.sources.database import Database, database_source
from starmart.sources.database_changes import Marks, changed_rows
from starmart.sources.source import Source
from starmart.sources.staging import stage_source
from starmart.storage.schema import TableSpec
from starmart.storage.scratch import Scratch
from starmart.storage.table import Table

_log = logging.getLogger(__name__)


def refresh(
    source: Source,
    location: str,
    run_at: datetime,
    loads: Sequence[Load] = ALL_LOADS,
    strict: bool = False,
    on_written: Callable[[ProcessState], None] | None = None,
) -> Warehouse:
    """Incrementally load source changes into the warehouse at `location` for the run at `run_at`.

    Missing tables and control rows are created first, so the first call is a full load. Dimensions
    load concurrently, and the fact table loads once they have all finished. Processes that already
    completed this run or a later one are skipped, so calling again resumes an interrupted run.

    Column rule violations are logged. With `strict` they also fail the table's load, leaving its rows
    and watermark unchanged; if a dimension fails, the fact load is skipped. Any other error is
    recorded in the control table and re-raised.

    `on_written` is called after each table is written and before its watermark is recorded.
    """
    warehouse = Warehouse(source.spark, location)
    tables = {load.spec: warehouse.table(load.spec).create() for load in loads}
    warehouse.control.seed(spec.name for spec in tables)
    run = LoadRun(source, warehouse, run_at, strict)

    def run_load(load: Load) -> ProcessState:
        return _run_load_once(load, tables[load.spec], run, on_written)

    dimension_loads = [load for load in loads if isinstance(load, DimensionLoad)]
    fact_loads = [load for load in loads if not isinstance(load, DimensionLoad)]
    with bounded_tasks(source.spark):
        dimension_states = run_concurrently(
            source.spark, [partial(run_load, load) for load in dimension_loads]
        )
    failed_dimensions = [
        state.process for state in dimension_states if state.status != OK
    ]
    for load in fact_loads:
        if failed_dimensions:
            state = warehouse.control.state(load.spec.name)
            warehouse.control.record(
                state.held_back(SKIPPED, f"waiting for {', '.join(failed_dimensions)}")
            )
        else:
            run_load(load)
    return warehouse


def refresh_from_database(
    database: Database,
    location: str,
    run_at: datetime,
    retry_dropped: bool = False,
    strict: bool = False,
) -> Warehouse:
    """Run `refresh` against the live database, extracting only changed rows and the rows they reference.

    Each table is staged once in scratch space, and watermarks are derived from the staged rows. An initial
    load extracts everything. With `retry_dropped`, sales are also extracted in full, because the database
    cannot know which dropped lines are awaiting a retry.
    """
    control = LoadControl(database.spark, location)

    def get_watermark(spec: TableSpec) -> datetime:
        return control.mark(spec.name) or INITIAL_WATERMARK

    watermarks = Marks(
        territories=get_watermark(model.DIM_TERRITORY),
        offers=get_watermark(model.DIM_PROMOTION),
        products=get_watermark(model.DIM_PRODUCT),
        customers=get_watermark(model.DIM_CUSTOMER),
        salespeople=get_watermark(model.DIM_SALESPERSON),
        sales=None if retry_dropped else get_watermark(model.FACT_SALES),
    )
    is_initial_load = all(
        get_watermark(spec) == INITIAL_WATERMARK for spec in model.STAR_TABLES
    )
    with Scratch(database.spark) as scratch:
        staged = stage_source(
            database_source(
                database, None if is_initial_load else changed_rows(watermarks)
            ),
            scratch.folder(),
        )
        return refresh(
            staged,
            location,
            run_at,
            (*DIMENSION_LOADS, SalesLoad(retry_dropped)),
            strict,
        )


def _run_load_once(
    load: Load,
    table: Table,
    run: LoadRun,
    on_written: Callable[[ProcessState], None] | None,
) -> ProcessState:
    control = run.warehouse.control
    state = _recover_state(control, table)
    if state.last_run_at >= run.at:
        _log.info(
            "%s has already completed the run of %s", state.process, state.last_run_at
        )
        return state

    try:
        result = load.perform(table, run, state)
    except Exception as error:
        control.record(
            state.held_back(FAILED, f"{type(error).__name__}: {error}".splitlines()[0])
        )
        raise
    if on_written and result.status == OK:
        on_written(result)
    control.record(result)
    _log.info(
        "%s %s: %d rows inserted, %d updated",
        result.process,
        result.status,
        result.rows_inserted,
        result.rows_updated,
    )
    return result


def _recover_state(control: LoadControl, table: Table) -> ProcessState:
    """Return the table's control row, repairing it if a run stopped between the table write and the control update."""
    state = control.state(table.spec.name)
    if (
        table.state.note
        and (committed := ProcessState.from_json(table.state.note)).last_run_at
        > state.last_run_at
    ):
        control.record(committed)
        return committed
    return state
