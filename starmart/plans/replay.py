"""Replay historical runs from archived extracts, using only the data available to each run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from starmart.plans.loads import ALL_LOADS, Load
from starmart.plans.refresh import refresh
from starmart.plans.warehouse import Warehouse
from starmart.schedule import RUN_TIMES
from starmart.sources.source import Source
from starmart.storage.scratch import Scratch


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, Scratch(spark).folder())


def run_scheduled_refresh(
    source: Source, location: str, run_at: datetime, **options
) -> Warehouse:
    """Run `refresh` using only the data extracted on or before the run date."""
    return refresh(source.seen_on(run_at.date()), location, run_at, **options)


def replay(
    source: Source,
    loads: Sequence[Load] = ALL_LOADS,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> Warehouse:
    """Build a new warehouse by running the given loads at each of `run_times`."""
    warehouse = create_empty_warehouse(source.spark)
    for run_at in run_times:
        run_scheduled_refresh(source, warehouse.location, run_at, loads=loads)
    return warehouse
