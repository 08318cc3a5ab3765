"""Predefined warehouse jobs that run against a directory of extracts.

Each job builds its own warehouse in a scratch directory, using the run times in `starmart.schedule`,
and returns the stored results.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from starmart.functions.money import TOTAL_TYPE, total
from starmart.operators.bitmaps import BIT, to_bitmap_blocks
from starmart.operators.joins import lookup_join, union_all
from starmart.operators.marks import is_after_watermark
from starmart.operators.versions import SOURCE_MODIFIED_AT, is_versioned
from starmart.plans import facts, loads, model, removals
from starmart.plans.control import ProcessState
from starmart.plans.parking import QUARANTINED_LINES
from starmart.plans.refresh import refresh
from starmart.plans.replay import create_empty_warehouse, replay, run_scheduled_refresh
from starmart.plans.warehouse import DROPPED_LINES, Warehouse
from starmart.schedule import FIRST_RUN, LAST_RUN, RUN_TIMES
from starmart.sources.source import parquet_source
from starmart.storage.schema import TableSpec, conform
from starmart.storage.scratch import Scratch


def warehouse_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an initial full load and return each table's row count, watermark and last run time."""
    warehouse = refresh(
        parquet_source(spark, sf_dir), Scratch(spark).folder(), LAST_RUN
    )
    return warehouse.status().select("process", "row_count", "mark", "last_run_at")


def warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return insert and update counts per process for each scheduled run, plus an extra run a day after the last."""
    source = parquet_source(spark, sf_dir)
    location = Scratch(spark).folder()
    return union_all(
        run_scheduled_refresh(source, location, run_at)
        .status()
        .withColumn("run_date", lit(run_at.date()))
        for run_at in (*RUN_TIMES, LAST_RUN + timedelta(days=1))
    ).select(
        "run_date", "process", "rows_inserted", "rows_updated", "row_count", "mark"
    )


def warehouse_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail two runs between a table write and its watermark update, restart them and summarize the recovered tables."""
    source = parquet_source(spark, sf_dir)
    location = Scratch(spark).folder()
    for run_at, failing_spec in zip(
        RUN_TIMES, (None, model.DIM_PRODUCT, model.FACT_SALES)
    ):
        if failing_spec:
            with suppress(_SimulatedFailure):
                run_scheduled_refresh(
                    source,
                    location,
                    run_at,
                    on_written=partial(_fail_after_write, failing_spec),
                )
        warehouse = run_scheduled_refresh(source, location, run_at)
    summary_df = union_all(
        _summarize_table(warehouse, load.spec) for load in loads.ALL_LOADS
    )
    return summary_df.join(warehouse.control.read(), "process").select(
        "process", "row_count", "id_count", "current_rows", "mark", "net_revenue"
    )


def warehouse_strict_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a strict initial load, where any invalid row fails its table and a failed dimension blocks the fact load."""
    warehouse = refresh(
        parquet_source(spark, sf_dir), Scratch(spark).folder(), LAST_RUN, strict=True
    )
    return warehouse.status().select(
        "process", "status", "bad_rows", "row_count", "mark"
    )


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date dimension, extended on each run to cover every order date."""
    return _load_dimension(spark, sf_dir, loads.CALENDAR)


def dim_territory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales territory dimension (SCD Type 1). Updates overwrite all attributes."""
    return _load_dimension(spark, sf_dir, loads.TERRITORIES)


def dim_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the promotion dimension (SCD Type 1). Updates overwrite only the description and discount rate."""
    return _load_dimension(spark, sf_dir, loads.PROMOTIONS)


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all product versions (SCD Type 2), with subcategory and category."""
    versions_df = _load_dimension(spark, sf_dir, loads.PRODUCTS)
    leading_columns = ["product_key", "product_id", "version"]
    return versions_df.select(
        *leading_columns, *versions_df.drop(*leading_columns).columns
    )


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all customer versions (SCD Type 2), with name, contact details, territory and address."""
    return _load_dimension(spark, sf_dir, loads.CUSTOMERS).drop(
        "version", "territory_id"
    )


def dim_salesperson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all salesperson versions (SCD Type 2), with job title, territory and quota."""
    return _load_dimension(spark, sf_dir, loads.SALESPEOPLE).drop("version")


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales facts with the natural key and version of each referenced dimension row."""
    return facts.read_facts_with_natural_keys(replay(parquet_source(spark, sf_dir)))


def changed_any(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order lines to reload because the line, its header or both changed after `FIRST_RUN`."""
    source = facts.LINE_SCOPE.since(
        parquet_source(spark, sf_dir), FIRST_RUN, Scratch(spark)
    ).source
    line_changed = is_after_watermark("line_modified_at", FIRST_RUN)
    header_changed = is_after_watermark("order_modified_at", FIRST_RUN)
    return (
        facts.join_orders(
            facts.get_latest_lines(source), facts.get_latest_orders(source)
        )
        .filter(is_after_watermark(SOURCE_MODIFIED_AT, FIRST_RUN))
        .select(
            "line_id",
            "order_id",
            col(SOURCE_MODIFIED_AT).alias("changed_at"),
            when(line_changed & header_changed, "both")
            .when(line_changed, "line")
            .otherwise("header")
            .alias("changed_by"),
        )
    )


def fact_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact revenue, cost, profit and margin for lines with all required measures and an existing product."""
    source = parquet_source(spark, sf_dir)
    lines_df = lookup_join(
        facts.get_latest_lines(source).filter(facts.HAS_MEASURES),
        facts.get_product_costs(source),
        "product_id",
    )
    output_columns = ["line_id", *(field.name for field in model.LINE_MEASURES)]
    return conform(facts.with_measures(lines_df), model.FACT_SALES.only(output_columns))


def fact_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the freight and tax allocated to each order line."""
    source = parquet_source(spark, sf_dir)
    lines_df = facts.with_allocations(
        facts.join_orders(
            facts.get_latest_lines(source), facts.get_latest_orders(source)
        )
    )
    return conform(
        lines_df, model.FACT_SALES.only(["line_id", "order_id", "freight", "tax"])
    )


def fact_dropped_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changed order lines that each run could not load, with the drop reason."""
    required_loads = (loads.CALENDAR, loads.PRODUCTS, loads.CUSTOMERS)
    dropped_df = replay(
        parquet_source(spark, sf_dir), (*required_loads, loads.SALES)
    ).read(DROPPED_LINES)
    return dropped_df.selectExpr(
        "date(run_at) as run_date", "line_id", "order_id", "reason"
    )


def fact_retry_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines quarantined by a load with retries, with the load date and net revenue of those recovered."""
    warehouse = replay(
        parquet_source(spark, sf_dir), (*loads.DIMENSION_LOADS, loads.SALES_WITH_RETRY)
    )
    return warehouse.read(QUARANTINED_LINES).selectExpr(
        "line_id",
        "date(first_parked_at) as parked_on",
        "reason",
        "date(first_loaded_at) as loaded_on",
        "net_revenue",
    )


def fact_late_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sales facts, including late-arriving lines and orders with an old or null timestamp.

    The dimension loads ignore late changes here, so sales of a late-arriving product or customer are dropped.
    Use `loads.with_dimension_loads` to include those too.
    """
    warehouse = replay(
        parquet_source(spark, sf_dir),
        (*loads.DIMENSION_LOADS, loads.SALES_WITH_LATE_CHANGES),
    )
    return warehouse.read(model.FACT_SALES).select(
        "line_id",
        "order_id",
        "order_date",
        "quantity",
        "net_revenue",
        "loaded_at",
        "updated_at",
    )


def fact_source_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every fact ever inserted by a load that propagates source deletes, with any deletion time and reason."""
    loads_with_deletes = (*loads.DIMENSION_LOADS, loads.SalesLoad(deletions=True))
    return removals.fact_lifetimes(
        replay(parquet_source(spark, sf_dir), loads_with_deletes)
    )


def _load_dimension(
    spark: SparkSession, sf_dir: str, load: loads.DimensionLoad
) -> DataFrame:
    return (
        replay(parquet_source(spark, sf_dir), [load])
        .read(load.spec)
        .drop(SOURCE_MODIFIED_AT, "loaded_on")
    )


class _SimulatedFailure(Exception):
    """Failure injected by `warehouse_restart` to test recovery."""


def _fail_after_write(spec: TableSpec, written: ProcessState) -> None:
    if written.process == spec.name:
        raise _SimulatedFailure


def _summarize_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    block_stats_df = (
        to_bitmap_blocks(warehouse.read(spec), spec.id)
        .groupBy(spec.id)
        .agg(
            count("*").alias("row_count"),
            bit_count(bit_or(BIT)).alias("id_count"),
            (count_if("is_current") if is_versioned(spec) else count("*")).alias(
                "current_rows"
            ),
            (
                total("net_revenue")
                if spec is model.FACT_SALES
                else lit(None).cast(TOTAL_TYPE)
            ).alias("net_revenue"),
        )
    )
    count_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("row_count", "id_count", "current_rows")
    ]
    return block_stats_df.agg(
        lit(spec.name).alias("process"),
        *count_exprs,
        total("net_revenue").alias("net_revenue"),
    )
