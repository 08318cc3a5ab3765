"""Predefined audit queries over a directory of extracts.

Warehouse audits first build a warehouse by replaying the runs in `starmart.schedule`.
"""

from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.audits import drift, lateness, source_quality
from starmart.operators.joins import union_all
from starmart.plans import loads
from starmart.plans.replay import create_empty_warehouse, replay
from starmart.schedule import RUN_TIMES
from starmart.sources.source import parquet_source
from starmart.storage.scratch import Scratch

# Load processes whose changes come from a single source table.
_SINGLE_TABLE_LOADS = {
    "dim_product": "product",
    "dim_territory": "salesterritory",
    "dim_promotion": "specialoffer",
}


def check_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the not-null, string length and numeric overflow violations that a full load would encounter."""
    return source_quality.find_initial_load_violations(parquet_source(spark, sf_dir))


def check_fact_required(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report required keys and revenues that a full load would leave null, and whether it would still store the line."""
    return source_quality.missing_fact_values(parquet_source(spark, sf_dir))


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate ids in the raw extracts."""
    return source_quality.find_duplicate_ids(parquet_source(spark, sf_dir))


def check_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned foreign keys in orders and order lines."""
    return source_quality.dangling_ids(parquet_source(spark, sf_dir))


def allocation_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each order's subtotal, freight and tax with its line totals."""
    return source_quality.compute_allocation_gaps(parquet_source(spark, sf_dir))


def promotion_terms_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the sales that violate each promotion's terms."""
    return source_quality.promotion_misuse(parquet_source(spark, sf_dir))


def advance_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily watermarks of the three single-table loads and record the final ones in a control table."""
    source = parquet_source(spark, sf_dir)
    control = create_empty_warehouse(spark).control
    control.seed(_SINGLE_TABLE_LOADS)
    traces = (
        lateness.trace_watermarks(source, table).select(
            lit(process).alias("process"), "*"
        )
        for process, table in _SINGLE_TABLE_LOADS.items()
    )
    watermark_history = Scratch(spark).keep(union_all(traces))
    for process, last_run_date, watermark in (
        watermark_history.groupBy("process")
        .agg(F.max("run_date"), F.max("mark"))
        .collect()
    ):
        control.record(
            replace(
                control.state(process),
                last_run_at=datetime.combine(last_run_date, time()),
                mark=watermark,
            )
        )
    return watermark_history


def missed_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving order changes that the scheduled runs skip."""
    return lateness.find_missed_changes(
        parquet_source(spark, sf_dir), [run_at.date() for run_at in RUN_TIMES]
    )


def month_close_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much late-arriving orders and updates have changed each month's revenue since its close."""
    return lateness.restated_since_close(parquet_source(spark, sf_dir))


def margin_at_order_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate product profit using the cost as of each order date."""
    return lateness.margin_at_order_cost(parquet_source(spark, sf_dir))


def fact_source_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the loaded fact table with the source by month."""
    source = parquet_source(spark, sf_dir)
    return drift.monthly_reconciliation(source, replay(source))


def fact_stale_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fact rows whose revenue or cost is inconsistent with their stored discount or unit cost."""
    return drift.self_contradicting_facts(replay(parquet_source(spark, sf_dir)))


def revenue_on_closed_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the revenue attributed to expired product, customer and salesperson versions."""
    return drift.revenue_on_closed_versions(replay(parquet_source(spark, sf_dir)))


def scd2_validity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the current flags and validity periods of the three SCD2 dimensions."""
    scd2_loads = (loads.PRODUCTS, loads.CUSTOMERS, loads.SALESPEOPLE)
    return drift.version_validity(replay(parquet_source(spark, sf_dir), scd2_loads))


def customer_dimension_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer dimension attributes that no longer match the source."""
    source = parquet_source(spark, sf_dir)
    return drift.customer_drift(source, replay(source, [loads.CUSTOMERS]))
