"""Source reconciliation and internal consistency checks for a loaded warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when, year

from starmart.functions.dates import year_and_month
from starmart.functions.money import (
    MONEY_TYPE,
    net_revenue,
    zero_if_null,
    percentage,
    total,
)
from starmart.operators.bitmaps import MIGHT_MATCH, flag_possible_matches
from starmart.operators.joins import union_all
from starmart.operators.versions import audit_validity
from starmart.plans import dimensions, facts, model
from starmart.plans.warehouse import Warehouse
from starmart.sources.source import PrefilteredSource, Source
from starmart.storage.scratch import Scratch


def compare_monthly_sales(sales_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Compare monthly line counts and revenue of two named sales datasets. `revenue_gap` is first minus second."""
    first, second = sales_by_name
    combined = union_all(
        df.selectExpr("order_date", "net_revenue", f"'{name}' as side")
        for name, df in sales_by_name.items()
    )
    line_counts = [
        count_if(col("side") == name).alias(f"{name}_lines") for name in sales_by_name
    ]
    revenues = [
        zero_if_null(F.sum(when(col("side") == name, col("net_revenue")))).alias(
            f"{name}_revenue"
        )
        for name in sales_by_name
    ]
    return (
        combined.groupBy(*year_and_month())
        .agg(*line_counts, *revenues)
        .withColumn("revenue_gap", expr(f"{first}_revenue - {second}_revenue"))
        .withColumn(
            "agrees", expr(f"{first}_lines = {second}_lines and revenue_gap = 0")
        )
    )


def monthly_reconciliation(source: Source, warehouse: Warehouse) -> DataFrame:
    """Reconcile monthly line counts and revenue between the source and the fact table."""
    with facts.size_tasks_for_source(source), Scratch(source.spark) as scratch:
        sales = facts.get_sales(PrefilteredSource(source, scratch)).withColumn(
            "net_revenue", net_revenue()
        )
        return Scratch(source.spark).keep(
            compare_monthly_sales(
                {"source": sales, "fact": warehouse.read(model.FACT_SALES)}
            )
        )


def self_contradicting_facts(warehouse: Warehouse) -> DataFrame:
    """Return fact rows whose stored revenue or cost differs from the value recomputed from their columns.

    An update refreshes revenue and cost but leaves the discount and unit cost as first loaded.
    """
    return (
        warehouse.read(model.FACT_SALES)
        .select(
            "line_id",
            "net_revenue",
            net_revenue().try_cast(MONEY_TYPE).alias("implied_net"),
            "cost",
            expr("quantity * unit_cost").try_cast(MONEY_TYPE).alias("implied_cost"),
        )
        .filter("not (net_revenue <=> implied_net and cost <=> implied_cost)")
    )


def revenue_on_closed_versions(warehouse: Warehouse) -> DataFrame:
    """Return the revenue omitted by reports that filter on current versions, per SCD2 dimension and year.

    Loads enforce referential integrity, so only facts that may reference an expired version are aggregated by key.
    """
    stack_args = ", ".join(
        f"'{spec.name}', {spec.key}" for spec in model.VERSIONED_DIMENSIONS
    )
    unpivoted_facts = (
        warehouse.read(model.FACT_SALES)
        .selectExpr(
            "order_date", "net_revenue", f"stack(3, {stack_args}) as (dimension, key)"
        )
        .filter("key is not null")
    )
    is_expired = ~col("is_current")
    expired_versions = union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' as dimension", f"{spec.key} as key", "is_current"
        )
        for spec in model.VERSIONED_DIMENSIONS
    ).filter(is_expired)
    version_totals = (
        flag_possible_matches(unpivoted_facts, expired_versions.drop("is_current"))
        .withColumn("key", when(col(MIGHT_MATCH), col("key")))
        .groupBy("dimension", "key", year("order_date").alias("year"))
        .agg(count("*").alias("lines"), F.sum("net_revenue").alias("revenue"))
    )
    return (
        version_totals.join(expired_versions, ["dimension", "key"], "left")
        .groupBy("dimension", "year")
        .agg(
            F.sum("lines").alias("line_count"),
            total("revenue").alias("revenue"),
            F.sum(when(is_expired, col("lines")).otherwise(0)).alias("closed_lines"),
            zero_if_null(F.sum(when(is_expired, col("revenue")))).alias(
                "closed_revenue"
            ),
        )
        .withColumn("closed_pct", percentage(col("closed_revenue"), col("revenue")))
    )


def version_validity(warehouse: Warehouse) -> DataFrame:
    """Count the ids in each SCD2 dimension with overlapping versions or without exactly one current version."""
    return union_all(
        audit_validity(warehouse.read(dimension), dimension.id).select(
            lit(dimension.name).alias("dimension"), "*"
        )
        for dimension in model.VERSIONED_DIMENSIONS
    )


def customer_drift(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return the attributes of each customer's current version that differ from the source.

    Drift comes from late-arriving changes or from changes to tables not covered by change detection.
    """
    attributes = [
        field.name for field in model.DIM_CUSTOMER.fields if field.type == "string"
    ]
    current_customers = warehouse.read(model.DIM_CUSTOMER).filter("is_current")
    joined = current_customers.select(
        "customer_id", struct(*attributes).alias("stored")
    ).join(
        dimensions.customers(source).select(
            "customer_id", struct(*attributes).alias("source")
        ),
        "customer_id",
    )
    stack_args = ", ".join(
        f"'{name}', stored.{name}, source.{name}" for name in attributes
    )
    return joined.selectExpr(
        "customer_id",
        f"stack({len(attributes)}, {stack_args}) as (attribute, stored_value, source_value)",
    ).filter("not stored_value <=> source_value")
