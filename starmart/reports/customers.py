"""Customer segment migration and cohort retention reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, trunc, when

from starmart.functions.labels import customer_segment
from starmart.functions.money import zero_if_null, percentage, total
from starmart.operators.joins import lookup_join
from starmart.plans.model import DIM_CUSTOMER, FACT_SALES
from starmart.plans.warehouse import Star


def customer_sales(star: Star, *attributes: str) -> DataFrame:
    """Return sales with `customer_id`, which is stable across versions, and the given customer attributes."""
    sales = star.read(FACT_SALES)
    missing_cols = [
        name for name in ("customer_id", *attributes) if name not in sales.columns
    ]
    return (
        lookup_join(
            sales,
            star.read(DIM_CUSTOMER).select("customer_key", *missing_cols),
            "customer_key",
        )
        if missing_cols
        else sales
    )


def segment_migration(star: Star, start: date, end: date) -> DataFrame:
    """Count customers by their segments on `start` and `end`, and sum their revenue between those dates.

    Each segment uses only sales ordered before its date, and is null for a customer with no earlier sales.
    """

    def value_if_before(cutoff: date, col_name: str) -> Column:
        return when(col("order_date") < cutoff, col(col_name))

    def segment_as_of(cutoff: date, suffix: str) -> Column:
        recency_days = datediff(lit(cutoff), F.max(f"day_{suffix}"))
        segment = customer_segment(
            recency_days, count(f"day_{suffix}"), F.sum(f"value_{suffix}")
        )
        return when(recency_days.isNotNull(), segment).alias(f"segment_{suffix}")

    per_order = (
        customer_sales(star)
        .filter(col("order_date") < end)
        .groupBy("customer_id", "order_id")
        .agg(
            F.max(value_if_before(start, "order_date")).alias("day_before"),
            F.sum(value_if_before(start, "net_revenue")).alias("value_before"),
            F.max("order_date").alias("day_after"),
            F.sum("net_revenue").alias("value_after"),
        )
    )
    period_revenue = zero_if_null(F.sum("value_after")) - zero_if_null(
        F.sum("value_before")
    )
    return (
        per_order.groupBy("customer_id")
        .agg(
            segment_as_of(start, "before"),
            segment_as_of(end, "after"),
            period_revenue.alias("spent"),
        )
        .groupBy("segment_before", "segment_after")
        .agg(count("*").alias("customers"), total("spent").alias("revenue_between"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return quarterly active customers, revenue and retention for each cohort, defined by first purchase quarter."""
    activity = (
        customer_sales(star)
        .groupBy("customer_id", trunc("order_date", "quarter").alias("quarter"))
        .agg(total("net_revenue").alias("revenue"))
    )
    quarters_since = expr(
        "(year(quarter) - year(cohort)) * 4 + quarter(quarter) - quarter(cohort)"
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        activity.withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("customers"), total("revenue").alias("revenue"))
        .withColumn("retention_pct", percentage(col("customers"), cohort_size))
    )
