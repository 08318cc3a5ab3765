"""Predefined report queries over a directory of extracts. Each uses the latest state unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct

from starmart.functions.money import zero_if_null
from starmart.operators.joins import union_all
from starmart.plans.facts import size_tasks_for_source
from starmart.plans.replay import replay, run_scheduled_refresh
from starmart.plans.source_star import SourceStar
from starmart.reports import (
    breakdowns,
    commissions,
    customers,
    kpis,
    products,
    publishing,
    summary,
)
from starmart.schedule import REPORT_DAY, RUN_TIMES
from starmart.sources.source import parquet_source
from starmart.storage.scratch import Scratch

_REVENUE_COLUMNS = {
    "kpi_discount_impact": "net_revenue",
    "kpi_customer_rfm": "monetary",
}


def latest_star(spark: SparkSession, sf_dir: str) -> SourceStar:
    """Return the star schema as a view over the extracts."""
    return SourceStar(parquet_source(spark, sf_dir))


def kpi_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue and its month-over-month change."""
    return kpis.monthly_revenue(latest_star(spark, sf_dir))


def kpi_average_ticket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per month."""
    return kpis.average_ticket(latest_star(spark, sf_dir))


def kpi_category_margin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin per category and subcategory."""
    return kpis.category_margin(latest_star(spark, sf_dir))


def kpi_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten product names by revenue."""
    return kpis.top_products(latest_star(spark, sf_dir))


def kpi_quota_attainment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each salesperson's yearly revenue against quota."""
    return kpis.quota_attainment(latest_star(spark, sf_dir))


def kpi_territory_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales per territory and year, with each territory's share of the yearly total."""
    return kpis.territory_share(latest_star(spark, sf_dir))


def kpi_discount_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales and discounts per promotion."""
    return kpis.discount_impact(latest_star(spark, sf_dir))


def kpi_yoy_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yearly revenue and its year-over-year growth."""
    return kpis.yoy_growth(latest_star(spark, sf_dir))


def kpi_customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recency, frequency, monetary value and segment per purchasing customer as of the report date."""
    return kpis.customer_rfm(latest_star(spark, sf_dir), REPORT_DAY)


def kpi_seasonality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarterly sales with their share of the yearly total and a seasonality index."""
    return kpis.seasonality(latest_star(spark, sf_dir))


def kpi_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all ten reports from the incrementally loaded warehouse and return each one's row count and revenue."""
    reports = publishing.run_reports(
        replay(parquet_source(spark, sf_dir)), Scratch(spark).folder(), REPORT_DAY
    )
    return union_all(
        report_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(_REVENUE_COLUMNS.get(name, "revenue"))).alias(
                "revenue_total"
            ),
        )
        for name, report_df in reports.items()
    )


def sales_wide_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all sales as one denormalized table, partitioned by order year."""
    star = latest_star(spark, sf_dir)
    with size_tasks_for_source(star.source):
        return publishing.export_wide_sales(star, Scratch(spark).folder())


def salesperson_commissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each salesperson's monthly commission from the incrementally loaded warehouse."""
    return commissions.monthly_commissions(
        replay(parquet_source(spark, sf_dir)).snapshot()
    )


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales by year, region and category, with all subtotals."""
    return breakdowns.sales_cube(latest_star(spark, sf_dir))


def daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per territory, with running totals."""
    return breakdowns.daily_sales(latest_star(spark, sf_dir))


def top_products_by_territory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each territory and year."""
    return breakdowns.top_products_by_territory(latest_star(spark, sf_dir))


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each sold product as A, B or C by cumulative revenue."""
    return products.abc_classes(latest_star(spark, sf_dir))


def revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each category's yearly revenue change into volume, price, discount, and new and lost products."""
    return products.revenue_bridge(latest_star(spark, sf_dir))


def monthly_summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the monthly summary after each scheduled load and return the months each run adds or restates."""
    source = parquet_source(spark, sf_dir)
    location = Scratch(spark).folder()
    snapshots = []
    for run_at in RUN_TIMES:
        monthly_totals = summary.refresh_monthly_summary(
            run_scheduled_refresh(source, location, run_at)
        )
        snapshots.append(
            monthly_totals.select(lit(run_at.date()).alias("run_date"), "*")
        )

    metrics = struct("line_count", "orders", "revenue")
    return (
        union_all(snapshots)
        .withColumn(
            "before",
            lag(metrics).over(Window.partitionBy("year", "month").orderBy("run_date")),
        )
        .filter(~metrics.eqNullSafe(col("before")))
        .withColumn("revenue_change", col("revenue") - zero_if_null("before.revenue"))
        .drop("before")
    )


def rfm_segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer migration between RFM segments over the year before the report date."""
    start_date = REPORT_DAY.replace(year=REPORT_DAY.year - 1)
    return customers.segment_migration(
        latest_star(spark, sf_dir), start_date, REPORT_DAY
    )


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarterly customer retention for cohorts grouped by acquisition quarter."""
    return customers.cohort_retention(latest_star(spark, sf_dir))
