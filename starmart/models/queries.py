"""Predefined estimates and models over the latest state of an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.models import (
    baskets,
    identity,
    regressions,
    repeat_purchase,
    segments,
    sketches,
)
from starmart.operators.joins import lookup_join
from starmart.plans import facts
from starmart.plans.model import FACT_SALES
from starmart.reports.queries import latest_star
from starmart.schedule import REPORT_DAY
from starmart.sources.source import Source, parquet_source
from starmart.storage.scratch import Scratch
from starmart.storage.table import Table


def approx_orders_and_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per month, per year and overall from stored monthly sketches."""
    monthly = sketches.monthly_sketches(facts.get_sales(parquet_source(spark, sf_dir)))
    sketch_table = Table(
        spark, Scratch(spark).folder(), sketches.MONTHLY_SKETCHES
    ).replace(monthly)
    return sketches.estimate_orders_and_buyers(sketch_table.read())


def approx_ticket_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per year and customer type."""
    return sketches.order_value_percentiles(latest_star(spark, sf_dir))


def approx_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products on at least 0.2% of all order lines, with estimated counts."""
    return sketches.get_frequent_products(
        facts.get_latest_lines(parquet_source(spark, sf_dir))
    )


def customer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts linked by a shared person, store, e-mail address or phone number."""
    return identity.resolve_identities(parquet_source(spark, sf_dir))


def basket_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sets of subcategories that appear together in at least 1% of orders."""
    return baskets.frequent_itemsets(
        _sales_with_subcategory(parquet_source(spark, sf_dir)), "subcategory_id"
    )


def rfm_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into three segments by recency, frequency and monetary value as of the report day."""
    return segments.rfm_clusters(
        latest_star(spark, sf_dir).read(FACT_SALES), REPORT_DAY
    )


def repeat_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the first 180 days of the report year."""
    year_start = REPORT_DAY.replace(month=1, day=1)
    return repeat_purchase.repeat_purchase_scores(
        facts.get_sales(parquet_source(spark, sf_dir)), year_start
    )


def territory_revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast six months of revenue per territory."""
    return regressions.forecast_territory_revenue(latest_star(spark, sf_dir))


def discount_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress quantity on discount per subcategory and customer type."""
    sales = _sales_with_subcategory(parquet_source(spark, sf_dir))
    return regressions.fit_discount_response(sales, "subcategory_id", "customer_type")


def _sales_with_subcategory(source: Source) -> DataFrame:
    subcategory_ids = source.rows("productsubcategory").selectExpr(
        "productsubcategoryid as subcategory_id"
    )
    return lookup_join(
        facts.get_sales(source), subcategory_ids, "subcategory_id", "left_semi"
    )
