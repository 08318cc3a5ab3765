"""The ten standard sales reports.

Revenue means net revenue, and order counts are exact. Sums keep four decimal places; percentages and
averages are rounded once, to two. Window functions run only over pre-aggregated rows.

Category margin, top products, quota attainment and customer RFM use current attributes and exclude
facts that reference an expired dimension version. Use `plans.maintenance.rekey_to_current` to include them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count_distinct,
    datediff,
    desc,
    desc_nulls_first,
    lag,
    lit,
    quarter,
    rank,
    year,
)

from starmart.functions.dates import month_name, year_and_month
from starmart.functions.labels import customer_segment, quota_status
from starmart.functions.money import percentage, safe_divide, total
from starmart.operators.joins import lookup_join
from starmart.plans.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_SALESPERSON,
    DIM_TERRITORY,
    FACT_SALES,
)
from starmart.plans.warehouse import Star


def revenue() -> Column:
    """Return the sum of net revenue."""
    return total("net_revenue").alias("revenue")


def count_orders() -> Column:
    """Return the exact count of distinct orders."""
    return count_distinct("order_id").alias("orders")


def sum_quantity() -> Column:
    """Return the total quantity."""
    return F.sum("quantity").alias("quantity")


def order_year() -> Column:
    """Return the order year as a grouping column."""
    return year("order_date").alias("year")


def monthly_revenue(star: Star) -> DataFrame:
    """Return monthly revenue and its change from the previous month with sales."""
    monthly_totals = star.read(FACT_SALES).groupBy(*year_and_month()).agg(revenue())
    return _with_period_change(monthly_totals, "year", "month").select(
        "year",
        "month",
        month_name(col("month")).alias("month_name"),
        "revenue",
        "change",
        "change_pct",
    )


def average_ticket(star: Star) -> DataFrame:
    """Return order count, revenue and average order value by month."""
    monthly_totals = (
        star.read(FACT_SALES).groupBy(*year_and_month()).agg(count_orders(), revenue())
    )
    return monthly_totals.select(
        "year",
        "month",
        month_name(col("month")).alias("month_name"),
        "orders",
        "revenue",
        safe_divide(col("revenue"), col("orders"), 2).alias("avg_ticket"),
    ).orderBy("year", "month")


def category_margin(star: Star) -> DataFrame:
    """Return revenue, cost, profit and margin by subcategory. Sales with a null cost count toward revenue only."""
    return (
        _product_totals(star, "category", "subcategory")
        .drop("quantity")
        .withColumn("margin_pct", percentage(col("profit"), col("revenue")))
        .orderBy(desc_nulls_first("margin_pct"), "category", "subcategory")
    )


def top_products(star: Star, count: int = 10) -> DataFrame:
    """Return the top products by revenue, grouping those with the same name, category and subcategory."""
    group_cols = ("product_name", "category", "subcategory")
    top_n = (
        _product_totals(star, *group_cols)
        .orderBy(desc("revenue"), *map(asc_nulls_last, group_cols))
        .limit(count)
    )
    ranked = top_n.withColumn("rank", rank().over(Window.orderBy(desc("revenue"))))
    return ranked.select("rank", *group_cols, "quantity", "revenue", "profit").orderBy(
        "rank", *map(asc_nulls_last, group_cols)
    )


def quota_attainment(star: Star) -> DataFrame:
    """Compare yearly revenue with quota, by salesperson name and assigned territory."""
    yearly_totals = (
        star.read(FACT_SALES).groupBy("salesperson_key", order_year()).agg(revenue())
    )
    return (
        yearly_totals.join(
            star.read(DIM_SALESPERSON).filter("is_current"), "salesperson_key"
        )
        .groupBy(col("full_name").alias("salesperson"), "territory", "year")
        .agg(total("revenue").alias("revenue"), F.max("quota").alias("quota"))
        .withColumns(
            {
                "attainment_pct": percentage(col("revenue"), col("quota")),
                "status": quota_status(col("revenue"), col("quota")),
            }
        )
        .orderBy("year", desc_nulls_first("attainment_pct"), "salesperson", "territory")
    )


def territory_share(star: Star) -> DataFrame:
    """Return sales and share of annual revenue by territory and year, excluding sales without a territory."""
    return (
        lookup_join(star.read(FACT_SALES), star.read(DIM_TERRITORY), "territory_key")
        .groupBy("region", "country", "territory", order_year())
        .agg(count_orders(), sum_quantity(), revenue())
        .withColumn("year_share_pct", _share_of_year())
        .orderBy("year", desc("revenue"), "territory")
    )


def discount_impact(star: Star) -> DataFrame:
    """Return sales and discount totals per promotion, grouping those with the same description, type and category."""
    return (
        lookup_join(star.read(FACT_SALES), star.read(DIM_PROMOTION), "promotion_key")
        .groupBy(col("description").alias("promotion"), "discount_type", "category")
        .agg(
            percentage(F.sum("discount_rate"), F.count("discount_rate")).alias(
                "avg_discount_pct"
            ),
            count_orders(),
            sum_quantity(),
            total("gross_revenue").alias("gross_revenue"),
            total("net_revenue").alias("net_revenue"),
        )
        .withColumn("discount_given", col("gross_revenue") - col("net_revenue"))
        .orderBy(desc("discount_given"), "promotion")
    )


def yoy_growth(star: Star) -> DataFrame:
    """Return yearly revenue and its growth over the previous year with sales. Partial years are not adjusted."""
    yearly_totals = star.read(FACT_SALES).groupBy(order_year()).agg(revenue())
    return _with_period_change(yearly_totals, "year").withColumnRenamed(
        "change_pct", "growth_pct"
    )


def customer_activity(sales: DataFrame, customer_col: str, as_of: date) -> DataFrame:
    """Return `last_purchase`, `recency_days`, `orders` and `revenue`, grouped by `customer_col`."""
    return (
        sales.groupBy(customer_col)
        .agg(F.max("order_date").alias("last_purchase"), count_orders(), revenue())
        .withColumn("recency_days", datediff(lit(as_of), "last_purchase"))
    )


def customer_rfm(star: Star, as_of: date) -> DataFrame:
    """Return recency, frequency, monetary value and RFM segment for each customer with purchases."""
    revenue_col = col("revenue")
    return (
        customer_activity(star.read(FACT_SALES), "customer_key", as_of)
        .join(star.read(DIM_CUSTOMER).filter("is_current"), "customer_key")
        .orderBy(revenue_col.desc(), "customer_id")
        .select(
            "customer_id",
            "full_name",
            "customer_type",
            "country",
            "last_purchase",
            "recency_days",
            "orders",
            revenue_col.cast("decimal(38,2)").alias("monetary"),
            safe_divide(revenue_col, col("orders"), 2).alias("avg_ticket"),
            customer_segment(col("recency_days"), col("orders"), revenue_col).alias(
                "segment"
            ),
        )
    )


def seasonality(star: Star) -> DataFrame:
    """Return quarterly sales, share of annual revenue, and an index relative to that quarter's mean across years."""
    revenue_col = col("revenue")
    quarter_window = Window.partitionBy("quarter")
    index = percentage(
        revenue_col * F.count("*").over(quarter_window),
        F.sum(revenue_col).over(quarter_window),
    )
    quarterly_totals = (
        star.read(FACT_SALES)
        .groupBy(order_year(), quarter("order_date").alias("quarter"))
        .agg(count_orders(), sum_quantity(), revenue(), F.count("*").alias("lines"))
    )
    return quarterly_totals.select(
        "year",
        "quarter",
        concat(lit("Q"), "quarter", lit("/"), "year").alias("period"),
        "orders",
        "quantity",
        "revenue",
        safe_divide(revenue_col, col("lines"), 2).alias("avg_line_revenue"),
        _share_of_year().alias("year_share_pct"),
        index.alias("seasonality_index"),
    ).orderBy("year", "quarter")


def standard_reports(as_of: date) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the ten standard report functions, keyed by report name."""
    return {
        "kpi_monthly_revenue": monthly_revenue,
        "kpi_average_ticket": average_ticket,
        "kpi_category_margin": category_margin,
        "kpi_top_products": top_products,
        "kpi_quota_attainment": quota_attainment,
        "kpi_territory_share": territory_share,
        "kpi_discount_impact": discount_impact,
        "kpi_yoy_growth": yoy_growth,
        "kpi_customer_rfm": partial(customer_rfm, as_of=as_of),
        "kpi_seasonality": seasonality,
    }


def _with_period_change(period_totals: DataFrame, *sort_cols: str) -> DataFrame:
    return (
        period_totals.withColumn(
            "prior_revenue", lag("revenue").over(Window.orderBy(*sort_cols))
        )
        .withColumn("change", col("revenue") - col("prior_revenue"))
        .withColumn("change_pct", percentage(col("change"), col("prior_revenue")))
        .orderBy(*sort_cols)
    )


def _share_of_year() -> Column:
    return percentage(col("revenue"), F.sum("revenue").over(Window.partitionBy("year")))


def _product_totals(star: Star, *attributes: str) -> DataFrame:
    """Return totals by product attributes. Facts are pre-aggregated per product to avoid join skew from best sellers."""
    cost_and_profit = [total(name).alias(name) for name in ("cost", "profit")]
    per_product = (
        star.read(FACT_SALES)
        .groupBy("product_key")
        .agg(sum_quantity(), revenue(), *cost_and_profit)
    )
    return (
        per_product.join(star.read(DIM_PRODUCT).filter("is_current"), "product_key")
        .groupBy(*attributes)
        .agg(sum_quantity(), total("revenue").alias("revenue"), *cost_and_profit)
    )
