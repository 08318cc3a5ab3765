"""Product revenue reports: ABC classification and the year-over-year revenue bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit, struct, when

from starmart.functions.money import zero_if_null, percentage, safe_divide, total
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_running_total
from starmart.plans.model import DIM_PRODUCT, FACT_SALES
from starmart.plans.warehouse import Star
from starmart.reports.kpis import order_year, revenue, sum_quantity
from starmart.storage.scratch import Scratch


def abc_classes(star: Star, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Assign each sold product an ABC class by cumulative revenue, ranked highest first.

    A product is class A if higher-ranked products account for less than `a_pct` percent of revenue,
    B if they account for less than `b_pct`, and C otherwise. Negative revenue counts as 0. Products
    with equal revenue share a rank and are pre-aggregated, so any number of ties is supported.
    """
    sales = star.read(FACT_SALES).groupBy("product_key").agg(revenue())
    sales = sales.join(
        star.read(DIM_PRODUCT).select("product_key", "product_id"), "product_key"
    )
    scratch = Scratch(sales.sparkSession)
    products = scratch.keep(
        sales.groupBy("product_id").agg(total("revenue").alias("revenue"))
    )
    revenue_groups = scratch.keep(
        products.groupBy("revenue").agg(
            total(greatest("revenue", lit(0))).alias("earned")
        )
    )

    grand_total = col("whole")
    preceding_total = col("reached") - col("earned")
    classified = (
        with_running_total(
            revenue_groups.withColumn("descent", -col("revenue")),
            "reached",
            col("earned"),
            ["descent"],
        )
        .withColumn("whole", revenue_groups.agg(total("earned")).scalar())
        .select(
            "revenue",
            percentage(col("reached"), grand_total).alias("cumulative_pct"),
            when(preceding_total * 100 < grand_total * a_pct, "A")
            .when(preceding_total * 100 < grand_total * b_pct, "B")
            .otherwise("C")
            .alias("abc_class"),
        )
    )
    return lookup_join(products, classified, "revenue")


def revenue_bridge(star: Star) -> DataFrame:
    """Break down each category's revenue change from the prior calendar year, for years with sales.

    For a product sold in both years, volume_effect is the change in units at the prior average price,
    price_effect is the remaining change in gross revenue, and discount_effect is the decrease in
    discounts. Other products count as new or lost. The five components sum exactly to the change.
    """
    current, prior = col("now"), col("prior")
    volume_effect = zero_if_null(
        safe_divide(
            (current["quantity"] - prior["quantity"]) * prior["gross"],
            prior["quantity"],
            4,
        )
    )
    components = {
        "prior_revenue": prior["revenue"],
        "volume_effect": volume_effect,
        "price_effect": current["gross"] - prior["gross"] - volume_effect,
        "discount_effect": (prior["gross"] - prior["revenue"])
        - (current["gross"] - current["revenue"]),
        "new_products": when(prior["quantity"].isNull(), current["revenue"]),
        "lost_products": when(current["quantity"].isNull(), -prior["revenue"]),
        "revenue": current["revenue"],
    }
    sums = [
        zero_if_null(F.sum(component)).alias(name)
        for name, component in components.items()
    ]
    return (
        _product_totals_with_prior_year(star)
        .groupBy("category", "year")
        .agg(count(current["quantity"]).alias("sold"), *sums)
        .withColumn("sold", F.sum("sold").over(Window.partitionBy("year")))
        .filter("sold > 0")
        .drop("sold")
    )


def _product_totals_with_prior_year(star: Star) -> DataFrame:
    """Return quantity, gross and net revenue per product and year, as `now` and `prior` year structs."""
    yearly_sales = (
        star.read(FACT_SALES)
        .groupBy("product_key", order_year())
        .agg(sum_quantity(), total("gross_revenue").alias("gross"), revenue())
        .join(
            star.read(DIM_PRODUCT).select("product_key", "product_id", "category"),
            "product_key",
        )
    )

    def sum_metrics(year_offset: int) -> Column:
        sums = {
            name: F.sum(when(col("age") == year_offset, col(name)))
            for name in ("quantity", "gross", "revenue")
        }
        return struct(*[amount.alias(name) for name, amount in sums.items()])

    # Explode each row into its own year and the next to avoid a self-join, which would scan the sales twice.
    return (
        yearly_sales.withColumn("age", explode(lit([0, 1])))
        .groupBy("category", "product_id", expr("year + age as year"))
        .agg(sum_metrics(0).alias("now"), sum_metrics(1).alias("prior"))
    )
