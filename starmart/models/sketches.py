"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from starmart.functions.dates import year_and_month
from starmart.plans.warehouse import Star
from starmart.reports.customers import customer_sales
from starmart.reports.kpis import order_year, revenue
from starmart.storage.schema import TableSpec, fields

MONTHLY_SKETCHES = TableSpec(
    "monthly_sketches",
    fields(
        year="int", month="int", line_count="bigint", orders="binary", buyers="binary"
    ),
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error below 1%.
_REGISTER_BITS = 14
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Return the line count and HyperLogLog sketches of order_id and customer_id per month."""
    return sales.groupBy(*year_and_month()).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
    )


def estimate_orders_and_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct orders and buyers per month, per year and overall."""
    return sketches.rollup("year", "month").agg(
        F.sum("line_count").alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("orders", "buyers")
        ],
    )


def order_value_percentiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Estimate order value percentiles per year and customer type, with a relative rank error of at most 1 / accuracy."""
    order_totals = (
        customer_sales(star, "customer_type")
        .groupBy(order_year(), "customer_type", "order_id")
        .agg(revenue())
    )
    estimates = percentile_approx("revenue", list(_PERCENTILES.values()), accuracy)
    return order_totals.groupBy("year", "customer_type").agg(
        count("*").alias("orders"),
        *[estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)],
    )


def get_frequent_products(
    order_lines: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return estimated counts for all products on at least `min_share` of order lines, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the lines. It is sized to keep
    that error well within a quarter of `min_share`, and the threshold lies midway between the two bounds.
    """
    top_k = expr(
        f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {math.ceil(20 / min_share)})"
    )
    return (
        order_lines.filter("product_id is not null")
        .agg(top_k.alias("frequent"), count("*").alias("total_lines"))
        .select(inline("frequent").alias("product_id", "line_estimate"), "total_lines")
        .filter(col("line_estimate") >= 0.75 * min_share * col("total_lines"))
    )
