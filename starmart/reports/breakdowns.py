"""Additional sales breakdowns by period, territory, category and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    grouping_id,
    isnotnull,
    lag,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    year,
)

from starmart.functions.dates import is_weekend
from starmart.functions.money import zero_if_null, percentage, total
from starmart.operators.joins import lookup_join
from starmart.plans.model import DIM_DATE, DIM_PRODUCT, DIM_TERRITORY, FACT_SALES
from starmart.plans.warehouse import Star
from starmart.reports.kpis import order_year, count_orders, revenue, sum_quantity

# The cube's grouping columns and the bit each sets in `total_level` when it is rolled up.
_GROUPING_BITS = {"year": 4, "region": 2, "category": 1}


def sales_cube(star: Star) -> DataFrame:
    """Aggregate sales by year, region and category, including all subtotals.

    `total_level` is the grouping ID: it adds 4, 2 and 1 when year, region and category are rolled up,
    respectively. This distinguishes a subtotal from a null region.
    """
    sales = lookup_join(
        star.read(FACT_SALES),
        star.read(DIM_PRODUCT).select("product_key", "category"),
        "product_key",
    )
    sales = lookup_join(
        sales,
        star.read(DIM_TERRITORY).select("territory_key", "region"),
        "territory_key",
        "left",
    )
    per_order = sales.groupBy("order_id", order_year(), "region", "category").agg(
        sum_quantity(), revenue()
    )

    # A distinct count inside the cube would shuffle every order eight times. Flagging one row per order in
    # each group makes the counts additive, so the cube only needs one row per year, region and category.
    flags = _first_order_row_flags()
    sums = (sum_quantity(), total("revenue").alias("revenue"))
    base_totals = (
        per_order.withColumns(flags)
        .groupBy(*_GROUPING_BITS)
        .agg(*sums, *[count_if(name).alias(name) for name in flags])
    )
    return (
        base_totals.cube(*_GROUPING_BITS)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            array(*map(F.sum, flags)).alias("orders"),
            *sums,
        )
        .selectExpr(
            "total_level",
            *_GROUPING_BITS,
            "orders[total_level] as orders",
            "quantity",
            "revenue",
        )
    )


def _first_order_row_flags() -> dict[str, Column]:
    """Return one flag per `total_level`, in ascending order, marking each order's first row in its group.

    Every grouping set is a prefix of one of the three rotations of the grouping columns, so three sorts suffice.
    """
    group_cols, flags = list(_GROUPING_BITS), {}
    for rotation in (
        group_cols[start:] + group_cols[:start] for start in range(len(group_cols))
    ):
        window = Window.partitionBy("order_id").orderBy(*rotation)
        for prefix_len in range(len(group_cols) + 1):
            key = struct("order_id", *rotation[:prefix_len])
            flags[sum(_GROUPING_BITS[name] for name in rotation[prefix_len:])] = (
                ~key.eqNullSafe(lag(key).over(window))
            )
    return {f"first_at_{level}": flags[level] for level in sorted(flags)}


def daily_sales(star: Star) -> DataFrame:
    """Return orders and revenue per territory for every calendar day, with rolling 7-day and year-to-date revenue."""
    daily_totals = (
        star.read(FACT_SALES)
        .groupBy("territory_key", col("order_date").alias("date"))
        .agg(count_orders(), revenue())
    )
    date_spine = (
        star.read(DIM_DATE).agg(sequence(F.min("date"), F.max("date"))).scalar()
    )
    series = (
        star.read(DIM_TERRITORY)
        .withColumn("days", date_spine)
        .select("territory_key", "territory_id", explode("days").alias("date"))
        .join(daily_totals, ["territory_key", "date"], "left")
        .withColumns(
            {"orders": coalesce("orders", lit(0)), "revenue": zero_if_null("revenue")}
        )
    )
    rolling_7d_window = (
        Window.partitionBy("territory_id").orderBy("date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("territory_id", year("date")).orderBy("date")
    return series.select(
        "territory_id",
        "date",
        is_weekend(col("date")).alias("is_weekend"),
        "orders",
        "revenue",
        F.sum("revenue").over(rolling_7d_window).alias("revenue_7d"),
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
    )


def top_products_by_territory(star: Star, count: int = 10) -> DataFrame:
    """Return the top products by revenue for each territory and year, with their share of its revenue.

    Each group's total sorts first, so a single top-k returns both the products and the total,
    and Spark can apply the limit within each task before the shuffle.
    """
    group_cols = ["territory_id", "year"]
    sales = (
        star.read(FACT_SALES)
        .groupBy("territory_key", order_year(), "product_key")
        .agg(sum_quantity(), revenue())
    )
    sales = lookup_join(
        sales,
        star.read(DIM_TERRITORY).select("territory_key", "territory_id"),
        "territory_key",
    )
    sales = sales.join(
        star.read(DIM_PRODUCT).select("product_key", "product_id"), "product_key"
    )
    with_totals = sales.groupingSets(
        [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
    ).agg(sum_quantity(), total("revenue").alias("revenue"))
    group_window = Window.partitionBy(*group_cols)
    total_first_window = group_window.orderBy(
        isnotnull("product_id"), desc("revenue"), "product_id"
    )
    return (
        with_totals.withColumn("position", row_number().over(total_first_window))
        .filter(col("position") <= count + 1)
        .withColumn(
            "share_pct",
            percentage(col("revenue"), first("revenue").over(total_first_window)),
        )
        .filter("product_id is not null")
        .withColumn("rank", rank().over(group_window.orderBy(desc("revenue"))))
        .select(*group_cols, "product_id", "rank", "quantity", "revenue", "share_pct")
    )
