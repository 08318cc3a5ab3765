"""Per-group least-squares regressions, solved in closed form with aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from starmart.operators.joins import lookup_join
from starmart.plans.model import DIM_TERRITORY, FACT_SALES
from starmart.plans.warehouse import Star
from starmart.storage.scratch import Scratch

_MIN_HISTORY_MONTHS = 12


def forecast_territory_revenue(star: Star, horizon_months: int = 6) -> DataFrame:
    """Forecast monthly revenue per territory using a linear trend with one intercept per calendar quarter.

    The history spans all months from the first sale to the last, zero-filled where a territory has no
    sales. With less than a year of history, the forecast is null. Given per-quarter intercepts, the least-squares
    slope is the covariance of month and revenue over the variance of month, both pooled within quarters.
    """
    monthly = (
        star.read(FACT_SALES)
        .groupBy(
            "territory_key",
            expr("year(order_date) * 12 + month(order_date) - 1 as period"),
        )
        .agg(F.sum("net_revenue").cast("double").alias("revenue"))
    )
    territories = star.read(DIM_TERRITORY).select("territory_key", "territory_id")
    monthly = Scratch(monthly.sparkSession).keep(
        lookup_join(monthly, territories, "territory_key")
    )
    first_period, last_period = (
        bound or 0 for bound in monthly.agg(F.min("period"), F.max("period")).first()
    )

    time_series = (
        monthly.select("territory_id")
        .distinct()
        .withColumn(
            "period",
            explode(sequence(lit(first_period), lit(last_period + horizon_months))),
        )
        .join(monthly, ["territory_id", "period"], "left")
    )
    is_historical = col("period") <= last_period
    observed = when(is_historical, coalesce("revenue", lit(0.0)))
    territory_window = Window.partitionBy("territory_id")
    quarter_window = Window.partitionBy("territory_id", expr("period % 12 div 3"))
    centred = time_series.withColumns(
        {
            "x": col("period")
            - avg(when(is_historical, col("period"))).over(quarter_window),
            "level": avg(observed).over(quarter_window),
        }
    )
    x, level = col("x"), col("level")
    slope = try_divide(
        F.sum(x * (observed - level)).over(territory_window),
        F.sum(when(is_historical, x * x)).over(territory_window),
    )
    forecast = when(
        lit(last_period - first_period + 1 >= _MIN_HISTORY_MONTHS), level + slope * x
    )
    return (
        centred.withColumn("forecast", forecast)
        .filter(~is_historical)
        .selectExpr(
            "territory_id",
            "int(period div 12) as year",
            "period % 12 + 1 as month",
            "forecast",
        )
    )


def fit_discount_response(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per group, using sales with a positive quantity.

    The coefficients are null if a group's discount is constant. The slope is 0 if only its quantity is constant.
    """
    discounts_vary = F.min("line_discount") < F.max("line_discount")
    quantities_vary = F.min("quantity") < F.max("quantity")
    slope = when(quantities_vary, regr_slope("quantity", "line_discount")).otherwise(
        0.0
    )
    return (
        sales.filter("quantity > 0")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_count"),
            when(discounts_vary, regr_intercept("quantity", "line_discount")).alias(
                "intercept"
            ),
            when(discounts_vary, slope).alias("slope"),
        )
    )
