"""Sales commission reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.functions.dates import year_and_month
from starmart.functions.money import zero_if_null
from starmart.plans.model import DIM_SALESPERSON, FACT_SALES
from starmart.plans.warehouse import Star


def monthly_commissions(star: Star) -> DataFrame:
    """Return monthly revenue and commission per salesperson, at the rate of the version each sale references.

    Revenue with a null rate earns no commission and is reported as `unrated_revenue`. Monthly commission is
    rounded once. Facts are pre-aggregated by version and month to avoid join skew from high-volume salespeople.
    """
    sales = star.read(FACT_SALES).filter("salesperson_key is not null")
    # This sum has precision 29, so multiplying it by a rate preserves all eight decimal places.
    by_version = sales.groupBy("salesperson_key", *year_and_month()).agg(
        F.sum("net_revenue").alias("net")
    )
    rates = star.read(DIM_SALESPERSON).select(
        "salesperson_key", "salesperson_id", "commission_rate"
    )
    return (
        by_version.join(rates, "salesperson_key")
        .groupBy("salesperson_id", "year", "month")
        .agg(
            zero_if_null(F.sum("net")).alias("revenue"),
            zero_if_null(expr("sum(net) filter (where commission_rate is null)")).alias(
                "unrated_revenue"
            ),
            expr(
                "cast(coalesce(sum(net * commission_rate), 0) as decimal(38,2)) as commission"
            ),
        )
    )
