"""Repeat purchase propensity model."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    inline,
    least,
    lit,
    struct,
)

from starmart.storage.scratch import Scratch

# `recency` and `tenure` are rescaled so that the prediction horizon always corresponds to 180 days.
_FEATURES = {
    "log_recency": "ln(recency)",
    "years_silent": "recency / 365",
    "log_orders": "ln(orders)",
    "log_tenure": "ln(tenure + 30)",
    "log_recent_orders": "log1p(recent_orders)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log_orders_missed": "log1p(recency * orders / (tenure - recency + 180))",
}

# Assumed drop in log odds per horizon of inactivity, used when the history is insufficient.
_PRIOR_DECAY = 2.0


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return the repeat purchase probability and outcome over the horizon for customers with a sale before `cutoff`.

    A logistic regression is trained on two snapshots whose horizons end before the cutoff: the
    latest possible one, and one a year before the cutoff to capture seasonality. Orders on or after
    the cutoff never leak into the probabilities, so `bought_again` is a valid holdout label.

    A history shorter than two horizons is split in half instead, and the model is trained on that
    shorter horizon. The shorter the history, the more weight goes to a prior that decays with recency.
    Only the prior is used when the training data contains a single class.
    """
    scratch = Scratch(sales.sparkSession)
    orders = scratch.keep(
        sales.groupBy("customer_id", "order_id").agg(
            F.min("order_date").alias("order_date")
        )
    )
    history_days = max(
        orders.agg(datediff(lit(cutoff), F.min("order_date"))).first()[0] or 0, 2
    )
    train_horizon = min(horizon_days, history_days // 2)
    horizons = {
        cutoff - timedelta(days=offset): train_horizon
        for offset in (train_horizon, max(train_horizon, 365))
    }

    snapshots = scratch.keep(
        _build_snapshots(orders, horizons | {cutoff: horizon_days})
    )
    scale = 180 / least("horizon", lit(history_days))
    scaled = snapshots.withColumns(
        {name: col(f"{name}_days") * scale for name in ("recency", "tenure")}
    )
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(
        scaled.withColumns({name: expr(formula) for name, formula in _FEATURES.items()})
    )
    train_df = features_df.filter(col("day") < cutoff).withColumn(
        "label", col("bought_again").cast("double")
    )
    scored = _fit_and_score(
        train_df,
        features_df.filter(col("day") == cutoff),
        trust=math.sqrt(train_horizon / horizon_days),
    )
    return scored.select(
        "customer_id", "recency_days", "orders", "bought_again", "probability"
    )


def _build_snapshots(orders: DataFrame, horizons: dict[date, int]) -> DataFrame:
    """Aggregate each customer's history as of each snapshot date, and label whether they bought within its horizon."""
    snapshot_dates = [
        struct(lit(day).alias("day"), lit(horizon).alias("horizon"))
        for day, horizon in horizons.items()
    ]
    return (
        orders.select("*", inline(array(*snapshot_dates)))
        .withColumn("age", datediff("day", "order_date"))
        .groupBy("customer_id", "day", "horizon")
        .agg(
            expr("min(age) filter (where age > 0) as recency_days"),
            expr("max(age) as tenure_days"),
            expr("count_if(age > 0) as orders"),
            expr("count_if(age between 1 and 365) as recent_orders"),
            expr("bool_or(age between 1 - horizon and 0) as bought_again"),
        )
        .filter("orders > 0")
    )


def _fit_and_score(
    train_df: DataFrame, customers: DataFrame, trust: float
) -> DataFrame:
    """Fit the model and score `customers`, weighting predictions by `trust` and the recency prior by `1 - trust`."""

    def recency_prior(log_odds: float) -> Column:
        return 1 / (1 + exp(_PRIOR_DECAY * (col("recency") / 180 - 0.5) - log_odds))

    sample_count, positive_count = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if positive_count in (0, sample_count):
        base_log_odds = (
            math.log((positive_count + 1) / (sample_count - positive_count + 1))
            if trust == 1
            else 0.0
        )
        return customers.withColumn("probability", recency_prior(base_log_odds))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / sample_count, tol=1e-3
    )
    predictions = regression.fit(train_df).transform(customers)
    return predictions.withColumn(
        "probability", trust * col("prediction") + (1 - trust) * recency_prior(0.0)
    )
