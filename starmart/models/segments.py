"""Customer segmentation using k-means clustering instead of fixed thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
)

from starmart.reports.kpis import customer_activity
from starmart.storage.scratch import Scratch

# Order counts and revenue span orders of magnitude, so they are log-transformed.
_RFM_FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "ln(orders)",
    "value": "log1p(greatest(double(revenue), 0))",
}


def rfm_clusters(
    sales: DataFrame, as_of: date, num_clusters: int = 3, seed: int = 1
) -> DataFrame:
    """Return each buyer's recency, order count and revenue, with a k-means cluster based on those features."""
    activity = Scratch(sales.sparkSession).keep(
        customer_activity(sales, "customer_id", as_of)
    )
    features_df = activity.withColumns(
        {name: expr(formula) for name, formula in _RFM_FEATURES.items()}
    )
    scaled_cols = _standardise_features(features_df)
    features_df = features_df.withColumns(
        {name: scaled_cols.get(name, lit(0.0)) for name in _RFM_FEATURES}
    )
    cluster = (
        _nearest_centroid(_fit_centroids(features_df, num_clusters, seed))["cluster"]
        if scaled_cols
        else lit(0)
    )
    return features_df.select(
        "customer_id", "recency_days", "orders", "revenue", cluster.alias("cluster")
    )


def _standardise_features(features_df: DataFrame) -> dict[str, Column]:
    """Return expressions that scale each non-constant feature to zero mean and unit variance."""
    stats = features_df.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in _RFM_FEATURES
        ]
    )
    return {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(_RFM_FEATURES, stats.first())
        if has_variance
    }


def _fit_centroids(
    features_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    vectors = VectorAssembler(
        inputCols=list(_RFM_FEATURES), outputCol="features"
    ).transform(features_df)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(vectors)
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    # With many duplicate points, k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
    while len(centroids) < num_clusters:
        distance, *point = features_df.agg(
            F.max(struct(_nearest_centroid(centroids)["distance"], *_RFM_FEATURES))
        ).first()[0]
        if distance < 1e-18:
            break
        centroids.append(point)
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared distance to the nearest centroid and that centroid's index."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - coordinate) ** 2
            for name, coordinate in zip(_RFM_FEATURES, centroid)
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(candidates))
