"""Gradient-boosted trees for binary classification, trained with DataFrame aggregates and scored as one SQL expression.

Trees are grown level by level from histograms of the logistic loss's gradient and Hessian, as in Chen and
Guestrin, "XGBoost" (2016). A histogram has one row per active node, feature and bin, regardless of training set size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, log1p

from starmart.storage.scratch import Scratch

# Bins are log-scaled: small counts each get their own bin, and 2^63 falls in bin 698.
_BINS_PER_LOG_UNIT = 16


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    leaf_penalty: float = 1.0
    min_gain: float = 0.1
    max_step: float = 4.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes a row to 2n if its feature bin <= threshold, else to 2n + 1."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(
        self, bins_col: str, leaf_values: dict[int, float] | None, node: int = 1
    ) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf node ID if `leaf_values` is None."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]:.12f}D"
        feature, threshold = self.splits[node]
        left, right = (
            self.sql(bins_col, leaf_values, child) for child in (2 * node, 2 * node + 1)
        )
        return f"if({bins_col}[{feature}] <= {threshold}, {left}, {right})"


@dataclass
class BoostedTrees:
    """A tree ensemble that predicts log odds as `base` plus one leaf value from each tree."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self, bins_col: str) -> Column:
        """Return the positive-class probability, given a column produced by `bin_features`."""
        log_odds = " + ".join(
            [
                f"{self.base:.12f}D",
                *(tree.sql(bins_col, tree.values) for tree in self.trees),
            ]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def bin_features(features: Sequence[Column]) -> Column:
    """Return an array of log-scale bin indices. Features must be non-null and non-negative."""
    return array(
        *[(log1p(feature) * _BINS_PER_LOG_UNIT).cast("int") for feature in features]
    )


def fit_boosted_trees(
    train_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a model on all rows, using `bins` and a boolean `label`. With no training data it predicts 0.25."""
    with Scratch(train_df.sparkSession) as scratch:
        by_bins = train_df.groupBy("bins")
        counts_df = scratch.keep(
            by_bins.agg(count("*").alias("rows"), count_if("label").alias("hits"))
        )
        num_rows, num_positives = (
            total or 0 for total in counts_df.agg(F.sum("rows"), F.sum("hits")).first()
        )
        model = BoostedTrees(
            math.log((num_positives + 0.25) / (num_rows - num_positives + 0.75))
        )
        while (
            len(model.trees) < config.trees
            and (tree := _grow_tree(counts_df, model, config)).splits
        ):
            model.trees.append(tree)
    return model


def _grow_tree(
    counts_df: DataFrame, model: BoostedTrees, config: BoostingConfig
) -> Tree:
    tree = Tree()
    scored_df = counts_df.withColumn("p", model.probability("bins"))
    for level in range(config.depth):
        gradients_df = scored_df.selectExpr(
            "bins",
            f"{tree.sql('bins', None)} as node",
            "rows * p - hits as gradient",
            "rows * p * (1 - p) as curvature",
        )
        histogram_df = (
            gradients_df.filter(col("node") >= 1 << level)
            .selectExpr(
                "node", "gradient", "curvature", "posexplode(bins) as (feature, bin)"
            )
            .groupBy("node", "feature", "bin")
            .agg(
                F.sum("gradient").alias("gradient"),
                F.sum("curvature").alias("curvature"),
            )
        )
        previous_split_count = len(tree.splits)
        for node, node_bins in groupby(
            sorted(histogram_df.collect()), lambda row: row.node
        ):
            _split_node(tree, node, list(node_bins), config)
        if len(tree.splits) == previous_split_count:
            break
    return tree


def _split_node(
    tree: Tree, node: int, histogram: list[Row], config: BoostingConfig
) -> None:
    """Apply the highest-gain split to a node if its gain exceeds `min_gain`. Ties go to the first split."""

    def structure_score(gradient: float, hessian: float) -> float:
        return gradient * gradient / (hessian + config.leaf_penalty)

    def leaf_value(gradient: float, hessian: float) -> float:
        step = -gradient / (hessian + config.leaf_penalty)
        return config.learning_rate * max(-config.max_step, min(step, config.max_step))

    best_gain = config.min_gain
    for feature, bins in groupby(histogram, lambda row: row.feature):
        bins = list(bins)
        parent = (sum(row.gradient for row in bins), sum(row.curvature for row in bins))
        left = (0.0, 0.0)
        for row, next_row in zip(bins, bins[1:]):
            left = left[0] + row.gradient, left[1] + row.curvature
            right = parent[0] - left[0], parent[1] - left[1]
            # The tolerance stops floating-point error, which depends on summation order, from breaking ties.
            if (
                gain := structure_score(*left)
                + structure_score(*right)
                - structure_score(*parent)
            ) > best_gain * (1 + 1e-9):
                best_gain = gain
                tree.splits[node] = feature, (row.bin + next_row.bin) // 2
                tree.values[2 * node], tree.values[2 * node + 1] = leaf_value(
                    *left
                ), leaf_value(*right)
