"""Weak supervision: estimate the accuracy of rules that vote good, vote bad or abstain, without ground-truth labels.

Uses the Dawid-Skene model (1979). Votes are conditionally independent given a row's latent class, and each
rule has its own accuracy per class. Abstentions contribute no evidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the number of distinct vote patterns at 3^13 (1.6 million), regardless of row count.
MAX_RULES = 13

# Priors and their pseudocount weight in rows. They prevent label switching and keep both classes
# meaningful when the corpus is tiny or contains only one class.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_ROWS = 10


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good given its votes."""
        prior_log_odds, good_vote_weights, bad_vote_weights = self.log_odds()
        evidence = (
            element_at(lit([bad_weight, 0.0, good_weight]), vote + 2)
            for vote, good_weight, bad_weight in zip(
                votes, good_vote_weights.tolist(), bad_vote_weights.tolist()
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior_log_odds))))

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good versus bad, and each rule's log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def fit_label_model(
    votes: DataFrame, max_iterations: int = 500, tolerance: float = 1e-9
) -> LabelModel:
    """Fit the model by expectation-maximisation (EM) on all rows of `votes`, which has one column per rule.

    Rows with identical votes are interchangeable, so Spark aggregates them into counts per vote pattern once
    and EM iterates over those counts.
    """
    num_rules = len(votes.columns)
    if not 1 <= num_rules <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    vote_cols = [f"vote_{i}" for i in range(num_rules)]
    pattern_table = (
        votes.toDF(*vote_cols)
        .groupBy(vote_cols)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in vote_cols])
    )
    patterns = np.column_stack([pattern_table[name].to_numpy() for name in vote_cols])
    counts = pattern_table["count"].to_numpy()
    is_good_vote = patterns == GOOD
    is_bad_vote = patterns == BAD

    def estimate_smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + PRIOR_ROWS * prior) / (trials + PRIOR_ROWS)

    model = LabelModel(
        PRIOR_GOOD_SHARE,
        np.full(num_rules, PRIOR_ACCURACY_ON_GOOD),
        np.full(num_rules, PRIOR_ACCURACY_ON_BAD),
    )
    posteriors = np.zeros(len(counts))
    for _ in range(max_iterations):
        prior_log_odds, good_vote_weights, bad_vote_weights = model.log_odds()
        prev_posteriors = posteriors
        posteriors = 1 / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + is_good_vote @ good_vote_weights
                    + is_bad_vote @ bad_vote_weights
                )
            )
        )
        good_counts = counts * posteriors
        bad_counts = counts * (1 - posteriors)
        model = LabelModel(
            float(
                estimate_smoothed_rate(
                    good_counts.sum(), counts.sum(), PRIOR_GOOD_SHARE
                )
            ),
            estimate_smoothed_rate(
                good_counts @ is_good_vote,
                good_counts @ (is_good_vote | is_bad_vote),
                PRIOR_ACCURACY_ON_GOOD,
            ),
            estimate_smoothed_rate(
                bad_counts @ is_bad_vote,
                bad_counts @ (is_good_vote | is_bad_vote),
                PRIOR_ACCURACY_ON_BAD,
            ),
        )
        if np.abs(posteriors - prev_posteriors).max(initial=0) < tolerance:
            break
    return model
