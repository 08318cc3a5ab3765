"""A second-order factorization machine (Rendle, 2010) for binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class AdaGradConfig:
    """Hyperparameters for training a factorization machine with mini-batch AdaGrad.

    The L1 and group lasso penalties apply per training set, not per example, and shrink individual weights
    and whole factor vectors to exactly zero. Smaller training sets therefore produce sparser models.
    """

    rank: int = 8
    steps: int = 800
    batch_size: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.05
    weight_penalty: float = 0.04
    factor_penalty: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose log odds sum `bias` and the active features' weights and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a binary feature matrix."""
        batches = np.array_split(features, len(features) // 1024 + 1)
        return np.concatenate(
            [self._predict(batch.astype(float))[0] for batch in batches]
        )

    def _predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The pairwise interaction term equals 0.5 * (square of the sum - sum of the squares).
        factor_sums = features @ self.factors
        adjusted_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        log_odds = (
            self.bias
            + features @ adjusted_weights
            + 0.5 * np.square(factor_sums).sum(axis=1)
        )
        return np.exp(-np.logaddexp(0, -log_odds.astype(float))), factor_sums

    @classmethod
    def fit(
        cls,
        packed_features: np.ndarray,
        labels: np.ndarray,
        penalty_scales: np.ndarray,
        config: AdaGradConfig,
    ) -> FactorizationMachine:
        """Minimise logistic loss on bit-packed feature rows. `penalty_scales` scales each feature's weight penalty."""
        rng = np.random.default_rng(config.seed)
        num_features = len(penalty_scales)
        base_odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
        model = cls(
            np.log([base_odds], dtype=np.float32),
            np.zeros(num_features, np.float32),
            rng.normal(0, 0.01, (num_features, config.rank)).astype(np.float32),
        )
        params = model.bias, model.weights, model.factors
        squared_grad_sums = [
            np.full((len(param), *[1] * (param.ndim - 1)), 1e-4, np.float32)
            for param in params
        ]
        learning_rates = config.weight_rate, config.weight_rate, config.factor_rate
        penalties = 0, config.weight_penalty * penalty_scales, config.factor_penalty
        for _ in range(config.steps if num_features and len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=config.batch_size)
            features = np.unpackbits(
                packed_features[batch_indices], axis=1, count=num_features
            ).astype(np.float32)
            grads = model._gradients(features, labels[batch_indices])
            for param, grad, squared_grad_sum, learning_rate, penalty in zip(
                params, grads, squared_grad_sums, learning_rates, penalties
            ):
                squared_grad_sum += np.square(_magnitudes(grad))
                step_size = learning_rate / np.sqrt(squared_grad_sum)
                param -= step_size * grad
                param *= np.maximum(
                    1
                    - step_size * penalty / len(labels) / (_magnitudes(param) + 1e-12),
                    0,
                )
        return model

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        predictions, factor_sums = self._predict(features)
        errors = ((predictions - labels).round(9) / len(labels)).astype(np.float32)
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * factor_sums)
            - weight_grad[:, None] * self.factors
        )
        return errors.sum(keepdims=True), weight_grad, factor_grad


def _magnitudes(values: np.ndarray) -> np.ndarray:
    """Return the absolute values of a vector, or the L2 norm of each row of a matrix."""
    return (
        np.abs(values)
        if values.ndim == 1
        else np.linalg.norm(values, axis=1, keepdims=True)
    )
