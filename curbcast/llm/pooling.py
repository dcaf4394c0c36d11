"""Pool word-level marginal probabilities into a single document-level probability.

A word that is usually offensive can be harmless in context, and longer clean texts are more likely to contain one.
The weight of a single flagged word is therefore learnt by logistic regression on the maximum and mean marginals.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, lit, log, log1p, when

# The prior weights are equivalent to max pooling. The L2 penalty regularises the fitted weights towards them.
PRIOR_WEIGHTS = (0.0, 1.0, 0.0)
L2_PENALTY = 0.1
# Keeps the log odds finite when a marginal is 0 or 1.
LOGIT_EPSILON = 1e-9
# Examples are binned by feature value and counted. This resolution gives fewer than 160,000 bins.
BINS_PER_UNIT = 20
NEWTON_STEPS = 40


@dataclass(frozen=True)
class Pooling:
    """Logistic pooling model.

    `weights` holds the intercept, then the coefficients for the log odds of the maximum marginal and for log1p of
    the expected number of flagged words per hundred.
    """

    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_marginal: Column,
        mean_marginal: Column,
        label: Column,
    ) -> "Pooling":
        """Fit on all examples, collecting only per-bin counts. Keep the prior if there are fewer than two classes."""
        binned_features = (
            F.round(feature * BINS_PER_UNIT) / BINS_PER_UNIT
            for feature in _pooling_features(max_marginal, mean_marginal)
        )
        bin_counts = sorted(
            examples.groupBy(array(*binned_features), label.cast("int").alias("label"))
            .count()
            .collect()
        )
        if len({row.label for row in bin_counts}) < 2:
            return cls()
        return cls(
            tuple(
                _fit_logistic_regression(
                    *map(np.array, zip(*bin_counts, strict=True))
                ).tolist()
            )
        )

    def score(
        self, max_marginal: Column, second_max_marginal: Column, mean_marginal: Column
    ) -> Column:
        """Return the pooled probability, or 0 for a text with no words.

        The score is floored at the second-highest marginal, so clean text cannot dilute two flagged words.
        """
        log_odds = sum(
            weight * feature
            for weight, feature in zip(
                self.weights,
                _pooling_features(max_marginal, mean_marginal),
                strict=True,
            )
        )
        return when(
            max_marginal > 0, greatest(1 / (1 + exp(-log_odds)), second_max_marginal)
        ).otherwise(0.0)


def _pooling_features(max_marginal: Column, mean_marginal: Column) -> list[Column]:
    return [
        lit(1.0),
        log((max_marginal + LOGIT_EPSILON) / (1 - max_marginal + LOGIT_EPSILON)),
        log1p(100 * mean_marginal),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the weights using Newton's method with a step-halving line search."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        deviation = weights - PRIOR_WEIGHTS
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + L2_PENALTY / 2 * deviation @ deviation
        )

    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (probabilities - labels)) + L2_PENALTY * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            [weights - step / 2**halvings for halvings in range(10)], key=compute_loss
        )
    return weights
