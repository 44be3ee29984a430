"""Logistic regression on binned features, trained in one pass over the data.

Spark counts the labels for each combination of bins. These counts are sufficient statistics, and their
number is bounded by the features rather than the data volume. Because they are integers, the fit is
bitwise reproducible regardless of how the input is partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, count_if, exp, get, lit

_INTERCEPT_PENALTY = 0.01
_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class BinnedFeature:
    """A numeric feature binned at ascending ``edges``, with an extra bin for nulls.

    ``penalty`` is the L2 penalty on the bin weights: higher values shrink them more strongly towards zero.
    """

    value: Column
    edges: Sequence[float]
    penalty: float = 1.0

    @property
    def bins(self) -> int:
        return len(self.edges) + 2

    def bin(self) -> Column:
        bin_index = sum((self.value >= edge).cast("int") for edge in self.edges)
        return coalesce(bin_index + 1, lit(0))


def binary_feature(condition: Column, penalty: float = 1.0) -> BinnedFeature:
    return BinnedFeature(condition.cast("int"), [1], penalty)


def fit_logistic_regression(
    training_df: DataFrame, label: Column | str, features: Sequence[BinnedFeature]
) -> Column:
    """Fit the model eagerly and return a column expression for the predicted probability of ``label``."""
    bin_counts = (
        training_df.groupBy(
            *(feature.bin().alias(f"bin_{i}") for i, feature in enumerate(features))
        )
        .agg(count("*"), count_if(label))
        .collect()
    )
    counts = np.array(sorted(bin_counts), dtype=np.int64).reshape(
        len(bin_counts), len(features) + 2
    )
    one_hot = [np.eye(feature.bins)[counts[:, i]] for i, feature in enumerate(features)]
    penalties = [
        _INTERCEPT_PENALTY,
        *(f.penalty for f in features for _ in range(f.bins)),
    ]
    design_matrix = np.hstack([np.ones((len(bin_counts), 1)), *one_hot])
    weights = _maximize_likelihood(
        design_matrix, counts[:, -2], counts[:, -1], np.array(penalties)
    )

    feature_weights = np.split(
        weights[1:], np.cumsum([feature.bins for feature in features])[:-1]
    )
    terms = (
        get(lit(coefs.tolist()), feature.bin())
        for feature, coefs in zip(features, feature_weights)
    )
    return 1 / (1 + exp(-sum(terms, lit(float(weights[0])))))


def _maximize_likelihood(
    design_matrix: np.ndarray,
    totals: np.ndarray,
    positives: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit the weights with Newton's method, scaling steps so no weight changes by more than 1 to avoid overshooting."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (positives - totals * probability) - penalties * weights
        )
        hessian = (
            design_matrix.T * (totals * probability * (1 - probability))
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(1.0, step_norm)
        if step_norm < _TOLERANCE:
            break
    return weights
