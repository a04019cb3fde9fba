"""Gradient-boosted oblivious trees, fitted on a small matrix and evaluated as a SQL expression.

All nodes on one level of an oblivious tree share the same split, so a tree is a list of
comparisons whose results index a table of leaf values.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from opslake.operators.skew import json_literal

_TREES_TYPE = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)
_L2_REGULARISATION = 1.0


@dataclass(frozen=True)
class ObliviousTree:
    """A tree where bit ``i`` of the leaf index is set if feature ``features[i]`` exceeds ``cuts[i]``."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        split_bits = feature_matrix[:, self.features] > self.cuts
        return np.array(self.leaves)[split_bits @ (1 << np.arange(len(self.cuts)))]


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[ObliviousTree]:
    """Fit boosted trees to integer features, using Newton steps on the logistic loss."""
    binned = [np.unique(column, return_inverse=True) for column in feature_matrix.T]
    trees, margins = [], np.zeros(len(feature_matrix))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf_ids, features, cuts = np.zeros(len(feature_matrix), np.int64), [], []
        for level in range(depth):
            gains = [
                _split_gains(
                    leaf_ids * len(values) + bins,
                    (1 << level, len(values)),
                    residuals,
                    hessians,
                )
                for values, bins in binned
            ]
            best_feature = int(np.argmax([gain.max() for gain in gains]))
            features.append(best_feature)
            cuts.append(int(binned[best_feature][0][gains[best_feature].argmax()]))
            leaf_ids |= (feature_matrix[:, best_feature] > cuts[-1]) << level
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 1 << depth)
            for values in (residuals, hessians)
        )
        trees.append(
            ObliviousTree(
                features,
                cuts,
                (
                    learning_rate * residual_sums / (hessian_sums + _L2_REGULARISATION)
                ).tolist(),
            )
        )
        margins += trees[-1].predict(feature_matrix)
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to held-out margins and return the slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probs * (1 - probs)
        ) @ inputs + _L2_REGULARISATION * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def predict_margin(features: Column, trees: Sequence[ObliviousTree]) -> Column:
    """Return the raw margin for a feature array by summing the leaf values across trees."""

    def add_leaf_value(acc: Column, tree: Column) -> Column:
        leaf_index = sum(
            (features[tree["features"][level]] > tree["cuts"][level]).cast("int")
            * (1 << level)
            for level in range(len(trees[0].cuts) if trees else 0)
        )
        return acc + tree["leaves"][leaf_index]

    return aggregate(
        json_literal(json.dumps(list(map(asdict, trees))), _TREES_TYPE),
        lit(0.0),
        add_leaf_value,
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _split_gains(
    bin_ids: np.ndarray, shape: tuple[int, int], *derivatives: np.ndarray
) -> np.ndarray:
    """Return the split gain at each value of a feature, summed over all leaves."""
    cum_residual, cum_hessian = (
        np.bincount(bin_ids, values, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
        for values in derivatives
    )
    right_gain = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + _L2_REGULARISATION
    )
    return (cum_residual**2 / (cum_hessian + _L2_REGULARISATION) + right_gain).sum(
        axis=0
    )
