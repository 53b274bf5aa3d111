"""A binary decision tree classifier for small datasets, using Gini impurity to choose splits."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Leaf:
    """A terminal node that predicts the same label for every row."""

    label: bool

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict a label for each row."""
        return np.full(len(features), self.label)


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows whose ``feature`` is at most ``threshold`` to ``low``."""

    feature: int
    threshold: float
    low: "Leaf | Split"
    high: "Leaf | Split"

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict a label for each row."""
        is_low = features[:, self.feature] <= self.threshold
        return np.where(is_low, self.low.predict(features), self.high.predict(features))


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Leaf | Split:
    """Fit a tree by splitting recursively while impurity decreases. Ties go to the first split.

    A leaf predicts true only if most of its labels are true, so a tree fitted on no rows always
    predicts false.
    """
    best_split = None
    best_impurity = _weighted_gini_impurity(labels) - 1e-9
    for feature, column in enumerate(features.T if max_depth else []):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            is_low = column <= threshold
            impurity = _weighted_gini_impurity(
                labels[is_low]
            ) + _weighted_gini_impurity(labels[~is_low])
            if (
                impurity < best_impurity
                and min_leaf <= is_low.sum() <= len(labels) - min_leaf
            ):
                best_split = (feature, float(threshold), is_low)
                best_impurity = impurity
    if best_split is None:
        return Leaf(bool(2 * labels.sum() > len(labels)))
    feature, threshold, is_low = best_split
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1, min_leaf)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1, min_leaf)
    return low if low == high else Split(feature, threshold, low, high)


def _weighted_gini_impurity(labels: np.ndarray) -> float:
    """Return the Gini impurity weighted by row count."""
    return labels.sum() * (~labels).sum() / max(len(labels), 1)
