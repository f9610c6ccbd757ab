"""Gradient-boosted trees trained on a bounded sample and stored as NumPy arrays.

Candidates are scored in the Python worker that finds them, which avoids joining or shuffling the
texts. A JVM-based model could not be called from that worker.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
_LEARNING_RATE = 0.3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node 1 is the root, and n has children 2n and 2n + 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 5
    ) -> BoostedTrees:
        """Train with Newton boosting on logistic loss, choosing splits from quantile histograms."""
        bin_edges = np.quantile(
            features, np.arange(_BINS) / (_BINS - 1), axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        num_leaves = 1 << depth
        row_indices = np.arange(len(features))
        model = cls(
            np.zeros((trees, num_leaves), int), *np.zeros((2, trees, num_leaves))
        )
        margins = np.zeros(len(features))
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            node = np.zeros(len(features), int)
            for level_size in (1 << level for level in range(depth)):
                feature, split_bin = _find_best_splits(
                    bins, node, level_size, residuals, hessians
                )
                model.feature[tree, level_size : 2 * level_size] = feature
                model.threshold[tree, level_size : 2 * level_size] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (bins[row_indices, feature[node]] > split_bin[node])
            step = np.bincount(node, residuals, num_leaves) / (
                np.bincount(node, hessians, num_leaves) + _L2_PENALTY
            )
            model.leaves[tree] = _LEARNING_RATE * step
            margins += model.leaves[tree, node]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        num_trees, num_leaves = self.leaves.shape
        tree = np.arange(num_trees)
        node = np.ones((len(features), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + (values > self.threshold[tree, node])
        return self.leaves[tree, node - num_leaves].sum(axis=1)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt 1999)."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return coefficients


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature and the left child's last bin."""
    num_features = bins.shape[1]
    bin_ids = (
        (node[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()

    def sum_by_child(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_ids, np.repeat(weights, num_features), num_nodes * num_features * _BINS
        )
        left = histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gains = (sum_by_child(residuals) ** 2 / (sum_by_child(hessians) + _L2_PENALTY)).sum(
        axis=0
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
