"""Lightweight gradient-boosted trees for scoring documents within the task that reads them.

MLlib trees only run in the JVM, so joining their scores back to the documents would need a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Feature values are integers in [0, NUM_BINS), so each value has its own histogram bin.
NUM_BINS = 48
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees in heap order. Rows go right if ``feature > threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
    ) -> BoostedTrees:
        """Minimize the logistic loss with Newton steps, growing each tree level by level."""
        feature, threshold = np.zeros((2, num_trees, 2**depth), np.int64)
        leaf = np.zeros((num_trees, 2**depth))
        margin = np.zeros(len(samples))
        for tree in range(num_trees):
            probs = sigmoid(margin)
            gradient, hessian = labels - probs, probs * (1 - probs)
            node = np.ones(len(samples), np.int64)
            for level in range(depth):
                splits = _find_best_splits(
                    samples, node - 2**level, 2**level, gradient, hessian
                )
                level_nodes = slice(2**level, 2 ** (level + 1))
                feature[tree, level_nodes], threshold[tree, level_nodes] = splits
                node = _descend_one_level(samples, node, feature[tree], threshold[tree])
            leaf_index = node - 2**depth
            grad_sum, hess_sum = (
                np.bincount(leaf_index, w, 2**depth) for w in (gradient, hessian)
            )
            leaf[tree] = _LEARNING_RATE * grad_sum / (hess_sum + 1)
            margin += leaf[tree, leaf_index]
        return cls(feature, threshold, leaf)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of each sample."""
        num_leaves = self.leaf.shape[1]
        total = np.zeros(len(samples))
        for feature, threshold, leaf in zip(
            self.feature, self.threshold, self.leaf, strict=True
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = _descend_one_level(samples, node, feature, threshold)
            total += leaf[node - num_leaves]
        return total


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds.

    L2 regularization shrinks them towards 1 and 0, so they barely move when data is scarce.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior_weights = np.array([1.0, 0.0])
    weights = prior_weights.copy()
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (labels - probs) - (weights - prior_weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, 10 * np.abs(step).max())
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _descend_one_level(
    samples: np.ndarray, node: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    return 2 * node + (
        samples[np.arange(len(samples)), feature[node]] > threshold[node]
    )


def _find_best_splits(
    samples: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_features = samples.shape[1]
    bin_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + samples
    ).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        return histogram.reshape(num_nodes, num_features, NUM_BINS).cumsum(axis=2)

    grad_left = cumulative_histogram(gradient)
    hess_left = cumulative_histogram(hessian)
    gain = grad_left**2 / (hess_left + 1) + (grad_left[..., -1:] - grad_left) ** 2 / (
        hess_left[..., -1:] - hess_left + 1
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)
