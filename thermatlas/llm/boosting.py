"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2 (for values above its threshold)."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1. Traversal is level by level, vectorised over samples and trees."""
        tree_indices = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.bias + self.leaves[tree_indices, nodes - num_splits].sum(axis=1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_bin_thresholds(values: np.ndarray, max_thresholds: int) -> np.ndarray:
    """Return up to ``max_thresholds`` bin edges: half at quantiles, and half evenly spaced to cover wide gaps."""
    fractions = np.linspace(0, 1, max_thresholds // 2, endpoint=False)
    if not len(values):
        return fractions[:0]
    return np.unique(
        np.concatenate(
            [np.quantile(values, fractions), values.min() + np.ptp(values) * fractions]
        )
    )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    num_bins: int = 128,
    learning_rate: float = 0.2,
    l2_penalty: float = 0.5,
    feature_share: float = 0.4,
) -> Forest:
    """Fit boosted trees by minimising logistic loss with Newton steps, using seeded feature subsampling per tree.

    Ties in split gain resolve to the first feature and its middle tied threshold. With no samples, every probability is 0.5.
    """
    bin_edges = [compute_bin_thresholds(column, num_bins - 1) for column in samples.T]
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    num_splits = 2**depth - 1
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((trees, num_splits), np.intp)
    thresholds = np.full((trees, num_splits), np.inf)
    leaves = np.zeros((trees, 2**depth))
    logits = np.full(len(samples), bias)
    rng = np.random.default_rng(0)

    for tree in range(trees):
        probabilities = sigmoid(logits)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        feature_subset = np.sort(
            rng.permutation(len(bin_edges))[
                : max(2, round(feature_share * len(bin_edges)))
            ]
        )
        node_offsets = np.zeros(len(samples), np.intp)
        for level_width in 2 ** np.arange(depth):
            gains = _compute_split_gains(
                node_offsets * num_bins + binned[feature_subset],
                derivatives,
                level_width,
                num_bins,
                l2_penalty,
            )
            for node, gain in enumerate(gains, level_width - 1):
                best_feature = gain.max(axis=1).argmax()
                if gain.max() > 1e-9:
                    best_bins = np.flatnonzero(gain[best_feature] == gain.max())
                    features[tree, node] = feature_subset[best_feature]
                    thresholds[tree, node] = bin_edges[feature_subset[best_feature]][
                        best_bins[len(best_bins) // 2]
                    ]
            nodes = node_offsets + level_width - 1
            node_offsets = 2 * node_offsets + (
                samples[np.arange(len(samples)), features[tree, nodes]]
                > thresholds[tree, nodes]
            )
        gradient, hessian = (
            np.bincount(node_offsets, values, 2**depth) for values in derivatives
        )
        leaves[tree] = learning_rate * gradient / (hessian + l2_penalty)
        logits += leaves[tree, node_offsets]
    return Forest(bias, features, thresholds, leaves)


def _compute_split_gains(
    histogram_indices: np.ndarray,
    derivatives: tuple[np.ndarray, ...],
    level_width: int,
    num_bins: int,
    l2_penalty: float,
) -> np.ndarray:
    """Compute the loss reduction from splitting after each bin, indexed by node, feature and bin."""
    histograms = [
        [
            np.bincount(indices, values, level_width * num_bins)
            for indices in histogram_indices
        ]
        for values in derivatives
    ]
    left_sums = np.reshape(
        histograms, (2, len(histogram_indices), level_width, num_bins)
    ).cumsum(axis=3)
    parent_sums = left_sums[..., -1:]

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + l2_penalty)

    return (
        compute_score(left_sums)
        + compute_score(parent_sums - left_sums)
        - compute_score(parent_sums)
    ).transpose(1, 0, 2)
