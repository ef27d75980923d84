"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. A row's split outcomes form the bits
of its leaf index, so a batch can be scored with a few vectorized column comparisons.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_BINS = 16


class BoostedTrees(NamedTuple):
    """Tree ensemble with a split feature and threshold per tree and level, and leaf values per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict log-odds for a feature matrix of shape ``(n_features, n_rows)``."""
        scores = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(*self):
            scores += leaves.take(_get_leaf_indices(columns, features, thresholds))
        return scores


def _get_leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(columns.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (columns[feature] > threshold)
    return leaf_indices


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select the split feature and bin that most reduce the second-order loss at each level."""
    hist_indices = bins + np.arange(len(bins))[:, None] * _N_BINS
    tiled_stats = np.tile(gradients, len(bins)), np.tile(hessians, len(bins))
    splits, bins_per_leaf = [], len(bins) * _N_BINS
    for level in range(depth):
        histograms = (
            np.bincount(hist_indices.ravel(), values, bins_per_leaf << level)
            for values in tiled_stats
        )
        g, h = (
            histogram.reshape(-1, len(bins), _N_BINS).cumsum(axis=2)
            for histogram in histograms
        )
        gains = (
            g**2 / (h + l2_reg) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + l2_reg)
        ).sum(axis=0)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((feature, split_bin))
        hist_indices += (bins[feature] > split_bin) * (bins_per_leaf << level)
    return tuple(np.array(splits).T)


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_reg: float = 2.0,
    rows_per_tree: int = 4000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit boosted trees with logistic loss on a feature matrix of shape ``(n_features, n_rows)``.

    Each tree's splits are selected using half of the features and about ``rows_per_tree`` rows, sampled
    in proportion to gradient magnitude. Leaf values are fitted on all rows.
    """
    if not 1 <= depth <= 8 or not len(labels):
        raise ValueError("Trees need rows to learn from, and from 1 to 8 levels.")
    rng = np.random.default_rng(seed)
    binning_sample = columns[:, rng.integers(len(labels), size=rows_per_tree)]
    bin_edges = np.quantile(
        binning_sample, np.arange(_N_BINS) / (_N_BINS - 1), axis=1, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(edges[:-1], column)
            for edges, column in zip(bin_edges, columns)
        ],
        np.uint8,
    )

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradients, hessians = probs - labels, probs * (1 - probs)
        sampling_probs = np.minimum(
            abs(gradients) * rows_per_tree / abs(gradients).sum(), 1
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_subset = rng.permutation(len(columns))[: len(columns) // 2 + 1]
        weighted_stats = (
            gradients[rows] / sampling_probs[rows],
            hessians[rows] / sampling_probs[rows],
        )
        subset_indices, split_bins = _grow_tree(
            bins[np.ix_(feature_subset, rows)], *weighted_stats, depth, l2_reg
        )
        features = feature_subset[subset_indices]
        thresholds = bin_edges[feature_subset[subset_indices], split_bins]

        leaf_indices = _get_leaf_indices(columns, features, thresholds)
        g, h = (
            np.bincount(leaf_indices, values, 1 << depth)
            for values in (gradients, hessians)
        )
        trees.append((features, thresholds, -learning_rate * g / (h + l2_reg)))
        log_odds += trees[-1][2].take(leaf_indices)
    return BoostedTrees(*map(np.array, zip(*trees)))
