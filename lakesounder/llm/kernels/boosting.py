"""Gradient-boosted trees for binary classification, with isotonic score calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. Node n routes values above its threshold to node 2n + 2, others to 2n + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> BoostedTrees:
        """Fit the trees by Newton boosting on the logistic loss, using histogram-based split finding."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            features, split_bins, leaf_values, leaf_ids = _grow_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_ids]
            trees.append(
                (features, bin_edges[features, split_bins], learning_rate * leaf_values)
            )
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return self.base + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(
            axis=1
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges that divide the distinct values evenly, each midway between two observed values."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).astype(int)]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return split features, split bins, leaf values (Newton steps) and each sample's leaf."""
    num_samples, num_features = bins.shape
    feature_bins = bins + np.arange(num_features) * _NUM_BINS
    node_ids = np.zeros(num_samples, np.int64)
    hist_weights = np.repeat(residuals, num_features), np.repeat(hessians, num_features)
    splits = []
    for num_nodes in 2 ** np.arange(depth):
        hist_indices = (
            feature_bins + node_ids[:, None] * num_features * _NUM_BINS
        ).ravel()
        left_resid, left_hess = (
            np.bincount(hist_indices, weights, num_nodes * num_features * _NUM_BINS)
            .reshape(num_nodes, num_features, _NUM_BINS)
            .cumsum(axis=2)
            for weights in hist_weights
        )
        gain = left_resid**2 / (left_hess + _L2_PENALTY) + (
            left_resid[..., -1:] - left_resid
        ) ** 2 / (left_hess[..., -1:] - left_hess + _L2_PENALTY)
        feature, split_bin = np.divmod(
            gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        node_ids = 2 * node_ids + (
            bins[np.arange(num_samples), feature[node_ids]] > split_bin[node_ids]
        )
        splits.append((feature, split_bin))
    leaf_values = np.bincount(node_ids, residuals, 2**depth) / (
        np.bincount(node_ids, hessians, 2**depth) + _L2_PENALTY
    )
    return *map(np.concatenate, zip(*splits)), leaf_values, node_ids


class Calibration(NamedTuple):
    """A monotonically increasing mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit an isotonic regression by pooling adjacent violators (PAVA). Pool centroids are linearly interpolated."""
        distinct, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float]] = []
        for pool_size, positives, margin_sum in zip(
            counts, np.bincount(inverse, labels), distinct * counts
        ):
            while pools and pools[-1][1] * pool_size >= positives * pools[-1][0]:
                pool_size, positives, margin_sum = np.add(
                    pools.pop(), (pool_size, positives, margin_sum)
                )
            pools.append((pool_size, positives, margin_sum))
        pool_size, positives, margin_sums = np.array(pools or [(1, 0, 0)], float).T
        return cls(margin_sums / pool_size, positives / pool_size)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)
