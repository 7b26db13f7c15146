"""Array-based gradient-boosted trees for binary classification (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

BINS = 32

# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. Node `n` has children `2n` and `2n + 1`."""

    split_features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def log_odds(self, features: np.ndarray, stride: int = 1024) -> np.ndarray:
        num_trees, num_leaves = self.leaf_values.shape
        tree_offsets = num_leaves * np.arange(num_trees)
        result = np.zeros(len(features))
        for start in range(0, len(features), stride):
            rows = features[start : start + stride]
            row_starts = rows.shape[1] * np.arange(len(rows))[:, None]
            node = np.ones((len(rows), num_trees), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                flat_idx = tree_offsets + node
                values = rows.take(row_starts + self.split_features.take(flat_idx))
                node = 2 * node + (values > self.thresholds.take(flat_idx))
            values = self.leaf_values.take(tree_offsets + node - num_leaves)
            result[start : start + stride] = values.sum(axis=1)
        return result


def _grow_tree(
    bins, bin_edges, gradients, hessians, feature_mask, depth: int
) -> BoostedTrees:
    """Grow one tree level by level, using histograms to pick each node's highest-gain split."""
    num_rows, num_features = bins.shape
    features = np.zeros(2**depth, np.int64)
    thresholds = np.zeros(2**depth, np.float32)
    feature_bins, node = bins + BINS * np.arange(num_features), np.zeros(
        num_rows, np.int64
    )
    for num_nodes in (2**level for level in range(depth)):
        hist_idx = (feature_bins + (node * num_features * BINS)[:, None]).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                hist_idx,
                np.repeat(values, num_features),
                num_nodes * num_features * BINS,
            )
            .reshape(num_nodes, num_features, BINS)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        right_grad = grad_sum[..., -1:] - grad_sum
        right_hess = hess_sum[..., -1:] - hess_sum
        gain = grad_sum**2 / (hess_sum + L2_PENALTY) + right_grad**2 / (
            right_hess + L2_PENALTY
        )
        feature, split_bin = np.divmod(
            (gain * feature_mask[:, None]).reshape(num_nodes, -1).argmax(axis=1), BINS
        )
        features[num_nodes : 2 * num_nodes] = feature
        thresholds[num_nodes : 2 * num_nodes] = bin_edges[split_bin, feature]
        node = 2 * node + (bins[np.arange(num_rows), feature[node]] > split_bin[node])
    grad_sum, hess_sum = (
        np.bincount(node, values, 2**depth) for values in (gradients, hessians)
    )
    return BoostedTrees(
        features[None], thresholds[None], (grad_sum / (hess_sum + L2_PENALTY))[None]
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.25,
    rows_per_tree: int = 6000,
    seed: int = 0,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting, using a random half of the features per tree.

    Each tree trains on about `rows_per_tree` rows, sampled in proportion to gradient magnitude and
    reweighted by inverse sampling probability.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.quantile(
        features, np.arange(1, BINS + 1) / BINS, axis=0, method="lower"
    )
    bin_edges[0], bin_edges[-1] = features.min(axis=0), np.inf
    bins = np.column_stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(bin_edges.T, features.T)
        ]
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
        gradients, hessians = labels - probs, probs * (1 - probs)
        importance = np.abs(gradients) + 1e-6
        sample_probs = np.minimum(1, rows_per_tree * importance / importance.sum())
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_mask = rng.permutation(features.shape[1]) % 2 == 0
        weighted = (
            values[sample_idx] / sample_probs[sample_idx]
            for values in (gradients, hessians)
        )
        trees.append(
            _grow_tree(bins[sample_idx], bin_edges, *weighted, feature_mask, depth)
        )
        log_odds += learning_rate * trees[-1].log_odds(features, stride=16384)
    return BoostedTrees(
        np.vstack([tree.split_features for tree in trees]),
        np.vstack([tree.thresholds for tree in trees]),
        learning_rate * np.vstack([tree.leaf_values for tree in trees]),
    )
