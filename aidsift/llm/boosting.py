"""Lightweight gradient-boosted trees for inference inside the task that parses a page.

Scoring in that task avoids a JVM round trip for every DOM node before its page is decoded.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 2.0
_ROWS_PER_TREE = 12_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap layout: node ``n`` has children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Minimise logistic loss by Newton boosting on a ``(num_features, num_samples)`` matrix.

        Each tree is fitted on a subsample that favours large gradients, with inverse probability
        weighting to keep the estimates unbiased.
        """
        rng = np.random.default_rng(seed)
        bin_edges = np.array([_compute_bin_edges(values) for values in features])
        bins = np.stack(
            [
                np.searchsorted(e, v).astype(np.uint8)
                for e, v in zip(bin_edges, features)
            ]
        )
        scores, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-scores))
            gradients, hessians = probs - labels, probs * (1 - probs)
            sample_probs = np.minimum(
                _ROWS_PER_TREE * np.abs(gradients) / np.abs(gradients).sum() + 0.02, 1
            )
            sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted_stats = (
                values[sampled] / sample_probs[sampled]
                for values in (gradients, hessians)
            )
            feature, split_bin, leaf_value = _grow_tree(
                bins[:, sampled], *weighted_stats, depth
            )
            trees.append(
                (feature, bin_edges[feature, split_bin], learning_rate * leaf_value)
            )
            scores += cls(*(array[None] for array in trees[-1])).log_odds(features)
        return cls(*map(np.stack, zip(*trees)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        num_samples = features.shape[1]
        num_leaves = self.leaf_value.shape[1]
        scores = np.zeros(num_samples)
        sample_indices = np.arange(num_samples)
        for feature, threshold, leaf_value in zip(
            self.feature, self.threshold, self.leaf_value
        ):
            node = np.ones(num_samples, np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node += node + (
                    features.take((feature * num_samples)[node] + sample_indices)
                    > threshold[node]
                )
            scores += leaf_value[node - num_leaves]
        return scores


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges, half from quantiles of all values and half from distinct values."""
    quantiles = np.linspace(0, 1, _NUM_BINS // 2)
    edges = [
        np.quantile(data, quantiles, method="lower")
        for data in (values, np.unique(values))
    ]
    return np.append(np.sort(np.concatenate(edges))[:-1], np.float32("inf"))


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise from histograms; return split features, split bins and leaf values."""
    feature, split_bin = np.zeros((2, 2**depth), np.intp)
    node, sample_indices = np.zeros(len(gradients), np.intp), np.arange(len(gradients))
    for num_nodes in 2 ** np.arange(depth):
        hist_indices = bins + node * _NUM_BINS
        left_grad, left_hess = (
            np.stack(
                [
                    np.bincount(row, values, num_nodes * _NUM_BINS)
                    for row in hist_indices
                ]
            )
            .reshape(len(bins), num_nodes, _NUM_BINS)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        right_grad, right_hess = (v[:, :, -1:] - v for v in (left_grad, left_hess))
        gains = left_grad**2 / (left_hess + _L2_PENALTY)
        gains += right_grad**2 / (right_hess + _L2_PENALTY)
        best_split = np.divmod(
            gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        feature[num_nodes : 2 * num_nodes], split_bin[num_nodes : 2 * num_nodes] = (
            best_split
        )
        node = 2 * node + (
            bins[best_split[0][node], sample_indices] > best_split[1][node]
        )
    leaf_grad, leaf_hess = (
        np.bincount(node, values, 2**depth) for values in (gradients, hessians)
    )
    return feature, split_bin, -leaf_grad / (leaf_hess + _L2_PENALTY)
