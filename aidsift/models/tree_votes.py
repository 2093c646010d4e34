"""Vectorized inference for a fitted MLlib forest over an Arrow batch of sparse rows.

MLlib traverses every tree for each row and searches the row's vector at every node. Message vectors
are very sparse, so here each split checks only the rows that contain its feature. Votes are summed
in the same order as in MLlib, so the probabilities are bit-for-bit identical.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Maps a feature index to the indices of the rows that contain it and their values.
FeatureColumn = Callable[[int], tuple[np.ndarray, np.ndarray]]


class Tree(NamedTuple):
    """A flattened decision tree: its splits in top-down order and each leaf's class probabilities.

    An all-zero row ends in leaf 0. Each split is ``(feature, threshold, leaf, other_leaf)``: a row
    currently assigned to ``leaf`` moves to ``other_leaf`` if its value and zero fall on opposite
    sides of the threshold.
    """

    splits: list[tuple[int, float, int, int]]
    shares: np.ndarray

    @classmethod
    def of(cls, root: dict, active_features: Sequence[int] | None = None) -> "Tree":
        """Flatten MLlib's nested nodes.

        If the tree was fitted on a feature subset, pass it as ``active_features`` to restore the
        original feature indices.
        """
        splits = []
        subtrees = [root]
        leaf_probabilities = []
        for leaf, node in enumerate(subtrees):
            while "split" in node:
                index = node["split"]["featureIndex"]
                threshold = node["split"]["threshold"]
                splits.append(
                    (
                        active_features[index] if active_features else index,
                        threshold,
                        leaf,
                        len(subtrees),
                    )
                )
                left = node["leftChild"]
                right = node["rightChild"]
                node, sibling = (left, right) if threshold >= 0 else (right, left)
                subtrees.append(sibling)
            weights = node["impurityStats"]["stats"]
            leaf_probabilities.append(
                [weight / (sum(weights) or 1) for weight in weights]
            )
        return cls(splits, np.array(leaf_probabilities))


def predict_probabilities(
    trees: Iterable[Tree], get_column: FeatureColumn, row_count: int
) -> np.ndarray:
    """Return the positive-class probability for each row."""

    # Cached because a forest's trees share a few thresholds and mostly split on the same features.
    @cache
    def find_non_default_rows(feature: int, threshold: float) -> np.ndarray:
        row_indices, values = get_column(feature)
        return row_indices.compress(
            values > threshold if threshold >= 0 else values <= threshold
        )

    votes = np.zeros((row_count, 2))
    for tree in trees:
        leaf_indices = np.zeros(row_count, np.intp)
        for feature, threshold, leaf, other_leaf in tree.splits:
            candidate_rows = find_non_default_rows(feature, threshold)
            leaf_indices[
                candidate_rows.compress(leaf_indices.take(candidate_rows) == leaf)
            ] = other_leaf
        votes += tree.shares.take(leaf_indices, axis=0)
    return votes[:, 1] / (votes[:, 0] + votes[:, 1])
