"""An R-tree over count vectors for finding similar sets within one tile of a similarity join.

Each set's tokens are hashed into buckets, giving a vector of token counts per bucket. The overlap
of two sets is at most the sum of their element-wise minima, so a bounding box's upper corner gives
an upper bound on the overlap with any set inside it. See Zhang et al., "A Transformation-Based
Framework for KNN Set Similarity Search".
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 16
_MIN_GROUPS, _MAX_GROUPS = 16, 2048


class _TreeNode(NamedTuple):
    members: np.ndarray
    upper_corner: np.ndarray
    smallest: int
    largest: int
    children: tuple


class CountTree:
    """Matches the first ``num_indexed`` sets against all sets by Jaccard similarity.

    Each set is a sorted array of hashes. ``labels`` holds each set's current connected component.
    Pairs already in the same component are skipped, so a cluster of near duplicates costs about one
    comparison per member.
    """

    def __init__(self, sets: Sequence[np.ndarray], num_indexed: int, min_percent: int):
        self._sets, self._percent = sets, min_percent
        self._sizes = np.array([len(tokens) for tokens in sets])
        num_buckets = int(np.clip(self._sizes.mean(), _MIN_GROUPS, _MAX_GROUPS))
        self._points = np.empty(
            (len(sets), num_buckets), np.min_scalar_type(self._sizes.max())
        )
        for point, tokens in zip(self._points, sets):
            point[:] = np.bincount(tokens % num_buckets, minlength=num_buckets)
        self._root = self._pack(np.arange(num_indexed))
        self.labels = np.arange(len(sets))
        self.verified = 0

    def link_all(self) -> np.ndarray:
        """Query the tree with every set and return the component labels."""
        self._search(self._root, np.arange(len(self._sets)))
        return self.labels

    def _pack(self, members: np.ndarray) -> _TreeNode:
        """Bulk-load top-down, splitting each node in half on its highest-variance dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > _LEAF_SIZE:
            order = np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
            children = tuple(
                self._pack(half) for half in np.array_split(members[order], 2)
            )
        return _TreeNode(
            members, points.max(axis=0), sizes.min(), sizes.max(), children
        )

    def _search(self, node: _TreeNode, queries: np.ndarray) -> None:
        member_labels = self.labels[node.members]
        if (member_labels == member_labels[0]).all():
            queries = queries[self.labels[queries] != member_labels[0]]
        queries = self._within_reach(
            queries, node.upper_corner, node.smallest, node.largest
        )
        if not len(queries):
            return
        for child in node.children:
            self._search(child, queries)
        for member in () if node.children else node.members:
            candidates = queries[
                (queries > member) & (self.labels[queries] != self.labels[member])
            ]
            size = self._sizes[member]
            for query in self._within_reach(
                candidates, self._points[member], size, size
            ):
                self._verify(member, query)

    def _within_reach(
        self,
        queries: np.ndarray,
        upper_corner: np.ndarray,
        min_size: int,
        max_size: int,
    ) -> np.ndarray:
        """Return the queries that could match a set within ``upper_corner`` and the size range."""
        minima = np.minimum(self._points[queries], upper_corner)
        max_overlap = np.minimum(minima.sum(axis=1, dtype=np.int64), max_size)
        return queries[
            self._links(
                max_overlap, self._sizes[queries] + np.maximum(max_overlap, min_size)
            )
        ]

    def _verify(self, left_idx: int, right_idx: int) -> None:
        if self.labels[left_idx] == self.labels[right_idx]:
            return
        self.verified += 1
        left = self._sets[left_idx]
        right = self._sets[right_idx]
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        if self._links(overlap, len(left) + len(right)):
            self.labels[self.labels == self.labels[right_idx]] = self.labels[left_idx]

    def _links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self._percent * (total_size - overlap)
