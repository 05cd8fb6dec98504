"""Best-first growth of all trees in a forest, with one pass over the data per level.

Splitting leaves one at a time would take one pass per leaf. A node's best split does not depend on
the split order, so each pass evaluates the children of all the current best splits, and growth
stops once none of them has an unevaluated child. Only the smaller child's histogram is aggregated;
its sibling's is derived by subtracting it from the parent's.
"""

from __future__ import annotations

import random
from collections.abc import Collection

import numpy as np

from shelfcast.operators.split_statistics import BinnedRows, HistogramRequest
from shelfcast.operators.trees import (
    ROOT_NODE_ID,
    Node,
    Split,
    Tree,
    iter_best_first_splits,
    node_depth,
)


def grow_candidate_trees(
    rows: BinnedRows,
    n_trees: int,
    max_leaves: int,
    max_depths: Collection[int],
    seed: int,
) -> list[Tree]:
    """Grow trees that can be pruned to ``max_leaves`` and to any of ``max_depths``.

    Each tree is seeded by ``seed`` and its own index, so it is independent of ``n_trees``.
    """
    trees = [
        _GrowingTree(rows, random.Random(f"{seed} {tree_index}"))
        for tree_index in range(n_trees)
    ]
    while pending := [
        (tree, node_id)
        for tree in trees
        for node_id in tree.wanted(max_leaves, max_depths)
    ]:
        histograms = rows.histograms(
            [tree.request(node_id) for tree, node_id in pending]
        )
        for (tree, node_id), histogram in zip(pending, histograms):
            tree.learn(node_id, histogram)
    return [tree.nodes for tree in trees]


class _GrowingTree:
    """The state of a partially grown tree."""

    def __init__(self, rows: BinnedRows, rng: random.Random):
        self.nodes: Tree = {}
        self._rows, self._salts = rows, rng
        self._salt = rng.getrandbits(64) | 1
        # Histograms of split nodes, kept until their children have been evaluated.
        self._unfinished: dict[int, np.ndarray] = {}

    def wanted(self, max_leaves: int, max_depths: Collection[int]) -> list[int]:
        """Return the IDs of the nodes whose histograms are needed in the next pass."""
        if not self.nodes:
            return [ROOT_NODE_ID]
        parent_ids = {
            node_id
            for max_depth in max_depths
            # The children of the last split remain leaves regardless of their gain.
            for node_id in iter_best_first_splits(self.nodes, max_leaves - 1, max_depth)
            if node_id in self._unfinished and node_depth(node_id) + 1 < max_depth
        }
        sibling_pairs = (
            (2 * node_id, 2 * node_id + 1) for node_id in sorted(parent_ids)
        )
        return [
            min(pair, key=lambda child_id: self.nodes[child_id].n_samples)
            for pair in sibling_pairs
        ]

    def request(self, node_id: int) -> HistogramRequest:
        """Build the histogram request for a node."""
        path = []
        while node_id > ROOT_NODE_ID:
            node_id, goes_right = divmod(node_id, 2)
            feature, threshold, _ = self.nodes[node_id].split
            last_bin = int(self._rows.thresholds[feature].searchsorted(threshold))
            path.append((feature, last_bin, bool(goes_right)))
        return HistogramRequest(self._salt, tuple(path))

    def learn(self, node_id: int, histogram: np.ndarray) -> None:
        """Update the tree with a requested histogram, or resample if the bootstrap sample is empty."""
        if node_id > ROOT_NODE_ID:
            self._examine(node_id, histogram)
            self._examine(node_id ^ 1, self._unfinished.pop(node_id // 2) - histogram)
        elif histogram.any():
            self._examine(ROOT_NODE_ID, histogram)
        else:
            self._salt = self._salts.getrandbits(64) | 1

    def _examine(self, node_id: int, histogram: np.ndarray) -> None:
        """Record a node's best positive-gain split, if any. Ties go to the first feature and threshold."""
        features = self._rows.bin_features
        bin_ends = self._rows.bin_ends
        node_total = histogram[features == 0].sum()
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
        left = (histogram - node_total * np.isinf(bin_ends)).cumsum()
        right = node_total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diffs = (
                left.imag / left.real - right.imag / right.real
            ) * self._rows.target_step
        gains = np.nan_to_num(
            mean_diffs**2 * (left.real * right.real / node_total.real)
        )
        best_bin, split = int(gains.argmax()), None
        if gains[best_bin] > 0:
            split = Split(
                int(features[best_bin]),
                float(bin_ends[best_bin]),
                float(gains[best_bin]),
            )
            self._unfinished[node_id] = histogram
            self.nodes[2 * node_id] = self._node(left[best_bin])
            self.nodes[2 * node_id + 1] = self._node(right[best_bin])
        self.nodes[node_id] = self._node(node_total, split)

    def _node(self, total: complex, split: Split | None = None) -> Node:
        return Node(int(total.real), self._rows.mean_target(total), split)
