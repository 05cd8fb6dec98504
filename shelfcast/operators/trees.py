"""Regression trees with a maximum leaf count.

A tree maps node IDs to nodes. Node 1 is the root. Node k has the left child 2k, for rows whose
feature value is at most the threshold, and the right child 2k + 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

ROOT_NODE_ID = 1


class Split(NamedTuple):
    """A feature index, its threshold, and the resulting reduction in squared error."""

    feature: int
    threshold: float
    gain: float


class Node(NamedTuple):
    """A node's bootstrap sample count (including repeats), mean target and optional split."""

    n_samples: int
    value: float
    split: Split | None = None


Tree = dict[int, Node]


def node_depth(node_id: int) -> int:
    """Return the depth of a node; the root has depth 0."""
    return node_id.bit_length() - 1


def iter_best_first_splits(
    candidates: Tree, max_leaves: int, max_depth: int
) -> Iterator[int]:
    """Yield node IDs in split order: the highest-gain leaf first, breaking ties by lowest ID."""
    heap, new_leaves = [], [ROOT_NODE_ID]
    for _ in range(max_leaves - 1):
        for node_id in new_leaves:
            if (split := candidates[node_id].split) and node_depth(node_id) < max_depth:
                heapq.heappush(heap, (-split.gain, node_id))
        if not heap:
            return
        _, node_id = heapq.heappop(heap)
        yield node_id
        new_leaves = [2 * node_id, 2 * node_id + 1]


def prune(candidates: Tree, max_leaves: int, max_depth: int) -> Tree:
    """Return a tree containing only the splits selected by ``iter_best_first_splits``."""
    internal_ids = set(iter_best_first_splits(candidates, max_leaves, max_depth))
    return {
        node_id: node if node_id in internal_ids else node._replace(split=None)
        for node_id, node in sorted(candidates.items())
        if node_id == ROOT_NODE_ID or node_id // 2 in internal_ids
    }


def predict(tree: Tree, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf value, or a scalar if the tree has only a root."""
    index_by_id = dict(
        zip(tree, np.arange(len(tree), dtype=np.min_scalar_type(len(tree))))
    )
    leaf_indices = _find_leaf_indices(tree, ROOT_NODE_ID, index_by_id, features)
    return np.array([node.value for node in tree.values()]).take(leaf_indices)


def _find_leaf_indices(
    tree: Tree,
    node_id: int,
    index_by_id: dict[int, np.integer],
    features: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the index of the leaf that each row reaches, starting from ``node_id``.

    Defined at module level because a recursive closure would create a reference cycle and keep
    scored batches in memory.
    """
    if not (split := tree[node_id].split):
        return index_by_id[node_id]
    left = _find_leaf_indices(tree, 2 * node_id, index_by_id, features)
    right = _find_leaf_indices(tree, 2 * node_id + 1, index_by_id, features)
    # Branchless select: several times faster than np.where, which branches on every row.
    return right ^ (left ^ right) * (features[split.feature] <= split.threshold)
