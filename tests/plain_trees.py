"""Single-node reference implementations of regression tree fitting and prediction."""

from statistics import fmean

import numpy as np


def fit_best_first_tree(x, y, max_leaves, max_depth):
    """Fit a best-first tree by exhaustive split search and return each node's row count and mean."""
    nodes, leaves = {1: np.arange(len(y))}, {1}

    def squared_error(indices):
        return y[indices].var() * len(indices)

    def candidate_splits(node_id):
        indices = nodes[node_id]
        for column in x[indices].T:
            for threshold in np.unique(column)[:-1]:
                left = indices[column <= threshold]
                right = indices[column > threshold]
                gain = (
                    squared_error(indices) - squared_error(left) - squared_error(right)
                )
                yield gain, node_id, left, right

    while len(leaves) < max_leaves:
        candidates = [
            split
            for n in sorted(leaves)
            if n < 2**max_depth
            for split in candidate_splits(n)
        ]
        if not candidates:
            break
        _, node_id, *children = max(candidates, key=lambda candidate: candidate[0])
        nodes[2 * node_id], nodes[2 * node_id + 1] = children
        leaves ^= {node_id, 2 * node_id, 2 * node_id + 1}
    return {
        node_id: (len(indices), y[indices].mean()) for node_id, indices in nodes.items()
    }


def reference_forest_prediction(forest, features):
    """Predict a single feature vector by averaging its leaf values across all trees."""

    def predict_tree(tree, node_id=1):
        split = tree[node_id].split
        if split is None:
            return tree[node_id].value
        return predict_tree(
            tree, 2 * node_id + (features[split.feature] > split.threshold)
        )

    return fmean(map(predict_tree, forest.trees))
