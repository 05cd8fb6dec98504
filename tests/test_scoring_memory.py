"""Check that a worker releases each batch from memory as soon as it is scored."""

import gc
import weakref

import numpy as np

from shelfcast.operators.trees import Node, Split, predict


def test_scored_features_are_freed_without_garbage_collection():
    tree = {1: Node(3, 2.0, Split(0, 0.5, 6.0)), 2: Node(1, 0.0), 3: Node(2, 3.0)}
    values = np.arange(3.0)
    values_ref = weakref.ref(values)
    gc.disable()
    try:
        assert predict(tree, [values]).tolist() == [0.0, 3.0, 3.0]
        del values
        assert values_ref() is None
    finally:
        gc.enable()
