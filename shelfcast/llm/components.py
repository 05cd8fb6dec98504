"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a salted lookup join, so no task collects a node's adjacency list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from shelfcast.operators.lookup import lookup_join
from shelfcast.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges (node, root) with root < node.

    The minimum node itself has no output row. Each iteration is materialized to shared storage.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the (left, right) pairs in memory and return each node's minimum connected node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("root > node")
        .select(col("root").alias("node"), least("least", "node").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    new_edges = _with_min_neighbour(edges).select(
        source_node.alias("node"), col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*").alias("n"))
        .filter("least < node AND n > 1")
        .isEmpty()
    )
