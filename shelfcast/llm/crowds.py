"""Resolve candidate pairs in hot MinHash buckets with per-node checks instead of pairwise ones.

Two exact similarity bounds split a hot bucket into groups whose pairs need no comparison.

In a *core*, every pair is linked. If two nodes lack m and m' of a *centroid's* c shingles, and have
e and e' extra shingles, their similarity is at least (c - m - m') / (c + e + e'). That lies between
the two nodes' values of (c - 2m) / (c + 2e), so each node can be tested independently. Any set can
be the centroid; the set of shingles present in most members is about half as far from each member
as another member is.

*Outliers* are never linked to each other. If p of a node's s shingles are unique to it, it is an
outlier when (s - p) / (s + p) is below the threshold. Pages that share only a long template are a
typical example.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    length,
    lit,
    max_by,
    mode,
    struct,
    when,
)

from shelfcast.llm.batches import (
    add_kernel_columns,
    sizes_to_bounds,
    group_bounds,
    map_chunks,
    map_groups,
    bounds_to_parent_indices,
    split_at_bounds,
)
from shelfcast.llm.minhash import SimilarityConfig
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.ranking import top_k
from shelfcast.sources.workspace import Measured, measure

# Number of most central members sampled to compute each centroid. Does not affect results.
N_CENTROID_SAMPLES = 9

# Group ids derive from node ids. Core ids are negative, and outlier group ids add this offset.
OUTLIER_GROUP = 1 << 62


def group_hot_bucket_candidates(
    candidates: DataFrame,
    hot_buckets: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Reassign the group id (``team``) of core members and outliers in ``hot_buckets``.

    Without ``count_links`` a core only needs to be connected, so it includes all nodes linked to
    the same pivot.
    """
    pivots = measure(_select_pivots(hot_buckets))
    if count_links:
        samples = top_k(
            pivots.frame, ["pivot"], [desc("centrality"), "node"], N_CENTROID_SAMPLES
        )
    else:
        samples = (
            pivots.frame.select("pivot").distinct().withColumn("node", col("pivot"))
        )
    centroids = _compute_centroids(
        candidates, measure(samples.select("node", "pivot")), similarity
    )

    members = lookup_join(candidates, pivots, ["node"], "inner")
    with_centroids = lookup_join(members, centroids, ["pivot"], "inner")
    cores = measure(_assign_cores(with_centroids, similarity, count_links))
    outliers = _find_outliers(
        lookup_join(members, cores, ["node"]).filter("core IS NULL"), similarity
    )
    reassignments = cores.frame.unionByName(outliers, allowMissingColumns=True)
    group_id = coalesce(
        "core", when(col("is_loner"), col("team") + OUTLIER_GROUP), "team"
    )
    return lookup_join(candidates, reassignments, ["node"]).withColumn("team", group_id)


def is_core_group(group_id: Column) -> Column:
    """Return whether a group id identifies a core."""
    return group_id < 0


def needs_comparison(group_id: Column, other_id: Column) -> Column:
    """Return whether pairs between two groups, which may be the same, still need comparing."""
    return ~(is_core_group(group_id) & (group_id == other_id)) & (
        least(group_id, other_id) < OUTLIER_GROUP
    )


def _select_pivots(hot_buckets: DataFrame) -> DataFrame:
    """Assign each node the most frequent pivot among its buckets.

    A bucket's pivot is its member with the highest centrality (the total size of its buckets).
    """
    scored = hot_buckets.withColumn(
        "centrality", F.sum("n").over(Window.partitionBy("node"))
    )
    most_central = max_by("node", struct("centrality", "node"))
    bucket_pivots = scored.groupBy("bucket").agg(most_central.alias("pivot"))
    return (
        lookup_join(hot_buckets, bucket_pivots, ["bucket"])
        .groupBy("node")
        .agg(
            mode("pivot", deterministic=True).alias("pivot"),
            F.sum("n").alias("centrality"),
        )
    )


def _compute_centroids(
    candidates: DataFrame, samples: Measured, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each pivot's ``centre``: the sorted shingles, if any, in over half of its samples."""

    def select_majority_shingles(pivots: pa.Array, texts: pa.Array) -> list:
        bounds = group_bounds(pivots.to_numpy())
        centroids = []
        for shingle_sets in split_at_bounds(similarity.shingle_sets(texts), bounds):
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centroids.append(shingles[2 * counts > len(shingle_sets)].tobytes())
        return [pivots.take(bounds[:-1]), centroids]

    sample_texts = lookup_join(candidates, samples, ["node"], "inner").select(
        "pivot", "text"
    )
    centroids = map_groups(
        sample_texts,
        ["pivot"],
        select_majority_shingles,
        "pivot long, centre binary",
        samples.n_rows,
    )
    return centroids.filter(length("centre") > 0)


def _assign_cores(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return the ``core`` id of each node that is similar enough to its centroid."""
    # Between two members, both sides differ from the centroid. Against a pivot only one side does,
    # because the pivot is the centroid.
    n_sides = 2 if count_links else 1

    def compare_with_centroid(texts: pa.Array, centroid_bytes: pa.Array) -> list:
        encoded = centroid_bytes.dictionary_encode()
        centroids = [
            np.frombuffer(buffer, np.uint64)
            for buffer in encoded.dictionary.to_pylist()
        ]
        starts = sizes_to_bounds(list(map(len, centroids)))[:-1]
        signatures, shingle_sets = similarity.sketch(texts)
        signatures = np.vstack(
            [signatures, similarity.signatures(np.concatenate(centroids), starts)]
        )
        pairs = np.arange(len(texts)), len(texts) + encoded.indices.to_numpy()
        is_close = np.zeros(len(texts), np.bool_)
        for row, centroid_row in zip(*similarity.prune(signatures, *pairs)):
            centroid = centroids[centroid_row - len(texts)]
            n_common = len(
                np.intersect1d(shingle_sets[row], centroid, assume_unique=True)
            )
            n_missing, n_extra = (
                n_sides * (len(shingles) - n_common)
                for shingles in (centroid, shingle_sets[row])
            )
            is_close[row] = (len(centroid) - n_missing) / (
                len(centroid) + n_extra
            ) >= similarity.threshold
        return [is_close]

    inputs = [col("text"), col("centre")]
    core_members = add_kernel_columns(
        members, inputs, compare_with_centroid, "is_close boolean"
    ).filter("is_close")
    return core_members.select("node", (-1 - col("pivot")).alias("core"))


def _find_outliers(non_core: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find nodes with so many unique shingles that no two of them can be linked."""

    def count_shingles(nodes: pa.Array, texts: pa.Array) -> list:
        shingle_sets = similarity.shingle_sets(texts)
        sizes = np.array(list(map(len, shingle_sets)))
        shingles, first_indices, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        rows = bounds_to_parent_indices(sizes_to_bounds(sizes))[first_indices]
        return [shingles.view(np.int64), counts, nodes.take(rows), sizes[rows]]

    schema = "shingle long, n long, node long, size long"
    size, n_unique = col("size"), col("count")
    return (
        map_chunks(non_core.select("node", "text"), count_shingles, schema)
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("node", "size")
        .count()
        .filter((size - n_unique) / (size + n_unique) < similarity.threshold)
        .select("node", lit(True).alias("is_loner"))
    )
