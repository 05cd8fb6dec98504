"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle Hamming search.

Two fingerprints are within the radius if and only if some bit-flipped *variant* is within half the
radius of both, rounded down for one and up for the other. Each distinct fingerprint emits all its
variants, the variants are shuffled, and fingerprints that collide on one are verified and linked.

A variant's *shard* is the XOR-fold of its bits. A fingerprint's variants map to only a few shards,
so they are shuffled as one row per shard and expanded afterwards. At radius 3, the 2,081 variants
take 37 rows with 256 shards, and 301 rows with 16 million.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, shiftrightunsigned

from shelfcast.functions.arrays import literal_array
from shelfcast.llm.batches import (
    add_kernel_columns,
    join_lookup_table,
    column,
    group_bounds,
    map_groups,
)
from shelfcast.llm.components import connected_components, union_find
from shelfcast.llm.words import GOLDEN_GAMMA, distinct
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import Measured, materialize, measure

BITS = 64

# A Hamming ball of half this radius has 43,745 variants; one more bit multiplies that by 15.
MAX_RADIUS = 6

# The shard count is chosen so that each shard holds about this many fingerprints' worth of variants.
SHARD_FINGERPRINTS = 2048
MIN_SHARD_BITS = 8

# One file split of fingerprints would explode into billions of rows, so repartition first.
ROUTES_PER_TASK = 2_000_000

# Shingle bits are summed in batches of this size so that the counts fit in 16 bits.
VOTES_AT_ONCE = 65_535


def add_simhash(
    docs: DataFrame, *, shingle_words: int = 3, seed: int = 42, text_col: str = "text"
) -> DataFrame:
    """Add a long column ``simhash``, the bitwise majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A shingle is consecutive words
    joined by spaces. Every occurrence counts, and texts are never truncated. A text with fewer than
    ``shingle_words`` words is a single shingle. Tied bits are 0, and a text that is null or has no
    words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def compute_fingerprints(texts: pa.Array) -> list:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return [[_simhash(text, shingle_words, seed) for text in encoded]]

    return add_kernel_columns(
        repartition_for_parallelism(docs),
        [column(text_col)],
        compute_fingerprints,
        "simhash long",
    )


def add_components(
    fingerprinted: DataFrame,
    *,
    radius: int = 3,
    id_col: str = "doc_id",
    simhash_col: str = "simhash",
) -> DataFrame:
    """Add each row's connected component, linking fingerprints within Hamming distance ``radius``.

    ``component_id`` is the minimum non-null id in the component and ``component_size`` is its row
    count, including duplicate rows. ``component_simhash`` is its minimum fingerprint, which
    identifies the component even without ids. A row with a null fingerprint is a singleton, and
    empty input gives empty output. Existing columns with these three names are overwritten. The
    input is scanned twice, so materialize it first.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    row_id = column(id_col)
    simhash = column(simhash_col)
    nodes = measure(
        fingerprinted.select(simhash.alias("node"), row_id.alias("id"))
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    roots = connected_components(_build_edges(nodes, radius))
    node_roots = roots.union(roots.select("root", "root").distinct())
    members = materialize(
        nodes.frame.join(node_roots.hint("merge"), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("component_simhash", coalesce("root", "node"))
    )
    components = members.groupBy("component_simhash").agg(
        F.min("id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    member_keys = members.select(col("node").alias("key"), "component_simhash")
    singleton_defaults = {
        "component_simhash": simhash,
        "component_id": row_id,
        "component_size": lit(1),
    }
    joined = join_lookup_table(
        fingerprinted,
        simhash,
        lookup_join(member_keys, components, ["component_simhash"]),
    )
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def drop_simhash_duplicates(
    docs: DataFrame, *, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate to one row per component, keeping a row with the minimum id and all its columns.

    Texts that are null or have no words all have fingerprint 0, so only one of them is kept.
    """
    aliases = {name: f"given_{n}" for n, name in enumerate(docs.columns)}
    fingerprinted = materialize(
        add_simhash(docs.toDF(*aliases.values()), text_col=aliases[text_col])
    )
    clustered = add_components(fingerprinted, radius=radius, id_col=aliases[id_col])
    is_singleton = col("component_size") == 1
    min_id_rows = clustered.filter(
        ~is_singleton & col(aliases[id_col]).eqNullSafe(col("component_id"))
    )
    deduplicated = clustered.filter(is_singleton).union(
        min_id_rows.dropDuplicates(["component_simhash"])
    )
    return deduplicated.select(*aliases.values()).toDF(*aliases)


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    ends = np.append(
        np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")), len(normalized)
    )
    starts = np.append(0, ends + 1)
    ends = ends[min(shingle_words, len(ends)) - 1 :]
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(ends), VOTES_AT_ONCE):
        batch = slice(offset, offset + VOTES_AT_ONCE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        digests = b"".join(
            [xxhash.xxh64_digest(normalized[start:end], seed) for start, end in spans]
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(ends)), signed=True)


def _build_edges(nodes: Measured, radius: int) -> DataFrame:
    """Build edges (node, root) with the same connectivity as the full near-duplicate graph."""
    shard_bits = max(MIN_SHARD_BITS, (nodes.n_rows // SHARD_FINGERPRINTS).bit_length())
    inner_masks, outer_masks = (
        _flip_masks_by_route(half, shard_bits)
        for half in (radius // 2, (radius + 1) // 2)
    )
    shifted = (shiftrightunsigned("node", bit) for bit in range(0, BITS, shard_bits))
    folded = reduce(lambda left, right: left.bitwiseXOR(right), shifted)
    shard = folded.bitwiseAND((1 << shard_bits) - 1).bitwiseXOR(col("route"))
    n_partitions = nodes.n_rows * len(outer_masks) // ROUTES_PER_TASK + 1
    partitioned = nodes.frame.select("node").repartition(n_partitions, "node")
    routed = partitioned.select(
        "node", explode(literal_array(outer_masks, "long")).alias("route")
    )

    def link_fingerprints(
        _shards: pa.Array, routes: pa.Array, shard_nodes: pa.Array
    ) -> list:
        fingerprints, node_indices = np.unique(
            shard_nodes.to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for left, right in _find_collisions(
            fingerprints, node_indices, routes.to_numpy(), inner_masks, outer_masks
        ):
            within_radius = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= radius
            )
            roots = union_find(roots, left[within_radius], right[within_radius])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return [fingerprints[non_roots], fingerprints[roots[non_roots]]]

    variants = routed.select(shard.alias("shard"), "route", "node")
    return map_groups(variants, ["shard"], link_fingerprints, "node long, root long")


def _flip_masks_by_route(radius: int, shard_bits: int) -> dict[int, np.ndarray]:
    """Group all masks of up to ``radius`` bits by *route*, the XOR they apply to the shard id."""
    masks = defaultdict(list)
    for n_bits in range(radius + 1):
        for bits in combinations(range(BITS), n_bits):
            route = reduce(xor, (1 << bit % shard_bits for bit in bits), 0)
            masks[route].append(sum(1 << bit for bit in bits))
    return {
        route: np.array(route_masks, np.uint64) for route, route_masks in masks.items()
    }


def _find_collisions(
    fingerprints: np.ndarray,
    node_indices: np.ndarray,
    routes: np.ndarray,
    inner_masks: Mapping[int, np.ndarray],
    outer_masks: Mapping[int, np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct index pairs of fingerprints that collide on a variant.

    A fingerprint with a variant in its inner ball is within the radius of all others that share
    the variant. Each of those is paired with just one such *hub*, avoiding an all-pairs comparison.
    """
    order = np.argsort(routes)
    routes, node_indices = routes[order], node_indices[order]

    def expand_variants(
        masks_by_route: Mapping[int, np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(group_bounds(routes)):
            if (masks := masks_by_route.get(routes[start])) is not None:
                indices = node_indices[start:end]
                yield (
                    fingerprints[indices, None].view(np.uint64) ^ masks
                ).ravel(), indices.repeat(len(masks))

    if not (inner_balls := list(expand_variants(inner_masks))):
        return
    inner_variants, hubs = map(np.concatenate, zip(*inner_balls))
    order = np.argsort(inner_variants)
    inner_variants = inner_variants[order]
    hubs = hubs[order]
    # A single-hash Bloom filter skips the binary search for about 95% of the variants.
    shift = np.uint64(BITS - 4 - len(hubs).bit_length())
    bloom_filter = np.zeros(1 << BITS - int(shift), np.bool_)
    bloom_filter[inner_variants * GOLDEN_GAMMA >> shift] = True

    for variants, sources in expand_variants(outer_masks):
        candidates = np.flatnonzero(
            bloom_filter.take((variants * GOLDEN_GAMMA >> shift).view(np.int64))
        )
        variants = variants[candidates]
        sources = sources[candidates]
        positions = inner_variants.searchsorted(variants).clip(max=len(hubs) - 1)
        is_match = (inner_variants[positions] == variants) & (
            hubs[positions] != sources
        )
        yield np.divmod(
            distinct(sources[is_match] * len(fingerprints) + hubs[positions[is_match]]),
            len(fingerprints),
        )
