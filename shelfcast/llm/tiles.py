"""Compare blocks of shingle sets within a single task.

A *block* is a bounded group of likely near duplicates. It is serialised as one compressed value,
so a near duplicate only costs the bytes that differ from the preceding sets. A *tile* is the
comparison of one block with another, or with itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

from shelfcast.llm.components import union_find
from shelfcast.llm.minhash import SimilarityConfig

# Element budget for each intermediate array that a tile allocates for a batch of pairs.
BATCH_CELLS = 1 << 19


def pack_block(
    nodes: np.ndarray,
    copy_counts: np.ndarray,
    signatures: np.ndarray,
    shingle_sets: Sequence[np.ndarray],
) -> bytes:
    """Serialise and compress a block's nodes, copy counts, signatures and sorted shingles."""
    header = np.concatenate(
        [[len(nodes)], nodes, copy_counts, list(map(len, shingle_sets))]
    )
    return zstandard.compress(
        b"".join(part.tobytes() for part in (header, *shingle_sets, signatures))
    )


def link_tile(
    blocks: Sequence[bytes], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link the pairs in a tile whose Jaccard similarity meets the threshold.

    Return the nodes with at least one match, the minimum node ID in each one's connected
    component, and the number of rows each one matches.
    """
    unpacked = list(map(_unpack_block, blocks))
    nodes, copy_counts, sizes, shingles, signatures = map(
        np.concatenate, zip(*unpacked)
    )
    bitsets = _build_shingle_bitsets(shingles, sizes)
    batch_size = max(1, BATCH_CELLS // bitsets.shape[1])
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for pairs in _candidate_pairs(similarity.buckets(signatures), len(unpacked[0][0])):
        left_indices, right_indices = similarity.prune(signatures, *pairs)
        for start in range(0, len(left_indices), batch_size):
            left = left_indices[start : start + batch_size]
            right = right_indices[start : start + batch_size]
            intersection = bitsets.take(left, 0) & bitsets.take(right, 0)
            n_common = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
            is_similar = (
                n_common / (sizes[left] + sizes[right] - n_common)
                >= similarity.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(match_counts, left, copy_counts[right])
            np.add.at(match_counts, right, copy_counts[left])
            roots = union_find(roots, left, right)
    min_nodes = nodes.copy()
    has_match = match_counts > 0
    np.minimum.at(min_nodes, roots, nodes)
    return nodes[has_match], min_nodes[roots[has_match]], match_counts[has_match]


def _unpack_block(block: bytes) -> tuple[np.ndarray, ...]:
    data = zstandard.decompress(block)
    (n,) = np.frombuffer(data, np.int64, 1)
    nodes, copy_counts, sizes = np.frombuffer(data, np.int64, 3 * n, 8).reshape(3, n)
    shingles = np.frombuffer(data, np.uint64, sizes.sum(), 8 + 24 * n)
    signatures = np.frombuffer(data, np.uint32, offset=8 + 24 * n + shingles.nbytes)
    return nodes, copy_counts, sizes, shingles, signatures.reshape(n, -1)


def _build_shingle_bitsets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode shared shingles as bitsets, so an intersection size is an AND and a popcount."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    shared_mask = is_shared[shingle_ids]
    rows = np.arange(len(sizes)).repeat(sizes)[shared_mask]
    bit_indices = np.cumsum(is_shared)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = rows * bitsets.shape[1] + bit_indices // 64
    np.add.at(
        bitsets.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


def _candidate_pairs(
    buckets: np.ndarray, first_block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs that share an LSH bucket, across two blocks or within a single one."""
    first_block, second_block = np.split(np.arange(len(buckets)), [first_block_size])
    batch_size = max(1, BATCH_CELLS // buckets.size)
    for start in range(0, len(first_block), batch_size):
        left_indices = first_block[start : start + batch_size]
        right_indices = second_block if len(second_block) else first_block[start + 1 :]
        shares_bucket = (buckets[left_indices, None] == buckets[right_indices]).any(
            axis=2
        )
        left, right = np.nonzero(
            shares_bucket if len(second_block) else np.triu(shares_bucket)
        )
        if len(left):
            yield left_indices[left], right_indices[right]
