"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

The pruning rule is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import sizes_to_bounds, split_at_bounds, concat_ranges
from shelfcast.llm.words import CASE_INSENSITIVE, GOLDEN_GAMMA, Words, distinct, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is
    pruned with a lower probability. Both false negative rates drop sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    hashes_per_look: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError("threshold must be in (0, 1] and tolerance in [0, 1)")

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the per-text bounds. A short text yields one shingle."""
        words = Words(texts, CASE_INSENSITIVE)
        sizes = np.minimum(words.counts, self.shingle_words)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        return words.run_hashes(starts, np.repeat(sizes, counts)), sizes_to_bounds(
            counts
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each text."""
        return list(map(distinct, split_at_bounds(*self.shingles(texts))))

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature for each non-empty slice of ``shingles`` at ``starts``."""
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        values = shingles.astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in seeds.astype(np.uint32) | np.uint32(1)
        ]
        return np.column_stack(min_hashes)

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the signatures and sorted shingle sets. Every text must have at least one word."""
        shingles, bounds = self.shingles(texts)
        return self.signatures(shingles, bounds[:-1]), list(
            map(distinct, split_at_bounds(shingles, bounds))
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature band to an LSH bucket. Texts sharing a bucket are candidate pairs."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_size)
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.band_size):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold.

        With a uniform prior, the posterior is a beta distribution whose upper tail is a binomial sum.
        """
        n, t = n_compared + 1, self.threshold
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(n_matches + 1)
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The signature slice and the minimum cumulative match count for each pruning round."""
        rounds = []
        for start in range(0, self.n_hashes, self.hashes_per_look):
            end = min(start + self.hashes_per_look, self.n_hashes)
            passing_counts = (
                n for n in range(end) if self.posterior(n, end) >= self.tolerance
            )
            rounds.append((slice(start, end), next(passing_counts, end)))
        return rounds

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose posterior never falls below the tolerance."""
        n_matches = np.zeros(len(left), np.int32)
        for hash_slice, min_matches in self.looks:
            values = np.ascontiguousarray(signatures[:, hash_slice])
            n_matches += (values.take(left, 0) == values.take(right, 0)).sum(
                1, dtype=np.int32
            )
            keep_mask = n_matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            n_matches = n_matches[keep_mask]
        return left, right
