"""Bloom filter pre-filtering, which separates non-matching rows before a shuffle join.

The lookup's keys go into a split-block Bloom filter (Putze et al., 2007): each key hashes to one
block and sets one bit in each of its words. The filter is a DataFrame with one row per block, built
by one aggregation and probed by a broadcast join. It uses two bytes per key at any table width.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.functions.arrays import quoted
from shelfcast.sources.workspace import Measured, materialize

WORDS_PER_BLOCK = 8

# Each block is an 80-byte row, so this caps the filter at 64 MB.
MAX_BLOCKS = 800_000

# The false positive rate is about 0.3% at the target load and 50% at the maximum load, beyond
# which filtering is skipped.
KEYS_PER_BLOCK = 40
MAX_KEYS_PER_BLOCK = 160


class PrefilterResult(NamedTuple):
    """Rows that may match (``possible``, with false positives) and rows that cannot (``absent``)."""

    possible: DataFrame
    absent: DataFrame


def prefilter_by_key(
    df: DataFrame, lookup: Measured, on: Sequence[str]
) -> PrefilterResult:
    """Split ``df`` by whether ``lookup`` may contain each row's key, without shuffling ``df``.

    Key types must match on both sides, and null is treated as a regular value. If the lookup
    exceeds the filter's capacity (about 128 million rows), all rows are returned as ``possible``.
    """
    key_cols = list(map(quoted, on))
    if df.select(key_cols).dtypes != lookup.frame.select(key_cols).dtypes:
        raise TypeError(f"the types of {', '.join(on)} differ between the two tables")
    n_blocks = min(MAX_BLOCKS, max(1, math.ceil(lookup.n_rows / KEYS_PER_BLOCK)))
    if lookup.n_rows > n_blocks * MAX_KEYS_PER_BLOCK:
        return PrefilterResult(df, df.filter(lit(False)))

    key_hash = xxhash64(*key_cols).alias("hash")
    block_index = pmod("hash", lit(n_blocks))
    masks = {
        f"word_{i}": _bit_mask(xxhash64("hash"), i) for i in range(WORDS_PER_BLOCK)
    }
    bloom_filter = materialize(
        lookup.frame.select(key_hash)
        .groupBy(block_index.alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )

    temp_cols = [f"carried_{i}" for i in range(len(df.columns))]
    hashed_df = df.select("*", key_hash).toDF(*temp_cols, "hash")
    joined_df = hashed_df.join(
        broadcast(bloom_filter), block_index == col("block"), "left"
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    may_match = coalesce(reduce(operator.and_, bit_checks), lit(False))
    return PrefilterResult(
        *(
            joined_df.filter(cond).select(temp_cols).toDF(*df.columns)
            for cond in (may_match, ~may_match)
        )
    )


def _bit_mask(hash_value: Column, word: int) -> Column:
    """Return the single-bit mask for ``word``, selected by six bits of the hash."""
    bit_index = shiftrightunsigned(hash_value, 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
