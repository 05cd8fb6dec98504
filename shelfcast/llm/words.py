"""Vectorized word tokenization and n-gram hashing.

Operates directly on the UTF-8 bytes of an Arrow column to avoid a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import sizes_to_bounds, concat_ranges


@dataclass(frozen=True)
class WordSplitRule:
    """Tokenizer settings: the ASCII separator characters and whether to fold ASCII case."""

    separators: bytes
    fold_case: bool = False


WHITE_SPACE = b" \t\n\v\f\r"
CASE_SENSITIVE = WordSplitRule(WHITE_SPACE)
CASE_INSENSITIVE = WordSplitRule(WHITE_SPACE, fold_case=True)
ALPHANUMERIC = WordSplitRule(
    bytes(n for n in range(128) if not chr(n).isalnum()), fold_case=True
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than ``np.unique`` here."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def concat_utf8(texts: pa.Array, lead: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each prefixed with ``lead``, and return the bytes and offsets.

    Nulls are treated as empty strings.
    """
    if not len(texts):
        return b"", sizes_to_bounds([])
    joined = pc.binary_join_element_wise(
        lead, texts.cast(pa.binary()).fill_null(b""), b""
    )
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(joined) + 1).astype(np.int64)
    return data[: bounds[-1]].to_pybytes(), bounds


def binary_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, using ``bounds`` as the offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class Words:
    """A tokenized chunk of texts, with words indexed across the chunk. Null texts have no words.

    Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, rule: WordSplitRule):
        self.rule = rule
        self.data, self.text_bounds = concat_utf8(texts, lead=rule.separators[:1])
        word_byte_table = bytes(n not in rule.separators for n in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table) + b"\0", np.bool_)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        case_table = bytes(range(256)).lower() if self.rule.fold_case else None
        word_bytes = self.data.translate(case_table, self.rule.separators)
        return binary_array(
            word_bytes, sizes_to_bounds(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words in the chunk."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """The 64-bit hash of each ``vocabulary`` entry, stable across chunks."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def run_hashes(
        self,
        starts: np.ndarray,
        sizes: np.ndarray | int,
        base: np.uint64 = GOLDEN_GAMMA,
    ) -> np.ndarray:
        """Compute polynomial hashes of the n-grams of ``sizes`` words beginning at ``starts``.

        ``base`` must be odd.
        """
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        terms = self.vocabulary_hashes[self.codes] * np.full(len(self), base).cumprod()
        np.cumsum(terms, out=prefix_sums[1:])
        inverse_powers = np.full(len(self), inverse).cumprod()
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )
