"""Detect and remove benchmark text in training documents.

The normalised benchmark items are compiled into a generalised suffix automaton. Documents are
streamed through it word by word to find the longest match ending at each word, and matches that
reach the minimum length become spans to remove. This takes a single pass and no shuffle.

A benchmark too large for one automaton is split into shards. Each additional shard is matched in a
separate, earlier pass, and its matches are joined to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from shelfcast.llm.batches import (
    add_kernel_columns,
    join_lookup_table,
    sizes_to_bounds,
    column,
    bounds_to_parent_indices,
    split_at_bounds,
    concat_ranges,
    broadcast_model,
    text_digest,
    unique_column_name,
)
from shelfcast.llm.spans import SPANS_DDL, SPANS_ARROW_TYPE, remove_spans, merge_spans
from shelfcast.llm.suffix_automaton import ROOT, SuffixAutomaton
from shelfcast.llm.words import ALPHANUMERIC, Words, distinct
from shelfcast.operators.rows import repartition_for_parallelism, union_all
from shelfcast.sources.workspace import materialize, measure

# An automaton uses about 8x the memory of its items' text, and about 30x during construction.
SHARD_BYTES = 24 << 20

MATCH_SCHEMA = f"hit_spans {SPANS_DDL}, item_ids array<string>, longest_match int"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    max_coverage: float = 0.05,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its word overlap with the benchmark ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is
    a hit if it is part of a match of at least ``window`` item words, or of an entire shorter item.
    Adds these columns:

    - ``n_words``, ``n_hit`` and the merged ``hit_spans``;
    - ``kept_text``: the text with these spans removed;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``longest_match``: the length in words of the longest match, or 0;
    - ``contaminated``: whether there are hits and they cover at least ``max_coverage`` of the words.

    Null and empty documents have no words and are not contaminated; null and empty items match
    nothing. An item with a null id still matches but is omitted from ``item_ids``. Duplicate
    documents get the same result, and duplicate items count once. Texts and items are never
    truncated, either table may be empty, and existing columns with the output names are replaced.
    ``shard_bytes`` limits the text size per automaton and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    docs, text = repartition_for_parallelism(docs), column(text_col)
    distinct_items = measure(
        items.select(
            column(item_id_col).cast("string").alias("id"),
            column(item_text_col).alias("text"),
        ).distinct()
    )
    n_shards = max(1, math.ceil(distinct_items.n_bytes / shard_bytes))
    shard_id = pmod(xxhash64("id", "text"), lit(n_shards))
    final_shard, *other_shards = (
        distinct_items.frame.filter(shard_id == n) for n in range(n_shards)
    )
    prior_matches_col = unique_column_name(docs, "earlier_hits")
    if other_shards:
        matches_df = union_all(
            _materialize_shard_matches(docs, text, shard, window)
            for shard in other_shards
        )
        matches_by_text = matches_df.groupBy("key").agg(
            collect_set("hits").alias(prior_matches_col)
        )
        docs = join_lookup_table(docs, text_digest(text), matches_by_text)
    else:
        docs = docs.withColumn(
            prior_matches_col, lit(None).cast(f"array<struct<{MATCH_SCHEMA}>>")
        )
    matcher = _broadcast_matcher(final_shard, window)

    def match_and_remove_spans(texts: pa.Array, prior_matches: pa.ListArray) -> list:
        words = Words(texts, ALPHANUMERIC)
        matches = matcher.value.match(words)
        for doc_matches, shard_matches in zip(matches, prior_matches.to_pylist()):
            for spans, ids, longest in map(dict.values, shard_matches or ()):
                doc_matches.add(
                    [(span["first"], span["end"]) for span in spans], ids, longest
                )
        spans, ids, longest = zip(*map(_BenchmarkMatches.summary, matches))
        return [
            *remove_spans(texts, words, pa.array(spans, SPANS_ARROW_TYPE)),
            ids,
            longest,
        ]

    schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_DDL}, kept_text string, "
        "item_ids array<string>, longest_match int"
    )
    annotated = add_kernel_columns(
        docs, [text, col(prior_matches_col)], match_and_remove_spans, schema
    ).drop(prior_matches_col)
    threshold = Fraction(max_coverage).limit_denominator()
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return annotated.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _broadcast_matcher(shard: DataFrame, window: int) -> Broadcast:
    ids, texts = (array.combine_chunks() for array in shard.toArrow().columns)
    return broadcast_model(shard, _BenchmarkMatcher(ids, texts, window))


def _materialize_shard_matches(
    docs: DataFrame, text: Column, shard: DataFrame, window: int
) -> DataFrame:
    """Materialize the digest and matches of each text that matches the given benchmark shard."""
    matcher = _broadcast_matcher(shard, window)

    def match_items(texts: pa.Array) -> list:
        return [
            list(
                map(
                    _BenchmarkMatches.summary,
                    matcher.value.match(Words(texts, ALPHANUMERIC)),
                )
            )
        ]

    texts = docs.select(text.alias("text"))
    matches_df = materialize(
        add_kernel_columns(
            texts, [col("text")], match_items, f"hits struct<{MATCH_SCHEMA}>"
        )
        .filter("hits.longest_match > 0")
        .select(text_digest(col("text")).alias("key"), "hits")
    )
    matcher.destroy()
    return matches_df


@dataclass
class _BenchmarkMatches:
    """Accumulated benchmark matches for a single text."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest: int = 0

    def add(
        self, spans: list[tuple[int, int]], item_ids: Iterable, longest: int
    ) -> None:
        self.spans += spans
        self.item_ids.update(item_ids)
        self.longest = max(self.longest, longest)

    def summary(self) -> tuple[list, list[str], int]:
        """Return the values for the fields of ``MATCH_SCHEMA``."""
        merged = zip(*merge_spans(*np.array(self.spans).T)) if self.spans else ()
        return list(merged), sorted(self.item_ids - {None}), self.longest


class _BenchmarkMatcher:
    """Suffix automaton matcher for one benchmark shard, built on the driver.

    A *window* is a state that represents ``window`` words of an item, or an entire shorter item.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        words = Words(texts, ALPHANUMERIC)
        codes = words.codes
        bounds = words.bounds
        counts = words.counts
        self.ids = ids
        self.vocabulary = words.vocabulary
        self.window = window
        self.shortest = counts[counts > 0].min(initial=window)
        del words
        self.automaton, prefixes = SuffixAutomaton.build(codes, bounds)

        link = self.automaton.link
        length = self.automaton.length
        item_indices = bounds_to_parent_indices(bounds)
        is_window_end = length[prefixes] >= np.minimum(counts, window)[item_indices]
        windows = self.automaton.nearest(length[link] < window)[prefixes[is_window_end]]
        # Inverted index of sorted (window, item index) pairs, each packed into an int64.
        self.holders = distinct(
            windows.astype(np.int64) << 32 | item_indices[is_window_end]
        )
        self.last_window = self.automaton.nearest(
            np.bincount(windows, minlength=len(link)) > 0
        )

    def match(self, words: Words) -> list[_BenchmarkMatches]:
        """Return the benchmark matches for each text."""
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        starts, sizes = self._runs_of_item_words(words, codes)
        positions = concat_ranges(starts, sizes)
        states, match_lengths = self.automaton.longest_matches(
            codes[positions], sizes_to_bounds(sizes)
        )
        matches = [_BenchmarkMatches() for _ in words.counts]
        # Several windows can end at the same word: one of full length, plus entire shorter items.
        while (active := self.last_window[states] != ROOT).any():
            positions = positions[active]
            match_lengths = match_lengths[active]
            windows = self.last_window[states[active]]
            sizes = self.automaton.length[windows].clip(max=self.window)
            hits = np.flatnonzero(match_lengths >= sizes)
            longest = np.where(sizes == self.window, match_lengths, sizes)
            for row, row_hits in enumerate(
                split_at_bounds(hits, positions[hits].searchsorted(words.bounds))
            ):
                if len(row_hits):
                    ends = positions[row_hits] + 1 - words.bounds[row]
                    spans = list(zip(*merge_spans(ends - sizes[row_hits], ends)))
                    matches[row].add(
                        spans,
                        self._items_of(windows[row_hits]),
                        longest[row_hits].max(),
                    )
            states = self.automaton.link[windows]
        return matches

    def _items_of(self, windows: np.ndarray) -> list[str | None]:
        unique_windows = distinct(windows).astype(np.int64)
        starts, ends = self.holders.searchsorted(
            [unique_windows << 32, unique_windows + 1 << 32]
        )
        item_indices = self.holders[concat_ranges(starts, ends - starts)] & 0xFFFFFFFF
        return self.ids.take(distinct(item_indices)).to_pylist()

    def _runs_of_item_words(
        self, words: Words, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of in-vocabulary word runs long enough to contain a window.

        An out-of-vocabulary word resets the automaton, so shorter runs cannot match.
        """
        oov_positions = np.flatnonzero(codes < 0)
        starts = np.sort(np.concatenate([words.bounds[:-1], oov_positions + 1]))
        sizes = np.sort(np.concatenate([words.bounds[1:], oov_positions])) - starts
        return starts[sizes >= self.shortest], sizes[sizes >= self.shortest]
