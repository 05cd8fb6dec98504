"""Remove repeated passages from a corpus using sharded Aho-Corasick automata.

A corpus has too many repeated passages for one automaton, and scanning every document on every
shard would cost O(shards * corpus size). Instead, text is routed to the one shard that can match:

1. A window's *anchor* is its minimizer, the minimum hash of its short n-grams, so identical windows
   have the same anchor. Consecutive windows with the same anchor form an *excerpt*. Each document
   is split into excerpts; those whose anchor occurs only once cannot contain a repeat.
2. Identical excerpts are deduplicated into one *variant*, whose text is shuffled once, by anchor.
3. Each shard verifies its repeated passages, compiles them into an automaton, and scans all its
   excerpts with it. The matched spans are joined back to every copy.

A boilerplate phrase that appears in many different contexts causes skew: its anchor has too many
variants for one shard. These are repartitioned using the hash of each full window as the anchor.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from shelfcast.llm.batches import (
    add_kernel_columns,
    join_lookup_table,
    join_by_text_digest,
    sizes_to_bounds,
    column,
    fetch_texts,
    group_bounds,
    join_prefiltered,
    join_materialized,
    list_bounds,
    map_chunks,
    map_groups,
    bounds_to_parent_indices,
    concat_ranges,
    text_digest,
    column_type_ddl,
)
from shelfcast.llm.spans import (
    SPANS_DDL,
    collect_spans,
    remove_spans,
    merge_spans_by_row,
)
from shelfcast.llm.words import MIX_MULTIPLIER_2, CASE_SENSITIVE, Words
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import materialize

# Long enough that chance matches are rare, and short enough for many windows to share an anchor.
ANCHOR_WORDS = 8
MAX_VARIANTS = 500
VARIANT_KEYS = ["anchor", "variant"]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 35,
    text_col: str = "text",
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, both
    within and across documents, and repeats are detected on the original input. Adds ``n_words``,
    ``n_removed``, the merged ``removed_spans`` and ``kept_text``, the text without those spans.

    Null and empty texts have no words and are left unchanged. Duplicate rows count as repeats of
    each other. No id is required, so ids may be null or duplicated. Texts are never truncated,
    existing columns with the output names are overwritten, and empty input gives empty output.
    ``max_variants`` limits the variants per anchor sent to a shard and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    docs = repartition_for_parallelism(docs)
    key = text_digest(column(text_col))
    texts = docs.select(
        key.alias("key"),
        lit(1).cast("long").alias("copies"),
        column(text_col).alias("text"),
    )
    matches = _locate_repeats(texts, window, min(ANCHOR_WORDS, window), max_variants)
    spans = collect_spans(matches, ["key"], "removed_spans")

    def remove_repeats(chunk: pa.Array, repeat_spans: pa.ListArray) -> list:
        return remove_spans(chunk, Words(chunk, CASE_SENSITIVE), repeat_spans)

    inputs = [column(text_col), col("removed_spans")]
    schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_DDL}, kept_text string"
    )
    return add_kernel_columns(
        join_by_text_digest(docs, column(text_col), spans),
        inputs,
        remove_repeats,
        schema,
    )


def _locate_repeats(
    texts: DataFrame, window: int, anchor_words: int, max_variants: int
) -> DataFrame:
    """Return spans (key, first, end) covering the repeated windows in texts (key, copies, text)."""
    excerpts = materialize(_extract_excerpts(texts, window, anchor_words))
    occurrences = F.sum(col("copies") * col("n_anchors")).alias("n")
    repeated_anchors = excerpts.groupBy("anchor").agg(occurrences).filter("n > 1")
    candidates = materialize(
        join_prefiltered(excerpts, repeated_anchors.drop("n"), "anchor")
    )
    variants = materialize(_fetch_variant_texts(texts, candidates, max_variants))

    needs_repartition = col("crowded") & lit(anchor_words < window)
    matches = _scan_shards(variants.filter(~needs_repartition), window)
    skewed_variants = variants.filter(needs_repartition).select(
        struct(*VARIANT_KEYS).alias("key"), "copies", "text"
    )
    if not skewed_variants.isEmpty():
        skewed_matches = _locate_repeats(skewed_variants, window, window, max_variants)
        matches = matches.unionByName(skewed_matches.select("key.*", "first", "end"))

    return (
        join_materialized(
            candidates, collect_spans(matches, VARIANT_KEYS, "spans"), VARIANT_KEYS
        )
        .select("key", "offset", inline("spans"))
        .select(
            "key",
            *((col("offset") + col(bound)).alias(bound) for bound in ("first", "end")),
        )
    )


def _extract_excerpts(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return each excerpt's anchor, content hash and position. Each window is in exactly one.

    One n-gram occurrence can anchor at most ``max_windows`` windows. Periodic text keeps the same
    anchor for longer and is also split at that length; such an excerpt contains its anchor
    multiple times.
    """
    max_windows = window - anchor_words + 1

    def split_into_excerpts(keys: pa.Array, copies: pa.Array, chunk: pa.Array) -> list:
        words = Words(chunk, CASE_SENSITIVE)
        starts = words.window_starts(window)
        if not len(starts):
            return [[]] * 7
        ngram_hashes = words.run_hashes(
            np.arange(len(words) - anchor_words + 1), anchor_words
        )
        anchors = _sliding_minimum(ngram_hashes, max_windows)[starts]
        rows = bounds_to_parent_indices(words.bounds)[starts]
        first_windows = _chunk_starts(max_windows, group_bounds(rows, anchors))
        sizes = np.diff(first_windows, append=len(starts)) + window - 1
        rows = rows[first_windows]
        first_words = starts[first_windows]
        anchors = anchors[first_windows]
        hashes = np.array(
            [anchors, words.run_hashes(first_words, sizes, MIX_MULTIPLIER_2)]
        ).view(np.int64)
        n_ngrams = sizes - anchor_words + 1
        is_anchor = ngram_hashes[concat_ranges(first_words, n_ngrams)] == np.repeat(
            anchors, n_ngrams
        )
        n_anchors = np.add.reduceat(
            is_anchor, sizes_to_bounds(n_ngrams)[:-1], dtype=np.int32
        )
        offsets = first_words - words.bounds[rows]
        return [*hashes, n_anchors, keys.take(rows), copies.take(rows), offsets, sizes]

    position_ddl = (
        f"key {column_type_ddl(texts, 'key')}, copies long, offset int, size int"
    )
    return map_chunks(
        texts,
        split_into_excerpts,
        f"anchor long, variant long, n_anchors int, {position_ddl}",
    )


def _chunk_starts(size: int, bounds: np.ndarray) -> np.ndarray:
    """Split each range in ``bounds`` into chunks of at most ``size`` and return their starts."""
    n_chunks = -(-np.diff(bounds) // size)
    return np.repeat(bounds[:-1], n_chunks) + size * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _fetch_variant_texts(
    texts: DataFrame, candidates: DataFrame, max_variants: int
) -> DataFrame:
    """Return each variant's copy count, anchor skew flag (``crowded``) and the text of one copy."""
    variants = materialize(
        candidates.groupBy(*VARIANT_KEYS)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "offset", "size")).alias("at"),
        )
        .select(*VARIANT_KEYS, "copies", "at.*")
    )
    variant_counts = variants.groupBy(col("anchor").alias("key")).count()
    flagged = join_lookup_table(
        variants, col("anchor"), variant_counts.filter(col("count") > max_variants)
    )
    request = struct(
        "offset", "size", *VARIANT_KEYS, "copies", col("count").isNotNull()
    )
    requests_by_key = flagged.groupBy("key").agg(collect_list(request).alias("wishes"))

    def slice_variant_texts(chunk: pa.Array, requests: pa.ListArray) -> list:
        words = Words(chunk, CASE_SENSITIVE)
        offsets, sizes, *variant_fields = requests.flatten().flatten()
        first_words = (
            words.bounds[bounds_to_parent_indices(list_bounds(requests))]
            + offsets.to_numpy()
        )
        starts = words.starts[first_words]
        ends = words.ends[first_words + sizes.to_numpy() - 1]
        return [
            *variant_fields,
            [words.data[a:b] for a, b in zip(starts.tolist(), ends.tolist())],
        ]

    schema = "anchor long, variant long, copies long, crowded boolean, text binary"
    return map_chunks(
        fetch_texts(texts, requests_by_key).select("text", "wishes"),
        slice_variant_texts,
        schema,
    )


def _scan_shards(variants: DataFrame, window: int) -> DataFrame:
    """Find the repeated spans in each variant. A shard is a chunk of complete anchor groups."""

    def scan_shard(
        anchors: pa.Array, hashes: pa.Array, copies: pa.Array, chunk: pa.Array
    ) -> list:
        words = Words(chunk, CASE_SENSITIVE)
        weights = copies.to_numpy()
        starts, ends = _find_repeated_passages(words, weights, window)
        if not len(starts):
            return [[]] * 4
        symbols = _encode_symbols(words.codes)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            automaton.add_word(symbols[2 * start : 2 * end], passage_id)
        automaton.make_automaton()

        last_symbols, passage_ids = np.array(list(automaton.iter(symbols))).T
        match_ends = (last_symbols + 1) // 2
        match_starts = match_ends - (ends - starts)[passage_ids]
        rows = words.text_of(match_starts)
        is_valid = match_ends <= words.bounds[rows + 1]
        # The automaton matches exact words, so this drops false positives from hash collisions.
        is_valid &= np.bincount(passage_ids, weights[rows] * is_valid)[passage_ids] > 1
        rows, row_offsets = rows[is_valid], words.bounds[rows[is_valid]]
        rows, *span_bounds = merge_spans_by_row(
            rows,
            match_starts[is_valid] - row_offsets,
            match_ends[is_valid] - row_offsets,
        )
        return [anchors.take(rows), hashes.take(rows), *span_bounds]

    schema = "anchor long, variant long, first int, end int"
    return map_groups(
        variants.select(*VARIANT_KEYS, "copies", "text"), ["anchor"], scan_shard, schema
    )


def _find_repeated_passages(
    words: Words, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one occurrence of each maximal chain of repeated windows that always occur together.

    Every occurrence of a repeated window lies within its full passage, so no match is missed.
    """
    starts = words.window_starts(window)
    rows = words.text_of(starts)
    _, first_indices, window_ids = np.unique(
        words.run_hashes(starts, window), return_index=True, return_inverse=True
    )
    counts = np.bincount(window_ids)
    next_ids = np.append(np.where(rows[1:] == rows[:-1], window_ids[1:], -1), -1)
    successor = next_ids[first_indices]
    has_unique_successor = (
        np.bincount(window_ids, next_ids == successor[window_ids]) == counts
    )
    is_chained = has_unique_successor & (successor >= 0) & (counts[successor] == counts)

    repeated_indices = np.sort(first_indices[np.bincount(window_ids, copies[rows]) > 1])
    is_last = ~is_chained[window_ids[repeated_indices]]
    return (
        starts[repeated_indices[np.roll(is_last, 1)]],
        starts[repeated_indices[is_last]] + window,
    )


def _encode_symbols(codes: np.ndarray) -> str:
    """Encode each word as two symbols from disjoint ranges, so matches align to word boundaries.

    The automaton scans a node's children linearly; one symbol per word would give it thousands.
    """
    symbols = np.column_stack([1 + codes % 64, 0x10000 + codes // 64])
    return symbols.astype("<u4").tobytes().decode("utf-32-le")
