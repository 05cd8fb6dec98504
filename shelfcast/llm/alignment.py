"""Align the output of two tokenizers on the same text by merging per-range fragments.

Token boundaries shared by both tokenizers split a text into *groups*. Each token is assigned to
the byte range it ends in, and a range's tokens form an ``AlignmentFragment``: an open prefix,
closed groups and an open suffix. Fragments form a monoid under merging, so the ranges of a long
text are encoded in parallel and combined by a tree reduction, with one shuffle per level. A short
text is a single range and skips the reduction.

A *link* pairs the last token from each tokenizer in a group. Link counts over a corpus show which
tokens of tokenizer A correspond to which tokens of tokenizer B.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
)

from shelfcast.llm.batches import (
    Kernel,
    add_kernel_columns,
    to_list_array,
    sizes_to_bounds,
    column,
    group_bounds,
    list_bounds,
    map_chunks,
    map_groups,
    split_at_bounds,
    broadcast_model,
    column_type_ddl,
)
from shelfcast.llm.tokenizer_pair import TokenizerPair, find_word_starts
from shelfcast.llm.words import binary_array, concat_utf8
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import materialize

RANGE_BYTES = 1 << 16
FAN_IN = 16
GROUPS_PER_BATCH = 1 << 16

# A link is packed into a single long: (a_id << ID_BITS) | b_id.
ID_BITS = 32

# Delimiter after an id in ``groups``: between ids, between A and B, between groups, and at the end.
_DELIMITERS = (",", "|", ";", "")

_TOKENS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
)
_COMPACT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, links binary"


class AlignmentFragment(NamedTuple):
    """The tokens that end in a byte range, and the token counts between its shared boundaries.

    In each size array, the first entry is the open prefix, which may have started in an earlier
    range, and the last is the open suffix. The entries in between are closed groups. A range with
    no shared boundary has one size per tokenizer and is open at both ends.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    lossless: bool

    @classmethod
    def empty(cls) -> AlignmentFragment:
        """Return the fragment of an empty range, the identity element for ``then``."""
        return cls(*np.zeros((2, 0), np.int32), *np.zeros((2, 1), np.int32), True)

    def then(self, other: AlignmentFragment) -> AlignmentFragment:
        """Append the next range's fragment, merging this open suffix with its open prefix."""
        ids = map(np.concatenate, zip(self[:2], other[:2]))
        sizes = (
            np.concatenate([left[:-1], left[-1:] + right[:1], right[1:]])
            for left, right in zip(self[2:4], other[2:4])
        )
        return AlignmentFragment(*ids, *sizes, self.lossless and other.lossless)


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair | None = None,
    *,
    with_text: bool = False,
    compact: bool = False,
    range_bytes: int = RANGE_BYTES,
    fan_in: int = FAN_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and align the tokens.

    Each output row has ``doc_id``, the token ids in ``a_ids`` and ``b_ids``, the token counts per
    group in ``a_sizes`` and ``b_sizes``, and one entry per group in ``links``. ``with_text`` adds
    ``groups``, which formats the alignment as ``a1,a2|b1;a3|b2,b3``.

    Spark serializes arrays element by element, which is slow and memory-intensive. With
    ``compact``, a row has only the array lengths (``n_a``, ``n_b``, ``n_groups`` and ``n_links``)
    and ``links`` as one zstandard frame of little-endian longs. ``count_links`` and
    ``score_links`` accept either format.

    Special-token strings are treated as plain text. A text that is null, empty, or does not
    round-trip through both tokenizers yields no tokens. Every input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored, and empty input produces empty
    output. Texts longer than ``range_bytes`` are split into ranges, which are merged ``fan_in`` at
    a time; neither setting affects the result. The task that performs a text's final merge holds
    its entire output row in memory, about ten times the size of the text.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError("range_bytes must be at least 1 and fan_in at least 2")
    tokenizers = tokenizers or TokenizerPair()
    tokenizers_bc = broadcast_model(docs, tokenizers)
    id_strings_bc = broadcast_model(
        docs, _build_id_strings(tokenizers) if with_text else None
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    is_long = coalesce(octet_length("text") > range_bytes, lit(False))
    id_type = column_type_ddl(texts, "id")
    token_schema = (
        _COMPACT_SCHEMA if compact else f"{_TOKENS_SCHEMA}, links array<long>"
    )
    output_schema = f"doc_id {id_type}, {token_schema}" + ", groups string" * with_text
    key_schema = f"row long, node long, place long, id {id_type}"
    fragment_schema = f"{key_schema}, {_TOKENS_SCHEMA}, lossless boolean"

    def align_short_texts(ids: pa.Array, chunk: pa.Array) -> list:
        data, bounds = concat_utf8(chunk, lead=b" ")
        sizes = np.diff(bounds)
        fragments = _build_fragments(
            tokenizers_bc.value, data, bounds, np.zeros_like(sizes), sizes
        )
        return [
            ids,
            *_finalize_fragments(list(fragments), id_strings_bc.value, compact),
        ]

    def split_into_ranges(row_ids: pa.Array, ids: pa.Array, chunk: pa.Array) -> list:
        splits = (
            _split_byte_ranges(b" " + text, range_bytes)
            for text in chunk.cast(pa.binary()).to_pylist()
        )
        records = [
            (i, pos, *span)
            for i, spans in enumerate(splits)
            for pos, span in enumerate(spans)
        ]
        doc_indices, positions, *range_cols = map(list, zip(*records))
        return [
            row_ids.take(doc_indices),
            positions,
            positions,
            ids.take(doc_indices),
            *range_cols,
        ]

    def encode_ranges(*columns: pa.Array) -> list:
        *keys, contexts, starts, ends = columns
        fragments = _build_fragments(
            tokenizers_bc.value,
            *concat_utf8(contexts),
            starts.to_numpy(),
            ends.to_numpy(),
        )
        return [*keys, *map(list, zip(*fragments))]

    def merge_fragments(*columns: pa.Array) -> list:
        keys, merged = _merge_tree_nodes(*columns)
        return [*keys, *map(list, zip(*merged))]

    def merge_and_finalize(*columns: pa.Array) -> list:
        keys, merged = _merge_tree_nodes(*columns)
        return [keys[-1], *_finalize_fragments(merged, id_strings_bc.value, compact)]

    short_df = map_chunks(
        repartition_for_parallelism(texts).filter(~is_long),
        align_short_texts,
        output_schema,
    )
    long_df = texts.filter(is_long).select(
        monotonically_increasing_id().alias("row"), "*"
    )
    ranges_df = map_chunks(
        long_df,
        split_into_ranges,
        f"{key_schema}, context binary, first long, end long",
    )
    observation = Observation()
    materialized_df = materialize(
        ranges_df.observe(observation, count("*"), F.max("node"))
    )
    n_ranges, max_node = observation.get.values()
    if not n_ranges:
        return short_df

    def map_by_node(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        return map_groups(df, ["row", "node"], kernel, schema, n_ranges)

    def assign_parent_nodes(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"place": F.col("node"), "node": expr(f"node DIV {fan_in}")}
        )

    level_df = map_by_node(materialized_df, encode_ranges, fragment_schema)
    while max_node := max_node // fan_in:
        level_df = map_by_node(
            assign_parent_nodes(level_df), merge_fragments, fragment_schema
        )
    return short_df.union(
        map_by_node(assign_parent_nodes(level_df), merge_and_finalize, output_schema)
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``a_id, b_id, n_links, is_best`` for every linked pair of token ids.

    ``is_best`` flags the most frequent pairs for each ``b_id``, including ties. In a linked pair,
    one token is a suffix of the other, so the result size is bounded by the vocabularies
    regardless of corpus size.
    """

    def count_chunk(links: pa.Array) -> list:
        return pc.value_counts(_links_to_lists(links).flatten()).flatten()

    max_count = F.max("n_links").over(Window.partitionBy("b_id"))
    return (
        map_chunks(aligned.select("links"), count_chunk, "link long, n long")
        .groupBy(
            shiftright("link", ID_BITS).cast("int").alias("a_id"),
            (F.col("link") % (1 << ID_BITS)).cast("int").alias("b_id"),
        )
        .agg(F.sum("n").alias("n_links"))
        .withColumn("is_best", F.col("n_links") == max_count)
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` (a row's number of ``is_best`` links) and ``count_sum`` (its summed link counts).

    ``counts`` is the output of ``count_links`` on this or another corpus. Pairs missing from it
    contribute 0, and rows without links score 0. Existing columns with these names are replaced.
    """
    link = shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
    lookup = counts.select(link, F.col("is_best").cast("long"), "n_links").toArrow()
    lookup_bc = broadcast_model(
        aligned, [col.combine_chunks() for col in lookup.columns]
    )

    def sum_link_metrics(raw_links: pa.Array) -> list:
        links, (lookup_keys, *metrics) = _links_to_lists(raw_links), lookup_bc.value
        indices = pc.index_in(links.flatten(), lookup_keys)
        bounds = list_bounds(links)
        return [
            np.diff(sizes_to_bounds(metric.take(indices).fill_null(0))[bounds])
            for metric in metrics
        ]

    return add_kernel_columns(
        aligned, [F.col("links")], sum_link_metrics, "n_best long, count_sum long"
    )


def _split_byte_ranges(
    text: bytes, range_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield each range's context (the whole words it overlaps) and its start and end within it.

    If several ranges would start in the same word, only the first start is kept, so no word is
    encoded more than twice.
    """
    word_bounds = np.concatenate([[0], find_word_starts(text), [len(text)]])
    starts = np.arange(0, len(text), range_bytes)
    _, first_per_word = np.unique(
        word_bounds.searchsorted(starts, "right"), return_index=True
    )
    for start, end in pairwise([*starts[first_per_word].tolist(), len(text)]):
        low = word_bounds[word_bounds.searchsorted(start, "right") - 1]
        high = word_bounds[word_bounds.searchsorted(end)]
        yield text[low:high], start - low, end - low


def _build_fragments(
    tokenizers: TokenizerPair,
    data: bytes,
    bounds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[AlignmentFragment]:
    """Yield one fragment per context in ``data``, covering its bytes from ``starts`` to ``ends``."""
    ids, lossless = tokenizers.encode(data, bounds)
    offsets = sizes_to_bounds(np.diff(bounds) * lossless)
    # For each tokenizer, the cumulative count of tokens ending at or before each byte offset.
    token_counts = np.zeros((2, offsets[-1] + 1), np.int32)
    for is_token_end, token_ids, sizes in zip(
        token_counts, ids, tokenizers.token_sizes
    ):
        is_token_end[sizes.take(token_ids).cumsum()] = 1
    shared_bounds = np.flatnonzero(token_counts.all(axis=0))
    token_counts.cumsum(axis=1, out=token_counts)

    lows = offsets[:-1] + starts * lossless
    highs = offsets[:-1] + ends * lossless
    boundary_spans = zip(*shared_bounds.searchsorted([lows, highs], "right").tolist())
    for low, high, span, is_lossless in zip(
        lows, highs, boundary_spans, lossless.tolist()
    ):
        a, b = token_counts.take(
            np.concatenate([[low], shared_bounds[slice(*span)], [high]]), axis=1
        )
        range_ids = ids[0][a[0] : a[-1]], ids[1][b[0] : b[-1]]
        yield AlignmentFragment(*range_ids, a[1:] - a[:-1], b[1:] - b[:-1], is_lossless)


def _merge_tree_nodes(
    *columns: pa.Array,
) -> tuple[list[pa.Array], list[AlignmentFragment]]:
    """Merge each tree node's children in order, returning the key columns and merged fragments.

    The key columns are ``row``, ``node``, ``place`` (from an arbitrary child) and ``id``.
    """
    row_ids, nodes, positions = (col.to_numpy() for col in columns[:3])
    fields = (col.to_numpy(zero_copy_only=False).tolist() for col in columns[4:])
    children = list(map(AlignmentFragment, *fields))
    bounds = group_bounds(row_ids, nodes)
    merged = [
        reduce(
            AlignmentFragment.then,
            [children[start + i] for i in positions[start:end].argsort()],
        )
        for start, end in pairwise(bounds)
    ]
    return [col.take(bounds[:-1]) for col in columns[:4]], merged


def _finalize_fragments(
    fragments: Sequence[AlignmentFragment], id_strings: pa.Array | None, compact: bool
) -> list[pa.Array]:
    """Build output columns from full-text fragments, whose prefix is a group and suffix is empty."""
    *ids, a_sizes, b_sizes, _ = zip(
        *(frag if frag.lossless else frag.empty() for frag in fragments)
    )
    sizes = [[doc_sizes[:-1] for doc_sizes in side] for side in (a_sizes, b_sizes)]
    columns = [
        pa.array(list(values), pa.list_(pa.int32())) for values in (*ids, *sizes)
    ]
    a_ids, b_ids, a_sizes, b_sizes = (col.flatten().to_numpy() for col in columns)
    links = a_ids[a_sizes.cumsum() - 1].astype(np.int64)
    doc_bounds = list_bounds(columns[-1])
    links <<= ID_BITS
    links |= b_ids[b_sizes.cumsum() - 1]
    columns.append(to_list_array(links, doc_bounds))
    if compact:
        compressor = zstandard.ZstdCompressor(level=1)
        longs = links.astype("<i8", copy=False)
        frames = pa.array(
            map(compressor.compress, split_at_bounds(longs, doc_bounds)), pa.binary()
        )
        columns = [
            *(col.value_lengths() for col in (*columns[:3], columns[-1])),
            frames,
        ]
    if id_strings:
        columns.append(
            _format_groups(a_ids, b_ids, a_sizes, b_sizes, doc_bounds, id_strings)
        )
    return columns


def _links_to_lists(links: pa.Array) -> pa.ListArray:
    """Return links as a list array, decompressing them if they are in the compact format."""
    if not pa.types.is_binary(links.type):
        return links
    decompressor = zstandard.ZstdDecompressor()
    buffers = [
        decompressor.decompress(frame) if frame else b"" for frame in links.to_pylist()
    ]
    return to_list_array(
        np.frombuffer(b"".join(buffers), "<i8"),
        sizes_to_bounds(list(map(len, buffers))) // 8,
    )


def _build_id_strings(tokenizers: TokenizerPair) -> pa.Array:
    """Build a lookup table of every token id as a decimal string followed by each delimiter."""
    ids = range(max(map(len, tokenizers.token_sizes)))
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS]
    )


def _format_groups(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_sizes: np.ndarray,
    b_sizes: np.ndarray,
    bounds: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Format the groups as one string per document, using ``bounds`` as document boundaries."""
    data, offsets = bytearray(), np.zeros_like(bounds)
    for start in range(0, len(a_sizes), GROUPS_PER_BATCH):
        batch = slice(start, start + GROUPS_PER_BATCH)
        side_sizes = np.column_stack([a_sizes[batch], b_sizes[batch]]).ravel()
        is_b = np.tile([False, True], len(side_sizes) // 2).repeat(side_sizes)
        token_ids = np.empty(len(is_b), np.int32)
        token_ids[np.flatnonzero(~is_b)], a_ids = np.split(
            a_ids, [a_sizes[batch].sum()]
        )
        token_ids[np.flatnonzero(is_b)], b_ids = np.split(b_ids, [b_sizes[batch].sum()])

        side_bounds = sizes_to_bounds(side_sizes)
        ends_in_batch = (bounds > batch.start) & (bounds <= batch.stop)
        doc_ends = side_bounds[2 * (bounds[ends_in_batch] - start)]
        delim_idx = np.zeros(len(token_ids) + 1, np.int8)
        (
            delim_idx[side_bounds[1::2]],
            delim_idx[side_bounds[2::2]],
            delim_idx[doc_ends],
        ) = range(1, len(_DELIMITERS))
        _, str_offsets, str_data = id_strings.take(
            token_ids * len(_DELIMITERS) + delim_idx[1:]
        ).buffers()
        str_offsets = np.frombuffer(str_offsets, np.int32, len(delim_idx))
        offsets[ends_in_batch] = len(data) + str_offsets[doc_ends]
        data += str_data[: str_offsets[-1]]
    return binary_array(data, offsets).view(pa.string())
