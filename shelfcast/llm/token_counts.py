"""Count tokens per field or section using offset mapping.

Encoding sections separately gives wrong counts, because tokens can cross section boundaries.
Instead, each document is encoded once and its tokens' character spans are interval-joined to its
sections. Both are in the same row and the spans are sorted, so the join is a binary search and
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, length, lit, struct

from shelfcast.llm.batches import (
    add_kernel_columns,
    to_list_array,
    sizes_to_bounds,
    column,
    list_bounds,
    bounds_to_parent_indices,
    broadcast_model,
)
from shelfcast.llm.vocabularies import BytePairTokenizer
from shelfcast.llm.words import concat_utf8
from shelfcast.operators.rows import repartition_for_parallelism

ATTRIBUTION_RULES = ("first", "last", "proportional")

# Patterns that match the end of a section.
LINE_END = r"\n+"
SENTENCE_END = r"[.!?\n]\s+|\n"

SCHEMA = (
    "n_chars long, n_tokens long, "
    "sections array<struct<start:long,end:long,n_tokens:double,n_crossing:int>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer: BytePairTokenizer | None = None,
    *,
    rule: str = "proportional",
    sections_col: str | None = None,
    section_end: str = SENTENCE_END,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_chars``, ``n_tokens`` and ``sections``, with a span and token count per section.

    ``sections_col`` holds arrays of structs with ``start`` and ``end`` offsets in code points;
    sections may overlap or leave gaps. If omitted, the text is split after each match of
    ``section_end``. A section's ``n_crossing`` counts the tokens that only partly overlap it.
    ``rule`` assigns such a token to the section of its 'first' or 'last' character, or splits it
    by character count ('proportional'). If the sections partition a text, their counts sum to its
    ``n_tokens``.

    Null text is treated as empty, and a null array has no sections. Spans are clipped to the text;
    a null start or end defaults to that of the text, and a reversed span is empty. Duplicate rows
    get identical counts. Texts of any length are encoded in full, existing columns with the three
    output names are overwritten, and empty input yields empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    tokenizer_bc = broadcast_model(docs, tokenizer or BytePairTokenizer())
    boundary_re = regex.compile(section_end)

    def attribute_tokens(
        texts: pa.Array, section_spans: pa.ListArray | None = None
    ) -> list:
        decoded = texts.fill_null("").to_pylist()
        n_chars = np.array(list(map(len, decoded)))
        token_ids = list(map(tokenizer_bc.value.encode, decoded))
        token_sizes = tokenizer_bc.value.token_sizes[np.concatenate(token_ids)]
        tokens = _TokenSpans(concat_utf8(texts)[0], token_sizes)

        starts, ends, bounds = (
            _split_sections(decoded, boundary_re)
            if section_spans is None
            else _clip_sections(section_spans, n_chars)
        )
        doc_offsets = sizes_to_bounds(n_chars)[bounds_to_parent_indices(bounds)]
        abs_starts = doc_offsets + starts
        abs_ends = doc_offsets + ends
        counts = tokens.before(abs_ends, rule) - tokens.before(abs_starts, rule)
        sections = pa.StructArray.from_arrays(
            [starts, ends, counts, tokens.crossing(abs_starts, abs_ends)],
            ["start", "end", "n_tokens", "n_crossing"],
        )
        return [n_chars, list(map(len, token_ids)), to_list_array(sections, bounds)]

    inputs = [column(name) for name in (text_col, sections_col) if name is not None]
    return add_kernel_columns(
        repartition_for_parallelism(docs), inputs, attribute_tokens, SCHEMA
    )


def concat_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate fields into the model input ``text``, with ``field_spans`` for ``count_tokens``.

    Null fields are treated as empty. Each span includes its field's trailing separator.
    """
    values = [coalesce(column(name).cast("string"), lit("")) for name in fields]
    parts = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    spans, start = [], lit(0)
    for part in parts:
        spans.append(struct(start.alias("start"), (start + length(part)).alias("end")))
        start += length(part)
    return docs.withColumns({"text": concat(*parts), "field_spans": array(*spans)})


class _TokenSpans:
    """Character spans of consecutive tokens. Partial characters are widened to whole ones."""

    def __init__(self, data: bytes, token_sizes: np.ndarray):
        cumulative_chars = np.cumsum(
            np.frombuffer(data, np.uint8) & 0xC0 != 0x80, dtype=np.int32
        )
        bounds = sizes_to_bounds(token_sizes)
        # A sentinel token past the end keeps every search result in bounds.
        self.starts = np.append(cumulative_chars[bounds[:-1]] - 1, len(data) + 1)
        self.ends = np.append(cumulative_chars[bounds[1:] - 1], len(data) + 2)

    def before(self, offsets: np.ndarray, rule: str) -> np.ndarray:
        """Count the tokens that ``rule`` attributes to the text before each character offset."""
        if rule == "first":
            return np.searchsorted(self.starts, offsets)
        n_complete = np.searchsorted(self.ends, offsets, side="right")
        if rule == "last":
            return n_complete
        start = self.starts[n_complete]
        end = self.ends[n_complete]
        # Round to multiples of 2**-20 so fractions sum exactly at any position in the chunk.
        return (
            n_complete
            + np.round(np.maximum(offsets - start, 0) / (end - start) * 2**20) / 2**20
        )

    def crossing(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the tokens that overlap each span without being contained in it."""
        start_token, end_token = (
            np.searchsorted(self.ends, offsets, side="right")
            for offsets in (starts, ends)
        )
        crosses_start = self.starts[start_token] < starts
        crosses_end = self.starts[end_token] < ends
        crosses_end_only = crosses_end & ~(crosses_start & (start_token == end_token))
        return (crosses_start.astype(np.int32) + crosses_end_only) * (starts < ends)


def _split_sections(
    texts: list[str], boundary_re: regex.Pattern
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, counts = [], [], []
    for text in texts:
        offsets = sorted(
            {0, *(match.end() for match in boundary_re.finditer(text)), len(text)}
        )
        starts += offsets[:-1]
        ends += offsets[1:]
        counts.append(len(offsets) - 1)
    return np.array(starts, np.int64), np.array(ends, np.int64), sizes_to_bounds(counts)


def _clip_sections(
    sections: pa.ListArray, n_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds = list_bounds(sections)
    text_lengths = n_chars[bounds_to_parent_indices(bounds)]
    spans = dict(zip(sections.type.value_type.names, sections.flatten().flatten()))
    starts = (
        spans["start"].cast(pa.int64()).fill_null(0).to_numpy().clip(0, text_lengths)
    )
    ends = (
        spans["end"]
        .cast(pa.int64())
        .fill_null(n_chars.max())
        .to_numpy()
        .clip(starts, text_lengths)
    )
    return starts, ends, bounds
