"""Merge word spans and remove them from documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from shelfcast.llm.batches import (
    add_kernel_columns,
    to_list_array,
    list_bounds,
    bounds_to_parent_indices,
)
from shelfcast.llm.words import Words

# Spans are half-open ranges [first, end) of zero-based word indices within a text.
SPANS_DDL = "array<struct<first:int,end:int>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` within each row and return the spans sorted by row."""
    row_offsets = rows.astype(np.int64) << 32
    starts, ends = merge_spans(row_offsets + starts, row_offsets + ends)
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def collect_spans(spans: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Group (first, end) rows by ``keys`` and collect the merged spans into ``output_col``."""

    def merge(span_lists: pa.ListArray) -> list:
        return [_to_span_array(*_merged(span_lists), len(span_lists))]

    collected = spans.groupBy(*keys).agg(
        collect_set(struct("first", "end")).alias(output_col)
    )
    return add_kernel_columns(
        collected, [col(output_col)], merge, f"{output_col} {SPANS_DDL}"
    )


def remove_spans(texts: pa.Array, words: Words, spans: pa.ListArray) -> list:
    """Return each text's word count, removed word count, merged spans and remaining text.

    A span is removed along with its trailing separators. All other bytes are preserved, and null
    texts stay null.
    """
    rows, starts, ends = _merged(spans)
    word_offsets = np.append(words.starts, len(words.data))
    remove_from = word_offsets[words.bounds[rows] + starts]
    remove_to = np.minimum(
        word_offsets[words.bounds[rows] + ends], words.text_bounds[rows + 1]
    )
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        keep_from = [words.text_bounds[row] + 1, *remove_to[row_slice]]
        keep_to = [*remove_from[row_slice], words.text_bounds[row + 1]]
        cleaned_texts[row] = b"".join(
            words.data[a:b] for a, b in zip(keep_from, keep_to)
        )
    return [
        words.counts,
        np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        _to_span_array(rows, starts, ends, len(texts)),
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
    ]


def _merged(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return merge_spans_by_row(
        bounds_to_parent_indices(list_bounds(spans)), starts, ends
    )


def _to_span_array(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays([starts, ends], ["first", "end"])
    return to_list_array(spans, np.searchsorted(rows, np.arange(n_rows + 1)))
