"""Pearson correlations over pairwise-complete rows, where both columns have a value.

A correlation is null if there are fewer than two such rows or either column is constant on them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    col,
    inline,
    regr_count,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from shelfcast.functions.arrays import literal_array
from shelfcast.functions.statistics import pearson_correlation
from shelfcast.operators.columns import summarize_columns
from shelfcast.schemas import nullable_fields

# Number of rows a task buffers before reducing them to one set of moments per group.
ROWS_PER_BLOCK = 500_000

_MOMENTS = (
    "mean_a",
    "mean_b",
    "ss_a",
    "ss_b",
    "ss_ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def correlations_with(
    df: DataFrame, target: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Correlate a few columns with one target. Best suited to many small groups."""

    def build_aggs(name: str) -> dict[str, Column]:
        x, y = col(name), col(target)
        return {"n": regr_count(y, x), "correlation": pearson_correlation(x, y)}

    return summarize_columns(df, columns, by, build_aggs)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), decimals: int = 3
) -> DataFrame:
    """Return ``column_a, column_b, n, correlation`` for every ordered pair, diagonal included.

    Each task reduces its rows to centred moments with a few matrix products, avoiding hundreds of
    aggregation buffers. Only the moments are shuffled and pooled. Best suited to large groups.
    """
    values = [col(name).cast("double").alias(f"_{i}") for i, name in enumerate(columns)]
    schema = StructType(
        [df.schema[name] for name in by]
        + nullable_fields(LongType(), "a", "b", "n")
        + nullable_fields(DoubleType(), *_MOMENTS)
    )
    moments = df.select(*by, *values).mapInArrow(
        partial(_block_moments, by=list(by)), schema
    )

    pair_window = Window.partitionBy(*by, "a", "b")
    n = col("n")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def pool_moment(moment: str, first: str, second: str) -> Column:
        return F.sum(col(moment) + n * col(f"offset_{first}") * col(f"offset_{second}"))

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    scale = sqrt(pool_moment("ss_a", "a", "a") * pool_moment("ss_b", "b", "b"))
    pearson = bround(try_divide(pool_moment("ss_ab", "a", "b"), scale), decimals)
    upper_triangle = (
        moments.withColumns(
            {"offset_a": mean_offset("a"), "offset_b": mean_offset("b")}
        )
        .groupBy(*by, "a", "b")
        .agg(F.sum(n).alias("n"), when(both_vary, pearson).alias("correlation"))
    )

    names = literal_array(columns, "string")
    cells = [
        struct(names[col(a)].alias("column_a"), names[col(b)].alias("column_b"))
        for a, b in (("a", "b"), ("b", "a"))
    ]
    return upper_triangle.select(
        *by, inline(array_distinct(array(*cells))), "n", "correlation"
    )


def _block_moments(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        values = np.array([column.to_numpy() for column in block.columns[len(by) :]])
        for row_indices in _group_row_indices(block, by):
            moments = _pair_moments(values[:, row_indices])
            first_row = np.full(len(moments["n"]), row_indices[0])
            keys = {name: block[name].take(first_row) for name in by}
            yield from pa.table({**keys, **moments}).to_batches()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _group_row_indices(block: pa.Table, by: list[str]) -> list[np.ndarray]:
    """Return the row indices of each group in a block."""
    row_indices = np.arange(block.num_rows)
    if not by:
        return [row_indices]
    indexed = block.select(by).append_column("_row", pa.array(row_indices))
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    return [group.values.to_numpy() for group in groups["_row_list"]]


def _pair_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the moments of each pair of rows a <= b in ``values``. NaN marks a missing value."""
    present = np.isfinite(values)
    mask = present.astype(float)
    centre = np.where(present, values, 0).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)
    centred = np.where(present, values - centre[:, None], 0)

    # Entry [a, b] of each matrix describes variable a over the observations where b is present too.
    count = mask @ mask.T
    total = centred @ mask.T
    shift = total / np.maximum(count, 1)
    mean = centre[:, None] + shift
    squares = centred**2 @ mask.T - total * shift
    products = centred @ centred.T - total * shift.T
    minimum = _pairwise_min(np.where(present, values, np.inf), present)
    maximum = -_pairwise_min(np.where(present, -values, np.inf), present)

    a, b = np.triu_indices(len(values))
    moments = (mean[a, b], mean[b, a], squares[a, b], squares[b, a], products[a, b])
    ranges = (minimum[a, b], maximum[a, b], minimum[b, a], maximum[b, a])
    n = count[a, b].astype(np.int64)
    return {"a": a, "b": b, "n": n, **dict(zip(_MOMENTS, moments + ranges))}


def _pairwise_min(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    overall_min = values.min(axis=1)
    return np.column_stack(
        [
            overall_min if mask.all() else values[:, mask].min(axis=1, initial=np.inf)
            for mask in present
        ]
    )
