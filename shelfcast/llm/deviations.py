"""Exact squared distances of integer vectors from their mean.

For n vectors with element-wise sum S, ``n * x - S`` is an integer. Its square grows with n squared
and quickly overflows a long. Writing S as ``n * floor_mean + remainder`` keeps the products of
``x - floor_mean`` small, so only three values per row need arbitrary-precision arithmetic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from shelfcast.llm.batches import add_kernel_columns, column, map_chunks
from shelfcast.llm.whitening import to_matrix, is_valid_vector

DECIMAL_PRECISION = 38
_DECIMAL_TYPE = f"decimal({DECIMAL_PRECISION}, 0)"


def add_deviation(
    df: DataFrame, size: int, *, vector_col: str = "embedding"
) -> DataFrame:
    """Add a decimal ``deviation`` column: the sum of ``(n * x - S) ** 2`` over a vector's elements.

    Duplicate vectors are each counted. A vector that is null, is empty, contains a null or does not
    have ``size`` elements is excluded and gets null; a result of over 38 digits is also null. An
    existing ``deviation`` column is replaced, and empty input produces empty output. The input is
    scanned twice.
    """
    raw_vector = column(vector_col).cast("array<long>")
    vector = when(
        (F.size(raw_vector) == size)
        & is_valid_vector(raw_vector.cast("array<double>")),
        raw_vector,
    )
    n, sums = _count_and_sum_vectors(df.select(vector.alias("vector")).dropna(), size)

    def compute_chunk_deviations(vectors: pa.ListArray) -> list:
        result = np.full(len(vectors), None)
        if len(valid_vectors := vectors.drop_null()):
            deviations = _compute_deviations(to_matrix(valid_vectors, size), n, sums)
            result[np.asarray(vectors.is_valid())] = np.where(
                deviations < 10**DECIMAL_PRECISION, deviations, None
            )
        return [result.tolist()]

    return add_kernel_columns(
        df, [vector], compute_chunk_deviations, f"deviation {_DECIMAL_TYPE}"
    )


def _count_and_sum_vectors(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """Return the vector count and the exact sum of each dimension."""

    def sum_chunk(chunk: pa.ListArray) -> list:
        halves = np.divmod(to_matrix(chunk, size), 1 << 32)
        high, low = (half.sum(axis=0).astype(object) for half in halves)
        return [np.arange(size + 1), [len(chunk), *((high << 32) + low)]]

    partial_sums = map_chunks(vectors, sum_chunk, f"cell long, total {_DECIMAL_TYPE}")
    totals = [
        int(total)
        for _, total in sorted(partial_sums.groupBy("cell").sum("total").collect())
    ]
    n, *sums = totals or [0]
    return n, sums


def _compute_deviations(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Return each row's deviation as a Python int, computing in int64 unless it could overflow."""
    floor_mean, remainders = zip(*(divmod(total, n) for total in sums))
    max_diff = max(
        int(vectors.max()) - min(floor_mean), max(floor_mean) - int(vectors.min())
    )
    dtype = np.int64 if len(sums) * max_diff * max(max_diff, n) < 1 << 63 else object
    diffs = vectors.astype(dtype) - np.array(floor_mean, dtype)
    squared_norms = (diffs * diffs).sum(axis=1).astype(object)
    cross_terms = (diffs @ np.array(remainders, dtype)).astype(object)
    return n * n * squared_norms - 2 * n * cross_terms + sum(r * r for r in remainders)
