"""Whiten embeddings using a frequency-weighted covariance matrix.

Identical vectors are aggregated before the single shuffle, so any number of duplicates costs one
row. Each task computes a partial covariance matrix from its centred, weighted vectors, and Spark
sums the partials. Only that matrix is collected to the driver, for eigendecomposition. Each
distinct vector is then whitened once and joined back to its rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    lpad,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.batches import (
    to_list_array,
    join_lookup_table,
    chunks,
    column,
    map_chunks,
    broadcast_model,
)
from shelfcast.sources.workspace import Measured, materialize, measure


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``n`` vectors and the principal components of their population covariance.

    ``variances`` holds the leading eigenvalues. The columns of ``axes`` are the corresponding unit
    eigenvectors, signed so that the largest-magnitude entry is positive. ``total_variance`` is the
    trace of the covariance matrix.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of ``vectors``."""
        return (vectors - self.mean) @ self.axes / np.sqrt(self.variances)


@dataclass(frozen=True)
class WhiteningResult:
    """The input ``rows`` with ``whitened`` added, the model, and one result per distinct vector."""

    rows: DataFrame
    model: WhiteningModel
    distinct: DataFrame

    def identity_error(self) -> float:
        """Compute the maximum deviation of the output's weighted covariance from the identity."""
        size = len(self.model.variances)
        _, covariance = _compute_moments(
            self.distinct.select("whitened", "weight"), size
        )
        return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(
    df: DataFrame,
    model: WhiteningModel | None = None,
    *,
    n_components: int | None = None,
    count_copies: bool = True,
    vector_col: str = "embedding",
) -> WhiteningResult:
    """Centre, rotate and scale the vectors so that their covariance becomes the identity.

    If no ``model`` is given, one is fitted on all rows. Each distinct vector is weighted by its row
    count, or by 1 if ``count_copies`` is false. Components with zero variance (to double precision)
    are dropped, so there may be fewer than ``n_components``, or none. Tied eigenvalues get
    arbitrary orthogonal axes, consistent across all rows.

    Vectors that are null, empty, contain a null or non-finite entry, or do not match the model's
    dimension are excluded from the fit and whitened to null. Fitting uses the most common
    dimension, breaking ties by the largest. No ID column is required, an existing ``whitened``
    column is overwritten, and empty input yields empty output and a model with no components.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be at least 1")
    vector = column(vector_col).cast("array<double>")
    distinct_vectors = materialize(
        df.select(vector.alias("vector"))
        .filter(is_valid_vector(col("vector")))
        .groupBy("vector")
        .agg((count("*") if count_copies else lit(1).cast("long")).alias("weight"))
    )
    model = model or _fit_whitening(distinct_vectors, n_components)
    model_bc = broadcast_model(df, model)
    size = len(model.mean)

    def whiten_chunk(keys: pa.Array, weights: pa.Array, vectors: pa.ListArray) -> list:
        whitened = model_bc.value.transform(to_matrix(vectors, size))
        bounds = np.arange(len(whitened) + 1) * whitened.shape[1]
        return [keys, weights, to_list_array(whitened.ravel(), bounds)]

    keyed_vectors = _filter_by_size(distinct_vectors, size).select(
        _vector_digest(col("vector")), "weight", "vector"
    )
    schema = "key binary, weight long, whitened array<double>"
    table = measure(map_chunks(keyed_vectors, whiten_chunk, schema))
    lookup = Measured(table.frame.drop("weight"), table.n_rows, table.n_bytes)
    return WhiteningResult(
        join_lookup_table(df, _vector_digest(vector), lookup),
        model,
        table.frame.drop("key"),
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite entries."""
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    # array_contains returns null, rather than false, if there is no match and an entry is null.
    return coalesce(is_bounded & ~array_contains(vector, math.nan), lit(False))


def to_matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Convert vectors to the rows of a matrix. All must be valid and have ``size`` entries."""
    return vectors.flatten().to_numpy().reshape(len(vectors), size)


def _fit_whitening(
    distinct_vectors: DataFrame, n_components: int | None
) -> WhiteningModel:
    size_counts = distinct_vectors.groupBy(F.size("vector").alias("size")).agg(
        F.sum("weight").alias("n")
    )
    size, n = size_counts.orderBy(desc("n"), desc("size")).first() or (0, 0)
    mean, covariance = _compute_moments(
        _filter_by_size(distinct_vectors, size).select("vector", "weight"), size
    )
    variances, axes = np.linalg.eigh(covariance)
    # Tolerance for floating-point error from both the eigendecomposition and the centring.
    precision = size * np.finfo(np.float64).eps
    tolerance = max(precision * variances.max(initial=0), precision**2 * (mean @ mean))
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return WhiteningModel(
        n,
        mean,
        variances[top_indices],
        axes[:, top_indices] * signs,
        float(covariance.trace()),
    )


def _compute_moments(
    weighted_vectors: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weighted mean and covariance in one pass each. Both are zero for empty input."""

    def sum_vectors(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.append(weights.sum(), weights @ vectors)

    totals = _sum_over_chunks(weighted_vectors, size, sum_vectors, size + 1)
    n = max(totals[0], 1)
    mean = totals[1:] / n

    def sum_outer_products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred.T * weights @ centred).ravel()

    return (
        mean,
        _sum_over_chunks(weighted_vectors, size, sum_outer_products, size**2).reshape(
            size, size
        )
        / n,
    )


def _sum_over_chunks(
    weighted_vectors: DataFrame, size: int, chunk_fn: Callable, n_cells: int
) -> np.ndarray:
    """Sum ``chunk_fn(vectors, weights)`` within each partition, then element-wise across them."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_cells)
        for batch in batches:
            for vectors, weights in (chunk.columns for chunk in chunks(batch)):
                total += chunk_fn(
                    to_matrix(vectors, size), weights.to_numpy().astype(np.float64)
                )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    partial_sums = weighted_vectors.mapInArrow(sum_partition, "cell long, value double")
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(cells.to_numpy(), values.to_numpy(), n_cells)


def _filter_by_size(df: DataFrame, size: int) -> DataFrame:
    return df.filter(F.size("vector") == size)


def _vector_digest(vector: Column) -> Column:
    """Hash a valid vector to a 128-bit join key, to avoid shuffling the full vector again."""
    hashes = (lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in range(2))
    return when(is_valid_vector(vector), unhex(concat(*hashes))).alias("key")
