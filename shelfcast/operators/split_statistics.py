"""Distributed histogram aggregation for finding tree splits.

Training rows are binned once and cached as packed binary arrays. Each pass sums the bootstrap
counts and targets per bin, for any number of nodes and trees, and shuffles only the histograms.

Bootstrap counts are derived from a row hash, and targets are quantized to integers so that their
sums are exact. The histograms are therefore independent of the cluster, row order and task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.operators.lookup import semi_join_keys, anti_join_keys
from shelfcast.sources.workspace import materialize, measure

# Approximate size of the hash-based sample whose quantiles become the candidate thresholds.
THRESHOLD_SAMPLE = 20_000

# Every task emits all histograms of a pass, so it needs at least this many rows to be worthwhile.
ROWS_PER_TASK = 100_000

# Spark sizes Arrow batches by record count, so small packs keep a worker's batches small.
ROWS_PER_PACK = 16

# Histograms are chunked for the same reason: otherwise batches grow with the upstream task count.
BINS_PER_PIECE = 16

# Maximum number of packs aggregated together, which bounds a worker's array sizes.
PACKS_PER_BLOCK = 10_000

# A node's rows are aggregated in chunks small enough to fit in the CPU cache.
ROWS_PER_STRIP = 3_072

# Tree aggregation of partial histograms: the fan-in, and the maximum number collected to the driver.
MERGED_AT_ONCE = 64
FETCHED_AT_ONCE = 4

# Number of hash bits used to look up a row's bootstrap count.
DRAW_BITS = 14

# Each distinct copy count needs its own Poisson lookup table; a worker holds at most this many.
TABLES_AT_ONCE = 16

_PACKS = "hashes binary, copies binary, targets binary, bins binary"
_HISTOGRAMS = "request int, n_bins int, first_bin int, piece binary"


class EmptyTrainingSetError(ValueError):
    """Raised when there are no training rows to fit a model on."""


class HistogramRequest(NamedTuple):
    """Identifies a node's rows by its tree's odd 64-bit bootstrap ``salt`` and its decision path.

    Each path entry is (feature index, last bin of the left child, whether the path goes right).
    """

    salt: int
    path: tuple[tuple[int, int, bool], ...]


class DeduplicatedRows(NamedTuple):
    """Materialized training rows with ``hash``, ``target``, feature and ``copies`` columns."""

    table: DataFrame
    n_distinct: int
    n_rows: int
    most_copies: int
    least_target: float
    greatest_target: float


@dataclass(frozen=True)
class BinnedRows:
    """Cached, binned training rows. A feature's threshold b is the inclusive upper edge of bin b."""

    packs: DataFrame
    field_types: Sequence[np.dtype]
    most_tasks: int
    thresholds: Sequence[np.ndarray]
    target_range: tuple[float, float]
    target_step: float
    sample_rate: float

    @cached_property
    def bin_ends(self) -> np.ndarray:
        """The upper edge of each bin, concatenated across features."""
        return np.concatenate([np.append(edges, np.inf) for edges in self.thresholds])

    @cached_property
    def bin_features(self) -> np.ndarray:
        """The feature index of each bin in ``bin_ends``."""
        return np.arange(len(self.thresholds)).repeat(
            [len(edges) + 1 for edges in self.thresholds]
        )

    def histograms(self, requests: Sequence[HistogramRequest]) -> list[np.ndarray]:
        """Compute one histogram per request; each bin is ``sample count + 1j * quantized target sum``.

        Using complex numbers lets NumPy accumulate both in one operation.
        """
        bin_offsets = self.bin_features.searchsorted(range(len(self.thresholds)))
        n_bins = len(self.bin_ends)
        rate = self.sample_rate
        field_types = self.field_types

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(requests), n_bins), np.complex128)
            for batch in batches:
                for start in range(0, len(batch), PACKS_PER_BLOCK):
                    fields = map(
                        _unpack_array,
                        batch.slice(start, PACKS_PER_BLOCK).columns,
                        field_types,
                    )
                    _accumulate_block(totals, requests, bin_offsets, rate, *fields)
            yield _histograms_to_record_batch(dict(enumerate(totals)))

        def merge_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _histograms_to_record_batch(_merge_histograms(batches))

        partial_df = self.packs.mapInArrow(aggregate_partition, _HISTOGRAMS)
        n_partials = self.most_tasks
        while n_partials > FETCHED_AT_ONCE:
            n_partials = math.ceil(n_partials / MERGED_AT_ONCE)
            bucket = spark_partition_id() % n_partials
            shuffled_df = partial_df.repartition(
                max(n_partials, FETCHED_AT_ONCE), "request", bucket
            )
            partial_df = shuffled_df.mapInArrow(merge_partition, _HISTOGRAMS)
        totals = _merge_histograms(partial_df.toArrow().to_batches())
        return [totals[request_id] for request_id in range(len(requests))]

    def mean_target(self, total: complex) -> float:
        """Return the dequantized mean target for a sum of histogram bins."""
        min_target, max_target = self.target_range
        return min(
            max_target, min_target + float(total.imag / total.real) * self.target_step
        )


def deduplicate_training_rows(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    key: Sequence[str],
    subsets: Sequence[Column],
) -> list[DeduplicatedRows]:
    """Return the deduplicated rows for each condition in ``subsets``, backed by shared tables.

    Rows are hashed on ``key``, the features and the target. Rows that match on all of these are
    collapsed into one, which is sampled as often as its copies would be in total. A row with a
    unique hash has no duplicates, so only its hash is shuffled.
    """
    value_cols = [col(name).cast("double") for name in (target, *features)]
    column_names = ["hash", "target", *(f"feature_{i}" for i in range(len(features)))]
    count_names = [f"copies_{i}" for i in range(len(subsets))]
    indicators = [when(condition, 1).otherwise(0).cast("long") for condition in subsets]

    def materialize_with_stats(df: DataFrame) -> tuple[DataFrame, dict[str, Row]]:
        observation = Observation()
        return (
            materialize(df.observe(observation, *map(_summary_stats, count_names))),
            observation.get,
        )

    hashed_df, input_stats = materialize_with_stats(
        rows.select(xxhash64(*key, *value_cols), *value_cols, *indicators).toDF(
            *column_names, *count_names
        )
    )
    duplicate_hashes = measure(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    dedup_stats = input_stats
    if duplicate_hashes.n_rows:
        grouped = semi_join_keys(hashed_df, duplicate_hashes).groupBy(column_names)
        deduped_df, dedup_stats = materialize_with_stats(
            grouped.agg(*[F.sum(name).alias(name) for name in count_names])
        )
        hashed_df = anti_join_keys(hashed_df, duplicate_hashes.frame).unionByName(
            deduped_df
        )
    return [
        DeduplicatedRows(
            hashed_df.filter(col(name) > 0).select(
                *column_names, col(name).alias("copies")
            ),
            n_distinct=input_stats[name].n_rows - dedup_stats[name].n_repeats,
            n_rows=input_stats[name].n_rows,
            most_copies=max(1, dedup_stats[name].most_copies or 0),
            least_target=input_stats[name].least,
            greatest_target=input_stats[name].greatest,
        )
        for name in count_names
    ]


def _summary_stats(copies: str) -> Column:
    """Aggregate the row counts and target range of the subset counted by the ``copies`` column."""
    in_subset = col(copies) > 0
    n_rows = coalesce(F.sum(copies), lit(0))
    return struct(
        n_rows.alias("n_rows"),
        (n_rows - count_if(in_subset)).alias("n_repeats"),
        F.max(copies).alias("most_copies"),
        F.min(when(in_subset, col("target"))).alias("least"),
        F.max(when(in_subset, col("target"))).alias("greatest"),
    ).alias(copies)


@contextmanager
def binned_rows(
    rows: DeduplicatedRows, max_bins: int, sample_rate: float
) -> Iterator[BinnedRows]:
    """Bin and cache rows, whose features and targets must be finite. Raise if there are no rows."""
    df, n_distinct, n_rows, max_copies, min_target, max_target = rows
    if not n_distinct:
        raise EmptyTrainingSetError(
            "there are no complete train rows to fit a forest on"
        )
    sample_df = df.filter(pmod("hash", lit(n_distinct)) < THRESHOLD_SAMPLE)
    features = sample_df.drop("hash", "target", "copies").toArrow().columns
    thresholds = [
        _compute_bin_thresholds(values.to_numpy(), max_bins) for values in features
    ]
    # Use the finest quantization at which any tree's target sum is still exact in a double.
    n_steps = 2.0 ** (52 - math.ceil(math.log2(sample_rate * n_rows + 64)))
    step = (max_target - min_target or 1) / n_steps
    last_bin = max(map(len, thresholds))
    dtypes = (
        np.int64,
        np.min_scalar_type(max_copies),
        np.float64,
        np.min_scalar_type(last_bin),
    )

    def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes, targets, *columns, copies = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = np.column_stack(list(map(np.searchsorted, thresholds, columns)))
            fields = map(
                _pack_array,
                (hashes, copies, np.rint((targets - min_target) / step), bins),
                dtypes,
            )
            yield pa.RecordBatch.from_arrays(
                list(fields), ["hashes", "copies", "targets", "bins"]
            )

    n_tasks = math.ceil(n_distinct / ROWS_PER_TASK)
    packed_df = df.coalesce(n_tasks).mapInArrow(pack_rows, _PACKS).persist()
    try:
        yield BinnedRows(
            packed_df,
            dtypes,
            n_tasks,
            thresholds,
            (min_target, max_target),
            step,
            sample_rate,
        )
    finally:
        packed_df.unpersist()


def _pack_array(values: np.ndarray, kind: np.dtype) -> pa.BinaryArray:
    """Serialize an array into binary values of up to ``ROWS_PER_PACK`` rows each."""
    values = np.ascontiguousarray(values, kind)
    return _to_binary_array(
        values, np.arange(0, len(values), ROWS_PER_PACK) * values[0].nbytes
    )


def _to_binary_array(values: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy view of a contiguous array as binary values starting at ``byte_offsets``."""
    offsets = np.append(byte_offsets, values.nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets), buffers)


def _unpack_array(packs: pa.Array, kind: np.dtype) -> np.ndarray:
    """Return a zero-copy NumPy view of consecutive packs, which Arrow stores contiguously."""
    packs = packs.cast(pa.binary())
    _, offsets, data = packs.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [packs.offset, packs.offset + len(packs)]
    ]
    return np.frombuffer(data[start:end], kind)


class PoissonBootstrap:
    """Deterministic bootstrap sampler. A row's count is Poisson with mean ``rate * copies``."""

    def __init__(self, hashes: np.ndarray, copies: np.ndarray, rate: float):
        copy_counts = np.unique(copies)
        self._hashes = hashes.view(np.uint64)
        self._tables = copy_counts.searchsorted(copies) << DRAW_BITS
        self._quantiles = np.concatenate(
            [_poisson_quantiles(rate * n) for n in copy_counts.tolist()]
        )

    def draws(self, salt: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap count for the tree with the given salt."""
        return next(self.draws_by_tree([salt], rows))

    def draws_by_tree(
        self, salts: Iterable[int], rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the bootstrap counts of the same rows for each tree's salt."""
        hashes = self._hashes.take(rows)
        table_offsets = self._tables.take(rows).view(np.uint64)
        for salt in salts:
            indices = hashes * np.uint64(salt)
            indices >>= np.uint64(64 - DRAW_BITS)
            indices += table_offsets
            yield self._quantiles.take(indices.view(np.int64))


def _poisson_quantiles(mean: float) -> np.ndarray:
    radius = 8 * math.sqrt(mean) + 8
    support = np.arange(
        max(0, math.floor(mean - radius)), mean + radius, dtype=np.float64
    )
    unnormalized_cdf = np.exp(
        np.append(0, np.log(mean / support[1:]).cumsum())
    ).cumsum()
    levels = (np.arange(1 << DRAW_BITS) + 0.5) / (1 << DRAW_BITS)
    return support[unnormalized_cdf.searchsorted(levels * unnormalized_cdf[-1])]


def _compute_bin_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoint thresholds for equal-frequency bins. A frequent value uses only one bin.

    Values that differ only by floating-point error, e.g. from summation order, share a bin.
    """
    values = np.sort(sample)
    boundaries = (
        np.flatnonzero(~np.isclose(values[1:], values[:-1], rtol=1e-12, atol=1e-12)) + 1
    )
    if len(boundaries) >= max_bins:
        counts = np.diff(boundaries, prepend=0, append=len(values))
        cumulative = np.minimum(counts, len(values) / max_bins).cumsum()
        boundaries = boundaries[
            np.diff(np.ceil(cumulative / cumulative[-1] * max_bins)) > 0
        ]
    return values[boundaries - 1] / 2 + values[boundaries] / 2


def _accumulate_block(
    totals: np.ndarray,
    requests: Sequence[HistogramRequest],
    bin_offsets: np.ndarray,
    rate: float,
    hashes: np.ndarray,
    copies: np.ndarray,
    targets: np.ndarray,
    bins: np.ndarray,
) -> None:
    """Add a block of rows to ``totals``, up to ``TABLES_AT_ONCE`` distinct copy counts at a time."""
    bins_by_row = bins.reshape(len(hashes), -1)
    copy_counts = np.unique(copies)
    for count_batch in batched(copy_counts, TABLES_AT_ONCE):
        rows = (
            slice(None)
            if len(count_batch) == len(copy_counts)
            else np.isin(copies, count_batch)
        )
        bootstrap = PoissonBootstrap(hashes[rows], copies[rows], rate)
        _accumulate_bootstrap_samples(
            totals, requests, bin_offsets, bootstrap, targets[rows], bins_by_row[rows]
        )


def _accumulate_bootstrap_samples(
    totals: np.ndarray,
    requests: Sequence[HistogramRequest],
    bin_offsets: np.ndarray,
    bootstrap: PoissonBootstrap,
    targets: np.ndarray,
    bins_by_row: np.ndarray,
) -> None:
    """Add each request's bootstrap sample to its histogram in ``totals``.

    Trees trained on many rows share most splits, so each node's rows are gathered once for all trees.
    """
    bins_by_feature = np.ascontiguousarray(bins_by_row.T)
    requests_by_path = defaultdict(list)
    for histogram, (salt, path) in zip(totals, requests):
        requests_by_path[frozenset(path)].append((histogram, salt))
    for path, node_requests in requests_by_path.items():
        node_histograms, salts = zip(*node_requests)
        node_rows = _rows_in_node(bins_by_feature, path)
        for start in range(0, len(node_rows), ROWS_PER_STRIP):
            rows = node_rows[start : start + ROWS_PER_STRIP]
            bin_indices = bins_by_row.take(rows, axis=0) + bin_offsets
            row_stats = 1 + 1j * targets.take(rows)
            for histogram, counts in zip(
                node_histograms, bootstrap.draws_by_tree(salts, rows)
            ):
                (in_bag,) = (counts > 0).nonzero()
                weights = (row_stats.take(in_bag) * counts.take(in_bag)).repeat(
                    len(bin_offsets)
                )
                np.add.at(histogram, bin_indices.take(in_bag, axis=0).ravel(), weights)


def _rows_in_node(
    bins_by_feature: np.ndarray, path: Iterable[tuple[int, int, bool]]
) -> np.ndarray:
    mask = np.ones(bins_by_feature.shape[1], np.bool_)
    for feature, last_bin, goes_right in path:
        mask &= (np.greater if goes_right else np.less_equal)(
            bins_by_feature[feature], last_bin
        )
    return np.flatnonzero(mask)


def _merge_histograms(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum histogram chunks per request, in any order. Contiguous runs are added in place at once."""
    totals = {}
    for batch in filter(len, batches):
        request_ids, n_bins, first_bins = (
            column.to_numpy() for column in batch.columns[:-1]
        )
        is_boundary = (np.diff(request_ids) != 0) | (
            np.diff(first_bins) != BINS_PER_PIECE
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            request_id = int(request_ids[start])
            first_bin = int(first_bins[start])
            if request_id not in totals:
                totals[request_id] = np.zeros(n_bins[start], np.complex128)
            bin_stats = _unpack_array(batch["piece"][start:end], np.complex128)
            totals[request_id][first_bin : first_bin + len(bin_stats)] += bin_stats
    return totals


def _histograms_to_record_batch(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize equal-length histograms into chunks of up to ``BINS_PER_PIECE`` bins, one per row."""
    n_bins = max(map(len, totals.values()), default=0)
    bin_stats = np.array(list(totals.values()), np.complex128).ravel()
    first_bins = np.arange(0, n_bins, BINS_PER_PIECE, dtype=np.int32)
    starts = np.add.outer(np.arange(len(totals)) * n_bins, first_bins).ravel()
    return pa.record_batch(
        {
            "request": np.array(list(totals), np.int32).repeat(len(first_bins)),
            "n_bins": np.full(len(starts), n_bins, np.int32),
            "first_bin": np.tile(first_bins, len(totals)),
            "piece": _to_binary_array(bin_stats, starts * bin_stats.itemsize),
        }
    )
