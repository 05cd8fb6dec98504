"""Utilities for running NumPy kernels over Arrow batches and joining results to a DataFrame.

A kernel takes one Arrow array per input column and returns one array per output field, or yields
several such results. It is called on chunks of about 1 MB.

Spark's Arrow batches can reach 64 MB, and both the JVM and the Python worker hold off-heap buffers
of that size. The batch size limit is therefore lowered unless the session sets it explicitly.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.arrays import quoted
from shelfcast.operators.key_filter import prefilter_by_key
from shelfcast.operators.lookup import lookup_join, sparse_lookup_join
from shelfcast.sources.workspace import Measured, materialize, measure

Kernel = Callable[..., Sequence]

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_500_000


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return col(quoted(name))


def column_type_ddl(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.select(column(name)).schema[0].dataType.simpleString()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def text_digest(text: Column) -> Column:
    """Hash a text to a 128-bit join key, to avoid shuffling ids or the text itself."""
    return unhex(substring(sha2(text, 256), 1, 32))


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code, so executors need not install this package.

    Each worker deserializes the model once, so anything it caches is reused by later tasks.
    """
    return df.sparkSession.sparkContext.broadcast(_PickledModel(model))


class _PickledModel:
    def __init__(self, model: object):
        self.payload = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits the size limits or has a single row."""
    if batch.num_rows > 1 and (
        batch.nbytes > CHUNK_BYTES or batch.num_rows > CHUNK_ROWS
    ):
        half = batch.num_rows // 2
        yield from chunks(batch.slice(0, half))
        yield from chunks(batch.slice(half))
    elif batch.num_rows:
        yield batch


def map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each chunk of ``df``. The kernel may return any number of rows."""
    return df.mapInArrow(_task(df, kernel, schema, _all_chunks), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Like ``map_chunks``, but each chunk contains complete groups, sorted by the integer ``keys``.

    Small groups are batched into one kernel call. The caller must bound the group size. If given,
    ``n_groups`` caps the number of tasks.
    """

    def iter_group_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in _all_chunks(batches):
            key_batch = pa.concat_batches(
                [*(rows[-1:] for rows in pending[-1:]), chunk]
            )
            starts = group_bounds(*(key_batch[name].to_numpy() for name in keys))[
                1:-1
            ] - bool(pending)
            if len(starts):
                yield pa.concat_batches([*pending, chunk.slice(0, starts[-1])])
                pending, chunk = [], chunk.slice(starts[-1])
            pending.append(chunk)
        if pending:
            yield pa.concat_batches(pending)

    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = df.repartition(
        min(n_tasks, n_groups or n_tasks), *keys
    ).sortWithinPartitions(*keys)
    return grouped.mapInArrow(_task(df, kernel, schema, iter_group_chunks), schema)


def add_kernel_columns(
    df: DataFrame, inputs: Sequence[Column], kernel: Kernel, schema: str
) -> DataFrame:
    """Add the columns that ``kernel`` computes for each row. Only ``inputs`` are sent to Python."""
    output_schema = StructType.fromDDL(schema)
    task = _task(df, kernel, schema, _all_chunks)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in task(map(pa.RecordBatch.from_struct_array, batches)):
            yield batch.to_struct_array()

    run.__name__ = kernel.__name__
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    kernel_udf = arrow_udf(run, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    input_struct = struct(
        *(value.alias(f"input_{n}") for n, value in enumerate(inputs))
    )
    return df.withColumn(result_col, kernel_udf(input_struct)).select(
        *map(column, _exclude_names(df.columns, output_schema.names)), f"{result_col}.*"
    )


def join_lookup_table(
    df: DataFrame, key: Column, table: DataFrame | Measured, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``table``, which must be unique on its ``key`` column.

    Uses a broadcast join if the table's measured size is small, and otherwise salts the hot keys.
    """
    measured = table if isinstance(table, Measured) else measure(table)
    return _join_lookup_columns(df, key, measured, partial(lookup_join, how=how))


def join_by_text_digest(
    docs: DataFrame, text: Column, lookup_df: DataFrame
) -> DataFrame:
    """Like ``join_lookup_table`` on sparsely matching text digests, without shuffling other texts."""
    return _join_lookup_columns(
        docs, text_digest(text), measure(lookup_df), sparse_lookup_join
    )


def fetch_texts(texts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``text`` to ``keys_df``, which has one row per key for a subset of the keys in ``texts``.

    The texts are prefiltered by key and deduplicated to reduce the shuffle.
    """
    measured = measure(keys_df)
    candidates = prefilter_by_key(
        texts.select("key", "text"), measured, ["key"]
    ).possible
    return candidates.dropDuplicates(["key"]).join(measured.frame.hint("merge"), "key")


def join_materialized(
    df: DataFrame, table: DataFrame, on: str | list[str]
) -> DataFrame:
    """Sort-merge join ``df``, whose keys may be skewed, to an aggregate of any size.

    AQE only splits a skewed partition if both join sides come directly from a shuffle. An aggregate
    does not, so the table is materialized first.
    """
    return df.join(materialize(table).hint("merge"), on)


def join_prefiltered(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Like ``join_materialized`` for selective joins: drop most unmatched rows before the shuffle."""
    measured = measure(table)
    return prefilter_by_key(df, measured, [on]).possible.join(
        measured.frame.hint("merge"), on
    )


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def split_at_bounds(values: Sequence | np.ndarray, bounds: np.ndarray) -> list:
    """Split ``values`` into slices at ``bounds``."""
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list in ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


def _all_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(map(chunks, batches))


def _task(df: DataFrame, kernel: Kernel, schema: str, chunk_fn: Callable) -> Callable:
    """Build a partition function that applies ``kernel`` to each chunk from ``chunk_fn``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_fn(batches):
            result = kernel(*chunk.columns)
            for columns in result if isinstance(result, Iterator) else [result]:
                yield _to_record_batch(columns, arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    run.__name__ = kernel.__name__
    return run


def _join_lookup_columns(
    df: DataFrame, key: Column, table: Measured, join_fn: Callable
) -> DataFrame:
    lookup_cols = _exclude_names(table.frame.columns, ["key"])
    passthrough_cols = _exclude_names(df.columns, lookup_cols)
    aliased_cols = [
        column(name).alias(f"kept_{n}") for n, name in enumerate(passthrough_cols)
    ]
    joined = join_fn(df.select(key.alias("key"), *aliased_cols), table, ["key"])
    return joined.drop("key").toDF(*passthrough_cols, *lookup_cols)


def _exclude_names(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
