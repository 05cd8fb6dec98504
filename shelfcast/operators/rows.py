"""Operators for selecting, deduplicating and repeating rows.

Duplicates of a single row can make up a large fraction of a table. To avoid skew, these operators
reduce heavily duplicated rows by partial aggregation before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.sources import files

# Maximum number of copies of one row that a task generates in a single chunk.
COPIES_PER_PIECE = 100_000

# Target maximum number of rows per task when repartitioning by series.
ROWS_PER_TASK = 300_000

# Inputs up to this total file size are too small to justify a scan for their row count.
UNCOUNTED_BYTES = 1024 * 1024


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, comparing ``version_cols`` in order."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_winner")
    return df.groupBy(*key).agg(latest).select(*key, "_winner.*").select(*df.columns)


def estimate_series_partitions(df: DataFrame, series_cols: Sequence[str]) -> int | None:
    """Scan the series keys to estimate how many partitions are needed for each to fit in memory.

    Spark sizes tasks by compressed bytes, and a few megabytes of retail data can take gigabytes.
    Returns None if repartitioning would not help: the input is small or one series overflows a task.
    """
    spark = df.sparkSession
    file_sizes = (files.size(spark, unquote(uri)) for uri in df.inputFiles())
    if all(total <= UNCOUNTED_BYTES for total in accumulate(file_sizes)):
        return None
    series_counts = df.groupBy(xxhash64(*series_cols)).count()
    n_rows, max_series_rows = series_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_rows or not max_series_rows <= ROWS_PER_TASK < n_rows:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / ROWS_PER_TASK / n_cores)


def deduplicate_by_series(
    df: DataFrame, series_cols: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Return distinct rows partitioned by series, so later per-series windows need no shuffle.

    A series has one distinct row per period, so the calendar bounds the group size. Large tables
    are repartitioned using ``estimate_series_partitions`` so that sorts do not spill. The estimate
    uses ``sized_like`` if given: a table that is cheaper to scan, with similar rows per series.
    """
    value_cols = [name for name in df.columns if name not in series_cols]
    sizing_df = df if sized_like is None else sized_like
    if n_partitions := estimate_series_partitions(
        sizing_df, [name for name in series_cols if name in sizing_df.columns]
    ):
        # Pack the value columns into one struct so they are hashed and compared together.
        partitioned_df = df.repartition(n_partitions, *series_cols).select(
            *series_cols, struct(*value_cols).alias("_period")
        )
        return (
            partitioned_df.distinct()
            .select(*series_cols, "_period.*")
            .select(*df.columns)
        )
    # Building the struct under a generator uses codegen; the aggregate would interpret it.
    packed_df = df.select(
        *series_cols, explode(array(struct(*value_cols))).alias("_period")
    )
    periods_df = packed_df.groupBy(*series_cols).agg(
        collect_set("_period").alias("_periods")
    )
    return periods_df.select(*series_cols, inline("_periods")).select(*df.columns)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times and drop that column. Scans ``df`` twice.

    Very large counts are split into chunks and repartitioned across all tasks to avoid skew.
    """
    n_copies = col(count_col)
    chunk_offsets = sequence(lit(0).cast("long"), n_copies - 1, lit(COPIES_PER_PIECE))
    chunks_df = (
        df.filter(n_copies > COPIES_PER_PIECE)
        .withColumn("_first", explode(chunk_offsets))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first"
        )
        .withColumn(count_col, least(n_copies - col("_first"), lit(COPIES_PER_PIECE)))
        .drop("_first")
    )
    return (
        df.filter(n_copies <= COPIES_PER_PIECE)
        .union(chunks_df)
        .withColumn("_copy", explode(array_repeat(lit(True), n_copies.cast("int"))))
        .drop(count_col, "_copy")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_no_pushdown(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Catalyst pushes filters below a projection by inlining its expressions, which duplicates
    expensive work such as parsing. It does not push them below a generator.
    """
    return df.select("*", inline(array(struct(*columns))))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` ahead of expensive per-row work if its scan would leave cores idle.

    A scan runs one task per file, or per split of a large file. An input with at least one file
    or split per core already has enough parallelism and is not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # Unlike DataFrame.inputFiles, this does not copy every file path of a huge table into Python.
    if not 0 < len(df._jdf.inputFiles()) < n_cores:
        return df
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    file_sizes = [files.size(spark, unquote(uri)) for uri in df.inputFiles()]
    n_splits = sum(math.ceil(size / split_bytes) for size in file_sizes)
    return df.repartition(n_cores) if n_splits < n_cores else df
