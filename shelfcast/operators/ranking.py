"""Running totals, ranks, quantiles and row numbers over groups of any size.

A window function processes a whole group in one task, so it is applied directly only to tables
with a small row count. Larger tables are range-partitioned into blocks; running totals are
computed within each block and offset by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from shelfcast.operators.lookup import lookup_join
from shelfcast.sources.workspace import checkpoint, materialize, measure

MAX_WINDOW_ROWS = 200_000

SortOrder = Sequence[Column | str]


def with_running_total(
    df: DataFrame, by: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight``, and the group's ``total``."""
    materialized = measure(df)
    if materialized.n_rows <= MAX_WINDOW_ROWS:
        return materialized.frame.withColumns(_running_total_columns(by, order, weight))

    # Range bounds are resampled on every evaluation, so materialize to keep block ids stable.
    partitioned_df = materialize(
        materialized.frame.repartitionByRange(*by, *order).withColumn(
            "_block", spark_partition_id()
        )
    )
    block_keys = [*by, "_block"]
    offsets = (
        partitioned_df.groupBy(*block_keys)
        .agg(F.sum(weight).alias("_weight"))
        .withColumns(_running_total_columns(by, ["_block"], col("_weight")))
        .select(
            *block_keys, (col("running") - col("_weight")).alias("_before"), "total"
        )
    )
    local_totals = partitioned_df.withColumn(
        "running", _running_total_columns(block_keys, order, weight)["running"]
    )
    return (
        lookup_join(local_totals, offsets, block_keys)
        .withColumn("running", col("_before") + col("running"))
        .drop("_block", "_before")
    )


def _running_total_columns(
    by: Sequence[str], order: SortOrder, weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "running": F.sum(weight).over(running_window),
        "total": F.sum(weight).over(full_window),
    }


def exact_quantile(value: str, probability: float) -> Column:
    """Aggregate value counts with a running total into a linearly interpolated quantile."""
    position = (col("total") - 1) * probability
    lower = F.min(when(col("running") > floor(position), col(value)))
    upper = F.min(when(col("running") > ceil(position), col(value)))
    return lower + (upper - lower) * F.max(position - floor(position))


def with_row_number(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered_df = with_running_total(df, by, order, lit(1))
    return numbered_df.withColumnRenamed("running", "position").drop("total")


def with_rank(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a smaller value.

    Null values get a null rank and do not affect other ranks.
    """
    materialized = measure(df)
    is_not_null = col(value).isNotNull()
    if materialized.n_rows <= MAX_WINDOW_ROWS:
        window = Window.partitionBy(*by).orderBy(asc_nulls_last(value))
        rank = when(is_not_null, F.rank().over(window).cast("long"))
        return materialized.frame.withColumn("rank", rank)

    value_counts = (
        materialized.frame.filter(is_not_null)
        .groupBy(*by, value)
        .agg(count("*").alias("_ties"))
    )
    ranks = with_running_total(value_counts, by, [value], col("_ties")).select(
        *by, value, (col("running") - col("_ties") + 1).alias("rank")
    )
    return lookup_join(materialized.frame, ranks, [*by, value])


def top_k(df: DataFrame, by: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    Spark applies the limit in each partition before the shuffle, so large groups cause no skew.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_k_distinct(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the ``top_k`` distinct rows, shuffling only each partition's top candidates."""
    local_window = Window.partitionBy(*by, "_task").orderBy(*order)
    candidates_df = (
        df.withColumn("_task", spark_partition_id())
        .withColumn("_place", dense_rank().over(local_window))
        .filter(col("_place") <= k)
    )
    return top_k(candidates_df.select(*df.columns).distinct(), by, order, k)


def sort_with_index(
    df: DataFrame, order: SortOrder, name: str = "row_index"
) -> DataFrame:
    """Sort ``df`` globally with one shuffle and add a consecutive 0-based row index.

    The result's partitions preserve the sort order, as do any files written from it.
    """
    # Use the source partition id as a tiebreaker so duplicate rows can span range partitions.
    tagged_df = df.withColumn("_source", spark_partition_id())
    sorted_df = checkpoint(tagged_df.orderBy(*order, "_source").drop("_source"))
    # These ids are consecutive within a partition, and the checkpoint keeps them stable.
    numbered_df = sorted_df.withColumns(
        {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    offsets = materialize(
        numbered_df.groupBy("_block")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .withColumns(_running_total_columns([], ["_block"], col("_rows")))
        .select("_block", (col("running") - 1 - col("_last_id")).alias("_shift"))
    )
    # There is one offset per shuffle partition, and only a broadcast join preserves the order.
    index = (col("_id") + col("_shift")).alias(name)
    return numbered_df.join(broadcast(offsets), "_block", "left").select(
        index, *df.columns
    )
