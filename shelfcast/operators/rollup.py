"""Rollups of daily sales to periods, and of periods along the product and location hierarchies.

The long and wide rollups both return one row per series and period. ``date_max``, ``n_days``, the
SNAP day sums and ``event_sum`` cover every day in the period. ``n_counted`` and the sales
statistics ignore null sales; if all are null, the sum is 0 and the other statistics are null.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from shelfcast.operators.calendar import EVENT_FLAGS
from shelfcast.operators.columns import named
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.operators.wide import has_day_column
from shelfcast.schemas import SNAP_FLAG_COLUMNS, PERIOD_KEYS, SERIES_IDS

# The grand total hierarchy level and its only member, covering all stores or all products.
ALL = "all"

# Target maximum of aggregated rows per task, and Arrow batches per partial aggregation.
TOTALS_PER_TASK = 250_000
BATCHES_PER_SUBTOTAL = 10


def _calendar_aggregates() -> list[Column]:
    return [
        F.max("date").alias("date_max"),
        count("*").alias("n_days"),
        *[F.sum(flag).alias(f"{flag}_sum") for flag in SNAP_FLAG_COLUMNS.values()],
        F.sum(F.expr(" + ".join(EVENT_FLAGS))).alias("event_sum"),
    ]


def calendar_periods(calendar_df: DataFrame) -> DataFrame:
    """Aggregate a cleaned calendar to one row per period, with the non-sales rollup columns."""
    return calendar_df.groupBy(*PERIOD_KEYS).agg(*_calendar_aggregates())


def roll_up_days(daily_df: DataFrame, period: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    """Roll up long-format rows with the six series ids, ``sales`` and cleaned calendar columns."""
    return daily_df.groupBy(*SERIES_IDS, *period).agg(
        *_calendar_aggregates(),
        count("sales").alias("n_counted"),
        avg("sales").alias("sales_mean"),
        coalesce(F.sum("sales"), lit(0)).alias("sales_sum"),
        F.max("sales").alias("sales_max"),
        F.min("sales").alias("sales_min"),
    )


def roll_up_wide(
    wide_df: DataFrame, calendar_df: DataFrame, period: Sequence[str] = PERIOD_KEYS
) -> DataFrame:
    """Roll up the wide extract row by row, without a shuffle aggregation or a daily unpivot.

    The cleaned ``calendar_df`` maps day columns to periods; unmapped day columns are dropped.
    There is at most one period per day column, which bounds the data collected and broadcast.
    """
    periods = (
        calendar_df.filter(has_day_column(wide_df))
        .groupBy(*period)
        .agg(collect_list("d").alias("_columns"), *_calendar_aggregates())
        .toArrow()
        .sort_by("date_max")
    )
    # If no day is in the calendar, a placeholder period preserves the schema and matches nothing.
    column_groups = periods["_columns"].to_pylist() or [["int(NULL)"]]
    period_indices = pa.array(range(periods.num_rows), pa.int32())
    periods_df = wide_df.sparkSession.createDataFrame(
        periods.drop_columns("_columns").append_column("_period", period_indices)
    )

    arrays_sql = ", ".join(f"array({', '.join(group)})" for group in column_groups)
    nested_df = repartition_for_parallelism(
        wide_df.selectExpr(*SERIES_IDS, f"array({arrays_sql}) AS _periods")
    )
    day_exprs = [f"get(_cells, {i})" for i in range(max(map(len, column_groups)))]
    non_null_count = F.expr(
        " + ".join(f"bigint({expr} IS NOT NULL)" for expr in day_exprs)
    )
    total = F.expr(" + ".join(f"coalesce({expr}, 0L)" for expr in day_exprs))
    sales_stats = {
        "n_counted": non_null_count,
        "sales_mean": try_divide(total, non_null_count),
        "sales_sum": total,
        "sales_max": array_max("_cells"),
        "sales_min": array_min("_cells"),
    }
    return (
        nested_df.select(
            *SERIES_IDS, posexplode_outer("_periods").alias("_period", "_cells")
        )
        .join(broadcast(periods_df), "_period")
        .withColumns(sales_stats)
        .drop("_period", "_cells")
    )


def aggregate_series(
    df: DataFrame,
    by: Sequence[str],
    time_col: str = "date_max",
    value_col: str = "sales_sum",
) -> DataFrame:
    """Sum ``value_col`` by group and time to build a time series at any hierarchy level.

    Spark sizes tasks by compressed bytes, and a few megabytes of retail data can produce gigabytes
    of aggregation state, so an initial scan estimates the output row count. If it is large, the
    data is repartitioned by group into enough partitions, and later per-group steps need no shuffle.
    """
    (n_output_rows,) = df.agg(approx_count_distinct(xxhash64(*by, time_col))).first()
    if by and n_output_rows > TOTALS_PER_TASK:
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(n_cores, math.ceil(n_output_rows / TOTALS_PER_TASK))
        df = _partial_sums(df, [*by, time_col], value_col).repartition(
            n_partitions, *by
        )
    return df.groupBy(*by, time_col).agg(
        coalesce(F.sum(value_col), lit(0)).alias(value_col)
    )


def _partial_sums(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Pre-aggregate chunks of rows, reducing duplicates and large groups in bounded memory."""
    sum_type = df.agg(F.sum(value_col)).schema[0].dataType
    projected_df = df.select(*keys, col(value_col).cast(sum_type))
    columns = projected_df.columns

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_SUBTOTAL)):
            sums = table.group_by(columns[:-1], use_threads=False).aggregate(
                [(columns[-1], "sum")]
            )
            yield from sums.rename_columns(columns).cast(table.schema).to_batches()

    return projected_df.mapInArrow(sum_batches, projected_df.schema)


def collect_series_arrays(
    df: DataFrame,
    by: Sequence[str],
    time_col: str = "date_max",
    value_col: str = "sales_sum",
) -> DataFrame:
    """Return one row per group with a ``series`` array of its totals in time order.

    Values are aggregated first, so the calendar bounds the array length regardless of group size.
    """
    points = sort_array(
        collect_list(struct(time_col, col(value_col).cast("double").alias("x")))
    )
    return (
        aggregate_series(df, by, time_col, value_col)
        .groupBy(*by)
        .agg(points["x"].alias("series"))
    )


def aggregate_hierarchy_levels(
    df: DataFrame,
    hierarchies: Mapping[tuple[str, str], Sequence[str]],
    by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum ``measures`` for every combination of one level from each hierarchy.

    ``hierarchies`` maps a (level, member) pair of output column names to a list of levels, each a
    string column or ``all``. Rows are summed at the finest grain first, so only sums are unpivoted.
    """
    level_cols = [
        level for levels in hierarchies.values() for level in levels if level != ALL
    ]
    totals = df.groupBy(*level_cols, *by).agg(
        *named({name: F.sum(expr) for name, expr in measures.items()})
    )
    for (level_name, member_name), levels in hierarchies.items():
        id_cols = [name for name in totals.columns if name not in levels]
        members = [
            lit(ALL).alias(ALL) if level == ALL else col(level) for level in levels
        ]
        totals = totals.unpivot(id_cols, members, level_name, member_name)
    keys = [name for names in hierarchies for name in names]
    sums = {name: coalesce(F.sum(name), lit(0)) for name in measures}
    return totals.groupBy(*keys, *by).agg(*named(sums))
