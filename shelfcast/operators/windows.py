"""Lags, differences, relative changes and rolling statistics within each series.

The transforms take a window spec from ``series_window``; features over the same window share one
shuffle and one sort. Offsets are row-based, so missing periods are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lag,
    last,
    lit,
    sort_array,
    try_divide,
    when,
)

MIN_ROLLING_VALUES = 2

# Replaces null in rolling-window arrays: it sorts last, and arrays without nulls sort much faster.
_NULL_SENTINEL = float("inf")


def series_window(
    by: Sequence[str], order: Sequence[str] = ("date_max",)
) -> WindowSpec:
    """Return a time-ordered window per series. Apply ``deduplicate_by_series`` to the input first."""
    return Window.partitionBy(*by).orderBy(*order)


def lag_column_name(column: str, offset: int) -> str:
    """Return ``<column>_<offset>_lag``, or ``<column>_<-offset>_lead`` for a negative offset."""
    return f"{column}_{offset}_lag" if offset >= 0 else f"{column}_{-offset}_lead"


def rolling_column_names(column: str, size: int) -> tuple[str, str]:
    """Return the names of the rolling mean and median columns."""
    return f"rolling_avg_{column}_{size}", f"rolling_median_{column}_{size}"


def null_as_blank(value: Column) -> Column:
    """Replace null with the sentinel that ``with_mean_and_median`` expects in its input array."""
    return coalesce(value, lit(_NULL_SENTINEL))


def relative_change(value: Column, previous: Column) -> Column:
    """Return ``value / previous - 1``, or null if the previous value is null or zero."""
    return try_divide(value, previous) - 1


def with_lags(
    df: DataFrame, columns: Sequence[str], window: WindowSpec, offset: int = 1
) -> DataFrame:
    """Add each column lagged by ``offset`` rows; a negative offset gives a lead."""
    return df.withColumns(
        {
            lag_column_name(name, offset): lag(name, offset).over(window)
            for name in columns
        }
    )


def with_diffs(
    df: DataFrame, columns: Sequence[str], window: WindowSpec, offset: int = 1
) -> DataFrame:
    """Add ``<column>_<offset>_diff``: each value minus the one ``offset`` rows back."""
    return df.withColumns(
        {
            f"{name}_{offset}_diff": df[name] - lag(name, offset).over(window)
            for name in columns
        }
    )


def with_pct_change(df: DataFrame, column: str, window: WindowSpec) -> DataFrame:
    """Add the forward-filled ``<column>_filled`` and its relative change, ``<column>_pct_change``."""

    def last_non_null(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return last(column, ignorenulls=True).over(frame)

    return df.withColumns(
        {
            f"{column}_filled": last_non_null(0),
            f"{column}_pct_change": relative_change(
                last_non_null(0), last_non_null(-1)
            ),
        }
    )


def with_rolling(
    df: DataFrame, column: str, window: WindowSpec, size: int = 4
) -> DataFrame:
    """Add the rolling mean and median of the ``size`` preceding rows.

    Nulls count toward the window size but are excluded from the statistics.
    """
    lags = [
        null_as_blank(lag(column, offset).over(window)) for offset in range(1, size + 1)
    ]
    return with_mean_and_median(
        df, array(*lags), size, rolling_column_names(column, size)
    )


def with_mean_and_median(
    df: DataFrame, window_values: Column, size: int, output_names: tuple[str, str]
) -> DataFrame:
    """Add the mean and interpolated median of an array of ``size`` values as ``output_names``.

    Null sentinels are ignored, and both statistics are 0 if fewer than two values remain.
    """
    sentinel_position = array_position("_sorted", _NULL_SENTINEL).cast("int")
    counted_df = df.withColumn("_sorted", sort_array(window_values)).withColumn(
        "_count", when(sentinel_position > 0, sentinel_position - 1).otherwise(size)
    )
    # Unroll the sum so that it stays in codegen; a higher-order function would be interpreted.
    sum_sql = " + ".join(f"IF(_count > {i}, _sorted[{i}], 0)" for i in range(size))
    mean = expr(f"({sum_sql}) / _count")
    median = expr("(_sorted[(_count - 1) DIV 2] + _sorted[_count DIV 2]) / 2")
    has_min_values = col("_count") >= MIN_ROLLING_VALUES
    statistics = [when(has_min_values, stat).otherwise(0.0) for stat in (mean, median)]
    return counted_df.withColumns(dict(zip(output_names, statistics))).drop(
        "_sorted", "_count"
    )
