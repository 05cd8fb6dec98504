"""Helpers for selecting columns by type, transforming them and unpivoting their aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, lit, struct
from pyspark.sql.types import NumericType, StringType

from shelfcast.functions.retail import LOG_OFFSET, value_for_state, to_log_scale


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns. Dates do not count as numeric."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def cast_to_double(columns: Sequence[str]) -> list[Column]:
    """Cast the columns to double, preserving their names."""
    return [col(name).cast("double").alias(name) for name in columns]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_logs(
    df: DataFrame, columns: Sequence[str], offset: float = LOG_OFFSET
) -> DataFrame:
    """Add ``<column>_log`` for each column."""
    return df.withColumns(
        {f"{name}_log": to_log_scale(col(name), offset) for name in columns}
    )


def mask_by_state(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Set each state's column to 0 on rows of other states. ``columns`` maps state to column."""
    return df.withColumns(
        {name: value_for_state({state: name}) for state, name in columns.items()}
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    name: str = "column_name",
) -> DataFrame:
    """Return one row per group and column, with the aggregates from ``build_aggs(column)``.

    All columns are aggregated in a single pass, and only the results are unpivoted. Without
    ``by``, every column gets a row even if ``df`` is empty.
    """
    summaries = [
        struct(lit(column).alias(name), *named(build_aggs(column)))
        for column in columns
    ]
    wide = df.groupBy(*by).agg(array(*summaries).alias("_summaries"))
    return wide.select(*by, inline_outer("_summaries"))
