"""Reshaping the wide sales extract, which has one column per day.

Each row holds a series' full history, so no shuffle is required. The day columns are packed into
one array and exploded, because ``unpivot`` would generate code for one projection per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, get, posexplode_outer, transform

from shelfcast.functions.arrays import literal_array
from shelfcast.functions.retail import to_log_scale
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.operators.windows import (
    lag_column_name,
    null_as_blank,
    rolling_column_names,
    with_mean_and_median,
)
from shelfcast.schemas import get_day_columns, day_number, get_id_columns


def has_day_column(wide: DataFrame) -> Column:
    """Return a predicate that is true when ``d`` names a day column of the extract."""
    return array_contains(
        literal_array(get_day_columns(wide.columns), "string"), col("d")
    )


def unpivot_days(wide: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to one row per series and day with the ID columns, ``d`` and ``sales``.

    Null sales are preserved. Pass ``days`` to limit the scan to those columns.
    """
    id_columns = get_id_columns(wide.columns)
    days = get_day_columns(wide.columns if days is None else days)
    packed_df = repartition_for_parallelism(
        wide.selectExpr(*id_columns, f"array({', '.join(days)}) AS _cells")
    )
    exploded_df = packed_df.select(
        *id_columns, posexplode_outer("_cells").alias("_position", "sales")
    )
    day = literal_array(days, "string")[col("_position")]
    return exploded_df.select(*id_columns, day.alias("d"), "sales")


def build_daily_features(wide: DataFrame, lag: int = 7, window: int = 28) -> DataFrame:
    """Return one row per ID and day with log sales, lagged sales, and a rolling mean and median.

    Offsets are based on day numbers, so a missing day column is treated as null. The rolling
    statistics cover the ``window`` days before the row and are 0 with fewer than two values.
    """
    padded_days = _pad_day_columns(
        get_day_columns(wide.columns), reach=max(lag, window)
    )
    day_numbers = literal_array([day and day_number(day) for day in padded_days], "int")
    packed_df = wide.selectExpr(
        "id", f"array({', '.join(day or 'NULL' for day in padded_days)}) AS _cells"
    )

    position = col("_position")
    daily_df = (
        repartition_for_parallelism(packed_df)
        .withColumn("_values", transform("_cells", null_as_blank))
        .select("*", posexplode_outer("_cells").alias("_position", "sales"))
        .filter(day_numbers[position].isNotNull())
    )
    window_values = F.slice("_values", position - window + 1, window)
    rolling_columns = rolling_column_names("sales", window)
    return with_mean_and_median(
        daily_df, window_values, window, rolling_columns
    ).select(
        "id",
        day_numbers[position].alias("day_number"),
        "sales",
        to_log_scale(col("sales")).alias("sales_log"),
        get("_cells", position - lag).alias(lag_column_name("sales", lag)),
        *rolling_columns,
    )


def _pad_day_columns(days: Sequence[str], reach: int) -> list[str | None]:
    """Return the day columns in order, with None for each missing day in a ``reach``-day lookback."""
    padded_days: list[str | None] = []
    previous_day = None
    for day in days:
        n_missing = (
            reach
            if previous_day is None
            else min(reach, day_number(day) - previous_day - 1)
        )
        padded_days += [None] * n_missing + [day]
        previous_day = day_number(day)
    return padded_days
