"""Classical per-group time series decomposition into trend, seasonal and residual components."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    row_number,
    try_divide,
    when,
)

from shelfcast.operators.rollup import aggregate_series

MULTIPLICATIVE = "multiplicative"
ADDITIVE = "additive"

_REMOVE_COMPONENT_OPS = {MULTIPLICATIVE: try_divide, ADDITIVE: operator.sub}


def decompose(
    df: DataFrame,
    by: Sequence[str],
    period: int = 12,
    model: str = MULTIPLICATIVE,
    time: str = "date_max",
    value: str = "sales_sum",
    phase: Column | None = None,
    min_length: int | None = None,
) -> DataFrame:
    """Return ``observed, trend, seasonal, resid, status`` for each group's aggregated time series.

    The trend is a centred moving average over one period and is null at both ends. The seasonal
    component is the mean detrended value of the row's phase, normalized so that the phases average
    to 1 (multiplicative) or 0 (additive). The phase is the row's position modulo the period, unless
    ``phase`` derives it from the time column.

    ``status`` is ``too_short`` if the series has fewer than ``min_length`` rows (two periods by
    default), ``not_positive`` if a multiplicative series has a value <= 0, and ``ok`` otherwise.
    Components are null unless the status is ``ok``. The windows run on aggregated rows, so
    partition size is bounded by the length of the calendar.
    """
    if model not in _REMOVE_COMPONENT_OPS:
        raise ValueError(
            f"unknown model {model!r}; choose from {list(_REMOVE_COMPONENT_OPS)}"
        )
    if period < 2:
        raise ValueError("the period must be at least 2")
    remove = _REMOVE_COMPONENT_OPS[model]
    observed = col("observed")
    trend = col("trend")
    time_window = Window.partitionBy(*by).orderBy(time)
    series_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    min_rows = 2 * period if min_length is None else min_length
    status = when(count("*").over(series_window) < min_rows, "too_short")
    if model == MULTIPLICATIVE:
        status = status.when(F.min(observed).over(series_window) <= 0, "not_positive")
    position = row_number().over(time_window) - 1
    with_trend = (
        aggregate_series(df, by, time, value)
        .withColumnRenamed(value, "observed")
        .withColumns(
            {
                "status": status.otherwise("ok"),
                "trend": _centred_moving_average(observed, time_window, period),
                "_phase": position % period if phase is None else phase,
            }
        )
    )

    phase_window = Window.partitionBy(*by, "_phase")
    is_first_in_phase = col(time) == F.min(time).over(phase_window)
    with_effects = with_trend.withColumns(
        {
            "_effect": avg(remove(observed, trend)).over(phase_window),
            "_opens_phase": is_first_in_phase,
        }
    )
    mean_effect = avg(when(col("_opens_phase"), col("_effect")))
    seasonal = remove(col("_effect"), mean_effect.over(Window.partitionBy(*by)))

    is_ok = col("status") == "ok"
    return with_effects.withColumn("seasonal", seasonal).select(
        *by,
        time,
        observed,
        when(is_ok, trend).alias("trend"),
        when(is_ok, col("seasonal")).alias("seasonal"),
        when(is_ok, remove(remove(observed, trend), col("seasonal"))).alias("resid"),
        "status",
    )


def _centred_moving_average(
    value: Column, time_window: WindowSpec, period: int
) -> Column:
    """Average over one period. An even period spans one extra row and half-weights both ends."""
    half = period // 2
    endpoint_sum = lag(value, half).over(time_window) + lead(value, half).over(
        time_window
    )
    excess = endpoint_sum * (0.0 if period % 2 else 0.5)
    return (F.sum(value).over(time_window.rowsBetween(-half, half)) - excess) / period
