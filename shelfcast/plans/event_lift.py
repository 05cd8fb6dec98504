"""Daily sales lift of named calendar events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from shelfcast.functions.arrays import literal_array
from shelfcast.functions.parsing import parse_date
from shelfcast.operators.columns import named
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.operators.wide import has_day_column

BASELINE_WINDOW_RADIUS = timedelta(days=28)

# Baselines at or below this are treated as zero plus rounding error, and give a null lift.
MIN_BASELINE_UNITS = 1e-6


def event_sales_lift(
    wide: DataFrame,
    named_calendar: DataFrame,
    keys: Sequence[str] = ("state_id", "cat_id"),
    reach: timedelta = BASELINE_WINDOW_RADIUS,
) -> DataFrame:
    """Compute each event's sales lift relative to nearby non-event days on the same weekday.

    The baseline for each series and event day is the series' mean over those days; observations
    with null sales or no baseline are skipped. A day with two events counts toward both. All days
    of a series are in one row of the extract, so only totals per group and event day are shuffled.
    """
    event_days = _collect_event_days(wide, named_calendar, reach)
    # If there are no events, a null placeholder day preserves the schema and produces no rows.
    column_groups = [columns for _, columns in event_days] or [["int(NULL)"] * 2]
    arrays_sql = ", ".join(f"array({', '.join(group)})" for group in column_groups)
    packed_df = repartition_for_parallelism(
        wide.selectExpr(*keys, f"array({arrays_sql}) AS _days")
    )

    units_sql, *baseline_exprs = (
        f"get(_cells, {i})" for i in range(max(map(len, column_groups)))
    )
    sum_sql = " + ".join(f"coalesce({expr}, 0L)" for expr in baseline_exprs)
    count_sql = " + ".join(f"int({expr} IS NOT NULL)" for expr in baseline_exprs)
    metrics = {
        "n_cells": lit(1),
        "units": F.expr(units_sql),
        "baseline_units": try_divide(F.expr(sum_sql), F.expr(count_sql)),
    }
    sums = named({name: F.sum(name) for name in metrics})
    event_names = literal_array([events for events, _ in event_days], "array<string>")
    baseline = col("baseline_units")
    return (
        packed_df.select(*keys, posexplode_outer("_days").alias("_day", "_cells"))
        .withColumns(metrics)
        .dropna(subset=list(metrics))
        .groupBy(*keys, "_day")
        .agg(*sums)
        .withColumn("event_name", explode(event_names[col("_day")]))
        .groupBy(*keys, "event_name")
        .agg(*sums)
        .withColumn(
            "lift", when(baseline > MIN_BASELINE_UNITS, col("units") / baseline - 1)
        )
    )


def _collect_event_days(
    wide: DataFrame, calendar: DataFrame, reach: timedelta
) -> list[tuple[list[str], list[str]]]:
    """Return ``(event names, [event column, *baseline columns])`` per event day with a baseline.

    Only days with a column in the extract are collected to the driver, which bounds the result size.
    """
    events = array_distinct(array_compact(array("event_name_1", "event_name_2")))
    days = (
        calendar.filter(has_day_column(wide))
        .select(
            "d",
            "weekday",
            parse_date(col("date")).alias("date"),
            events.alias("events"),
        )
        .collect()
    )

    def find_baseline_columns(day: Row) -> list[str]:
        candidates = (
            other for other in days if other.weekday == day.weekday and not other.events
        )
        return [other.d for other in candidates if abs(other.date - day.date) <= reach]

    event_baselines = ((day, find_baseline_columns(day)) for day in days if day.events)
    return [
        (day.events, [day.d, *baseline_columns])
        for day, baseline_columns in event_baselines
        if baseline_columns
    ]
