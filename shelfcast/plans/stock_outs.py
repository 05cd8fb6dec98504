"""Detect runs of consecutive days on which an item had a price but zero sales.

These may be stock-outs, which pass the price filter and enter training as zero demand.
Each series is processed as a single row, so no daily rows are generated or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    col,
    collect_set,
    date_add,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from shelfcast.functions.arrays import literal_array
from shelfcast.operators.calendar import clean_calendar
from shelfcast.operators.prices import filter_priced_rows
from shelfcast.operators.rows import with_columns_no_pushdown
from shelfcast.operators.wide import has_day_column
from shelfcast.plans.validation import check_raw_schemas

_SERIES_KEYS = ["store_id", "item_id"]


def zero_sales_spells(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame, min_days: int = 7
) -> DataFrame:
    """Find each series' runs of at least ``min_days`` consecutive priced days with zero sales.

    A day is valid if it is in the calendar, its sales value is not null and its week has a price.
    A sale, a return or an invalid day ends a run. ``usual_sales`` is the series' mean over valid
    days outside all reported runs, or null if there are none. ``missed_units`` estimates the sales
    lost during the run at that rate.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    check_raw_schemas(wide, calendar, prices)
    padded_days = _pad_date_gaps(clean_calendar(calendar).filter(has_day_column(wide)))
    zero_runs = _find_zero_runs(col("_counted"), min_days).alias("_spells")
    series_df = with_columns_no_pushdown(
        _build_daily_sales_arrays(wide, prices, padded_days), zero_runs
    )

    valid_sales = array_compact("_counted")
    n_baseline_days = size(valid_sales) - _total(col("_spells.n_days"))
    series_df = with_columns_no_pushdown(
        series_df, try_divide(_total(valid_sales), n_baseline_days).alias("usual_sales")
    )
    dates = literal_array([day and day.date.isoformat() for day in padded_days], "date")
    first_date = dates[col("first_slot")]
    return series_df.select(
        "id", *_SERIES_KEYS, "usual_sales", inline("_spells")
    ).select(
        *("id", "item_id", "store_id"),
        first_date.alias("first_date"),
        date_add(first_date, col("n_days") - 1).alias("last_date"),
        *("n_days", "usual_sales"),
        (col("n_days") * col("usual_sales")).alias("missed_units"),
    )


def _pad_date_gaps(calendar_df: DataFrame) -> list[Row | None]:
    """Collect the days in date order, with a None sentinel at both ends and at each date gap."""
    padded_days: list[Row | None] = [None]
    for day in sorted(calendar_df.select("date", "d", "wm_yr_wk").collect()):
        if padded_days[-1] and day.date != padded_days[-1].date + timedelta(1):
            padded_days.append(None)
        padded_days.append(day)
    return [*padded_days, None]


def _build_daily_sales_arrays(
    wide: DataFrame, prices: DataFrame, padded_days: Sequence[Row | None]
) -> DataFrame:
    """Build a sales array aligned to ``padded_days`` per priced series, with invalid days null."""
    weeks = sorted({day.wm_yr_wk for day in padded_days if day})
    weeks_array = literal_array(weeks, "bigint")
    # Collect only the extract's weeks, so its column count bounds the size of each group.
    priced_weeks_df = (
        filter_priced_rows(prices)
        .filter(array_contains(weeks_array, col("wm_yr_wk")))
        .groupBy(*_SERIES_KEYS)
        .agg(collect_set("wm_yr_wk").alias("_weeks"))
    )
    day_columns_sql = ", ".join(day.d if day else "int(NULL)" for day in padded_days)
    sales_arrays_df = wide.selectExpr(
        "id", *_SERIES_KEYS, f"array({day_columns_sql}) AS _cells"
    )
    priced_flags = transform(weeks_array, lambda week: array_contains("_weeks", week))
    series_df = with_columns_no_pushdown(
        sales_arrays_df.join(priced_weeks_df.hint("merge"), _SERIES_KEYS),
        priced_flags.alias("_on_sale"),
    )

    week_indices = literal_array(
        [day and weeks.index(day.wm_yr_wk) for day in padded_days], "int"
    )
    masked_sales = zip_with(
        "_cells",
        week_indices,
        lambda sales, week_index: when(get("_on_sale", week_index), sales),
    )
    return series_df.select("id", *_SERIES_KEYS, masked_sales.alias("_counted"))


def _find_zero_runs(daily_sales: Column, min_days: int) -> Column:
    """Return ``first_slot`` and ``n_days`` for runs of ``min_days``+ zeros in a null-padded array."""

    def find_boundaries(offset: int) -> Column:
        def index_if_boundary(sales: Column, index: Column) -> Column:
            return when(
                (sales == 0) & ~get(daily_sales, index + offset).eqNullSafe(0), index
            )

        return array_compact(transform(daily_sales, index_if_boundary))

    def build_run(start: Column, end: Column) -> Column:
        return struct(start.alias("first_slot"), (end - start + 1).alias("n_days"))

    return F.filter(
        zip_with(find_boundaries(-1), find_boundaries(1), build_run),
        lambda run: run["n_days"] >= min_days,
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
