"""Build daily and weekly tables from raw sales, calendar and price data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shelfcast import schemas
from shelfcast.operators.calendar import EVENT_FLAGS, clean_calendar, join_calendar
from shelfcast.operators.prices import join_prices_with_duplicates, join_prices
from shelfcast.operators.rollup import roll_up_days, roll_up_wide
from shelfcast.operators.wide import unpivot_days
from shelfcast.plans.reports import get_latest_daily_reports
from shelfcast.plans.validation import check_raw_schemas
from shelfcast.sources import runs
from shelfcast.sources.outputs import write_parquet, write_state_snapshot
from shelfcast.sources.workspace import materialize

log = logging.getLogger(__name__)

PANEL_NAME = "weekly_panel"


def weekly_rollup(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate the wide extract to one row per series and period, without prices."""
    return roll_up_wide(wide, clean_calendar(calendar)).select(
        *schemas.WEEKLY_ROLLUP.names
    )


def weekly_panel(wide: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Join shelf prices to the weekly rollup. Duplicate price rows produce duplicate periods."""
    check_raw_schemas(wide, calendar, prices)
    return join_prices_with_duplicates(weekly_rollup(wide, calendar), prices)


def prepare_weekly(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame, output: str
) -> DataFrame:
    """Build the priced weekly panel, write a CSV snapshot per SNAP state, and return all states."""
    panel_df = materialize(weekly_panel(wide, calendar, prices))
    write_state_snapshot(panel_df, output, PANEL_NAME)
    return panel_df


def prepare_weekly_from_reports(
    reports: DataFrame, calendar: DataFrame, prices: DataFrame, output: str
) -> DataFrame:
    """Build and write the priced weekly panel from the latest report for each series and day."""
    periods_df = roll_up_days(
        get_latest_daily_reports(reports, clean_calendar(calendar))
    )
    panel_df = join_prices(periods_df.select(*schemas.WEEKLY_ROLLUP.names), prices)
    return write_parquet(
        panel_df, runs.new_run_path(output, "reported_panel"), split_by="state_id"
    )


def whole_week_rollup(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate to one row per series and retail week, without splitting at month boundaries."""
    return roll_up_wide(wide, clean_calendar(calendar), period=["wm_yr_wk"]).select(
        *("id", "wm_yr_wk", "date_max", "n_days", "n_counted", "event_sum"),
        *("sales_mean", "sales_sum", "sales_max", "sales_min"),
    )


def store_daily_sales(wide: DataFrame, output: str) -> DataFrame:
    """Unpivot the wide extract to one row per series and day and write it partitioned by state."""
    return write_parquet(
        unpivot_days(wide), runs.new_run_path(output, "daily"), split_by="state_id"
    )


def with_calendar(reports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar date, period keys, event flags and SNAP flags to each report."""
    return join_calendar(reports, clean_calendar(calendar)).select(
        *("report_id", *schemas.SERIES_IDS, "d", "sales", "date", *schemas.PERIOD_KEYS),
        *EVENT_FLAGS,
        *schemas.SNAP_FLAG_COLUMNS.values(),
    )


def enrich_daily_sales(
    reports: DataFrame, calendar: DataFrame, output: str
) -> DataFrame:
    """Join the calendar to the reports and write a CSV snapshot per SNAP state."""
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count("*").alias("all")
    enriched_df = with_calendar(reports.observe(input_metrics, row_count), calendar)
    observed_df = enriched_df.observe(
        output_metrics, row_count, count("date").alias("known")
    )
    write_state_snapshot(observed_df, output, "enriched_sales")
    log.info("%(all)d rows before the calendar match", input_metrics.get)
    log.info(
        "%(all)d rows after the calendar match, %(known)d with a known day",
        output_metrics.get,
    )
    return enriched_df


def price_coverage(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Summarize the series-weeks and units with no price, per store and department.

    Feature building drops unpriced weeks, so this shows how much demand is excluded from the model.
    """
    weekly_df = roll_up_wide(wide, clean_calendar(calendar), period=["wm_yr_wk"])
    units = col("sales_sum")
    has_price = col("sell_price").isNotNull()
    return (
        join_prices(weekly_df, prices)
        .groupBy("store_id", "dept_id")
        .agg(
            count("*").alias("n_weeks"),
            count_if(has_price).alias("n_priced"),
            count_if(has_price & (units == 0)).alias("n_priced_unsold"),
            count_if(~has_price & (units > 0)).alias("n_unpriced_sold"),
            F.sum(units).alias("units"),
            F.sum(when(has_price, 0).otherwise(units)).alias("unpriced_units"),
        )
    )
