"""Clean the retail calendar and join it to daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from shelfcast.functions.parsing import parse_date
from shelfcast.functions.retail import event_flag
from shelfcast.operators.lookup import lookup_join
from shelfcast.schemas import SNAP_FLAG_COLUMNS, PERIOD_KEYS
from shelfcast.sources.workspace import Measured

EVENT_FLAGS = ("event_type_1", "event_type_2")


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Parse the dates and convert event types to 0/1 flags. An unparsable date fails the job."""
    date_string = col("date").cast("string")
    error_message = format_string(
        "calendar day %s has an unparsable date: %s", "d", date_string
    )
    return calendar.select(
        "d",
        coalesce(parse_date(date_string), raise_error(error_message)).alias("date"),
        *PERIOD_KEYS,
        "wday",
        *[event_flag(col(name)).alias(name) for name in EVENT_FLAGS],
        *SNAP_FLAG_COLUMNS.values(),
    )


def join_calendar(
    daily: DataFrame, calendar: DataFrame | Measured, how: str = "left"
) -> DataFrame:
    """Join the cleaned calendar on ``d``.

    Unmatched rows get 0 for the event flags and null for the other calendar columns.
    """
    return lookup_join(daily, calendar, ["d"], how).fillna(0, subset=EVENT_FLAGS)
