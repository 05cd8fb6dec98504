"""Validate, deduplicate and persist nightly store reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, when
from pyspark.sql.types import DateType, LongType, StringType, StructType

from shelfcast.functions.arrays import any_null, literal_array
from shelfcast.operators.calendar import clean_calendar, join_calendar
from shelfcast.operators.rows import latest_per_key
from shelfcast.schemas import DAILY_REPORTS, SERIES_IDS, required
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.sources.workspace import Measured, measure

# Version ordering for reports with the same series and day; the highest version takes precedence.
REPORT_VERSION_COLUMNS = ("reported_at", "report_id")

LANDED_REPORTS_SCHEMA = StructType(
    DAILY_REPORTS.fields
    + required(DateType(), "date")
    + required(LongType(), "wm_yr_wk")
)
REJECTED_REPORTS_SCHEMA = StructType(
    DAILY_REPORTS.fields + required(StringType(), "reason")
)


def get_latest_daily_reports(
    reports: DataFrame, cleaned_calendar: DataFrame | Measured
) -> DataFrame:
    """Return the latest report per series and day, even with null sales, joined to the calendar.

    Reports with a null id or a day missing from ``cleaned_calendar`` are dropped.
    """
    key_columns = [*SERIES_IDS, "d"]
    non_null_key_df = reports.select(*DAILY_REPORTS.names).dropna(subset=key_columns)
    return join_calendar(
        latest_per_key(non_null_key_df, key_columns, REPORT_VERSION_COLUMNS),
        cleaned_calendar,
        "inner",
    )


class ReportStore:
    """Stores each distinct report exactly once: valid in ``landed``, invalid in ``rejected``.

    Corrections are retained as separate reports, so any period can be recomputed no matter how
    late a report arrives. ``split_by`` is the column that reads of ``landed`` will filter on.
    """

    def __init__(
        self, calendar: DataFrame, base_path: str, split_by: str = "wm_yr_wk"
    ) -> None:
        self.spark = calendar.sparkSession
        self.days = measure(clean_calendar(calendar))
        self.landed = KeyedTable(
            self.spark,
            files.join(base_path, "reports"),
            LANDED_REPORTS_SCHEMA,
            ["report_id"],
            split_by,
        )
        self.rejected = KeyedTable(
            self.spark,
            files.join(base_path, "rejected_reports"),
            REJECTED_REPORTS_SCHEMA,
            ["report_id"],
        )

    def add(self, reports: DataFrame) -> DataFrame:
        """Insert the reports that are not already stored.

        Returns all valid reports in the batch, new or not, joined to the calendar, so that a retry
        after an interruption recomputes the same periods.
        """
        rejection_reason = when(any_null(SERIES_IDS), "null id").when(
            col("date").isNull(), "unknown day"
        )
        checked_df = join_calendar(reports, self.days).withColumn(
            "reason", rejection_reason
        )
        valid_df = checked_df.filter(col("reason").isNull()).drop("reason")
        invalid_df = checked_df.filter(col("reason").isNotNull())
        write_tasks = [
            partial(table.insert_new, df.select(*table.schema.names).distinct())
            for table, df in ((self.landed, valid_df), (self.rejected, invalid_df))
        ]
        run_concurrently(self.spark, write_tasks)
        return valid_df

    def weeks_of(self, df: DataFrame) -> list[int]:
        """Return the sorted calendar weeks present in ``df``; the calendar bounds the list size."""
        calendar_weeks = [
            week for (week,) in self.days.frame.select("wm_yr_wk").distinct().collect()
        ]
        weeks_df = df.select("wm_yr_wk").distinct()
        in_calendar = array_contains(
            literal_array(calendar_weeks, "long"), col("wm_yr_wk")
        )
        return sorted(week for (week,) in weeks_df.filter(in_calendar).collect())
