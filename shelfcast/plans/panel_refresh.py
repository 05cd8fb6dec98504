"""Incrementally merge new and restated daily reports into a stored weekly rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.calendar import join_calendar
from shelfcast.operators.lookup import build_key_set, semi_join_keys
from shelfcast.operators.rollup import roll_up_days, roll_up_wide
from shelfcast.operators.wide import unpivot_days
from shelfcast.plans.reports import ReportStore, get_latest_daily_reports
from shelfcast.schemas import (
    DAILY_REPORTS,
    PERIOD_KEYS,
    SERIES_IDS,
    WEEKLY_ROLLUP,
    get_day_columns,
)
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.sources.workspace import Measured

_PANEL_ROW_KEY = [*PERIOD_KEYS, *SERIES_IDS]


class WeeklyPanelStore:
    """Weekly rollup of all merged reports, optionally backfilled from a historical extract.

    A merge recomputes each affected period from its daily rows, because a correction can lower a
    maximum. It reads only the affected weeks, shuffles only the affected series and writes only
    the affected periods. The result is independent of report batching, ordering and duplication.
    """

    def __init__(
        self, calendar: DataFrame, directory: str, extract_df: DataFrame | None = None
    ) -> None:
        self.extract = extract_df
        self.reports = ReportStore(calendar, directory)
        self.table = KeyedTable(
            calendar.sparkSession,
            files.join(directory, "weekly"),
            WEEKLY_ROLLUP,
            _PANEL_ROW_KEY,
        )

    def merge(self, reports: DataFrame) -> None:
        """Initialize the table from the extract if needed, then merge a batch of reports."""
        if self.extract is not None and not self.table.exists():
            self.table.insert_new(roll_up_wide(self.extract, self.reports.days.frame))
        affected_periods = build_key_set(self.reports.add(reports), _PANEL_ROW_KEY)
        affected_weeks = self.reports.weeks_of(affected_periods.frame)
        if affected_weeks:
            daily_df = get_latest_daily_reports(
                self._versions_of_days(affected_periods, affected_weeks),
                self.reports.days,
            )
            self.table.upsert(roll_up_days(daily_df))

    def _versions_of_days(self, periods: Measured, weeks: Sequence[int]) -> DataFrame:
        """Union the periods' reports and extract rows. Any report overrides an untimestamped extract row."""
        versions_df = self.reports.landed.read_parts(weeks).select(*DAILY_REPORTS.names)
        if day_columns := self._extract_days(weeks):
            series_ids = build_key_set(periods.frame, ["id"])
            series_df = semi_join_keys(
                self.extract.select(*SERIES_IDS, *day_columns), series_ids
            )
            versions_df = versions_df.unionByName(
                unpivot_days(series_df), allowMissingColumns=True
            )
        return semi_join_keys(
            join_calendar(versions_df, self.reports.days, "inner"), periods
        )

    def _extract_days(self, weeks: Sequence[int]) -> list[str]:
        if self.extract is None:
            return []
        days_df = self.reports.days.frame.filter(
            col("wm_yr_wk").isin(list(weeks))
        ).select("d")
        return list(
            {day for (day,) in days_df.collect()}
            & set(get_day_columns(self.extract.columns))
        )


def refresh_weekly_panel(
    wide: DataFrame, reports: DataFrame, calendar: DataFrame, output: str
) -> DataFrame:
    """Merge reports into the panel stored in ``output`` and return the full refreshed panel."""
    panel_store = WeeklyPanelStore(calendar, output, wide)
    panel_store.merge(reports)
    return panel_store.table.read()
