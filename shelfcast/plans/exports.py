"""Export the weekly panel to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.ranking import sort_with_index
from shelfcast.plans.preparation import PANEL_NAME
from shelfcast.schemas import WEEKLY_PANEL
from shelfcast.sources import runs
from shelfcast.sources.outputs import (
    read_latest_snapshot,
    write_csv,
    write_state_snapshot,
)


def snapshot_by_state(weekly: DataFrame, output: str) -> DataFrame:
    """Write a snapshot of each SNAP state to ``output`` and read back the latest snapshot."""
    write_state_snapshot(weekly.select(*WEEKLY_PANEL.names), output, PANEL_NAME)
    return read_latest_snapshot(weekly.sparkSession, output, PANEL_NAME, WEEKLY_PANEL)


def export_in_date_order(weekly: DataFrame, output: str) -> DataFrame:
    """Write the panel sorted by date and id, with a ``row_index``. File names follow the sort order."""
    indexed_df = sort_with_index(weekly.select(*WEEKLY_PANEL.names), ["date_max", "id"])
    write_csv(indexed_df, runs.new_run_path(output, "weekly_sorted"))
    return indexed_df
