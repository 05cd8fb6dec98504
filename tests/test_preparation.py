"""Tests for the outputs, logging and input validation of the preparation and export jobs."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from shelfcast import schemas
from shelfcast.operators.calendar import clean_calendar, join_calendar
from shelfcast.operators.rollup import roll_up_days, roll_up_wide
from shelfcast.operators.wide import unpivot_days
from shelfcast.plans import exports, preparation
from shelfcast.sources.outputs import read_latest_snapshot
from tests.comparison import assert_tables_equal, collect_rows
from tests.made_up import SERIES, frame
from tests.stopping import snapshot_file_stats


def test_weekly_rollup_splits_week_at_month_boundary(spark):
    days = {f"d_{n + 1}": date(2011, 1, 29) + timedelta(n) for n in range(7)}
    rows = [
        (d, str(day), 101, 1, day.month, "None", "Civic", 1, 0, 0)
        for d, day in days.items()
    ]
    wide_df = frame(spark, schemas.wide_sales(days), [(*SERIES[0], *range(1, 8))])
    weekly_df = preparation.weekly_rollup(wide_df, frame(spark, schemas.CALENDAR, rows))
    assert [row[7:] for row in collect_rows(weekly_df)] == [
        (1, date(2011, 1, 31), 3, 0, 0, 2.0, 6, 3, 1, 3),
        (2, date(2011, 2, 4), 4, 0, 0, 5.5, 22, 7, 4, 4),
    ]


def test_wide_and_long_rollups_match_by_month(odd):
    wide_df = odd.wide_sales()
    calendar_df = clean_calendar(odd.calendar())
    expected = roll_up_days(
        join_calendar(unpivot_days(wide_df), calendar_df, "inner"), ["month"]
    )
    assert_tables_equal(
        roll_up_wide(wide_df, calendar_df, ["month"]).select(*expected.columns),
        expected,
    )


def test_panel_is_written_only_for_supported_states(odd, output, logged):
    panel = preparation.prepare_weekly(
        odd.wide_sales(), odd.calendar(), odd.prices(), output
    )
    partition_dirs = sorted(
        path.name for path in Path(output).glob("weekly_panel_*/by_*")
    )
    assert partition_dirs == ["by_state_id=CA", "by_state_id=TX", "by_state_id=WI"]
    written_df = read_latest_snapshot(
        odd.spark, output, "weekly_panel", schemas.WEEKLY_PANEL
    )
    assert_tables_equal(written_df, panel.filter(col("state_id").isin(*schemas.STATES)))
    assert (
        f"wrote {panel.filter(col('state_id') == 'TX').count()} rows of TX"
        in logged.text
    )


def test_unparsable_date_error_reports_day_and_value(odd):
    # Inject an invalid date for this test.
    calendar_df = odd.calendar().replace("2016-02-01", "2016-02-31")
    with pytest.raises(
        SparkRuntimeException, match="d_3 has an unparsable date: 2016-02-31"
    ):
        preparation.weekly_panel(odd.wide_sales(), calendar_df, odd.prices())


def test_new_snapshot_is_isolated_from_previous_snapshots(odd, output):
    exports.snapshot_by_state(odd.weekly(), output)
    files_before = snapshot_file_stats(output)
    texas_df = odd.weekly().filter("state_id = 'TX'")
    assert_tables_equal(exports.snapshot_by_state(texas_df, output), texas_df)
    assert files_before < snapshot_file_stats(output)


def test_export_is_globally_sorted_across_part_files(small, output):
    session = small.spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    weekly_df = session.read.parquet(small.path("weekly_sales")).repartition(5)
    exports.export_in_date_order(weekly_df, output)

    paths = sorted(Path(output).glob("*/*.csv"))
    rows = [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(paths) > 1
    assert list(rows[0]) == ["row_index", *schemas.WEEKLY_PANEL.names]
    assert [int(row["row_index"]) for row in rows] == list(range(weekly_df.count()))
    assert rows == sorted(rows, key=lambda row: (row["date_max"], row["id"]))
