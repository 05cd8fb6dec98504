"""Tests for time series window features, using inputs with known results."""

import math

import pytest
from pyspark.sql.functions import col

from shelfcast.functions.retail import from_log_scale
from shelfcast.operators import windows
from shelfcast.operators.columns import with_logs
from shelfcast.operators.wide import build_daily_features
from tests.comparison import collect_column
from tests.made_up import frame

VALUES = [1, 3, None, 8, 4, 10, 2]


@pytest.fixture
def series(spark):
    rows = [("a", t, x) for t, x in enumerate(VALUES)]
    return frame(spark, "id string, t int, x int", [("b", 3, 99), *reversed(rows)])


@pytest.fixture
def window(spark):
    return windows.series_window(["id"], ["t"])


def collect_first_series(df, column):
    return collect_column(df.filter("id = 'a'"), column, "t")


def test_lags_and_leads_do_not_skip_nulls(series, window):
    shifted_df = windows.with_lags(
        windows.with_lags(series, ["x"], window, 2), ["x"], window, -1
    )
    assert collect_first_series(shifted_df, "x_2_lag") == [None, None, *VALUES[:-2]]
    assert collect_first_series(shifted_df, "x_1_lead") == [*VALUES[1:], None]


def test_diff_is_null_if_either_value_is_null(series, window):
    actual = collect_first_series(windows.with_diffs(series, ["x"], window), "x_1_diff")
    assert actual == [None, 2, None, None, -4, 6, -8]


def test_pct_change_forward_fills_nulls(series, window):
    actual = collect_first_series(
        windows.with_pct_change(series, "x", window), "x_pct_change"
    )
    assert actual == pytest.approx([None, 2, 0, 5 / 3, -0.5, 1.5, -0.8])


def test_rolling_statistics_exclude_current_row(series, window):
    rolling_df = windows.with_rolling(series, "x", window, size=4)
    assert collect_first_series(rolling_df, "rolling_avg_x_4") == pytest.approx(
        [0, 0, 2, 2, 4, 5, 22 / 3]
    )
    assert collect_first_series(rolling_df, "rolling_median_x_4") == [
        0,
        0,
        2,
        2,
        3,
        4,
        8,
    ]


def test_log_transform_is_invertible_and_null_for_negative_sales(spark):
    log_df = with_logs(frame(spark, "x int", [(-1,), (0,), (12,)]), ["x"])
    assert collect_column(log_df, "x_log", "x") == pytest.approx(
        [None, math.log(0.01), math.log(12.01)]
    )
    restored_df = log_df.withColumn("back", from_log_scale(col("x_log")))
    assert collect_column(restored_df, "back", "x") == pytest.approx([None, 0, 12])


def test_daily_offsets_use_day_numbers_not_column_positions(spark):
    schema = "id string, d_10 int, d_1 int, d_3 int, d_2 int, d_90000 int"
    daily_df = build_daily_features(
        frame(spark, schema, [("a", 50, 1, 9, 2, 7)]), lag=7, window=8
    )
    assert collect_column(daily_df, "day_number") == [1, 2, 3, 10, 90000]
    assert collect_column(daily_df, "sales_7_lag", "day_number") == [
        None,
        None,
        None,
        9,
        None,
    ]
    assert collect_column(daily_df, "rolling_avg_sales_8", "day_number") == [
        0,
        0,
        1.5,
        5.5,
        0,
    ]
