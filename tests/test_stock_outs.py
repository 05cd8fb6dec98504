"""Tests for stock-out (zero-sales streak) detection, using hand-computed synthetic series."""

from datetime import date, timedelta

import pytest

from shelfcast import schemas
from shelfcast.plans.stock_outs import zero_sales_spells
from tests.comparison import collect_rows
from tests.made_up import frame

DAY_COLUMNS = [f"d_{n}" for n in range(1, 22)]


def day(n):
    return date(2016, 1, 22) + timedelta(n)


def collect_stock_outs(
    spark, sales, prices=(1.0, 0.0, 1.0), unknown_day=None, **options
):
    """Return the stock-outs in three weeks of daily sales (digit = units, - = null, r = return)."""
    units = [
        {"-": None, "r": -2}[char] if char in "-r" else int(char) for char in sales
    ]
    wide_df = frame(
        spark,
        schemas.wide_sales(DAY_COLUMNS),
        [("a_s", "a", "d", "c", "s", "CA", *units)],
    )
    days = [
        (f"d_{n}", str(day(n)), (n - 1) // 7, n % 7, day(n).month, None, None, 0, 0, 0)
        for n in range(1, 22)
        if n != unknown_day
    ]
    prices_df = frame(
        spark, schemas.PRICES, [("s", "a", *week) for week in enumerate(prices)] * 2
    )
    result = zero_sales_spells(
        wide_df, frame(spark, schemas.CALENDAR, days), prices_df, **options
    )
    return collect_rows(result.drop("id", "item_id", "store_id"))


def test_stock_out_spans_week_and_month_boundaries(spark):
    assert collect_stock_outs(spark, "95000000000r000000333") == [
        (day(3), day(11), 9, 1.75, 15.75)
    ]


def test_null_ends_stock_out_and_is_excluded_from_baseline_sales(spark):
    first, second = collect_stock_outs(spark, "0000000-0000000000042")
    assert (first, second) == ((day(1), day(7), 7, 3, 21), (day(9), day(19), 11, 3, 33))


def test_unpriced_week_ends_stock_out_and_is_excluded_from_baseline_sales(spark):
    actual = collect_stock_outs(spark, "000000000090000000000", prices=(1.0, None, 1.0))
    assert actual == [
        (day(1), day(7), 7, None, None),
        (day(15), day(21), 7, None, None),
    ]


def test_missing_calendar_day_ends_stock_out(spark):
    assert collect_stock_outs(spark, "000000000000000000006", unknown_day=6) == [
        (day(7), day(20), 14, 1, 14)
    ]


def test_min_days_is_configurable_and_validated(spark):
    assert collect_stock_outs(spark, "111111111001111111110", min_days=2)[0][:3] == (
        day(10),
        day(11),
        2,
    )
    with pytest.raises(ValueError):
        collect_stock_outs(spark, "1" * 21, min_days=0)
