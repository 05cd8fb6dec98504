"""Tests for the single-step queries, using synthetic rows and hand-computed results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.queries import steps
from tests.comparison import collect_rows, collect_column
from tests.made_up import create_arrow_table

HIERARCHY_VALUES = ("drinks", "food", "s", "CA")


def period(item, day, mean, units, price):
    metrics = (1, 2, 3, mean, units, 4, 0, 5, price)
    return (f"{item}_s", item, *HIERARCHY_VALUES, 101, 1, date(2016, 1, day), *metrics)


WEEKLY = [
    period("tea", 1, 0.0625, 9, 2.5),
    period("tea", 8, 0.1875, 7, None),
    period("tea", 15, None, 0, 2.5),
    period("gin", 8, -0.3125, 7, 0.0),
    period("gin", 15, 1 / 3, 7, 1.0),
    period("gin", 15, 1 / 3, 7, 1.0),
]
ISSUED_AT = datetime(2016, 1, 3)
REPORTS = [
    (1, "tea_s", None, *HIERARCHY_VALUES, "d_1", None, ISSUED_AT),
    (2, "", "a", *HIERARCHY_VALUES, None, -1, ISSUED_AT),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    days = [
        (f"d_{n}", f"2016-01-0{n}", 101, n, 1, "Civic", None, 1, 0, n - 1)
        for n in (1, 2)
    ]
    tables = {
        "weekly_sales": (WEEKLY, schemas.WEEKLY_PANEL),
        "retail_calendar": (days, schemas.CALENDAR),
        "sales_wide": (
            [("rum_s", "rum", *HIERARCHY_VALUES, 2, 5)],
            schemas.wide_sales(["d_1", "d_2"]),
        ),
        "daily_sales": (REPORTS, schemas.DAILY_REPORTS),
    }
    data_dir = tmp_path_factory.mktemp("steps")
    for name, rows_and_schema in tables.items():
        pq.write_table(
            create_arrow_table(*rows_and_schema), data_dir / f"{name}.parquet"
        )
    return lambda step: step(spark, str(data_dir))


def test_selects_id_and_numeric_columns_but_not_date(run):
    actual = collect_rows(run(steps.ids_and_numbers).filter("sales_sum = 9"))
    assert actual == [
        ("tea_s", "tea", *HIERARCHY_VALUES, 101, 1, 1, 2, 3, 0.0625, 9, 4, 0, 5, 2.5)
    ]


def test_chart_rows_drops_four_columns_and_renames_three(run):
    assert run(steps.chart_rows).filter("sales = 9").first().asDict() == {
        **{"item_id": "tea", "dept_id": "drinks", "category": "food", "store_id": "s"},
        **{"state_id": "CA", "wm_yr_wk": 101, "month": 1, "date": date(2016, 1, 1)},
        **{"sales_mean": 0.0625, "sales": 9, "sales_max": 4, "sales_min": 0},
        **{"event_sum": 5, "sell_price": 2.5},
    }


def test_drops_rows_with_nulls_but_keeps_zero_prices_and_duplicates(run):
    actual = collect_rows(run(steps.complete_weekly_rows))
    assert actual == [WEEKLY[3], WEEKLY[4], WEEKLY[5], WEEKLY[0]]


def test_best_weeks_breaks_ties_by_date_then_id(run):
    actual = [(row.id, row.date_max.day) for row in run(steps.best_weeks).collect()]
    assert actual == [
        ("tea_s", 1),
        ("gin_s", 8),
        ("tea_s", 8),
        ("gin_s", 15),
        ("gin_s", 15),
    ]


def test_union_keeps_duplicates_and_adds_rolled_up_extract(run):
    rum_row = (
        "rum_s",
        "rum",
        *HIERARCHY_VALUES,
        101,
        1,
        date(2016, 1, 2),
        2,
        0,
        1,
        3.5,
        7,
        5,
        2,
        2,
    )
    actual = collect_rows(run(steps.all_periods), "id", "date_max")
    assert actual == [
        *(row[:-1] for row in WEEKLY[3:]),
        rum_row,
        *(row[:-1] for row in WEEKLY[:3]),
    ]


def test_fills_nulls_but_preserves_empty_strings_and_negative_sales(run):
    expected = [
        (1, "tea_s", "None", *HIERARCHY_VALUES, "d_1", 0),
        (2, "", "a", *HIERARCHY_VALUES, "None", -1),
    ]
    assert collect_rows(run(steps.filled_reports)) == expected


def test_rounds_half_to_even(run):
    rounded = collect_column(run(steps.rounded_means), "sales_mean")
    assert rounded == [None, -0.312, 0.062, 0.188, 0.333, 0.333]
