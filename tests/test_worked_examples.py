"""Small test cases with hand-calculated expected values. All data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfcast import schemas
from shelfcast.functions.statistics import significance_flag
from shelfcast.operators.encoding import Encodings
from shelfcast.operators.prices import filter_priced_rows
from shelfcast.plans import event_lift, features, preparation, sales_patterns
from tests.comparison import collect_rows, collect_column
from tests.made_up import frame

TEA_SERIES_IDS = ("tea_s", "tea", "drinks", "food", "s", "CA")

# Two Saturdays and two Sundays. The second Saturday has a "Fair" event.
CALENDAR_ROWS = [
    ("d_1", "2016-01-02", 1, "Saturday", 1, 1, None, None, None, None, 0, 0, 0),
    ("d_2", "2016-01-03", 1, "Sunday", 2, 1, None, None, None, None, 0, 0, 0),
    ("d_8", "2016-01-09", 2, "Saturday", 1, 1, "Fair", "Civic", None, None, 0, 0, 0),
    ("d_16", "2016-01-17", 3, "Sunday", 2, 1, None, None, None, None, 0, 0, 0),
]


@pytest.fixture
def raw(spark):
    """Return sales, calendar and price DataFrames; the calendar omits the last two sales days."""
    day_columns = [*(row[0] for row in CALENDAR_ROWS), "d_98", "d_99"]
    price_rows = [("s", "tea", 1, 2.0)] * 2 + [
        ("s", "tea", 3, 0.0),
        ("s", "gin", 9, None),
    ]
    return (
        frame(
            spark,
            schemas.wide_sales(day_columns),
            [(*TEA_SERIES_IDS, 4, 1, 6, 0, None, -1)],
        ),
        frame(spark, schemas.NAMED_CALENDAR, CALENDAR_ROWS),
        frame(spark, schemas.PRICES, price_rows),
    )


def weekly(spark, *rows):
    """Build a weekly panel from (item, store, day in January, units, price) tuples."""
    panel_rows = [
        (item + store, item, "drinks", "food", store, "CA", 1, 1, date(2016, 1, day))
        + (0, 0, 0, 0.0, units, 0, 0, 0, price)
        for item, store, day, units, price in rows
    ]
    return frame(spark, schemas.WEEKLY_PANEL, panel_rows)


def test_p_value_equal_to_alpha_is_not_significant(spark):
    p_values_df = frame(spark, "i int, p double", enumerate([0.049, 0.05, None]))
    flagged_df = p_values_df.withColumn("flag", significance_flag(col("p")))
    assert collect_column(flagged_df, "flag", "i") == [1, 0, 0]


def test_join_keeps_unpriced_weeks_and_filter_keeps_zero_sales_weeks(raw):
    panel_df = preparation.weekly_panel(*raw).select(
        "wm_yr_wk", "sales_sum", "sell_price"
    )
    assert collect_rows(panel_df) == [
        (1, 5, 2.0),
        (1, 5, 2.0),
        (2, 6, None),
        (3, 0, 0.0),
    ]
    assert collect_column(filter_priced_rows(panel_df), "wm_yr_wk") == [1, 1, 3]


def test_price_coverage(raw):
    assert collect_rows(preparation.price_coverage(*raw)) == [
        ("s", "drinks", 3, 2, 1, 1, 11, 6)
    ]


def test_calendar_effects(raw):
    # With ranks 3, 2, 4, 1, the Kruskal-Wallis H statistics are
    # 0.6 * (16 / 1 + 36 / 3) - 15 and 0.6 * (49 / 2 + 9 / 2) - 15.
    effects_df = sales_patterns.calendar_effects(*raw[:2])
    assert collect_column(effects_df, "statistic", "factor") == pytest.approx(
        [1.8, None, 2.4]
    )


def test_event_lift(raw):
    lift_df = event_lift.event_sales_lift(*raw[:2])
    assert collect_rows(lift_df) == [("CA", "food", "Fair", 1, 6, 4.0, 0.5)]


def test_hierarchy_totals(spark):
    panel_df = weekly(
        spark,
        ("tea", "s", 1, 2, 1.5),
        ("tea", "t", 1, 3, None),
        ("gin", "s", 1, 1, 9.0),
    )
    totals = {
        row[2:4]: row[5:]
        for row in collect_rows(sales_patterns.hierarchy_totals(panel_df))
    }
    assert len(totals) == 3 * 4 + 2 * 2
    assert totals["all", "all"] == totals["drinks", "CA"] == (3, 6, 12.0)
    assert (totals["tea", "all"], totals["food", "t"]) == ((2, 5, 3.0), (1, 3, 0.0))


def test_extreme_weeks_deduplicates_rows_and_breaks_ties_by_date(spark):
    sales = [(1, 9), (1, 9), (2, 5), (3, 5), (4, -1)]
    panel_df = weekly(spark, *[("tea", "s", day, units, 1.0) for day, units in sales])
    dates = collect_column(
        sales_patterns.extreme_weeks(panel_df, k=2), "date_max", "direction", "position"
    )
    assert [week_end.day for week_end in dates] == [1, 2, 4, 2]


def test_encoding_drift(spark):
    saved, recent = (
        Encodings.fit(
            frame(spark, "x int, name string", enumerate(names)), ["name"], "x"
        )
        for names in ("abc", "acbd")
    )
    assert collect_rows(features.encoding_drift(saved, recent)) == [
        ("name", 4, 1, pytest.approx(0.5))
    ]
