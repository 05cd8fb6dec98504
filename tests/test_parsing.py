"""Tests for strict CSV parsing. The malformed fields are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from shelfcast.functions.parsing import parse_as, split_csv_line
from tests.made_up import frame

CASES = {
    IntegerType(): (
        {"3": 3, "-3.0": -3, "2147483647": 2**31 - 1},
        ["2147483648", "3.5", "3.", " 3", "3\n", "1e2", "yes", "", "٣"],
    ),
    LongType(): ({"9223372036854775807.0": 2**63 - 1}, ["9223372036854775808"]),
    DoubleType(): (
        {"3": 3.0, "-.5": -0.5, "1e-5": 1e-5, "0.42857142857142855": 3 / 7},
        ["1e999", "Infinity", "NaN", "3,49", "1d", "0x10", "2.5 ", "."],
    ),
    DateType(): (
        {"2016-02-29": date(2016, 2, 29), "2016-06-03 23:59:59": date(2016, 6, 3)},
        ["2015-02-29", "06/17/2016", "2016-6-3", "2016-06-03 24:00:00", "0000-01-01"],
    ),
    TimestampNTZType(): (
        {"2016-06-03T01:02:03.5": datetime(2016, 6, 3, 1, 2, 3, 500_000)},
        ["2016-06-03", "2016-06-03 01:02:03+02:00"],
    ),
}


def evaluate_expression(spark, texts, build_expr):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", build_expr(col("text"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", CASES, ids=str)
def test_parses_valid_text_and_returns_null_for_malformed(spark, data_type, ansi):
    valid_cases, invalid_inputs = CASES[data_type]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    actual = evaluate_expression(
        session, [*valid_cases, *invalid_inputs], lambda text: parse_as(text, data_type)
    )
    assert actual == valid_cases | dict.fromkeys(invalid_inputs)


def test_splits_lines_on_unquoted_commas(spark):
    many_escaped_quotes = '"' + 'a""' * 30_000 + '"'
    expected = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '12" tray,c\\': ['12" tray', "c\\"],
        '"two\nlines",': ["two\nlines", ""],
        many_escaped_quotes: ['a"' * 30_000],
        '"",' * 30_000: [""] * 30_001,
        'a,"open': None,
        '"runs"on,b': None,
        None: None,
    }
    assert evaluate_expression(spark, expected, split_csv_line) == expected
