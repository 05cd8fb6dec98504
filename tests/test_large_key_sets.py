"""Tests that key sets too large to broadcast do not cause a full-table shuffle."""

import pytest
from pyspark.sql.types import StructType

from shelfcast.operators import lookup
from shelfcast.sources.stored_table import KeyedTable
from tests.comparison import collect_column
from tests.test_queries_match_sql import assert_query_matches_sql


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def joined_rows(spark, monkeypatch):
    """Record the left-side row count of each subsequent semi-join or anti-join."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_join = dataframe_cls.join

    def spy_join(left, right, on, how):
        if how in ("left_semi", "left_anti"):
            row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    return row_counts


def test_only_candidate_rows_reach_semi_join(spark, joined_rows):
    matched_df = lookup.semi_join_keys(
        spark.range(9_000), lookup.build_key_set(spark.range(90), ["id"])
    )
    assert collect_column(matched_df, "id") == list(range(90))
    assert max(joined_rows) < 200


def test_semi_join_matches_keys_of_narrower_type(spark):
    key_set = lookup.build_key_set(spark.range(3).selectExpr("int(id) AS id"), ["id"])
    assert collect_column(lookup.semi_join_keys(spark.range(900), key_set), "id") == [
        0,
        1,
        2,
    ]


def test_unchanged_rows_bypass_join_with_upserted_keys(spark, output, joined_rows):
    table = KeyedTable(
        spark, output, StructType.fromDDL("id long, version int"), ["id"]
    )
    table.upsert(spark.range(9_000).selectExpr("id", "1 AS version"))
    table.upsert(spark.range(90).selectExpr("id", "2 AS version"))
    assert collect_column(table.read(), "version", "id") == [2] * 90 + [1] * 8_910
    assert max(joined_rows) < 200


def test_panel_refresh_matches_full_rebuild(odd):
    assert_query_matches_sql(odd, "refresh_weekly_panel")
