"""Tests for Bloom filter prefiltering on another table's keys, and the joins that use it."""

import pytest
from pyspark.sql.functions import array, col, lit, nullif, sha2

from shelfcast.operators import key_filter, lookup
from shelfcast.operators.key_filter import prefilter_by_key
from shelfcast.sources.workspace import measure


def ids(df):
    return sorted(row.id for row in df.collect())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_blocks, most_passing", [(1000, 0.01), (20, 0.3), (1, 1)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    key_table = measure(spark.range(0, 40_000, 20))
    candidate_ids, unmatched_ids = map(
        ids, prefilter_by_key(spark.range(40_000), key_table, ["id"])
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(40_000))
    assert all(row_id % 20 for row_id in unmatched_ids)
    assert len(candidate_ids) - 2000 <= most_passing * 38_000


def test_preserves_null_keys_duplicates_and_conflicting_column_names(spark):
    columns = ["a.b", "hash", "block", "carried_0"]
    rows = [(None, "x", 1, 2), (None, "x", 1, 2), (7, None, 3, 4), (8, "y", 5, 6)]
    df = spark.createDataFrame(rows, columns)
    candidate_df, unmatched_df = prefilter_by_key(
        df, measure(df.filter("block < 5")), columns[:2]
    )
    assert candidate_df.columns == unmatched_df.columns == columns
    assert (candidate_df.collect(), unmatched_df.collect()) == (rows[:3], rows[3:])


def test_empty_key_table_yields_no_candidates(spark):
    candidate_df, unmatched_df = prefilter_by_key(
        spark.range(5), measure(spark.range(0)), ["id"]
    )
    assert (ids(candidate_df), ids(unmatched_df)) == ([], [0, 1, 2, 3, 4])


def test_rejects_key_types_that_hash_differently(spark):
    int_key_df = spark.range(5).select(col("id").cast("int"))
    with pytest.raises(TypeError, match="types of id differ"):
        prefilter_by_key(int_key_df, measure(spark.range(5)), ["id"])


def test_avoids_shuffle_and_evaluates_expensive_key_once(spark):
    df = spark.range(100).select(sha2(col("id").cast("string"), 256).alias("key"))
    for result_df in prefilter_by_key(df, measure(df), ["key"]):
        assert "hashpartitioning" not in get_physical_plan(result_df)
        assert get_physical_plan(result_df).count("sha2(") == 1


@pytest.mark.parametrize("max_blocks", [1000, 2, 0])
def test_sparse_lookup_join_matches_lookup_join_at_any_filter_size(
    spark, monkeypatch, max_blocks
):
    join_key = nullif(col("id") % 2000, lit(0)).alias("key")
    facts_df = spark.range(5000).select("id", join_key)
    lookup_table = measure(
        spark.range(0, 2000, 7).select(join_key, array("id").alias("found"))
    )
    expected_df = lookup.lookup_join(facts_df, lookup_table, ["key"])
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    joined_df = lookup.sparse_lookup_join(facts_df, lookup_table, ["key"])
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())
