"""Tests for large-table code paths, triggered on small data by lowering the size thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfcast.operators import lookup, ranking, rows
from tests.comparison import collect_rows, collect_column
from tests.made_up import frame


@pytest.fixture
def large(monkeypatch, spark):
    """Disable single-task code paths, broadcast lookups and partition coalescing."""
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(lookup, "MAX_SALTED_KEYS", 3)
    monkeypatch.setattr(rows, "COPIES_PER_PIECE", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("large")


def generate_skewed_rows():
    rng = random.Random(1)
    groups = rng.choices(["hot", "cold", None], [8, 1, 1], k=300)
    values = [rng.choice([None, 0, 0, 0, rng.randint(-40, 40)]) for _ in groups]
    return list(zip(range(300), groups, values))


@pytest.fixture
def skewed(spark):
    return frame(spark, "i int, g string, x int", generate_skewed_rows())


def test_row_numbers_follow_sort_order_within_each_group(skewed, any_size):
    numbered_df = ranking.with_row_number(skewed, ["g"], [desc("i")])
    expected = [
        sum(j >= i and h == g for j, h, _ in generate_skewed_rows())
        for i, g, _ in generate_skewed_rows()
    ]
    assert collect_column(numbered_df, "position", "i") == expected


def test_rank_gives_ties_lowest_rank_and_ignores_nulls(skewed, any_size):
    data = generate_skewed_rows()
    expected = [
        (
            None
            if x is None
            else 1 + sum(h == g and y is not None and y < x for _, h, y in data)
        )
        for _, g, x in data
    ]
    assert (
        collect_column(ranking.with_rank(skewed, ["g"], "x"), "rank", "i") == expected
    )


def test_quantiles_match_numpy_interpolation(skewed, any_size):
    probabilities = [0.0, 0.03, 0.5, 0.93, 1.0]
    counts_df = skewed.dropna(subset="x").groupBy("x").count()
    totals_df = ranking.with_running_total(counts_df, [], ["x"], col("count"))
    quantiles = totals_df.agg(
        *[ranking.exact_quantile("x", probability) for probability in probabilities]
    ).first()
    values = [x for *_, x in generate_skewed_rows() if x is not None]
    assert list(quantiles) == pytest.approx(np.quantile(values, probabilities))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_does_not_drop_or_duplicate_fact_rows(spark, skewed, any_size, how):
    names_by_key = {0: "zero", None: "missing", 7: "seven", 999: "unused"}
    lookup_df = frame(spark, "x int, name string", names_by_key.items())
    joined_df = lookup.lookup_join(skewed, lookup_df, ["x"], how)
    expected = [(*row, names_by_key.get(row[2])) for row in generate_skewed_rows()]
    assert collect_rows(joined_df, "i") == [
        row for row in expected if how == "left" or row[3]
    ]


def test_salting_spreads_hot_key_across_partitions(spark, skewed, large):
    joined_df = lookup.lookup_join(
        skewed, frame(spark, "x int, name string", [(0, "zero")]), ["x"]
    )
    partition_assignments = joined_df.select(
        "name", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in partition_assignments if row.name == "zero"}) > 1


def test_repeat_rows_spreads_large_counts_across_partitions(spark, large):
    counts_df = frame(
        spark, "name string, n long", [("hot", 103), ("four", 4), ("one", 1)]
    )
    repeated_rows = (
        rows.repeat_rows(counts_df, "n").select("name", spark_partition_id()).collect()
    )
    assert Counter(name for name, _ in repeated_rows) == {
        "hot": 103,
        "four": 4,
        "one": 1,
    }
    assert (
        len({partition_id for name, partition_id in repeated_rows if name == "hot"}) > 1
    )


def test_sort_spreads_duplicates_across_partitions_with_contiguous_index(skewed, large):
    indexed_df = ranking.sort_with_index(
        skewed.repartition(4, "i").select("x").dropna(), ["x"]
    )
    indexed_rows = indexed_df.withColumn("task", spark_partition_id()).collect()
    values = sorted(x for *_, x in generate_skewed_rows() if x is not None)
    assert [(row.row_index, row.x) for row in indexed_rows] == list(enumerate(values))
    assert len({row.task for row in indexed_rows if row.x == 0}) > 1
