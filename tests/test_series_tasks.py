"""Check that feature rows are repartitioned by row count so each task can sort in memory."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators.prices import filter_priced_rows
from shelfcast.operators.rows import deduplicate_by_series
from shelfcast.sources.workspace import materialize
from tests.comparison import assert_tables_equal
from tests.test_queries_match_sql import assert_query_matches_sql


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
def test_partition_size_stays_bounded_as_input_grows(spark, deal_out, n_rows):
    columns = ["nullif(id DIV 10, 0) AS key", "nullif(id % 9, 0) AS day"]
    df = materialize(spark.range(n_rows, numPartitions=1).selectExpr(*columns))
    deal_out(2_000)
    deduped_df = deduplicate_by_series(df, ["key"])
    assert (
        max(n for _, n in deduped_df.groupBy(spark_partition_id()).count().collect())
        < 3_000
    )
    assert_tables_equal(deduped_df, df.distinct())


def test_skewed_duplicates_are_removed_before_shuffle(spark, deal_out, capsys):
    df = materialize(
        spark.range(9_000).selectExpr("greatest(id, 3000) AS key", "1 AS day")
    )
    deal_out(2_000)
    deduped_df = deduplicate_by_series(df, ["key"])
    deduped_df.explain()
    assert "partial_collect_set" in capsys.readouterr().out.partition("Exchange")[2]
    assert_tables_equal(deduped_df, df.distinct())


@pytest.mark.parametrize("name", ["leak_free_features", "build_features"])
def test_repartitioned_features_match_reference_sql(
    odd, deal_out, written_plans, logged, name
):
    n_rows = odd.weekly().count()
    n_priced = filter_priced_rows(odd.weekly()).count()
    deal_out(n_priced - 1)
    assert_query_matches_sql(odd, name)
    (plan,) = [plan for _, plan in written_plans if "weekly_sales.parquet" in plan]
    assert "REPARTITION_BY_NUM" in plan
    assert plan.count("- Exchange ") == plan.count("- Sort ") == 1
    assert f"{n_rows} rows before the price filter, {n_priced} after it" in logged.text
