"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
import shutil

import pytest
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.plans import features, preparation
from shelfcast.plans.end_to_end import ForecastRun
from shelfcast.queries.catalog import all_queries


@pytest.fixture
def explain(capsys, spark):
    """Yield a function returning a DataFrame's plan, with auto-broadcast off to mimic large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    yield capture_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plan_of(explain, small):
    return lambda name: explain(all_queries()[name](small.spark, small.folder))


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", ["daily_features"])
def test_multi_file_extract_is_not_shuffled(explain, odd, tmp_path, name):
    extract_dir = tmp_path / "sales_wide.parquet"
    extract_dir.mkdir()
    for file_index in range(odd.spark.sparkContext.defaultParallelism):
        shutil.copy(odd.path("sales_wide"), extract_dir / f"{file_index}.parquet")
    shutil.copy(odd.path("retail_calendar"), tmp_path)
    assert count_shuffles(explain(all_queries()[name](odd.spark, str(tmp_path)))) == 0


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("lag_features", "weekly_sales"),
        ("rolling_weekly_features", "weekly_sales"),
        ("price_pct_change", "sell_prices"),
        ("training_frame", "weekly_sales"),
        ("build_features", "weekly_sales"),
        ("leak_free_features", "weekly_sales"),
    ],
)
def test_deduplication_and_windows_share_one_scan_shuffle_and_sort(
    plan_of, written_plans, name, table
):
    plans = [plan_of(name), *(plan for _, plan in written_plans)]
    (plan,) = [plan for plan in plans if f"{table}.parquet" in plan]
    assert count_shuffles(plan) == 1
    assert plan.count("- Sort ") == 1
    assert "partial_collect_set" in plan
    assert "Python" not in plan


def test_price_filter_is_pushed_down_to_scan(explain, small):
    weekly_df = small.weekly()
    plan = explain(
        features.build_feature_rows(
            weekly_df, encodings=features.fit_encodings(weekly_df)
        )
    )
    assert "PushedFilters: [IsNotNull(sell_price)]" in plan
    assert plan.count("BroadcastHashJoin") == len(features.ENCODED_COLUMNS)


def test_single_file_with_many_splits_is_not_repartitioned(explain, small):
    session = small.spark.newSession()
    assert (
        count_shuffles(
            explain(
                repartition_for_parallelism(
                    session.read.parquet(small.path("weekly_sales"))
                )
            )
        )
        == 1
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    assert (
        count_shuffles(
            explain(
                repartition_for_parallelism(
                    session.read.parquet(small.path("weekly_sales"))
                )
            )
        )
        == 0
    )


def test_run_writes_panel_without_intermediate_materialization(
    odd, output, written_plans
):
    ForecastRun(odd.wide_sales(), odd.calendar(), odd.prices(), output).run_stage(
        "panel"
    )
    (path,) = [path for path, plan in written_plans if "sales_sum" in plan]
    assert "/panel_" in path


def test_typical_prices_are_shuffled_once_and_not_materialized(
    explain, small, written_plans
):
    plan = explain(
        preparation.weekly_panel(small.wide_sales(), small.calendar(), small.prices())
    )
    assert len(re.findall(r"Exchange hashpartitioning\(store_id", plan)) == 2
    assert plan.count("sell_prices.parquet") == 1
    assert not any(
        "sell_prices.parquet" in write_plan for _, write_plan in written_plans
    )


def test_logging_row_counts_adds_no_extra_scan(odd, output, logged):
    rows_read = odd.spark.sparkContext.accumulator(0)

    def with_row_counter(df):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    features.build_features(with_row_counter(odd.weekly()), output)
    preparation.enrich_daily_sales(
        with_row_counter(odd.reports()), odd.calendar(), output
    )
    assert rows_read.value == odd.weekly().count() + odd.reports().count()
    assert f"{odd.reports().count()} rows after the calendar match" in logged.text


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<id:string,date_max:date,sales_sum:bigint>" in plan_of(
        "series_decompose_additive"
    )


@pytest.mark.parametrize("name", ["top_categories", "top_selling_weeks"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["stationarity_summary", "differencing_order", "significant_lags"]
)
def test_python_udf_is_evaluated_once_per_series(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    ["kruskal_wallis_revenue", "histogram_fixed", "corr_matrix", "hierarchy_totals"],
)
def test_summary_queries_avoid_cross_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))


@pytest.mark.parametrize(
    "name", ["training_frame", "load_latest_snapshots", "daily_features"]
)
def test_codegen_methods_stay_within_jit_size_limit(small, capsys, name):
    session = small.spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    all_queries()[name](session, small.folder).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
