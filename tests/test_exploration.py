"""Test the exploration job, which writes each report partitioned by state."""

from collections import Counter

import pytest

from shelfcast.plans import exploration
from shelfcast.queries import diagnostics_sql, profiles_sql
from shelfcast.sources import runs
from shelfcast.sources.outputs import get_partition_path
from tests.comparison import assert_tables_equal, run_sql


def read_state_report(spark, output, report, state):
    run_path = runs.find_latest_run(spark, output, "exploration")
    return spark.read.parquet(
        get_partition_path(f"{run_path}/{report}", "state_id", state)
    )


def test_all_reports_are_computed_independently_per_state(odd, output):
    weekly_df = odd.weekly()
    report_names = list(exploration.available_reports())
    counts = {
        row[:2]: row.n_rows
        for row in exploration.explore_states(weekly_df, output).collect()
    }
    assert len(counts) == 11 * weekly_df.select("state_id").distinct().count()
    for name, sql in (
        ("histogram_fixed", profiles_sql.HISTOGRAM_FIXED),
        ("autocorrelation", diagnostics_sql.AUTOCORRELATION),
    ):
        expected_counts = Counter(run_sql(odd.folder, sql)["state_id"].to_pylist())
        assert {
            state: counts[state, name] for state in expected_counts
        } == expected_counts

    full_run_reports = {
        name: read_state_report(odd.spark, output, name, "WI") for name in report_names
    }
    exploration.explore_states(weekly_df.where("state_id = 'WI'"), output)
    for name in report_names:
        assert_tables_equal(
            read_state_report(odd.spark, output, name, "WI"), full_run_reports[name]
        )

    expected_df = (
        weekly_df.where("state_id = 'WI'").groupBy("id").count().toDF("value", "n")
    )
    id_counts_df = full_run_reports["value_counts"].where("column_name = 'id'")
    assert_tables_equal(id_counts_df.select("value", "n"), expected_df)


def test_reports_and_grouping_are_configurable(odd, output):
    exploration.explore_states(
        odd.weekly(), output, ["adf_by_category"], group="dept_id"
    )
    assert (
        "dept_id"
        in read_state_report(odd.spark, output, "adf_by_category", "CA").columns
    )
    ungrouped_df = exploration.explore_states(
        odd.weekly(), output, ["adf_by_category"], group=None
    )
    assert {row.n_rows for row in ungrouped_df.collect()} == {1}
    with pytest.raises(ValueError, match="pie_chart"):
        exploration.explore_states(odd.weekly(), output, ["pie_chart"])


def test_multi_column_groups_are_summarized_independently(odd, output):
    weekly_df = odd.weekly()
    keys = ["state_id", "store_id", "cat_id"]
    summary_df = exploration.explore_groups(weekly_df, output)
    rows_by_key = {row[:3]: row for row in summary_df.collect()}
    groups = weekly_df.toPandas().groupby(keys)
    assert set(rows_by_key) == set(groups.groups)
    for key, group in groups:
        row, totals = rows_by_key[key], group.groupby("date_max").sales_sum.sum()
        assert (row.n_dates, row.n_sales_bins) == (
            len(totals),
            group.sales_sum.nunique(),
        )
        assert row.peak_mean_sales == pytest.approx(
            group.groupby("date_max").sales_sum.mean().max()
        )
        assert (row.seasonal_range is None) == (row.decompose_status != "ok")
        if len(totals) > 20 and group.sales_sum.nunique() > 1:
            centred = (totals - totals.mean()).to_numpy()
            assert row.acf_1 == pytest.approx(
                centred[1:] @ centred[:-1] / (centred @ centred)
            )
            assert row.stationarity == (row.pvalue < 0.05)
        if row.price_correlation is not None:
            assert row.price_correlation == round(
                group.sales_sum.corr(group.sell_price), 3
            )

    single_state_df = exploration.explore_groups(
        weekly_df.where("state_id = 'WI'"), output, keys[::-1]
    )
    assert_tables_equal(
        single_state_df.select(*summary_df.columns), summary_df.where("state_id = 'WI'")
    )
