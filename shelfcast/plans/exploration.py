"""Exploratory data analysis reports for the weekly panel.

Each report processes all states in one job, grouped by ``state_id``, and selects its columns by
data type. Where supported, ``group`` specifies one or more additional grouping columns, or None
to group by state only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfcast.operators import profile
from shelfcast.operators.autocorrelation import autocorrelation
from shelfcast.operators.columns import named, numeric_columns, text_columns
from shelfcast.operators.correlation import correlation_matrix
from shelfcast.operators.decomposition import MULTIPLICATIVE, decompose
from shelfcast.operators.histogram import fixed_width_histogram
from shelfcast.operators.kruskal import kruskal_wallis
from shelfcast.operators.rows import union_all
from shelfcast.plans.stationarity import series_tests, state_and_group_tests
from shelfcast.schemas import validate_columns
from shelfcast.session import run_concurrently
from shelfcast.sources import files, runs
from shelfcast.sources.outputs import write_parquet

STATE, CATEGORY = "state_id", "cat_id"
COLUMN_BIN_WIDTH = 0.4

GroupColumns = str | Sequence[str] | None
ReportBuilder = Callable[[DataFrame], DataFrame]


def numeric_profile(weekly: DataFrame) -> DataFrame:
    """Compute the mean, exact median, range and standard deviation of each numeric column."""
    return profile.numeric_profile(weekly, numeric_columns(weekly), [STATE])


def _count_string_combinations(weekly: DataFrame) -> DataFrame:
    """Pre-aggregate by all string columns, which repeat within a series, to reduce the row count."""
    return weekly.groupBy(*text_columns(weekly)).count()


def distinct_counts(weekly: DataFrame) -> DataFrame:
    """Count the distinct values in each string column."""
    return profile.distinct_counts(
        _count_string_combinations(weekly), text_columns(weekly), [STATE]
    )


def value_counts(weekly: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each string column."""
    return profile.value_counts(
        _count_string_combinations(weekly), text_columns(weekly), [STATE], "count"
    )


def top_categories(weekly: DataFrame) -> DataFrame:
    """Return the top five values of each string column by mean weekly sales."""
    top_df = profile.top_categories(weekly, text_columns(weekly), "sales_sum", [STATE])
    return top_df.withColumnRenamed("mean_value", "weekly_sales_mean")


def sales_differences(weekly: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test of weekly sales by each string column except ``state_id``."""
    factors = [name for name in text_columns(weekly) if name != STATE]
    return kruskal_wallis(weekly, "sales_sum", factors, [STATE])


def _resolve_group_keys(group: GroupColumns) -> list[str]:
    group_columns = [group] if isinstance(group, str) else group or []
    return list(dict.fromkeys([STATE, *group_columns]))


def column_histograms(weekly: DataFrame, group: GroupColumns = CATEGORY) -> DataFrame:
    """Compute a fixed-width histogram of each numeric column."""
    return fixed_width_histogram(
        weekly, numeric_columns(weekly), COLUMN_BIN_WIDTH, _resolve_group_keys(group)
    )


def mean_trend(weekly: DataFrame, group: GroupColumns = CATEGORY) -> DataFrame:
    """Compute the mean of each numeric column over time, with a 95% confidence interval."""
    return profile.mean_trend(
        weekly, numeric_columns(weekly), _resolve_group_keys(group)
    )


def correlations(weekly: DataFrame, group: GroupColumns = CATEGORY) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric columns."""
    return correlation_matrix(
        weekly, numeric_columns(weekly), _resolve_group_keys(group)
    )


def sales_autocorrelation(
    weekly: DataFrame, group: GroupColumns = CATEGORY
) -> DataFrame:
    """Compute the autocorrelation of total weekly sales."""
    return autocorrelation(weekly, _resolve_group_keys(group))


def sales_decomposition(
    weekly: DataFrame,
    group: GroupColumns = CATEGORY,
    period: int = 12,
    model: str = MULTIPLICATIVE,
) -> DataFrame:
    """Decompose total weekly sales into trend, seasonality (``period`` rows) and residual."""
    return decompose(weekly, _resolve_group_keys(group), period, model)


def _grouped_reports(group: GroupColumns) -> dict[str, ReportBuilder]:
    return {
        "histogram_fixed": partial(column_histograms, group=group),
        "mean_trend": partial(mean_trend, group=group),
        "corr_matrix": partial(correlations, group=group),
        "autocorrelation": partial(sales_autocorrelation, group=group),
        "seasonal_decompose": partial(sales_decomposition, group=group),
    }


def available_reports(group: GroupColumns = CATEGORY) -> dict[str, ReportBuilder]:
    """Return the report builders, keyed by output name."""
    return {
        "numeric_profile": numeric_profile,
        "distinct_counts": distinct_counts,
        "value_counts": value_counts,
        "top_categories": top_categories,
        "kruskal_wallis": sales_differences,
        **_grouped_reports(group),
        "adf_by_category": partial(
            state_and_group_tests, groups=_resolve_group_keys(group)[1:]
        ),
    }


def explore_states(
    weekly: DataFrame,
    output: str,
    names: Sequence[str] | None = None,
    group: GroupColumns = CATEGORY,
) -> DataFrame:
    """Write the named reports (default: all) to a timestamped run directory, partitioned by state.

    Returns ``state_id, report, n_rows``, with row counts taken from the written output.
    """
    validate_columns(
        text_columns(weekly), _resolve_group_keys(group), "the text of the weekly panel"
    )
    builders = available_reports(group)
    unknown = [name for name in names or () if name not in builders]
    if unknown:
        raise ValueError(f"unknown reports {unknown}; choose from {list(builders)}")
    selected_builders = {name: builders[name] for name in names or builders}
    report_dfs = _write_reports(
        weekly, selected_builders, runs.new_run_path(output, "exploration")
    )
    labelled_dfs = (
        df.select(STATE, lit(name).alias("report")) for name, df in report_dfs.items()
    )
    return (
        union_all(labelled_dfs).groupBy(STATE, "report").agg(count("*").alias("n_rows"))
    )


def explore_groups(
    weekly: DataFrame, output: str, group: GroupColumns = ("store_id", CATEGORY)
) -> DataFrame:
    """Write the six grouped reports, partitioned by state, and return one summary row per group.

    If a test cannot be computed for a group, its results are null and the job does not fail.
    """
    keys = _resolve_group_keys(group)
    validate_columns(text_columns(weekly), keys, "the text of the weekly panel")
    builders = {**_grouped_reports(group), "adf_test": partial(series_tests, keys=keys)}
    report_dfs = _write_reports(
        weekly, builders, runs.new_run_path(output, "group_exploration")
    )
    return _build_group_summaries(report_dfs, keys)


def _build_group_summaries(
    report_dfs: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Combine each report's metrics into one row per group, using union and aggregate to avoid joins."""

    def summarize(
        report_name: str, condition: str = "true", **aggregations: Column
    ) -> DataFrame:
        return (
            report_dfs[report_name]
            .filter(condition)
            .groupBy(*keys)
            .agg(*named(aggregations))
        )

    sales_filter = "column_name = 'sales_sum'"
    sales_price_filter = "column_a = 'sales_sum' AND column_b = 'sell_price'"
    summary_dfs = [
        summarize("adf_test", n_dates=F.max("n")),
        summarize("histogram_fixed", sales_filter, n_sales_bins=count("*")),
        summarize("mean_trend", sales_filter, peak_mean_sales=F.max("mean_value")),
        summarize(
            "corr_matrix", sales_price_filter, price_correlation=F.max("correlation")
        ),
        summarize("autocorrelation", "lag = 1", acf_1=F.max("acf")),
        summarize(
            "seasonal_decompose",
            decompose_status=F.max("status"),
            seasonal_range=F.max("seasonal") - F.min("seasonal"),
        ),
        report_dfs["adf_test"].select(*keys, "adf_statistic", "pvalue", "stationarity"),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    metric_exprs = {
        name: F.max(name) for name in unioned_df.columns if name not in keys
    }
    return unioned_df.groupBy(*keys).agg(*named(metric_exprs))


def _write_reports(
    weekly: DataFrame, builders: Mapping[str, ReportBuilder], run_path: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return write_parquet(
            builders[name](weekly), files.join(run_path, name), split_by=STATE
        )

    spark = weekly.sparkSession
    report_dfs = run_concurrently(
        spark, [partial(write_report, name) for name in builders], len(builders)
    )
    runs.mark_complete(spark, run_path)
    return dict(zip(builders, report_dfs))
