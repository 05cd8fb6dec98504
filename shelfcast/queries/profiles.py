"""Queries for profiles, distributions, trends and totals of the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import profile, sketches
from shelfcast.operators.bootstrap import bootstrap_mean_band
from shelfcast.operators.columns import text_columns
from shelfcast.operators.histogram import fixed_width_histogram
from shelfcast.plans import event_lift, exploration, sales_patterns, stock_outs
from shelfcast.plans.stationarity import SALES_BIN_WIDTH
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path


def explore_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven exploratory reports for each state and return their row counts."""
    weekly = TableReader(spark, data_dir).weekly()
    return exploration.explore_states(weekly, new_scratch_path(spark, "exploration"))


def explore_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six grouped reports for each store and category and return a summary per group."""
    weekly = TableReader(spark, data_dir).weekly()
    return exploration.explore_groups(weekly, new_scratch_path(spark, "exploration"))


def event_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each named event's daily sales lift relative to nearby non-event days."""
    tables = TableReader(spark, data_dir)
    return event_lift.event_sales_lift(tables.wide_sales(), tables.named_calendar())


def zero_sales_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-sales runs of at least a week for priced items and estimate the lost units."""
    tables = TableReader(spark, data_dir)
    return stock_outs.zero_sales_spells(
        tables.wide_sales(), tables.calendar(), tables.prices()
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, min, max and stddev of weekly numeric columns per state."""
    return exploration.numeric_profile(TableReader(spark, data_dir).weekly())


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each string column in the daily reports."""
    reports = TableReader(spark, data_dir).reports()
    return profile.distinct_counts(reports, text_columns(reports))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in each string column of the daily reports."""
    reports = TableReader(spark, data_dir).reports()
    return profile.value_counts(reports, text_columns(reports))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the wide sales extract, per state."""
    wide_sales = TableReader(spark, data_dir).wide_sales()
    counts = profile.null_counts(wide_sales, wide_sales.columns, by=["state_id"])
    return counts.select("state_id", "column_name", "n_rows", "n_null")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling values of each ID column, per state."""
    return exploration.top_categories(TableReader(spark, data_dir).weekly())


def top_selling_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top and bottom five weekly sales, to detect bulk orders and returns."""
    return sales_patterns.extreme_weeks(TableReader(spark, data_dir).weekly())


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of weekly numeric columns per state and category."""
    return exploration.correlations(TableReader(spark, data_dir).weekly())


def series_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' sales with its price, events and SNAP benefit days."""
    return sales_patterns.series_correlations(TableReader(spark, data_dir).weekly())


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fixed-width histogram of each weekly numeric column per state and category."""
    return exploration.column_histograms(TableReader(spark, data_dir).weekly())


def sales_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly item sales histograms per category, sharing bin edges within each state."""
    weekly = TableReader(spark, data_dir).weekly()
    bins = fixed_width_histogram(
        weekly, ["sales_sum"], SALES_BIN_WIDTH, ["state_id"], ["cat_id"]
    )
    return bins.drop("column_name")


def category_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of total sales per date for each state and category."""
    weekly = TableReader(spark, data_dir).weekly()
    return sales_patterns.category_sales_distribution(
        weekly, new_scratch_path(spark, "distribution")
    )


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by date at each level of the product and location hierarchies."""
    return sales_patterns.hierarchy_totals(TableReader(spark, data_dir).weekly())


def mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly numeric column's mean and 95% CI per state, category and date."""
    return exploration.mean_trend(TableReader(spark, data_dir).weekly())


def mean_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly sales with a bootstrapped 95% CI per state, category and date."""
    weekly = TableReader(spark, data_dir).weekly()
    return bootstrap_mean_band(weekly, "sales_sum", ["state_id", "cat_id", "date_max"])


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of weekly sales and prices per store."""
    weekly = TableReader(spark, data_dir).weekly()
    columns = ["sales_sum", "sales_mean", "sell_price"]
    return sketches.approx_quantiles(weekly, columns, [25, 50, 75, 99], by=["store_id"])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of series, items and stores with sales, per state and period."""
    positive_sales = TableReader(spark, data_dir).weekly().filter(col("sales_sum") > 0)
    columns = ["id", "item_id", "store_id"]
    return sketches.approx_distinct_by_period(
        positive_sales, columns, "date_max", by=["state_id"]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with at least 1% frequency in the reports' string columns, e.g. a large store."""
    reports = TableReader(spark, data_dir).reports()
    return sketches.frequent_values(reports, text_columns(reports))
