"""Statistical tests and time-series diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.decomposition import ADDITIVE, decompose
from shelfcast.plans import exploration, sales_patterns, stationarity
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether weekly sales differ across series, items, departments, categories and stores."""
    return exploration.sales_differences(TableReader(spark, data_dir).weekly())


def kruskal_wallis_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether weekly revenue differs across states, categories, departments and stores."""
    return sales_patterns.revenue_differences(TableReader(spark, data_dir).weekly())


def kruskal_calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each item's daily sales differ by weekday, on event days and on SNAP days."""
    reader = TableReader(spark, data_dir)
    return sales_patterns.calendar_effects(reader.wide_sales(), reader.calendar())


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of total weekly sales per state and category."""
    return exploration.sales_autocorrelation(TableReader(spark, data_dir).weekly())


def significant_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series with significant autocorrelation per department and lag."""
    return sales_patterns.significant_lags(TableReader(spark, data_dir).weekly())


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiplicative decomposition of total weekly sales per state and category."""
    return exploration.sales_decomposition(TableReader(spark, data_dir).weekly())


def series_decompose_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive decomposition of each item-store series, including zeros and returns."""
    return decompose(TableReader(spark, data_dir).weekly(), ["id"], model=ADDITIVE)


def store_weekday_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily store sales into trend, weekday seasonality and residual to reveal outages."""
    return sales_patterns.decompose_store_daily_sales(
        TableReader(spark, data_dir).wide_sales()
    )


def unusual_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a store's sales are outliers given its trend and weekday seasonality."""
    return sales_patterns.detect_store_day_outliers(
        TableReader(spark, data_dir).wide_sales()
    )


def adf_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the stationarity of total weekly sales per state and per category within each state."""
    return stationarity.state_and_group_tests(TableReader(spark, data_dir).weekly())


def adf_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the stationarity of each store's total weekly sales."""
    return stationarity.series_tests(
        TableReader(spark, data_dir).weekly(), ["store_id"]
    )


def stationarity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on every item-store series and save the results."""
    weekly = TableReader(spark, data_dir).weekly()
    return stationarity.save_series_tests(
        weekly, new_scratch_path(spark, "stationarity")
    )


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of weekly sales in stationary and in non-stationary series."""
    weekly = TableReader(spark, data_dir).weekly()
    return stationarity.stationarity_report(
        weekly, new_scratch_path(spark, "stationarity")
    )


def stationarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers of stationary and non-stationary series in each state."""
    return stationarity.label_counts(_run_series_tests(spark, data_dir))


def stationarity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the p-values and test statistics across all series."""
    return stationarity.result_histograms(_run_series_tests(spark, data_dir))


def stationarity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of the p-values and test statistics across all series."""
    return stationarity.result_density(_run_series_tests(spark, data_dir))


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differencing order each series needs to pass the stationarity test."""
    return stationarity.differencing_order(TableReader(spark, data_dir).weekly())


def differenced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' weekly sales, differenced to the order needed for stationarity."""
    return stationarity.differenced_sales(TableReader(spark, data_dir).weekly())


def _run_series_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity.series_tests(TableReader(spark, data_dir).weekly())
