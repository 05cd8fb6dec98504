"""Queries that run individual pipeline steps on a full table, for inspecting them in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bround, col, desc, lit

from shelfcast.functions.retail import HOLDOUT_START, TEST, from_log_scale, split_label
from shelfcast.functions.statistics import stationarity_label
from shelfcast.operators import columns, prices, windows
from shelfcast.operators.encoding import Encodings
from shelfcast.operators.histogram import auto_histogram, density_grid
from shelfcast.operators.rollup import aggregate_series
from shelfcast.operators.rows import deduplicate_by_series, union_all
from shelfcast.plans import (
    baselines,
    evaluation,
    features,
    preparation,
    stationarity,
    training,
)
from shelfcast.plans.features import ROW_KEY
from shelfcast.schemas import (
    SNAP_SUM_COLUMNS,
    PRICE_JOIN_KEYS,
    SERIES_KEYS,
    STATES,
    get_id_columns,
)
from shelfcast.sources import runs
from shelfcast.sources.outputs import read_latest_snapshot, write_csv, write_parquet
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path


def _load_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir).weekly()


def price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price table to a timestamped CSV snapshot and read it back."""
    prices_df = TableReader(spark, data_dir).prices()
    snapshot_dir = new_scratch_path(spark, "snapshots")
    write_csv(prices_df, runs.new_run_path(snapshot_dir, "prices"))
    return read_latest_snapshot(spark, snapshot_dir, "prices", prices_df.schema)


def stored_benefit_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SNAP states' weekly rows to Parquet, partitioned by state, and read them back."""
    snap_states_df = _load_weekly(spark, data_dir).filter(col("state_id").isin(*STATES))
    return write_parquet(
        snap_states_df, new_scratch_path(spark, "states"), split_by="state_id"
    )


def saved_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rank encodings on the training periods, save them as JSON and read them back."""
    train_df = features.before(_load_weekly(spark, data_dir), HOLDOUT_START)
    return features.load_or_fit_encodings(
        train_df, new_scratch_path(spark, "ranks")
    ).table


def saved_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then return its holdout forecasts."""
    training_df = training.materialize_training_frame(_load_weekly(spark, data_dir))
    model_dir = new_scratch_path(spark, "model")
    model_path = training.save_forest(
        spark, training.fit_forest(training_df), model_dir
    )
    return training.score_saved_model(
        training.filter_split(training_df, TEST), model_path, model_dir
    )


def ids_and_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the weekly table's ID columns by name and its numeric columns by type."""
    weekly = _load_weekly(spark, data_dir)
    return weekly.select(
        *get_id_columns(weekly.columns), *columns.numeric_columns(weekly)
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by category and date."""
    return aggregate_series(_load_weekly(spark, data_dir), ["cat_id"])


def chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the weekly rows for charting by dropping unused columns and applying display names."""
    display_names = {"cat_id": "category", "date_max": "date", "sales_sum": "sales"}
    return (
        _load_weekly(spark, data_dir)
        .drop("id", *SNAP_SUM_COLUMNS.values())
        .withColumnsRenamed(display_names)
    )


def reports_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily report to its calendar attributes."""
    tables = TableReader(spark, data_dir)
    return preparation.with_calendar(tables.reports(), tables.calendar())


def report_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its day's event types encoded as 0/1 flags."""
    enriched = reports_with_calendar(spark, data_dir)
    return enriched.select("report_id", "d", "sales", "event_type_1", "event_type_2")


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its date parsed from the calendar's date string."""
    return reports_with_calendar(spark, data_dir).select("report_id", "d", "date")


def priced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly prices to the distinct reports with non-null store, item and week join keys."""
    valid_reports = reports_with_calendar(spark, data_dir).dropna(
        subset=PRICE_JOIN_KEYS
    )
    sales = valid_reports.select("report_id", *PRICE_JOIN_KEYS, "sales")
    return prices.join_prices(sales.distinct(), TableReader(spark, data_dir).prices())


def filled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the reports with ``"None"`` for strings and 0 for sales."""
    return (
        TableReader(spark, data_dir)
        .reports()
        .drop("reported_at")
        .fillna("None")
        .fillna(0)
    )


def own_benefit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly row with the SNAP day counts of other states set to 0."""
    masked = columns.mask_by_state(_load_weekly(spark, data_dir), SNAP_SUM_COLUMNS)
    return masked.select(*ROW_KEY, "state_id", *SNAP_SUM_COLUMNS.values())


def priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rows that have a price, meaning the item was available for sale."""
    return prices.filter_priced_rows(_load_weekly(spark, data_dir)).withColumn(
        "sold", lit(1)
    )


def complete_weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop weekly rows with a missing value in any column."""
    return _load_weekly(spark, data_dir).dropna()


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each weekly row as train or test, using the holdout start date as the cutoff."""
    split = split_label(col("date_max")).alias("split")
    return _load_weekly(spark, data_dir).select(*ROW_KEY, "sales_sum", split)


def log_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the four sales statistics of each weekly row."""
    sales = _load_weekly(spark, data_dir).select(*ROW_KEY, *features.LOG_COLUMNS)
    return columns.with_logs(sales, features.LOG_COLUMNS).drop(*features.LOG_COLUMNS)


def typical_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean log sales and back-transform it to units."""
    typical_sales_col = from_log_scale(avg(features.TARGET)).alias("typical_sales")
    return log_sales(spark, data_dir).groupBy("id").agg(typical_sales_col)


def rounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each weekly row's mean daily sales to three decimal places, half to even."""
    rounded_mean = bround("sales_mean", 3).alias("sales_mean")
    return _load_weekly(spark, data_dir).select(*ROW_KEY, rounded_mean)


def best_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five weekly rows by sales across all stores."""
    sales = _load_weekly(spark, data_dir).select(*ROW_KEY, "sales_sum")
    return sales.orderBy(desc("sales_sum"), "date_max", "id").limit(5)


def all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the weekly table with the rollup of the wide extract, which covers different items."""
    tables = TableReader(spark, data_dir)
    rollup = preparation.weekly_rollup(tables.wide_sales(), tables.calendar())
    return union_all([tables.weekly().drop("sell_price"), rollup])


def panel_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' period-over-period price change, forward-filling missing prices."""
    periods = deduplicate_by_series(
        _load_weekly(spark, data_dir).select(*ROW_KEY, "sell_price"), ["id"]
    )
    return windows.with_pct_change(periods, "sell_price", windows.series_window(["id"]))


def _build_same_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_history_features(
        features.get_priced_periods(_load_weekly(spark, data_dir))
    )


def same_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean log sales over the previous four priced periods in the same calendar month."""
    return _build_same_month_history(spark, data_dir).select(
        *ROW_KEY, training.ROLLING_MEAN
    )


def same_month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median log sales over the previous four priced periods in the same calendar month."""
    return _build_same_month_history(spark, data_dir).select(
        *ROW_KEY, training.ROLLING_MEDIAN
    )


def encoded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-encode the categorical ID columns of each weekly row by total units sold."""
    weekly = _load_weekly(spark, data_dir)
    encodings = Encodings.fit(weekly, features.ENCODED_COLUMNS, "sales_sum", "sum")
    return encodings.apply(
        weekly.select(*ROW_KEY, *features.ENCODED_COLUMNS), features.ENCODED_COLUMNS
    )


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' p-value, with its stationarity flag and label at 5% significance."""
    test_results = stationarity.series_tests(_load_weekly(spark, data_dir))
    label = stationarity_label(col("stationarity")).alias("label")
    return test_results.select(*SERIES_KEYS, "pvalue", "stationarity", label)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly row with the stationarity flag and label of its series."""
    weekly = _load_weekly(spark, data_dir)
    labelled = stationarity.with_stationarity_labels(
        weekly, stationarity.series_tests(weekly)
    )
    return labelled.select(*ROW_KEY, "sales_sum", "stationarity", "label")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per state with automatic binning."""
    return auto_histogram(_load_weekly(spark, data_dir), "sell_price", by=["state_id"])


def price_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of price and weekly sales per state."""
    axes = {"price": "sell_price", "sales": "sales_sum"}
    return density_grid(_load_weekly(spark, data_dir), axes, by=["state_id"])


def _build_lag_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = training.filter_complete_rows(
        features.build_feature_rows(_load_weekly(spark, data_dir))
    )
    return baselines.lag_forecasts(training_df)


def lag_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag baseline's residual for each row of the training frame."""
    return _build_lag_forecasts(spark, data_dir).select(
        *ROW_KEY, "split", *training.FORECAST_COLUMNS
    )


def lag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag baseline's error metrics for each split of the training frame."""
    metrics = training.error_metrics(_build_lag_forecasts(spark, data_dir), ["split"])
    return metrics.select("split", "n_rows", "mse", "rmse", "r2_log")


def lag_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag baseline's holdout forecasts with their feature columns."""
    return evaluation.forecast_report(_build_lag_forecasts(spark, data_dir))
