"""Queries for time-series features, categorical encodings and model training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.retail import HOLDOUT_START, TRAIN
from shelfcast.operators import windows
from shelfcast.operators.correlation import correlation_matrix
from shelfcast.operators.encoding import AGGREGATES, rank_categories
from shelfcast.operators.rows import deduplicate_by_series
from shelfcast.operators.wide import build_daily_features
from shelfcast.plans import features, training
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path


def _periods(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    weekly_df = TableReader(spark, data_dir).weekly()
    return deduplicate_by_series(weekly_df.select(*features.ROW_KEY, *columns), ["id"])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and price lags and a one-period sales lead for each series."""
    columns = ["sales_sum", "sales_mean", "sell_price"]
    window = windows.series_window(["id"])
    return (
        _periods(spark, data_dir, *columns)
        .transform(windows.with_lags, columns, window)
        .transform(windows.with_lags, ["sales_sum"], window, offset=4)
        .transform(windows.with_lags, ["sales_sum"], window, offset=-1)
        .drop(*columns)
    )


def diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first differences of sales and price, and the 12-period difference of sales."""
    columns = ["sales_sum", "sales_mean", "sell_price"]
    window = windows.series_window(["id"])
    return (
        _periods(spark, data_dir, *columns)
        .transform(windows.with_diffs, columns, window)
        .transform(windows.with_diffs, ["sales_sum"], window, offset=12)
        .drop(*columns)
    )


def rolling_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means and medians of sales, excluding the current period."""
    columns = ["sales_sum", "sales_mean"]
    window = windows.series_window(["id"])
    return (
        _periods(spark, data_dir, *columns)
        .transform(windows.with_rolling, "sales_sum", window, size=4)
        .transform(windows.with_rolling, "sales_mean", window, size=12)
        .drop(*columns)
    )


def price_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week percent change in price, forward-filling null prices."""
    series_keys = ["store_id", "item_id"]
    prices_df = deduplicate_by_series(
        TableReader(spark, data_dir).prices(), series_keys
    )
    return (
        windows.with_pct_change(
            prices_df, "sell_price", windows.series_window(series_keys, ["wm_yr_wk"])
        )
        .withColumnRenamed("sell_price_filled", "filled_price")
        .drop("sell_price")
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log, 7-day lag and 28-day rolling features from the wide sales table."""
    return build_daily_features(TableReader(spark, data_dir).wide_sales())


def rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, departments, categories and stores by each of four sales aggregates."""
    weekly_df = TableReader(spark, data_dir).weekly()
    return rank_categories(
        weekly_df, features.ENCODED_COLUMNS, "sales_sum", list(AGGREGATES)
    )


def apply_saved_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the holdout periods with saved rank encodings fitted on the training periods."""
    return features.encode_holdout(
        TableReader(spark, data_dir).weekly(), new_scratch_path(spark, "ranks")
    )


def encoding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the rank encodings of the training and holdout periods."""
    weekly_df = TableReader(spark, data_dir).weekly()
    return features.encoding_drift(
        saved=features.fit_encodings(features.before(weekly_df, HOLDOUT_START)),
        recent=features.fit_encodings(
            features.filter_from_cutoff(weekly_df, HOLDOUT_START)
        ),
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and test feature tables, with windows partitioned by calendar month."""
    weekly_df = TableReader(spark, data_dir).weekly()
    return features.build_features(weekly_df, new_scratch_path(spark, "features"))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature tables with windows over consecutive periods and train-only rank encodings."""
    weekly_df = TableReader(spark, data_dir).weekly()
    return features.build_features(
        weekly_df, new_scratch_path(spark, "features"), leak_free=True
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 model features, the target and the actual sales for rows without nulls."""
    features_df = features.build_feature_rows(TableReader(spark, data_dir).weekly())
    return training.filter_complete_rows(features_df).select(
        *training.TRAINING_FRAME_SCHEMA.names
    )


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each feature column and the complete rows, per split."""
    return features.feature_null_counts(
        features.build_feature_rows(TableReader(spark, data_dir).weekly())
    )


def feature_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the model features and target on the train split."""
    train_df = training.filter_split(training_frame(spark, data_dir), TRAIN)
    return correlation_matrix(train_df, [*training.FEATURES, features.TARGET])
