"""Queries that update tables incrementally through batch merges and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.functions.retail import HOLDOUT_START, TEST
from shelfcast.plans import (
    feature_refresh,
    features,
    panel_refresh,
    price_refresh,
    training,
)
from shelfcast.sources import files
from shelfcast.sources.outputs import write_parquet
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path
from shelfcast.streaming import forecasting, reports, revenue
from shelfcast.streaming.runner import read_stream


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes to the stored price table and return the result."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "prices")
    return price_refresh.upsert_prices(
        reader.prices(), reader.price_updates(), output_dir
    )


def refresh_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and restated reports into the stored weekly rollup of the wide sales table."""
    reader = TableReader(spark, data_dir)
    return panel_refresh.refresh_weekly_panel(
        reader.wide_sales(),
        reader.reports(),
        reader.calendar(),
        new_scratch_path(spark, "panel"),
    )


def append_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the holdout weeks to a feature table built from earlier weeks; return the new rows."""
    weekly_df = TableReader(spark, data_dir).weekly()
    output_dir = new_scratch_path(spark, "features")
    feature_refresh.append_features(
        features.before(weekly_df, HOLDOUT_START), output_dir
    )
    features_df = feature_refresh.append_features(
        features.filter_from_cutoff(weekly_df, HOLDOUT_START), output_dir
    )
    return features.filter_from_cutoff(features_df, HOLDOUT_START)


def _read_report_stream(reader: TableReader) -> DataFrame:
    return read_stream(reader.spark, reader.path("daily_sales"), schemas.DAILY_REPORTS)


def stream_land_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid, deduplicated reports from the report stream to the landing table."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "landing")
    return reports.land_reports(
        _read_report_stream(reader), reader.calendar(), output_dir
    )


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly rollup incrementally from the report stream."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "rollup")
    return reports.roll_up_reports(
        _read_report_stream(reader), reader.calendar(), output_dir
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues and late reports in the stream, per store and report date."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "health")
    return reports.watch_feed_health(
        _read_report_stream(reader), reader.calendar(), output_dir
    )


def stream_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly units and revenue per store and category from the report and price streams."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "revenue")
    price_stream = read_stream(
        spark, reader.path("price_updates"), schemas.PRICE_UPDATES
    )
    return revenue.total_priced_sales(
        _read_report_stream(reader),
        price_stream,
        reader.prices(),
        reader.calendar(),
        output_dir,
    )


def stream_next_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' next-period forecast features from the weekly sales stream."""
    weekly_stream = read_stream(
        spark, TableReader(spark, data_dir).path("weekly_sales"), schemas.WEEKLY_PANEL
    )
    return forecasting.track_next_period_features(
        weekly_stream, new_scratch_path(spark, "next-period")
    )


def stream_score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of holdout feature rows with a saved model and append the forecasts."""
    output_dir = new_scratch_path(spark, "scoring")
    training_df = training.materialize_training_frame(
        TableReader(spark, data_dir).weekly()
    )
    model_path = training.save_forest(
        spark, training.fit_forest(training_df), output_dir
    )
    feed_path = files.join(output_dir, "feature_feed")
    write_parquet(training.filter_split(training_df, TEST), feed_path)
    feature_stream = read_stream(spark, feed_path, training.TRAINING_FRAME_SCHEMA)
    return forecasting.score_forecasts(feature_stream, model_path, output_dir)
