"""Baseline forecasts and their error metrics, used to benchmark the model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, row_number, sqrt

from shelfcast.functions.metrics import mean_squared_error
from shelfcast.functions.retail import HOLDOUT_START, from_log_scale, split_label
from shelfcast.operators import windows
from shelfcast.operators.columns import summarize_columns, with_logs
from shelfcast.operators.forest import OUTPUT
from shelfcast.operators.prices import filter_priced_rows
from shelfcast.operators.rows import deduplicate_by_series
from shelfcast.plans.features import ROLLING_PERIODS, TARGET, filter_from_cutoff
from shelfcast.plans.training import (
    LAST_SALES,
    ROLLING_MEAN,
    ROLLING_MEDIAN,
    with_sales_unit_forecasts,
)

# Maps each baseline method to the feature column used as its log-scale prediction.
BASELINE_METHODS = {
    "last": LAST_SALES,
    "rolling_avg": ROLLING_MEAN,
    "rolling_median": ROLLING_MEDIAN,
}


def baseline_metrics(weekly: DataFrame, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Compute one-step-ahead errors per method and store, over holdout periods with enough history.

    Periods with no price or with negative net sales are excluded from both scoring and history.
    """
    valid_df = filter_priced_rows(weekly).filter(col("sales_sum") >= 0)
    periods_df = deduplicate_by_series(
        valid_df.select("id", "store_id", "date_max", "sales_sum"), ["id"]
    )
    window = windows.series_window(["id"])
    predictions_df = (
        with_logs(periods_df, ["sales_sum"])
        .withColumn("_earlier", row_number().over(window) - 1)
        .transform(windows.with_lags, [TARGET], window)
        .transform(windows.with_rolling, TARGET, window, ROLLING_PERIODS)
    )
    holdout_df = filter_from_cutoff(predictions_df, cutoff).filter(
        col("_earlier") >= windows.MIN_ROLLING_VALUES
    )

    def build_error_metrics(method: str) -> dict[str, Column]:
        actual = col("sales_sum")
        forecast = from_log_scale(col(BASELINE_METHODS[method]))
        mse = mean_squared_error(actual, forecast)
        bias = avg(actual - forecast)
        return {"n": count("*"), "mean_error": bias, "mse": mse, "rmse": sqrt(mse)}

    return summarize_columns(
        holdout_df,
        list(BASELINE_METHODS),
        ["store_id"],
        build_error_metrics,
        name="method",
    )


def naive_forecast_errors(weekly: DataFrame, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Return ``split`` and ``error`` per priced period, using the previous one as the forecast."""
    periods_df = deduplicate_by_series(
        filter_priced_rows(weekly).select("id", "date_max", "sales_sum"), ["id"]
    )
    return windows.with_diffs(
        periods_df, ["sales_sum"], windows.series_window(["id"])
    ).select(
        split_label(col("date_max"), cutoff).alias("split"),
        col("sales_sum_1_diff").alias("error"),
    )


def lag_forecasts(df: DataFrame) -> DataFrame:
    """Use the lag feature as the forecast for the model's rows, as a baseline for any model report."""
    return with_sales_unit_forecasts(df.withColumn(OUTPUT, col(LAST_SALES)))
