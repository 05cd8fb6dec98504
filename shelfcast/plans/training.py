"""Train the demand model on the feature table and score rows with it.

The model is trained on log sales; errors are reported in units sold.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, sqrt, var_pop
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from shelfcast.functions.arrays import any_null
from shelfcast.functions.metrics import mean_squared_error, r_squared
from shelfcast.functions.retail import TRAIN, from_log_scale
from shelfcast.operators.forest import OUTPUT, Forest, ForestSettings, read_nodes
from shelfcast.plans.features import (
    ENCODED_COLUMNS,
    FEATURE_TABLE_SCHEMA,
    ROW_KEY,
    TARGET,
    fit_encodings_from_history,
    get_priced_periods,
    with_history_features,
    with_encodings_and_split,
)
from shelfcast.schemas import required
from shelfcast.sources import runs
from shelfcast.sources.outputs import (
    create_single_partition_df,
    write_csv,
    write_parquet,
)
from shelfcast.sources.workspace import materialize

log = logging.getLogger(__name__)

COMPLETE_FLAG = "complete"
ACTUALS = "sales_sum"
LAST_SALES = "sales_sum_log_1_lag"
ROLLING_MEAN = "rolling_avg_sales_sum_log_4"
ROLLING_MEDIAN = "rolling_median_sales_sum_log_4"
DAILY_LAGS = ("sales_min_log_1_lag", "sales_mean_log_1_lag", "sales_max_log_1_lag")

FEATURES = (
    *("item_id", "dept_id", "cat_id", "store_id"),
    *("snap_ca_sum", "event_sum", "sell_price_pct_change"),
    *(LAST_SALES, "month", ROLLING_MEAN, ROLLING_MEDIAN),
    *DAILY_LAGS,
)

# Sampling is keyed on row date and values, so the model is the same with or without id columns.
BOOTSTRAP_KEY = ("date_max",)

TRAINING_FRAME_SCHEMA = StructType(
    [
        FEATURE_TABLE_SCHEMA[name]
        for name in (*ROW_KEY, "split", *FEATURES, TARGET, ACTUALS)
    ]
)

FORECAST_COLUMNS = ("actuals", "predictions", "error")
ERROR_COLUMNS = ("baseline_mse", "mse", "rmse", "r2_log")

IMPORTANCES_SCHEMA = StructType(
    required(StringType(), "feature")
    + required(DoubleType(), "impurity_score")
    + required(IntegerType(), "position")
)


def with_complete_flag(features: DataFrame) -> DataFrame:
    """Add a ``complete`` flag that is true for rows with no nulls.

    Persisting the flag saves later passes from scanning every column to check for nulls.
    """
    if COMPLETE_FLAG in features.columns:
        return features
    nullable_columns = [field.name for field in FEATURE_TABLE_SCHEMA if field.nullable]
    return features.withColumn(COMPLETE_FLAG, ~any_null(nullable_columns))


def select_model_columns(
    features: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop the feature columns that model jobs do not read, before or after rank encoding."""
    unused_columns = set(FEATURE_TABLE_SCHEMA.names) - {
        *TRAINING_FRAME_SCHEMA.names,
        "state_id",
        *extra_columns,
    }
    return with_complete_flag(features).drop(*unused_columns)


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Apply ``select_model_columns`` and keep the rank-encoded rows that have no nulls."""
    return (
        select_model_columns(features)
        .filter(col(COMPLETE_FLAG) & ~any_null(ENCODED_COLUMNS))
        .drop(COMPLETE_FLAG)
    )


def materialize_training_frame(weekly: DataFrame) -> DataFrame:
    """Return a weekly panel's complete feature rows, materializing history features for reuse."""
    history_df = materialize(
        select_model_columns(with_history_features(get_priced_periods(weekly)))
    )
    return filter_complete_rows(
        with_encodings_and_split(history_df, fit_encodings_from_history(history_df))
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, ``train`` or ``test``."""
    return df.filter(col("split") == split)


def fit_forest(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
) -> Forest:
    """Fit a forest on the train split of the ``filter_complete_rows`` output.

    Raises ``EmptyTrainingSetError`` if there are no training rows.
    """
    return Forest.fit(
        filter_split(df, TRAIN), features, TARGET, BOOTSTRAP_KEY, settings
    )


def save_forest(spark: SparkSession, forest: Forest, output: str) -> str:
    """Save a forest to a timestamped run path and return that path."""
    path = runs.new_run_path(output, "model")
    forest.save(spark, path)
    log.info("saved the model to %s", path)
    return path


def with_sales_unit_forecasts(scored_df: DataFrame) -> DataFrame:
    """Add ``actuals``, ``predictions`` and their difference, ``error``, in units sold."""
    actuals = col(ACTUALS).cast("double")
    predictions = from_log_scale(col(OUTPUT))
    return scored_df.withColumns(
        {"actuals": actuals, "predictions": predictions, "error": actuals - predictions}
    )


def with_forecasts(df: DataFrame, forest: Forest | None) -> DataFrame:
    """Add the model output and ``FORECAST_COLUMNS``; predictions are null if ``forest`` is None."""
    if forest is None:
        return with_sales_unit_forecasts(
            df.withColumn(OUTPUT, lit(None).cast("double"))
        )
    return with_sales_unit_forecasts(forest.predict(df))


def error_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for ``with_forecasts`` output and a naive last-period baseline."""
    actuals = col("actuals")
    mse = mean_squared_error(actuals, col("predictions"))
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(actuals).alias("mean_actual"),
        var_pop(actuals).alias("actual_variance"),
        mean_squared_error(actuals, from_log_scale(col(LAST_SALES))).alias(
            "baseline_mse"
        ),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r_squared(col(TARGET), col(OUTPUT)).alias("r2_log"),
    )


def train_forest(
    df: DataFrame, output: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and save a forest, and return its error metrics per split."""
    forest = fit_forest(df, settings)
    save_forest(df.sparkSession, forest, output)
    metrics_df = error_metrics(with_forecasts(df, forest), ["split"])
    return metrics_df.select(
        "split", "n_rows", "actual_variance", "mse", "rmse", "r2_log"
    )


def export_trees(
    df: DataFrame, output: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and save a forest, and return the saved table of split and leaf nodes.

    Node 1 is the root of each tree. Node k has children 2k, for feature values at or below the
    threshold, and 2k + 1. A row's log-scale forecast is the mean value of the leaves it reaches.
    """
    spark = df.sparkSession
    return read_nodes(spark, save_forest(spark, fit_forest(df, settings), output))


def score_saved_model(features: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score rows with a saved model, without retraining, and write the results."""
    forest = Forest.load(features.sparkSession, model_path)
    scored_df = with_forecasts(features, forest).select(
        *ROW_KEY, "split", *FORECAST_COLUMNS
    )
    return write_parquet(scored_df, runs.new_run_path(output, "scored"))


def write_importances(spark: SparkSession, forest: Forest, output: str) -> DataFrame:
    """Write feature importances in descending order to a single CSV file."""
    sorted_importances = sorted(
        forest.importances().items(), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [
        (*entry, position) for position, entry in enumerate(sorted_importances, start=1)
    ]
    path = runs.new_run_path(output, "feature_importance")
    return write_csv(create_single_partition_df(spark, rows, IMPORTANCES_SCHEMA), path)
