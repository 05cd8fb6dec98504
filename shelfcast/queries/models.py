"""Queries for training, tuning, scoring and evaluating the demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.plans import (
    backtest,
    baselines,
    evaluation,
    features,
    model_selection,
    multi_step,
    state_models,
    stationarity,
    training,
)
from shelfcast.plans.end_to_end import ForecastRun
from shelfcast.plans.model_refresh import ModelRegistry
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path


def _load_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.materialize_training_frame(TableReader(spark, data_dir).weekly())


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics per store for the naive and rolling-window baselines."""
    return baselines.baseline_metrics(TableReader(spark, data_dir).weekly())


def baseline_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of naive (previous-period) forecast residuals for each split."""
    errors_df = baselines.naive_forecast_errors(TableReader(spark, data_dir).weekly())
    return evaluation.error_histogram(errors_df).drop("n_bins", "n_total")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest with default parameters; return its train and test errors."""
    return training.train_forest(
        _load_training_frame(spark, data_dir), new_scratch_path(spark, "forest")
    )


def export_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split and leaf nodes of the saved default random forest."""
    nodes_df = training.export_trees(
        _load_training_frame(spark, data_dir), new_scratch_path(spark, "trees")
    )
    return nodes_df.drop("gain").withColumn("node", nodes_df["node"].cast("int"))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared for 16 hyperparameter combinations on five folds; refit and save the best."""
    scores_df, _ = model_selection.grid_search(
        _load_training_frame(spark, data_dir), new_scratch_path(spark, "grid")
    )
    return scores_df


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the model, write all evaluation reports and return the holdout forecasts."""
    features_df = features.build_feature_rows(TableReader(spark, data_dir).weekly())
    return model_selection.train_and_evaluate(
        features_df, new_scratch_path(spark, "training")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's importance as its share of the total reduction in squared error."""
    model = training.fit_forest(_load_training_frame(spark, data_dir))
    return training.write_importances(
        spark, model, new_scratch_path(spark, "importance")
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score every train and test row."""
    training_df = _load_training_frame(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    model_path = training.save_forest(
        spark, training.fit_forest(training_df), output_dir
    )
    return training.score_saved_model(training_df, model_path, output_dir)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the model's residuals for each split."""
    return evaluation.error_histogram(score_saved_model(spark, data_dir))


def predicted_actual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of predicted and actual weekly sales for each split."""
    return evaluation.predicted_actual_density(score_saved_model(spark, data_dir))


def error_by_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's hold-out errors in stationary and non-stationary series, beside a baseline."""
    training_df = _load_training_frame(spark, data_dir)
    output_dir = new_scratch_path(spark, "errors")
    stationarity_df = stationarity.series_tests(TableReader(spark, data_dir).weekly())
    return evaluation.error_by_stationarity(
        training_df, training.fit_forest(training_df), stationarity_df, output_dir
    )


def hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item-store forecasts and actual sales to every hierarchy level."""
    training_df = _load_training_frame(spark, data_dir)
    output_dir = new_scratch_path(spark, "hierarchy")
    return evaluation.hierarchy_forecast(
        training_df, training.fit_forest(training_df), output_dir
    )


def per_state_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout periods with a separate random forest and rank encoding per state."""
    weekly_df = TableReader(spark, data_dir).weekly()
    return state_models.forecast_per_state(weekly_df, new_scratch_path(spark, "states"))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's errors over a four-week horizon at each of four successive cutoffs."""
    return backtest.rolling_origin_backtest(TableReader(spark, data_dir).weekly())


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all holdout periods from the cutoff, feeding each prediction into later steps."""
    return multi_step.recursive_forecast(TableReader(spark, data_dir).weekly())


def forecast_coming_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full sales history and forecast the future periods that have a price."""
    reader = TableReader(spark, data_dir)
    return multi_step.forecast_coming_weeks(
        reader.wide_sales(),
        reader.calendar(),
        reader.prices(),
        new_scratch_path(spark, "coming"),
    )


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved pre-holdout model with a retrained one and return the promotion decision."""
    weekly_df = TableReader(spark, data_dir).weekly()
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.refresh(features.before(weekly_df, HOLDOUT_START))
    return registry.refresh(weekly_df).drop("candidate")


def raw_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw tables to holdout forecasts in persisted, resumable stages."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "forecast")
    return ForecastRun(
        reader.wide_sales(), reader.calendar(), reader.prices(), output_dir
    ).run()
