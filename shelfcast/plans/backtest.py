"""Rolling-origin backtesting: retrain the model at each cutoff and evaluate it on later periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfcast.functions.retail import HOLDOUT_START, TEST, TRAIN
from shelfcast.operators.encoding import Encodings
from shelfcast.operators.forest import ForestSettings
from shelfcast.operators.rows import union_all
from shelfcast.plans import features, training
from shelfcast.session import run_concurrently
from shelfcast.sources.workspace import materialize

HORIZON = timedelta(days=28)
CUTOFFS = tuple(HOLDOUT_START - n_horizons * HORIZON for n_horizons in (3, 2, 1, 0))

# Each trial caches its training rows. A second trial uses the idle time between the first's passes.
TRIALS_AT_ONCE = 2


def materialize_history_features(weekly: DataFrame) -> DataFrame:
    """Materialize unencoded features over consecutive periods; they are valid for any cutoff."""
    history = features.with_history_features(
        features.get_priced_periods(weekly), features.CONSECUTIVE_KEYS
    )
    return materialize(training.select_model_columns(history))


def fit_encodings_as_of(history: DataFrame, cutoff: date) -> Encodings:
    """Fit the rank encodings using only data from before ``cutoff``."""
    return features.fit_encodings_from_history(features.before(history, cutoff))


def rolling_origin_backtest(
    weekly: DataFrame,
    cutoffs: Sequence[date] = CUTOFFS,
    horizon: timedelta = HORIZON,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return one row of error metrics per cutoff, evaluated over the following ``horizon``.

    The encodings and forest are fitted on data before each cutoff. Metrics are null for a cutoff
    with no training rows or no test rows.
    """
    history = materialize_history_features(
        features.before(weekly, max(cutoffs) + horizon)
    )
    trials = [partial(_trial, history, cutoff, horizon, settings) for cutoff in cutoffs]
    return union_all(run_concurrently(weekly.sparkSession, trials, TRIALS_AT_ONCE))


def _trial(
    history: DataFrame, cutoff: date, horizon: timedelta, settings: ForestSettings
) -> DataFrame:
    trial_df = features.before(history, cutoff + horizon)
    encoded_df = features.with_encodings_and_split(
        trial_df, fit_encodings_as_of(history, cutoff), cutoff
    )
    complete_df = training.filter_complete_rows(encoded_df)
    n_train = training.filter_split(complete_df, TRAIN).count()
    forest = training.fit_forest(complete_df, settings) if n_train else None
    scored_df = training.with_forecasts(
        training.filter_split(complete_df, TEST), forest
    )
    return training.error_metrics(scored_df).select(
        lit(cutoff).alias("cutoff"),
        lit(n_train).cast("long").alias("n_train"),
        col("n_rows").alias("n_test"),
        *[
            when(lit(n_train > 0), col(name)).alias(name)
            for name in training.ERROR_COLUMNS
        ],
    )
