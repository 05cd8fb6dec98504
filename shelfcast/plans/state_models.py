"""Train a separate model per state, assuming that states are independent."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.functions.retail import HOLDOUT_START, TEST, TRAIN, value_for_state
from shelfcast.operators.forest import Forest, ForestSettings
from shelfcast.operators.rows import union_all
from shelfcast.plans import features, training
from shelfcast.schemas import SNAP_SUM_COLUMNS
from shelfcast.session import run_concurrently
from shelfcast.sources import files, runs
from shelfcast.sources.outputs import get_partition_path, read_parquet, write_parquet
from shelfcast.sources.workspace import create_temp_dir

log = logging.getLogger(__name__)

STATE_BENEFIT_DAYS_COLUMN = "snap_sum"
STATE_FEATURES = tuple(
    STATE_BENEFIT_DAYS_COLUMN if name == "snap_ca_sum" else name
    for name in training.FEATURES
)


def forecast_per_state(
    weekly: DataFrame,
    output: str,
    cutoff: date = HOLDOUT_START,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save rank encodings and a forest per state, and write all holdout forecasts.

    The panel is shuffled once for all states; each state then reads only its own partition and
    trains on the whole cluster. A state with no training rows gets null forecasts.
    """
    spark = weekly.sparkSession
    run_path = runs.new_run_path(output, "state_models")
    features_df = features.with_history_features(
        features.get_priced_periods(weekly), [*features.SAME_MONTH_KEYS, "state_id"]
    ).withColumn(STATE_BENEFIT_DAYS_COLUMN, value_for_state(SNAP_SUM_COLUMNS))
    history_path = files.join(create_temp_dir(spark), "history")
    history_df = write_parquet(
        training.select_model_columns(features_df), history_path, split_by="state_id"
    )

    def forecast_partition(state: str) -> DataFrame:
        state_df = read_parquet(
            spark,
            [get_partition_path(history_path, "state_id", state)],
            history_df.schema,
        )
        return _forecast_state(
            state_df, get_partition_path(run_path, "state_id", state), cutoff, settings
        )

    states = sorted(
        state for (state,) in history_df.select("state_id").distinct().collect()
    )
    state_forecasts = run_concurrently(
        spark, [partial(forecast_partition, state) for state in states]
    )
    forecasts_df = union_all(
        state_forecasts or [_forecasts(history_df, forest=None, n_train=0)]
    )
    written_df = write_parquet(
        forecasts_df, files.join(run_path, "forecasts"), split_by="state_id"
    )
    runs.mark_complete(spark, run_path)
    return written_df


def _forecast_state(
    state_df: DataFrame, state_path: str, cutoff: date, settings: ForestSettings
) -> DataFrame:
    encodings = features.fit_encodings_from_history(state_df)
    encodings.save(files.join(state_path, "encodings"))
    complete_df = training.filter_complete_rows(
        features.with_encodings_and_split(state_df, encodings, cutoff)
    )
    test_df = training.filter_split(complete_df, TEST)
    n_train = training.filter_split(complete_df, TRAIN).count()
    if n_train == 0:
        log.warning("no model in %s: the state has no complete train rows", state_path)
        return _forecasts(test_df, forest=None, n_train=0)
    forest = training.fit_forest(complete_df, settings, STATE_FEATURES)
    forest.save(state_df.sparkSession, files.join(state_path, "model"))
    return _forecasts(test_df, forest, n_train)


def _forecasts(df: DataFrame, forest: Forest | None, n_train: int) -> DataFrame:
    return training.with_forecasts(df, forest).select(
        "state_id",
        *features.ROW_KEY,
        lit(n_train).cast("long").alias("n_train"),
        *training.FORECAST_COLUMNS,
    )
