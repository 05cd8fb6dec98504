"""Retrain on new weeks and promote the challenger only if it outperforms the champion.

The registry directory stores candidate models, each a forest with its own encodings, and one
promotion decision per refresh. The latest completed decision identifies the serving model. The
decision is written last, so an interrupted refresh leaves the previous model serving.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from shelfcast.operators.encoding import Encodings
from shelfcast.operators.forest import Forest, ForestSettings
from shelfcast.operators.split_statistics import EmptyTrainingSetError
from shelfcast.operators.prices import filter_priced_rows
from shelfcast.operators.rows import union_all
from shelfcast.plans import backtest, features, training
from shelfcast.schemas import nullable_fields, required
from shelfcast.sources import files, runs
from shelfcast.sources.outputs import read_json, create_single_partition_df, write_json
from shelfcast.sources.workspace import materialize

log = logging.getLogger(__name__)

DECISION_SCHEMA = StructType(
    required(DateType(), "data_through")
    + required(StringType(), "role", "candidate")
    + required(DateType(), "trained_before")
    + required(LongType(), "n_rows")
    + nullable_fields(DoubleType(), *training.ERROR_COLUMNS)
    + required(BooleanType(), "serving")
)


class ModelEntry(NamedTuple):
    """A model under evaluation: its role, directory name and exclusive training cutoff."""

    role: str
    candidate: str
    trained_before: date


class ModelRegistry:
    """Registry of the candidate models and promotion decisions stored in ``directory``."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.spark, self.folder = spark, directory

    def latest_decision(self) -> DataFrame | None:
        """Return the latest decision, with a row for the ``challenger`` and any ``champion``."""
        path = runs.find_latest_run(self.spark, self.folder, "decision")
        return read_json(self.spark, path, DECISION_SCHEMA) if path else None

    def serving(self) -> Row | None:
        """Return the serving model's row from the latest decision, if any."""
        decision_df = self.latest_decision()
        return None if decision_df is None else decision_df.filter("serving").first()

    def refresh(
        self,
        weekly_df: DataFrame,
        holdout: timedelta = backtest.HORIZON,
        settings: ForestSettings = ForestSettings(),
    ) -> DataFrame:
        """Train and evaluate a challenger if ``weekly_df`` has new weeks, and return the decision.

        The challenger is trained on all but the last ``holdout`` days. Both models are evaluated
        on the holdout rows that both can encode, and the challenger is promoted only if its mean
        squared error is lower. If there are no new weeks, returns the latest decision unchanged.
        """
        (latest_date,) = filter_priced_rows(weekly_df).agg(F.max("date_max")).first()
        if latest_date is None:
            raise EmptyTrainingSetError("the weekly panel has no priced rows")
        champion = self.serving()
        if champion and latest_date <= champion.data_through:
            log.info(
                "no weeks after %s; %s keeps serving", latest_date, champion.candidate
            )
            return self.latest_decision()

        cutoff = latest_date - holdout + timedelta(days=1)
        models = []
        if champion:
            # Never evaluate the champion on its own training data.
            cutoff = max(cutoff, champion.trained_before)
            models.append(
                ModelEntry("champion", champion.candidate, champion.trained_before)
            )
        history_df = backtest.materialize_history_features(weekly_df)
        models.append(
            ModelEntry("challenger", self._train(history_df, cutoff, settings), cutoff)
        )

        metrics = self._compare(models, history_df, cutoff)
        # Select the first model (the champion, if any) on a tie or an empty evaluation set.
        best_model = min(models, key=lambda model: metrics[model].mse or 0.0)
        rows = [
            (latest_date, *model, *metrics[model], model == best_model)
            for model in models
        ]
        write_json(
            create_single_partition_df(self.spark, rows, DECISION_SCHEMA),
            runs.new_run_path(self.folder, "decision"),
        )
        log.info(
            "the %s, %s, serves from now on", best_model.role, best_model.candidate
        )
        return self.latest_decision()

    def score(self, weekly_df: DataFrame, start: date) -> DataFrame:
        """Forecast the periods with complete features from ``start`` onward using the serving model."""
        serving_model = self.serving()
        if serving_model is None:
            raise FileNotFoundError(
                f"{self.folder} has no serving model; refresh it first"
            )
        history_df = features.with_history_features(
            features.get_priced_periods(weekly_df), features.CONSECUTIVE_KEYS
        )
        scored_df = self._forecasts(serving_model.candidate, history_df, start)
        return scored_df.select(*features.ROW_KEY, *training.FORECAST_COLUMNS)

    def _train(
        self, history_df: DataFrame, cutoff: date, settings: ForestSettings
    ) -> str:
        candidate = f"candidate_{runs.new_run_id()}"
        encodings = backtest.fit_encodings_as_of(history_df, cutoff)
        features_df = training.filter_complete_rows(
            features.with_encodings_and_split(history_df, encodings, cutoff)
        )
        forest = training.fit_forest(features_df, settings)
        encodings.save(files.join(self.folder, candidate, "encodings"))
        forest.save(self.spark, files.join(self.folder, candidate, "model"))
        return candidate

    def _forecasts(
        self, candidate: str, history_df: DataFrame, start: date
    ) -> DataFrame:
        encodings = Encodings.load(
            self.spark, files.join(self.folder, candidate, "encodings")
        )
        forest = Forest.load(self.spark, files.join(self.folder, candidate, "model"))
        features_df = features.with_encodings_and_split(
            features.filter_from_cutoff(history_df, start), encodings, start
        )
        return training.with_forecasts(
            training.filter_complete_rows(features_df), forest
        )

    def _compare(
        self, models: Sequence[ModelEntry], history_df: DataFrame, cutoff: date
    ) -> dict[ModelEntry, Row]:
        """Return each model's row count and error metrics on holdout rows that all models can score."""
        holdout_df = materialize(features.filter_from_cutoff(history_df, cutoff))
        scored_df = union_all(
            self._forecasts(model.candidate, holdout_df, cutoff).withColumn(
                "role", lit(model.role)
            )
            for model in models
        )
        n_scores = count("*").over(Window.partitionBy(*features.ROW_KEY))
        common_rows_df = scored_df.withColumn("_scores", n_scores).filter(
            col("_scores") == len(models)
        )
        metrics_df = training.error_metrics(common_rows_df, ["role"])
        metrics_by_role = dict(
            metrics_df.select(
                "role", struct("n_rows", *training.ERROR_COLUMNS)
            ).collect()
        )
        empty_metrics = Row(n_rows=0, **dict.fromkeys(training.ERROR_COLUMNS))
        return {
            model: metrics_by_role.get(model.role, empty_metrics) for model in models
        }
