"""End-to-end pipeline from the raw tables to holdout forecasts, in resumable stages."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructType

from shelfcast.functions.retail import HOLDOUT_START, TEST
from shelfcast.operators.encoding import Encodings
from shelfcast.operators.forest import Forest, ForestSettings
from shelfcast.plans import features, training
from shelfcast.plans.preparation import weekly_panel
from shelfcast.plans.validation import check_raw_schemas
from shelfcast.schemas import WEEKLY_PANEL, required
from shelfcast.sources import files, runs
from shelfcast.sources.outputs import read_parquet, write_parquet
from shelfcast.sources.workspace import scratch_scope

log = logging.getLogger(__name__)

STAGES = ("panel", "features", "encodings", "model", "forecasts")

# Features are stored with string IDs. The rank encodings are fitted on them and applied on read.
UNENCODED_FEATURES_SCHEMA = StructType(
    WEEKLY_PANEL.fields
    + [
        column
        for column in features.FEATURE_TABLE_SCHEMA
        if column.name not in (*WEEKLY_PANEL.names, "split")
    ]
    + required(BooleanType(), training.COMPLETE_FLAG)
)

FORECASTS_SCHEMA = StructType(
    required(StringType(), "id", "state_id")
    + required(DateType(), "date_max")
    + required(DoubleType(), *training.FORECAST_COLUMNS)
)


@dataclass(frozen=True)
class ForecastRun:
    """A pipeline run, stored under ``<output>/run_<run_id>``. Pass the same ``run_id`` to resume it.

    Each stage attempt writes to a new directory, and only completed attempts are read. Stages read
    the persisted output of upstream stages, so each can run in a separate Spark application.
    """

    wide: DataFrame
    calendar: DataFrame
    prices: DataFrame
    output: str
    run_id: str = field(default_factory=runs.new_run_id)
    cutoff: date = HOLDOUT_START
    settings: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        check_raw_schemas(self.wide, self.calendar, self.prices)

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the input DataFrames."""
        return self.wide.sparkSession

    @property
    def folder(self) -> str:
        """The directory containing this run's stage outputs."""
        return files.join(self.output, f"run_{self.run_id}")

    def run(self) -> DataFrame:
        """Run all incomplete stages and return the forecasts."""
        for stage in STAGES:
            self.run_stage(stage)
        return self._read("forecasts", FORECASTS_SCHEMA)

    def run_stage(self, stage: str) -> None:
        """Run a stage unless it has already completed. Its upstream stages must be complete."""
        writers = {
            "panel": self._write_panel,
            "features": self._write_features,
            "encodings": self._write_encodings,
            "model": self._write_model,
            "forecasts": self._write_forecasts,
        }
        if stage not in writers:
            raise ValueError(f"unknown stage {stage!r}; choose from {list(STAGES)}")
        if runs.find_latest_run(self.spark, self.folder, stage):
            log.info("run %s: skipping the finished stage %s", self.run_id, stage)
        else:
            log.info("run %s: starting the stage %s", self.run_id, stage)
            with scratch_scope():
                writers[stage](runs.new_run_path(self.folder, stage))

    def stage_path(self, stage: str) -> str:
        """Return the output path of a completed stage."""
        path = runs.find_latest_run(self.spark, self.folder, stage)
        if path is None:
            raise FileNotFoundError(
                f"the stage {stage} has not finished in {self.folder}"
            )
        return path

    def _read(self, stage: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, [self.stage_path(stage)], schema)

    def _complete_features(self) -> DataFrame:
        encodings = Encodings.load(self.spark, self.stage_path("encodings"))
        unencoded_df = self._read("features", UNENCODED_FEATURES_SCHEMA)
        return training.filter_complete_rows(
            features.with_encodings_and_split(unencoded_df, encodings, self.cutoff)
        )

    def _write_panel(self, path: str) -> None:
        write_parquet(weekly_panel(self.wide, self.calendar, self.prices), path)

    def _write_features(self, path: str) -> None:
        history = features.with_history_features(
            features.get_priced_periods(self._read("panel", WEEKLY_PANEL))
        )
        write_parquet(training.with_complete_flag(history), path)

    def _write_encodings(self, path: str) -> None:
        features.fit_encodings_from_history(
            self._read("features", UNENCODED_FEATURES_SCHEMA)
        ).save(path)

    def _write_model(self, path: str) -> None:
        training.fit_forest(self._complete_features(), self.settings).save(
            self.spark, path
        )

    def _write_forecasts(self, path: str) -> None:
        forest = Forest.load(self.spark, self.stage_path("model"))
        holdout_df = training.filter_split(self._complete_features(), TEST)
        write_parquet(
            training.with_forecasts(holdout_df, forest).select(*FORECASTS_SCHEMA.names),
            path,
        )
