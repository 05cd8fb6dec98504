"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.operators.decomposition import ADDITIVE, MULTIPLICATIVE
from shelfcast.operators.forest import ForestSettings
from shelfcast.operators.tuning import Grid
from shelfcast.plans import (
    backtest,
    baselines,
    event_lift,
    exploration,
    exports,
    feature_refresh,
    ingestion,
    model_selection,
    multi_step,
    panel_refresh,
    preparation,
    price_refresh,
    raw_files,
    sales_patterns,
    stage_exports,
    state_models,
    stationarity,
    stock_outs,
    training,
    validation,
)
from shelfcast.plans.end_to_end import STAGES, ForecastRun
from shelfcast.plans.features import (
    FEATURE_TABLE_SCHEMA,
    build_features,
    encode_holdout,
    read_feature_file,
)
from shelfcast.plans.model_refresh import ModelRegistry
from shelfcast.queries.catalog import all_queries
from shelfcast.session import build_session
from shelfcast.sources import runs
from shelfcast.sources.inputs import (
    is_csv_table,
    read_export_lines,
    read_table,
    read_wide_sales,
)
from shelfcast.sources.outputs import GZIP, PLAIN, write_csv
from shelfcast.sources.workspace import materialize
from shelfcast.streaming import forecasting, reports, revenue
from shelfcast.streaming.runner import read_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableInput:
    """An input table's CLI flag and help text, with either a schema or a custom reader."""

    flag: str
    about: str
    schema: StructType | None = None
    reader: Callable[[SparkSession, str, bool | None], DataFrame] | None = None

    def read(
        self, spark: SparkSession, path: str, as_stream: bool, multi_line: bool | None
    ) -> DataFrame:
        """Read the table at ``path``."""
        if self.reader:
            return self.reader(spark, path, multi_line)
        if as_stream:
            return read_stream(spark, path, self.schema)
        return read_table(spark, path, self.schema, multi_line)


@dataclass(frozen=True)
class Command:
    """A job and the names of the input tables it reads as streams or scans repeatedly."""

    job: Callable[..., DataFrame | None]
    streams: Sequence[str] = ()
    rescanned: Sequence[str] = ()

    @property
    def parameters(self) -> list[str]:
        """The job's parameter names."""
        return list(inspect.signature(self.job).parameters)


def ingest_raw(
    sales_path: str, calendar_path: str, prices_path: str, output: str
) -> DataFrame:
    """Load the three raw CSV files into typed tables and report on every column."""
    paths = (sales_path, calendar_path, prices_path)
    return raw_files.ingest_raw_files(SparkSession.active(), *paths, output)


def train(
    train_rows: DataFrame,
    test_rows: DataFrame,
    output: str,
    trees: Sequence[int] = Grid.n_trees,
    depths: Sequence[int] = Grid.max_depths,
    folds: int = Grid.n_folds,
    max_leaves: int = ForestSettings.max_leaves,
    max_bins: int = ForestSettings.max_bins,
    tune: bool = True,
) -> DataFrame:
    """Tune, train and evaluate the model on train and test feature files."""
    base_settings = ForestSettings(max_leaves=max_leaves, max_bins=max_bins)
    settings = Grid(trees, depths, folds, base_settings) if tune else base_settings
    return model_selection.train_from_files(train_rows, test_rows, output, settings)


def export_trees(
    weekly: DataFrame, output: str, max_leaves: int = ForestSettings.max_leaves
) -> DataFrame:
    """Fit and save the model, and export its splits and leaves as CSV."""
    df = training.materialize_training_frame(weekly)
    settings = ForestSettings(max_leaves=max_leaves)
    return write_csv(
        training.export_trees(df, output, settings), runs.new_run_path(output, "trees")
    )


def forecast(
    wide: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    output: str,
    run_id: str | None = None,
    stage: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> None:
    """Run or resume the pipeline from raw tables to hold-out forecasts, or a single stage of it."""
    run = ForecastRun(
        wide, calendar, prices, output, run_id or runs.new_run_id(), cutoff
    )
    for stage_name in [stage] if stage else STAGES:
        run.run_stage(stage_name)


def refresh_model(weekly: DataFrame, output: str) -> DataFrame:
    """Retrain on new weeks and promote the new model if it outperforms the serving model."""
    return ModelRegistry(weekly.sparkSession, output).refresh(weekly)


def serve(weekly: DataFrame, registry: str, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Forecast periods on or after the cutoff with the registry's serving model."""
    return ModelRegistry(weekly.sparkSession, registry).score(weekly, cutoff)


def query(name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of the standard tables."""
    return all_queries()[name](SparkSession.active(), data_dir)


COMMANDS = {
    "ingest-raw": Command(ingest_raw),
    "validate": Command(validation.validate_raw_inputs),
    "prepare": Command(preparation.prepare_weekly),
    "prepare-from-reports": Command(preparation.prepare_weekly_from_reports),
    "unpivot": Command(preparation.store_daily_sales),
    "enrich": Command(preparation.enrich_daily_sales),
    "export-stages": Command(stage_exports.export_stages, rescanned=["wide"]),
    "ingest-exports": Command(ingestion.ingest_exports),
    "merge-exports": Command(ingestion.merge_exports),
    "snapshot": Command(exports.snapshot_by_state),
    "export-sorted": Command(exports.export_in_date_order),
    "explore": Command(exploration.explore_states, rescanned=["weekly"]),
    "explore-groups": Command(exploration.explore_groups, rescanned=["weekly"]),
    "event-lift": Command(event_lift.event_sales_lift),
    "zero-sales-spells": Command(stock_outs.zero_sales_spells),
    "category-distribution": Command(sales_patterns.category_sales_distribution),
    "decompose": Command(exploration.sales_decomposition),
    "stationarity": Command(stationarity.save_series_tests),
    "stationarity-report": Command(stationarity.stationarity_report),
    "features": Command(build_features),
    "encode-holdout": Command(encode_holdout),
    "baselines": Command(baselines.baseline_metrics),
    "train": Command(train),
    "export-trees": Command(export_trees),
    "score": Command(training.score_saved_model),
    "forecast": Command(forecast),
    "forecast-per-state": Command(state_models.forecast_per_state),
    "forecast-recursively": Command(multi_step.recursive_forecast),
    "forecast-coming-weeks": Command(multi_step.forecast_coming_weeks),
    "backtest": Command(backtest.rolling_origin_backtest),
    "refresh-model": Command(refresh_model),
    "score-serving-model": Command(serve),
    "upsert-prices": Command(price_refresh.upsert_prices),
    "refresh-panel": Command(panel_refresh.refresh_weekly_panel),
    "append-features": Command(feature_refresh.append_features),
    "stream-landing": Command(reports.land_reports, streams=["reports"]),
    "stream-rollup": Command(reports.roll_up_reports, streams=["reports"]),
    "stream-feed-health": Command(reports.watch_feed_health, streams=["reports"]),
    "stream-revenue": Command(
        revenue.total_priced_sales, streams=["reports", "updates"]
    ),
    "stream-features": Command(
        forecasting.track_next_period_features, streams=["weekly"]
    ),
    "stream-scoring": Command(forecasting.score_forecasts, streams=["features"]),
    "query": Command(query),
}

INPUTS = {
    "wide": TableInput("--sales", "the wide sales extract", reader=read_wide_sales),
    "calendar": TableInput("--calendar", "the retail calendar", schemas.CALENDAR),
    "named_calendar": TableInput(
        "--calendar", "the calendar with its names", schemas.NAMED_CALENDAR
    ),
    "prices": TableInput("--prices", "the shelf prices", schemas.PRICES),
    "reports": TableInput(
        "--reports", "the stores' daily reports", schemas.DAILY_REPORTS
    ),
    "updates": TableInput("--updates", "the price updates", schemas.PRICE_UPDATES),
    "weekly": TableInput("--weekly", "the weekly panel", schemas.WEEKLY_PANEL),
    "lines": TableInput(
        "--exports",
        "CSV exports or a table of their lines",
        reader=lambda spark, path, _: read_export_lines(spark, path),
    ),
    "features": TableInput("--features", "feature rows", FEATURE_TABLE_SCHEMA),
    "train_rows": TableInput("--train", "the train features", reader=read_feature_file),
    "test_rows": TableInput("--test", "the test features", reader=read_feature_file),
}

OPTIONS = {
    "sales_path": ("--sales", {"required": True, "help": "the wide sales extract"}),
    "calendar_path": (
        "--calendar",
        {"required": True, "help": "the calendar with its names"},
    ),
    "prices_path": ("--prices", {"required": True, "help": "the shelf prices"}),
    "cutoff": (
        "--cutoff",
        {"type": date.fromisoformat, "help": "the first hold-out day"},
    ),
    "encodings_path": (
        "--encodings",
        {"help": "saved encodings to use instead of fitting"},
    ),
    "leak_free": (
        "--leak-free",
        {"action": "store_true", "help": "keep hold-out rows unseen"},
    ),
    "keys": ("--keys", {"nargs": "+", "help": "the columns that make a series"}),
    "tests_path": ("--tests", {"help": "saved test results to use instead of testing"}),
    "names": (
        "--reports",
        {"nargs": "+", "choices": list(exploration.available_reports())},
    ),
    "group": (
        "--group",
        {"nargs": "+", "help": "what divides each state; state_id for nothing"},
    ),
    "stages": ("--stages", {"nargs": "+", "choices": list(stage_exports.STAGES)}),
    "compression": (
        "--compression",
        {"choices": [GZIP, PLAIN], "help": "of the CSV files"},
    ),
    "period": ("--period", {"type": int, "help": "the rows in one season"}),
    "model": ("--model", {"choices": [MULTIPLICATIVE, ADDITIVE]}),
    "min_days": (
        "--min-days",
        {"type": int, "help": "the length of the shortest spell"},
    ),
    "width": ("--bin-width", {"type": float}),
    "trees": (
        "--trees",
        {"nargs": "+", "type": int, "help": "the forest sizes to try"},
    ),
    "depths": (
        "--depths",
        {"nargs": "+", "type": int, "help": "the tree depths to try"},
    ),
    "folds": ("--folds", {"type": int}),
    "max_leaves": ("--leaves", {"type": int, "help": "the most leaves of a tree"}),
    "max_bins": (
        "--bins",
        {"type": int, "help": "the most split points tried per feature"},
    ),
    "tune": (
        "--no-tuning",
        {"action": "store_false", "help": "fit the default forest only"},
    ),
    "model_path": ("--model", {"required": True, "help": "a saved model"}),
    "registry": (
        "--registry",
        {"required": True, "help": "the output folder of refresh-model"},
    ),
    "run_id": ("--run-id", {"help": "the run to resume"}),
    "stage": ("--stage", {"choices": STAGES}),
    "every": (
        "--every",
        {"help": "keep running at this interval, such as '5 minutes'"},
    ),
    "name": (
        "--name",
        {"required": True, "choices": list(all_queries()), "metavar": "NAME"},
    ),
    "data_dir": (
        "--data",
        {"required": True, "help": "the folder of the standard tables"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--single-line-csv",
        dest="multi_line",
        action="store_false",
        default=None,
        help="promise that no CSV field holds a line break, which saves a scan of large files",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command.job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in command.parameters:
            if parameter in INPUTS:
                table = INPUTS[parameter]
                subparser.add_argument(
                    table.flag,
                    dest=parameter,
                    required=True,
                    metavar="PATH",
                    help=table.about,
                )
            elif parameter in OPTIONS:
                flag, option_kwargs = OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **option_kwargs)
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="the output folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If the job has no ``output`` parameter, write its result as CSV."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session(args["master"])
    command = COMMANDS[args["command"]]

    job_kwargs = {name: args[name] for name in command.parameters if name in args}
    for name in job_kwargs.keys() & INPUTS.keys():
        as_stream = name in command.streams
        job_kwargs[name] = INPUTS[name].read(
            spark, args[name], as_stream, args["multi_line"]
        )
        if name in command.rescanned and is_csv_table(spark, args[name]):
            job_kwargs[name] = materialize(job_kwargs[name])
    result = command.job(**job_kwargs)
    if "output" not in job_kwargs:
        write_csv(
            result, runs.new_run_path(args["output"], args.get("name", args["command"]))
        )
    log.info("finished %s; the outputs are in %s", args["command"], args["output"])
