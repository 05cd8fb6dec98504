"""Test the CLI commands, including chaining them through their CSV outputs."""

import inspect
from pathlib import Path

import pandas as pd
import pytest

from shelfcast import cli, schemas
from shelfcast.plans.features import FEATURE_TABLE_SCHEMA
from shelfcast.queries import features_sql, preparation_sql, profiles_sql
from shelfcast.sources import runs
from shelfcast.sources.inputs import read_table
from tests.comparison import assert_tables_equal, run_sql


def read_output(output_dir):
    parts = map(pd.read_csv, Path(output_dir).glob("*.csv"))
    return pd.concat(part for part in parts if len(part))


@pytest.fixture
def run(spark, output):
    """Provide a command runner that returns a function for finding the latest output by name."""

    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, "--output", output, *flags])
        return lambda name: runs.find_latest_run(spark, output, name)

    return run_command


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_required_parameter_has_an_option(name):
    parameters = inspect.signature(cli.COMMANDS[name].job).parameters.values()
    required = {
        param.name for param in parameters if param.default is inspect.Parameter.empty
    }
    assert required <= {*cli.INPUTS, *cli.OPTIONS, "output"}
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([name, "--help"])


def test_end_to_end_from_raw_csv_to_predictions(small, run, tmp_path):
    raw_paths = {}
    for option, table in (("sales", "sales_wide"), ("calendar", "retail_calendar")):
        raw_paths[option] = tmp_path / f"{table}.csv"
        raw_pdf = pd.read_parquet(small.path(table))
        raw_pdf.rename(columns={"snap_ca": "snap_CA"}).to_csv(raw_paths[option])

    panel_path = run("prepare", prices=small.path("sell_prices"), **raw_paths)(
        "weekly_panel"
    )
    panel_sql = f"(FROM ({preparation_sql.PREPARE_WEEKLY}) WHERE state_id IN ('CA', 'TX', 'WI'))"
    assert_tables_equal(
        read_table(small.spark, panel_path, schemas.WEEKLY_PANEL),
        run_sql(small.folder, panel_sql),
    )

    features_path = run("features", weekly=panel_path, cutoff="2016-04-24")("features")
    assert_tables_equal(
        read_table(small.spark, features_path, FEATURE_TABLE_SCHEMA),
        run_sql(
            small.folder, features_sql.BUILD_FEATURES.replace("weekly_sales", panel_sql)
        ),
    )

    train_path = f"{features_path}/by_split=train"
    test_path = f"{features_path}/by_split=test"
    find_output = run(
        "train", train=train_path, test=test_path, trees=3, depths=3, folds=2
    )
    results = read_output(find_output("test_results"))
    scored = pd.read_parquet(
        run("score", features=test_path, model=find_output("model"))("scored")
    )
    predictions_by_key = dict(
        zip(zip(scored.id, scored.date_max.astype(str)), scored.predictions)
    )
    assert (
        len(predictions_by_key)
        == read_table(small.spark, test_path, FEATURE_TABLE_SCHEMA).count()
    )
    rescored = [predictions_by_key[key] for key in zip(results.id, results.date)]
    assert rescored == pytest.approx(results.predictions.tolist())


def test_train_accepts_feature_files_without_id_or_split_columns(
    small, tmp_path, output
):
    features_pdf = run_sql(small.folder, features_sql.BUILD_FEATURES).to_pandas()
    features_pdf = features_pdf.drop(columns=["id", "split"]).replace(
        {"state_id": {"NV": "NA", "WI": None}}
    )
    # The test file has early dates and duplicate rows; only the train file has an index column.
    test_pdf = pd.concat([features_pdf[features_pdf.month == 1]] * 2)
    features_pdf[features_pdf.month > 1].to_csv(tmp_path / "train.csv")
    test_pdf.to_csv(tmp_path / "test.csv", index=False)
    file_args = [f"--{split}={tmp_path / split}.csv" for split in ("train", "test")]
    cli.main(
        ["--single-line-csv", "train", *file_args, "--no-tuning", "--output", output]
    )

    results = read_output(runs.find_latest_run(small.spark, output, "test_results"))
    assert sorted(results.actuals) == sorted(test_pdf.dropna().sales_sum)
    assert "id" not in results and results.predictions.notna().all()
    assert runs.find_latest_run(small.spark, output, "grid_scores") is None


def test_explore_accepts_multiple_group_columns(odd, output):
    options = ["--weekly", odd.path("weekly_sales"), "--reports", "adf_by_category"]
    cli.main(["explore", *options, "--group", "store_id", "cat_id", "--output", output])
    run_path = runs.find_latest_run(odd.spark, output, "exploration")
    adf_df = odd.spark.read.parquet(f"{run_path}/adf_by_category").where(
        "level = 'category'"
    )
    keys = ["state_id", "store_id", "cat_id"]
    assert_tables_equal(adf_df.select(*keys), odd.weekly().select(*keys).distinct())


def test_explore_ignores_csv_index_column(small, run, tmp_path):
    path = tmp_path / "weekly.csv"
    pd.read_parquet(small.path("weekly_sales")).to_csv(path)
    reports_path = run("explore", weekly=path, reports="mean_trend")("exploration")
    report_df = small.spark.read.parquet(f"{reports_path}/mean_trend").drop(
        "by_state_id"
    )
    assert_tables_equal(report_df, run_sql(small.folder, profiles_sql.MEAN_TREND))


def test_stationarity_accepts_keys_option(small, run):
    path = run("stationarity", weekly=small.path("weekly_sales"), keys="cat_id")(
        "stationarity"
    )
    results = read_output(path)
    assert sorted(results.cat_id) == sorted(
        set(pd.read_parquet(small.path("weekly_sales")).cat_id)
    )


def test_decompose_accepts_period_and_model_options(small, run):
    options = {"group": "state_id", "period": 4, "model": "additive"}
    result = read_output(
        run("decompose", weekly=small.path("weekly_sales"), **options)("decompose")
    )
    assert set(result.groupby("state_id").seasonal.nunique()) == {4}
    assert (
        result.trend + result.seasonal + result.resid - result.observed
    ).abs().max() < 1e-9


def test_export_trees_accepts_leaves_option(small, run):
    nodes = read_output(
        run("export-trees", weekly=small.path("weekly_sales"), leaves=3)("trees")
    )
    assert nodes[nodes.feature.isna()].groupby("tree").size().tolist() == [3] * 50


def test_zero_sales_spells_accepts_min_days_option(odd, run):
    tables = {
        "sales": "sales_wide",
        "calendar": "retail_calendar",
        "prices": "sell_prices",
    }
    paths = {option: odd.path(table) for option, table in tables.items()}
    spells = read_output(
        run("zero-sales-spells", min_days=2, **paths)("zero-sales-spells")
    )
    assert spells.n_days.min() == 2


def test_streaming_command_reads_input_as_stream(odd, run, output):
    run("stream-features", weekly=odd.path("weekly_sales"))
    assert Path(output, "checkpoint", "commits", "0").exists()


def test_named_query_is_saved_as_csv(odd, run):
    path = run("query", name="distinct_counts", data=odd.folder)("distinct_counts")
    assert len(read_output(path)) == 7
