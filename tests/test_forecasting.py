"""Tests for backtests, per-state and multi-step forecasts, model refreshes and resumable runs."""

import math
from datetime import date, timedelta
from statistics import median

import pytest

from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.operators.forest import Forest, ForestSettings
from shelfcast.plans import backtest, features, state_models
from shelfcast.plans.end_to_end import ForecastRun
from shelfcast.plans.model_refresh import ModelRegistry
from shelfcast.queries.features_sql import LEAK_FREE_FEATURES, TRAINING_FRAME
from shelfcast.queries.preparation_sql import PREPARE_WEEKLY
from shelfcast.schemas import WEEKLY_PANEL, SchemaError
from shelfcast.sources import runs
from shelfcast.sources.outputs import get_partition_path
from tests.comparison import assert_tables_equal, log_r_squared, collect_rows, run_sql
from tests.made_up import frame
from tests.stopping import snapshot_file_stats, stopped_while_writing

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5)


def test_backtest_scores_weeks_after_each_cutoff(medium):
    cutoffs = [date(2013, 7, 1), date(2016, 2, 28), date(2030, 1, 1)]
    metrics_df = backtest.rolling_origin_backtest(
        medium.weekly(), cutoffs, settings=SMALL_FOREST_SETTINGS
    )
    too_early, in_range, too_late = metrics_df.orderBy("cutoff").collect()

    cutoff_sql = LEAK_FREE_FEATURES.replace(str(HOLDOUT_START), str(in_range.cutoff))
    features_pdf = run_sql(medium.folder, cutoff_sql).to_pandas().dropna()
    test_pdf = features_pdf[
        (features_pdf.split == "test")
        & (features_pdf.date_max <= in_range.cutoff + timedelta(27))
    ]
    lagged_sales = test_pdf.sales_sum_log_1_lag.map(math.exp) - 0.01
    assert (in_range.n_train, in_range.n_test) == (
        (features_pdf.split == "train").sum(),
        len(test_pdf),
    )
    assert in_range.baseline_mse == pytest.approx(
        ((test_pdf.sales_sum - lagged_sales) ** 2).mean()
    )
    assert in_range.r2_log > 0.2
    assert too_early.n_train == too_late.n_test == 0
    assert too_early[3:] == too_late[3:] == (None,) * 4


def test_trains_each_state_model_on_its_own_rows(medium, output):
    only_holdout_in_nv = f"state_id <> 'NV' OR date_max >= DATE '{HOLDOUT_START}'"
    weekly_df = medium.weekly().where(only_holdout_in_nv)
    forecasts = state_models.forecast_per_state(
        weekly_df, output, settings=SMALL_FOREST_SETTINGS
    ).toPandas()

    assert forecasts.state_id.nunique() == 4
    for state, state_forecasts in forecasts.groupby("state_id"):
        state_subquery = (
            f"(FROM weekly_sales WHERE state_id = '{state}' AND ({only_holdout_in_nv}))"
        )
        state_pdf = run_sql(
            medium.folder, TRAINING_FRAME.replace("weekly_sales", state_subquery)
        ).to_pandas()
        test_pdf = state_pdf[state_pdf.split == "test"]
        assert sorted(zip(state_forecasts.id, state_forecasts.date_max)) == sorted(
            zip(test_pdf.id, test_pdf.date_max)
        )
        assert set(state_forecasts.n_train) == {len(state_pdf) - len(test_pdf)}
        assert set(state_forecasts.predictions.isna()) == {state == "NV"}
    assert log_r_squared(forecasts.dropna()) > 0.2

    texas_path = get_partition_path(
        runs.find_latest_run(medium.spark, output, "state_models"), "state_id", "TX"
    )
    assert "snap_sum" in Forest.load(medium.spark, f"{texas_path}/model").features
    assert runs.is_complete(medium.spark, f"{texas_path}/encodings")


def test_forecasts_stay_in_training_range_for_states_with_few_rows(spark, output):
    sales_by_state = {"one": [106], "two": [106, 301], "five": [90, 120, 95, 110, 100]}
    rows = []
    for state, train_sales in sales_by_state.items():
        days = [
            *(date(2016, 4, n) for n in range(1, len(train_sales) + 2)),
            date(2016, 4, 29),
        ]
        for day, units in zip(days, [7, *train_sales, 7]):
            ids = (state, "item", "dept", "cat", state, state)
            rows.append(
                (*ids, day.day, 4, day, 0, 0, 0, units / 7, units, units, 0, 0, 1.0)
            )
    forecasts = state_models.forecast_per_state(
        frame(spark, WEEKLY_PANEL, rows), output
    ).collect()

    run_path = runs.find_latest_run(spark, output, "state_models")
    dummy_df = spark.range(1).selectExpr(
        *[f"1 AS {name}" for name in state_models.STATE_FEATURES]
    )
    assert sorted(row.n_train for row in forecasts) == [1, 2, 5]
    for row in forecasts:
        reloaded = Forest.load(
            spark, f"{get_partition_path(run_path, 'state_id', row.state_id)}/model"
        )
        reloaded_forecast = (
            math.exp(reloaded.predict(dummy_df).first().model_output) - 0.01
        )
        low = min(sales_by_state[row.state_id])
        high = max(sales_by_state[row.state_id])
        for forecast in (row.predictions, reloaded_forecast):
            assert (
                forecast == pytest.approx(low) if low == high else low < forecast < high
            )


def test_registry_serves_better_model(medium, output):
    registry = ModelRegistry(medium.spark, output)
    weekly_df = medium.weekly()
    stump_settings = ForestSettings(n_trees=1, max_depth=1)

    def refresh(cutoff, settings):
        decision_df = registry.refresh(
            features.before(weekly_df, cutoff), settings=settings
        )
        return {row.role: row for row in decision_df.collect()}

    with pytest.raises(FileNotFoundError):
        registry.score(weekly_df, HOLDOUT_START)
    first = refresh(date(2016, 3, 1), stump_settings)
    assert list(first) == ["challenger"] and first["challenger"].serving

    second = refresh(HOLDOUT_START, SMALL_FOREST_SETTINGS)
    assert second["champion"].candidate == first["challenger"].candidate
    assert second["challenger"].serving and not second["champion"].serving

    third = refresh(date(2017, 1, 1), stump_settings)
    assert third["champion"].n_rows == third["challenger"].n_rows > 0
    assert registry.serving().candidate == second["challenger"].candidate

    stats_before_rerun = snapshot_file_stats(output)
    assert refresh(date(2017, 1, 1), SMALL_FOREST_SETTINGS) == third
    assert snapshot_file_stats(output) == stats_before_rerun

    scored_pdf = registry.score(
        weekly_df, third["challenger"].trained_before
    ).toPandas()
    assert (scored_pdf.error**2).mean() == pytest.approx(third["champion"].mse)


def test_interrupted_run_resumes_from_completed_stages(medium, output):
    def create_run():
        inputs = medium.wide_sales(), medium.calendar(), medium.prices()
        return ForecastRun(*inputs, output, "weekly", settings=SMALL_FOREST_SETTINGS)

    with pytest.raises(FileNotFoundError, match="panel has not finished"):
        create_run().run_stage("features")
    for stage in ("features", "forecasts"):
        with stopped_while_writing(f"/{stage}_"):
            create_run().run()
    completed_paths = {
        stage: create_run().stage_path(stage)
        for stage in ("panel", "features", "model")
    }
    forecasts_df = create_run().run()

    assert completed_paths == {
        stage: create_run().stage_path(stage) for stage in completed_paths
    }
    assert collect_rows(create_run().run()) == collect_rows(forecasts_df)
    training_sql = TRAINING_FRAME.replace("weekly_sales", f"({PREPARE_WEEKLY})")
    holdout_sql = f"SELECT id, date_max, sales_sum::DOUBLE actuals FROM ({training_sql}) WHERE split = 'test'"
    expected = run_sql(medium.folder, holdout_sql)
    assert_tables_equal(forecasts_df.select(*expected.column_names), expected)
    assert log_r_squared(forecasts_df.toPandas()) > 0.2


def test_run_validates_input_schemas_on_init(odd, output):
    with pytest.raises(SchemaError, match="sell_price"):
        ForecastRun(
            odd.wide_sales(), odd.calendar(), odd.prices().drop("sell_price"), output
        )
