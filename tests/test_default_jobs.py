"""Check the schemas, key uniqueness and invariants of built-in jobs run with default settings."""

from datetime import date

import pytest

from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.operators.forest import ForestSettings
from shelfcast.queries import models, profiles
from shelfcast.queries.features_sql import TRAINING_FRAME
from tests.comparison import run_sql, collect_column

FORECASTS_SCHEMA = "actuals double, predictions double, error double"


def run_and_validate_query(query, tables, schema_prefix, key_columns):
    """Run a query, check its leading columns and key uniqueness, and return a pandas DataFrame."""
    df = query(tables.spark, tables.folder)
    assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
    result = df.toArrow().to_pandas()
    assert len(result) and not result.duplicated(key_columns).any()
    return result


@pytest.fixture(scope="module")
def frame(small):
    return run_sql(small.folder, TRAINING_FRAME).to_pandas()


def test_default_forest_outperforms_mean_baseline(small, frame):
    assert ForestSettings() == ForestSettings(50, 10, 20, 0.7, max_bins=128, seed=0)
    columns = (
        "split string, n_rows bigint, actual_variance double, mse double, rmse double"
    )
    result = run_and_validate_query(
        models.train_forest, small, f"{columns}, r2_log double", ["split"]
    )
    assert (
        dict(zip(result.split, result.n_rows)) == frame.split.value_counts().to_dict()
    )
    assert (result.r2_log > 0.2).all() and (result.mse < result.actual_variance).all()


def test_feature_importance_ranks_all_features(small):
    columns = "feature string, impurity_score double, position int"
    result = run_and_validate_query(
        models.feature_importance, small, columns, ["feature"]
    ).sort_values("position")
    assert list(result.position) == list(range(1, 15))
    assert result.impurity_score.is_monotonic_decreasing
    assert result.impurity_score.sum() == pytest.approx(1)


def test_backtest_has_four_cutoffs_four_weeks_apart(small):
    columns = (
        "cutoff date, n_train bigint, n_test bigint, baseline_mse double, mse double"
    )
    result = run_and_validate_query(
        models.rolling_origin_backtest, small, columns, ["cutoff"]
    )
    result = result.sort_values("n_train")
    earlier_cutoffs = [date(2016, 1, 31), date(2016, 2, 28), date(2016, 3, 27)]
    assert list(result.cutoff) == [*earlier_cutoffs, date(2016, 4, 24)]
    assert list(result.rmse**2) == pytest.approx(list(result.mse))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (models.recursive_forecast, "id string, date_max date, step int"),
        (models.raw_to_forecast, "id string, state_id string, date_max date"),
    ],
)
def test_forecasts_cover_holdout_and_correlate_with_actuals(small, query, columns):
    result = run_and_validate_query(
        query, small, f"{columns}, {FORECASTS_SCHEMA}", ["id", "date_max"]
    ).dropna()
    assert 0 <= (result.date_max.min() - HOLDOUT_START).days < 7
    assert list(result.error) == pytest.approx(
        list(result.actuals - result.predictions)
    )
    assert result.predictions.corr(result.actuals) > 0.3


def test_exploration_writes_eleven_reports_per_state(small):
    columns = "state_id string, report string, n_rows bigint"
    result = run_and_validate_query(
        profiles.explore_states, small, columns, ["state_id", "report"]
    )
    states = collect_column(small.weekly(), "state_id")
    assert result.state_id.value_counts().to_dict() == dict.fromkeys(states, 11)
