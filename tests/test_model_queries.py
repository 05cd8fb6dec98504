"""End-to-end tests for the built-in model queries on the edge-case dataset."""

import pytest

from shelfcast.queries import incremental, models, steps
from shelfcast.queries.features_sql import TRAINING_FRAME
from tests.comparison import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def rows(odd):
    return run_sql(odd.folder, TRAINING_FRAME).to_pandas()


@pytest.mark.parametrize(
    "query",
    [
        incremental.stream_score_forecasts,
        steps.saved_model_forecasts,
        models.per_state_forests,
    ],
)
def test_each_holdout_row_gets_one_forecast_within_training_range(odd, rows, query):
    forecasts_df = query(odd.spark, odd.folder)
    actuals_sql = (
        f"SELECT id, date_max, sales_sum::DOUBLE actuals FROM ({TRAINING_FRAME})"
    )
    expected = run_sql(odd.folder, f"{actuals_sql} WHERE split = 'test'")
    assert_tables_equal(forecasts_df.select(*expected.column_names), expected)
    predictions = forecasts_df.toPandas().predictions.dropna()
    assert len(predictions) > expected.num_rows / 2
    assert predictions.between(-1e-9, rows[rows.split == "train"].sales_sum.max()).all()


@pytest.mark.parametrize(
    "query", [models.residual_histogram, models.predicted_actual_density]
)
def test_residual_reports_count_every_row(odd, rows, query):
    counts_by_split = (
        query(odd.spark, odd.folder).toPandas().groupby("split").n_rows.sum()
    )
    assert counts_by_split.to_dict() == rows.split.value_counts().to_dict()


@pytest.mark.parametrize(
    ("query", "levels"),
    [(models.error_by_stationarity, 1), (models.hierarchy_forecast, 5)],
)
def test_holdout_reports_count_every_row_at_each_level(odd, rows, query, levels):
    total_rows = query(odd.spark, odd.folder).toPandas().n_rows.sum()
    assert total_rows == levels * (rows.split == "test").sum()


def test_refresh_serves_model_with_lower_mse(odd):
    better, worse = models.refresh_model(odd.spark, odd.folder).orderBy("mse").collect()
    assert better.serving and not worse.serving
