"""Tests for training, scoring and reporting, evaluated on holdout weeks of the supplied tables."""

import csv
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from shelfcast.operators.forest import Forest
from shelfcast.operators.split_statistics import EmptyTrainingSetError
from shelfcast.plans import features, stationarity, training
from shelfcast.queries import models
from shelfcast.queries.features_sql import TRAINING_FRAME
from shelfcast.sources import runs
from shelfcast.streaming.forecasting import score_forecasts
from shelfcast.streaming.runner import read_stream
from tests.comparison import assert_tables_equal, log_r_squared, run_sql


@pytest.fixture(scope="module")
def rows(medium):
    return training.materialize_training_frame(medium.weekly())


@pytest.fixture(scope="module")
def expected(medium):
    return run_sql(medium.folder, TRAINING_FRAME).to_pandas()


@pytest.fixture(scope="module")
def trained(spark, rows, tmp_path_factory):
    """Train the default forest and return its metrics and saved model path."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    return training.train_forest(rows, output_dir).collect(), runs.find_latest_run(
        spark, output_dir, "model"
    )


@pytest.fixture(scope="module")
def forest(spark, trained):
    return Forest.load(spark, trained[1])


@pytest.fixture(scope="module")
def scored(rows, trained, tmp_path_factory):
    return training.score_saved_model(
        rows, trained[1], str(tmp_path_factory.mktemp("scored"))
    )


@pytest.fixture(scope="module")
def splits(scored):
    return dict(list(scored.toArrow().to_pandas().groupby("split")))


def test_reported_metrics_match_reloaded_model(trained, splits, expected):
    train_sales = expected.query("split == 'train'").sales_sum
    assert {row.split: row.n_rows for row in trained[0]} == Counter(expected.split)
    for row in trained[0]:
        split_pdf = splits[row.split]
        assert row.rmse**2 == pytest.approx(row.mse) == (split_pdf.error**2).mean()
        assert (
            row.mse
            < row.actual_variance
            == pytest.approx(split_pdf.actuals.var(ddof=0))
        )
        assert 0.2 < row.r2_log == pytest.approx(log_r_squared(split_pdf))
        assert split_pdf.predictions.between(train_sales.min(), train_sales.max()).all()


def test_training_raises_on_empty_train_split(rows, output):
    with pytest.raises(EmptyTrainingSetError, match="no complete train rows"):
        training.train_forest(rows.where("split = 'test'"), output)


def test_writes_importances_in_descending_order(spark, forest, output):
    training.write_importances(spark, forest, output)
    (path,) = Path(output).glob("feature_importance_*/*.csv")
    records = list(csv.DictReader(path.read_text().splitlines()))
    scores = {record["feature"]: float(record["impurity_score"]) for record in records}
    assert sorted(scores) == sorted(training.FEATURES)
    assert list(scores.values()) == sorted(scores.values(), reverse=True)
    assert sum(score for name, score in scores.items() if "sales" in name) > 0.5


def test_restarted_stream_matches_batch_scoring(
    spark, rows, trained, scored, tmp_path, output
):
    source_dir = str(tmp_path / "feed")
    for month_filter in ("month = 6", "month < 6"):
        rows.where(f"split = 'test' AND {month_filter}").repartition(2).write.parquet(
            source_dir, "append"
        )
        stream_df = read_stream(
            spark, source_dir, training.TRAINING_FRAME_SCHEMA, files_per_batch=1
        )
        forecasts_df = score_forecasts(stream_df, trained[1], output)
    assert_tables_equal(forecasts_df, scored.where("split = 'test'").drop("split"))


def test_exported_trees_have_twenty_leaves_and_match_model_predictions(
    medium, expected, splits
):
    exported_df = models.export_forest_trees(medium.spark, medium.folder)
    expected_schema = "tree int, node int, feature string, threshold double, n_samples bigint, value double"
    assert ", ".join(map(" ".join, exported_df.dtypes)) == expected_schema
    nodes = {(row.tree, row.node): row for row in exported_df.collect()}
    leaves = [
        key
        for key, row in nodes.items()
        if row.feature is None and row.threshold is None
    ]
    assert Counter(tree_id for tree_id, _ in leaves) == dict.fromkeys(range(1, 51), 20)
    assert 2**6 <= max(node_id for _, node_id in leaves) < 2**11
    for tree_id, node_id in nodes.keys() - leaves:
        parent, *children = (
            nodes[tree_id, n] for n in (node_id, 2 * node_id, 2 * node_id + 1)
        )
        assert parent.n_samples == sum(child.n_samples for child in children)
        weighted_sum = sum(child.n_samples * child.value for child in children)
        assert parent.n_samples * parent.value == pytest.approx(weighted_sum)

    def predict_tree(tree_id, row, node_id=1):
        node = nodes[tree_id, node_id]
        if node.feature is None:
            return node.value
        return predict_tree(
            tree_id, row, 2 * node_id + (row[node.feature] > node.threshold)
        )

    for row in expected.merge(splits["test"]).to_dict("records"):
        log_prediction = np.mean(
            [predict_tree(tree_id, row) for tree_id in range(1, 51)]
        )
        assert row["predictions"] == pytest.approx(np.exp(log_prediction) - 0.01)
