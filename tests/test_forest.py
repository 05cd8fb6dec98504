"""Tests for the random forest and its cross-validation on synthetic data with a known signal."""

import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from shelfcast.operators import split_statistics
from shelfcast.operators.forest import OUTPUT, Forest, ForestSettings
from shelfcast.operators.split_statistics import (
    BinnedRows,
    PoissonBootstrap,
    EmptyTrainingSetError,
)
from shelfcast.schemas import SchemaError
from tests.comparison import collect_column
from tests.made_up import frame
from tests.plain_trees import reference_forest_prediction, fit_best_first_tree

FEATURES = ["a", "b", "flat"]


@pytest.fixture(scope="module")
def planted(spark):
    rows = [
        (i, i % 7, i % 3, 1, 2 * (i % 7) ** 1.1 + 0.9 * (i % 3) ** 1.3)
        for i in range(200)
    ]
    return frame(spark, "i int, a int, b int, flat int, y double", rows)


def fit(df, **settings):
    return Forest.fit(df, FEATURES, "y", ["i"], ForestSettings(**settings))


@pytest.fixture(scope="module")
def forest(planted):
    return fit(planted, n_trees=4)


def collect_predictions(forest, df):
    return collect_column(forest.predict(df), OUTPUT, "i")


def r_squared(df, predictions):
    y = np.array(collect_column(df, "y", "i"))
    return 1 - np.mean((y - predictions) ** 2) / y.var()


def test_learns_signal_and_ranks_feature_importances(planted, forest):
    assert r_squared(planted, collect_predictions(forest, planted)) > 0.95
    importances = forest.importances()
    assert importances["a"] > importances["b"] > importances["flat"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def test_fit_is_independent_of_row_order_and_partitioning(planted, forest):
    shuffled_forest = fit(planted.orderBy(desc("i")).repartition(3), n_trees=4)
    assert collect_predictions(shuffled_forest, planted) == collect_predictions(
        forest, planted
    )


def test_fit_is_independent_of_parallelism(spark, monkeypatch):
    columns = [
        "id AS i",
        "id % 500 AS a",
        "id % 3 AS b",
        "1 AS flat",
        "id % 500 + hash(id) % 99 y",
    ]
    predictions = []
    for n_cores in (1, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_cores)
        df = session.range(0, 50_000, numPartitions=n_cores).selectExpr(*columns)
        predictions.append(
            collect_predictions(fit(df, n_trees=3), df.where("i < 1500"))
        )
    assert predictions[0] == predictions[1]


def test_save_and_load_preserve_predictions(spark, planted, forest, output):
    with pytest.raises(FileNotFoundError):
        Forest.load(spark, output)
    forest.save(spark, output)
    reloaded = Forest.load(spark, output)
    assert reloaded.features == FEATURES
    assert collect_predictions(reloaded, planted) == collect_predictions(
        forest, planted
    )


def test_null_feature_predicts_null_and_missing_column_raises(planted, forest):
    null_feature_df = planted.where("i < 2").withColumn(
        "b", when(col("i") > 0, col("b"))
    )
    assert collect_predictions(forest, null_feature_df) == [
        None,
        collect_predictions(forest, planted)[1],
    ]
    with pytest.raises(SchemaError, match="lacks required columns: b"):
        forest.predict(planted.drop("b"))


def test_fit_raises_on_empty_training_set(planted):
    with pytest.raises(EmptyTrainingSetError):
        fit(planted.limit(0))


def test_single_tree_is_resampled_until_bootstrap_is_nonempty(planted):
    single_row_df = planted.where("i = 5")
    single_tree_forest = fit(single_row_df, n_trees=1, sample_rate=0.3)
    assert collect_predictions(single_tree_forest, single_row_df) == pytest.approx(
        collect_column(single_row_df, "y")
    )


@pytest.fixture(scope="module")
def steep(spark):
    """Noisy data that favours unbalanced trees; duplicates of one row are a third of the table."""
    rng = random.Random(3)
    points = [(rng.randrange(40), rng.randrange(9)) for _ in range(600)]
    rows = [
        (i, a, b, 1, 1.4**a + 20 * b + rng.gauss(0, 9))
        for i, (a, b) in enumerate(points)
    ]
    return frame(
        spark, "i int, a int, b int, flat int, y double", rows + rows[:1] * 300
    )


@pytest.mark.parametrize(
    ("max_leaves", "max_depth"), [(20, 60), (20, 4), (7, 10), (1, 10)]
)
def test_trees_match_best_first_reference(steep, max_leaves, max_depth):
    value_cols = [col(name).cast("double") for name in ("y", *FEATURES)]
    counts_pdf = (
        steep.groupBy(xxhash64("i", *value_cols).alias("hash"), "y", *FEATURES)
        .count()
        .toPandas()
    )
    bootstrap = PoissonBootstrap(
        counts_pdf["hash"].to_numpy(), counts_pdf["count"].to_numpy(), 0.7
    )
    forest = fit(steep, n_trees=3, max_leaves=max_leaves, max_depth=max_depth)
    for tree_index, tree in enumerate(forest.trees):
        salt = random.Random(f"0 {tree_index}").getrandbits(64) | 1
        sample_pdf = counts_pdf.loc[
            counts_pdf.index.repeat(bootstrap.draws(salt, counts_pdf.index.to_numpy()))
        ]
        x = sample_pdf[FEATURES].to_numpy()
        y = sample_pdf["y"].to_numpy()
        expected = fit_best_first_tree(x, y, max_leaves, max_depth)
        assert tree.keys() == expected.keys()
        for node_id, node in tree.items():
            assert (node.n_samples, node.value) == pytest.approx(expected[node_id])
    if max_depth == 60:
        assert all(len(tree) == 39 and max(tree) >= 2**6 for tree in forest.trees)


def test_all_trees_and_depth_limits_share_one_pass_per_level(steep, monkeypatch):
    passes = []
    original_histograms = BinnedRows.histograms
    monkeypatch.setattr(
        BinnedRows,
        "histograms",
        lambda *args: passes.append(1) or original_histograms(*args),
    )
    forests = Forest.fit_depths(
        steep, FEATURES, "y", ["i"], ForestSettings(30), (3, 10, 60)
    )
    deepest_node_id = max(map(max, forests[60].trees))
    assert len(passes) <= deepest_node_id.bit_length() + 1 < 19


def test_predictions_match_reference_tree_traversal(planted, forest):
    rows = planted.orderBy("i").select(FEATURES).collect()
    assert collect_predictions(forest, planted) == pytest.approx(
        [reference_forest_prediction(forest, row) for row in rows]
    )


def test_merging_histograms_across_tasks_yields_same_forest(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(900).selectExpr(
        "id i", "id % 50 a", "id % 7 b", "1 flat", "sin(id) y"
    )
    expected = fit(df, n_trees=2, max_leaves=4)
    for name, value in {
        "ROWS_PER_TASK": 100,
        "MERGED_AT_ONCE": 3,
        "FETCHED_AT_ONCE": 1,
    }.items():
        monkeypatch.setattr(split_statistics, name, value)
    assert fit(df, n_trees=2, max_leaves=4) == expected


@pytest.mark.parametrize("copies", [1, 3, 10**9])
def test_bootstrap_weights_are_poisson_and_independent_across_trees(copies):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    bootstrap = PoissonBootstrap(hashes, np.full(len(hashes), copies), 0.7)
    row_indices = np.arange(len(hashes))
    first, second = (
        bootstrap.draws(random.Random(seed).getrandbits(64) | 1, row_indices)
        for seed in (1, 2)
    )
    assert (first.mean(), first.var()) == pytest.approx((0.7 * copies,) * 2, rel=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_max_bins_limits_split_thresholds_per_feature(steep):
    forest = fit(steep, n_trees=4, max_bins=4)
    splits = {
        node.split[:2] for tree in forest.trees for node in tree.values() if node.split
    }
    assert 0 < sum(feature == 0 for feature, _ in splits) <= 3


def test_constant_target_yields_single_leaf_trees_with_zero_importance(planted):
    forest = fit(planted.withColumn("y", lit(0.1)), n_trees=2)
    assert [list(tree) for tree in forest.trees] == [[1], [1]]
    assert set(collect_predictions(forest, planted)) == {0.1}
    assert set(forest.importances().values()) == {0}


@pytest.mark.parametrize("wrong", [{"n_trees": 0}, {"max_bins": 1}, {"sample_rate": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)
