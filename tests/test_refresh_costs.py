"""Tests for the scan and unpivot costs of a model refresh, excluding the fit itself."""

from datetime import timedelta

from pyspark.sql.functions import col

from shelfcast.operators.encoding import rank_categories
from shelfcast.operators.forest import ForestSettings
from shelfcast.plans.model_refresh import ModelRegistry
from tests.comparison import assert_tables_equal


def test_mean_encoding_unpivots_one_row_per_category_combination(spark, monkeypatch):
    columns = [
        "string(nullif(id % 3, 0)) a",
        "string(id % 4) b",
        "IF(id % 4 > 0, id, NULL) y",
    ]
    input_df = spark.range(600).selectExpr(*columns)
    expected = rank_categories(input_df, ["a", "b"], "y", ["mean", "max"]).filter(
        "agg = 'mean'"
    )
    row_counts = []
    original_unpivot = type(input_df).unpivot

    def spy_unpivot(df, *args):
        row_counts.append(df.count())
        return original_unpivot(df, *args)

    monkeypatch.setattr(type(input_df), "unpivot", spy_unpivot)
    assert_tables_equal(rank_categories(input_df, ["a", "b"], "y", ["mean"]), expected)
    assert max(row_counts) == 12


def test_candidate_models_read_only_the_evaluation_window(odd, output, monkeypatch):
    counts_before_start = []
    original_forecasts = ModelRegistry._forecasts

    def spy_forecasts(registry, candidate, history, start):
        stored_df = odd.spark.read.parquet(*history.inputFiles())
        counts_before_start.append(stored_df.filter(col("date_max") < start).count())
        return original_forecasts(registry, candidate, history, start)

    monkeypatch.setattr(ModelRegistry, "_forecasts", spy_forecasts)
    ModelRegistry(odd.spark, output).refresh(
        odd.weekly(), timedelta(7), ForestSettings(1, 1)
    )
    assert counts_before_start == [0]
