"""Test categorical encodings and the feature job's outputs, encoding reuse and leakage prevention."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.operators.encoding import Encodings, rank_categories
from shelfcast.plans import features
from shelfcast.sources import runs
from tests.comparison import assert_tables_equal, collect_rows, collect_column
from tests.made_up import frame


def test_saved_encodings_preserve_ties_rank_gaps_and_exact_strings(spark, output):
    sales = [("a", 5), ("a ", 5), ('"c"\n', 9), ("", 1), ("no sales", None), (None, 3)]
    Encodings.fit(frame(spark, "name string, x int", sales), ["name"], "x", "sum").save(
        output
    )
    names = [*[name for name, _ in sales], "unseen"]
    encoded_df = Encodings.load(spark, output).apply(
        frame(spark, "i int, name string", enumerate(names)), ["name"]
    )
    assert collect_column(encoded_df, "name", "i") == [2, 2, 4, 1, None, None, None]


def test_rejects_unknown_aggregates_and_missing_encodings(odd, output):
    with pytest.raises(ValueError, match="median"):
        rank_categories(odd.weekly(), ["cat_id"], "sales_sum", ["median"])
    with pytest.raises(FileNotFoundError):
        features.build_features(odd.weekly(), output, encodings_path=output)


def test_build_features_writes_both_splits_and_reuses_encodings(odd, output, logged):
    weekly_df, cutoff = odd.weekly(), date(2016, 6, 3)
    features_df = features.build_features(weekly_df, output, cutoff)
    assert f"{weekly_df.count()} rows before the price filter" in logged.text
    assert len(list(Path(output).glob("encodings_*/by_column_name=*"))) == 4
    assert {path.name for path in Path(output).glob("features_*/by_*")} == {
        "by_split=train",
        "by_split=test",
    }
    assert (
        features_df.filter("split = 'test'").agg(F.min("date_max")).first()[0] == cutoff
    )

    encodings_path = runs.find_latest_run(odd.spark, output, "encodings")
    texas_df = features.build_features(
        weekly_df.filter("state_id = 'TX'"), output, cutoff, encodings_path
    )
    assert_tables_equal(texas_df, features_df.filter("state_id = 'TX'"))
    assert runs.find_latest_run(odd.spark, output, "encodings") == encodings_path


def perturb_sales(weekly_df, condition):
    sales = when(condition, length("id") * 50).otherwise(col("sales_sum"))
    return weekly_df.withColumn("sales_sum", sales)


def test_leak_free_train_rows_are_independent_of_holdout_sales(odd, output):
    weekly_df = odd.weekly()
    perturbed_df = perturb_sales(weekly_df, col("date_max") >= lit(HOLDOUT_START))
    feature_dfs = [
        features.build_features(df, output, leak_free=True)
        for df in (weekly_df, perturbed_df)
    ]
    assert_tables_equal(*[df.filter("split = 'train'") for df in feature_dfs])


def test_encode_holdout_reuses_saved_ranks_and_logs_unseen_values(odd, output, logged):
    encoded_df = features.encode_holdout(odd.weekly(), output)
    n_unseen_items = (
        encoded_df.filter("item_id IS NULL").select("id").distinct().count()
    )
    assert n_unseen_items > 0
    assert f"{n_unseen_items} unseen values of item_id" in logged.text
    reencoded_df = features.encode_holdout(
        perturb_sales(odd.weekly(), lit(True)), output
    )
    assert collect_rows(reencoded_df) == collect_rows(encoded_df)
