"""Check that sharing computation across folds and trees does not change the fitted forests."""

from pyspark.sql.functions import col

from shelfcast.operators import split_statistics
from shelfcast.operators.forest import Forest, ForestSettings


def test_forests_from_shared_subsets_match_independent_fits(spark):
    # The first 90 rows are duplicated in another fold; the rest are unique.
    folds_df = spark.range(290).selectExpr("id % 200 AS i", "id % 3 AS fold")
    df = folds_df.selectExpr("*", "i % 11 AS a", "sin(i) + i % 11 AS y")
    train_filters = [col("fold") != fold for fold in (0, 1)]
    settings = ForestSettings(2, 2)
    subsets = split_statistics.deduplicate_training_rows(
        df, ["a"], "y", ["i"], train_filters
    )
    for train_filter, subset in zip(train_filters, subsets, strict=True):
        train_df = df.filter(train_filter)
        assert (
            subset.n_distinct
            == subset.table.count()
            == train_df.select("i").distinct().count()
        )
        assert (subset.n_rows, subset.most_copies) == (train_df.count(), 2)
        expected_forest = Forest.fit(train_df, ["a"], "y", ["i"], settings)
        assert Forest.grow(subset, ["a"], settings, [2]) == {2: expected_forest}
