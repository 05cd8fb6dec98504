"""Test series for stationarity and compare stationary with non-stationary series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from shelfcast.functions.statistics import stationarity_label
from shelfcast.operators.dickey_fuller import dickey_fuller
from shelfcast.operators.histogram import (
    auto_histogram,
    density_grid,
    fixed_width_histogram,
)
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.rollup import ALL, aggregate_series
from shelfcast.operators.windows import series_window
from shelfcast.schemas import SERIES_KEYS, nullable_fields, required
from shelfcast.sources import runs
from shelfcast.sources.inputs import read_table
from shelfcast.sources.outputs import write_csv
from shelfcast.sources.workspace import materialize

SALES_BIN_WIDTH = 2.5
PVALUE_DECIMALS = 4

TEST_RESULT_SCHEMA = StructType(
    required(LongType(), "n")
    + nullable_fields(IntegerType(), "used_lag")
    + nullable_fields(DoubleType(), "adf_statistic", "pvalue")
    + nullable_fields(
        DoubleType(), "critical_val_1", "critical_val_5", "critical_val_10"
    )
    + required(IntegerType(), "stationarity")
)


def series_tests(weekly: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test on weekly sales grouped by ``keys``."""
    return dickey_fuller(weekly, keys).select(*keys, *TEST_RESULT_SCHEMA.names)


def save_series_tests(
    weekly: DataFrame, output: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Test every series, write the results as CSV to a timestamped run path, and read them back."""
    return write_csv(
        series_tests(weekly, keys), runs.new_run_path(output, "stationarity")
    )


def load_series_tests(spark: SparkSession, path: str) -> DataFrame:
    """Read item-store results written by ``save_series_tests``."""
    schema = StructType(
        required(StringType(), *SERIES_KEYS) + TEST_RESULT_SCHEMA.fields
    )
    return read_table(spark, path, schema)


def with_stationarity_labels(df: DataFrame, adf_results: DataFrame) -> DataFrame:
    """Add the ``stationarity`` flag and ``label`` of each row's series."""
    flagged_df = lookup_join(
        df, adf_results.select(*SERIES_KEYS, "stationarity"), SERIES_KEYS
    )
    return flagged_df.withColumn("label", stationarity_label(col("stationarity")))


def stationarity_report(
    weekly: DataFrame, output: str, tests_path: str | None = None
) -> DataFrame:
    """Write a weekly sales histogram and the series count for each stationarity label.

    Loads existing results from ``tests_path`` if given; otherwise runs the tests and saves them.
    """
    if tests_path:
        adf_results = load_series_tests(weekly.sparkSession, tests_path)
    else:
        adf_results = save_series_tests(weekly, output)
    weighted_df = weekly.withColumn("count", lit(1))
    labelled_df = with_stationarity_labels(
        aggregate_series(weighted_df, SERIES_KEYS, "sales_sum", "count"), adf_results
    )
    counts_df = materialize(
        labelled_df.groupBy("label", "sales_sum").agg(F.sum("count").alias("n"))
    )
    histogram_df = fixed_width_histogram(
        counts_df, ["sales_sum"], SALES_BIN_WIDTH, hue=["label"], weight="n"
    )
    label = stationarity_label(col("stationarity")).alias("label")
    label_counts_df = adf_results.groupBy(label).agg(count("*").alias("n_series"))
    report_df = histogram_df.join(broadcast(label_counts_df), "label", "left").select(
        "label", "bin", "bin_lo", col("n").alias("n_rows"), "n_series"
    )
    return write_csv(report_df, runs.new_run_path(output, "sales_by_stationarity"))


def state_and_group_tests(
    weekly: DataFrame, groups: Sequence[str] = ("cat_id",)
) -> DataFrame:
    """Run the ADF test on total sales per state and per category (or other ``groups``) in it."""
    levels = explode(lit(["state", "category"] if groups else ["state"]))
    is_state = col("level") == "state"
    group_columns = {name: when(is_state, ALL).otherwise(col(name)) for name in groups}
    totals_df = aggregate_series(weekly, ["state_id", *groups]).withColumn(
        "level", levels
    )
    return series_tests(
        totals_df.withColumns(group_columns), ["level", "state_id", *groups]
    )


def label_counts(adf_results: DataFrame) -> DataFrame:
    """Count series per state and label, ranked within each state by descending count."""
    rank_window = Window.partitionBy("state_id").orderBy(desc("n_series"), "label")
    return (
        adf_results.groupBy(
            "state_id", stationarity_label(col("stationarity")).alias("label")
        )
        .agg(
            count("*").alias("n_series"),
            count_if(col("pvalue").isNull()).alias("n_untestable"),
        )
        .withColumn("position", row_number().over(rank_window))
    )


def _get_valid_test_results(adf_results: DataFrame) -> DataFrame:
    pvalue = bround("pvalue", PVALUE_DECIMALS).alias("pvalue")
    return materialize(
        adf_results.select("stationarity", "adf_statistic", pvalue)
    ).dropna()


def result_histograms(adf_results: DataFrame) -> DataFrame:
    """Return ADF statistic and p-value histograms, sharing bin edges across stationarity flags."""
    measures = ["adf_statistic", "pvalue"]
    unpivoted_df = _get_valid_test_results(adf_results).unpivot(
        "stationarity", measures, "measure", "value"
    )
    return auto_histogram(
        unpivoted_df, "value", by=["measure"], hue=["stationarity"]
    ).select(
        "measure", "stationarity", "bin", "bin_lo", "bin_hi", col("n").alias("n_series")
    )


def result_density(adf_results: DataFrame) -> DataFrame:
    """Return the joint distribution of p-value and ADF statistic as a grid of series counts."""
    axes = {"pvalue": "pvalue", "statistic": "adf_statistic"}
    grid_df = density_grid(
        _get_valid_test_results(adf_results), axes, hue=["stationarity"]
    )
    return grid_df.withColumnRenamed("n", "n_series")


def differencing_order(weekly: DataFrame, max_diffs: int = 2) -> DataFrame:
    """Return the differencing order each series needs for stationarity and its final ADF result."""
    status = when(col("pvalue").isNull(), "untestable").otherwise(
        stationarity_label(col("stationarity"))
    )
    return dickey_fuller(weekly, SERIES_KEYS, max_diffs=max_diffs).select(
        *SERIES_KEYS, "n_diffs", "n", "adf_statistic", "pvalue", status.alias("status")
    )


def differenced_sales(weekly: DataFrame, max_diffs: int = 2) -> DataFrame:
    """Return each series' totals with a ``differenced`` column at the order the series needs.

    Use this as input to models that assume stationarity. ``differenced`` is null for the first
    ``n_diffs`` rows of each series.
    """
    totals_df = materialize(aggregate_series(weekly, SERIES_KEYS))
    diff_orders_df = differencing_order(totals_df, max_diffs).select(
        *SERIES_KEYS, "n_diffs", "status"
    )
    result_df = totals_df.join(diff_orders_df.hint("merge"), list(SERIES_KEYS))
    result_df = result_df.withColumn("differenced", col("sales_sum"))
    previous_value = lag("differenced").over(series_window(SERIES_KEYS))
    for diffs_applied in range(max_diffs):
        value_to_subtract = when(
            col("n_diffs") > diffs_applied, previous_value
        ).otherwise(0)
        result_df = result_df.withColumn(
            "differenced", col("differenced") - value_to_subtract
        )
    return result_df
