"""Check sketch estimates and bootstrap confidence bands against exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfcast.operators import bootstrap, sketches
from shelfcast.queries import profiles
from tests.comparison import collect_rows
from tests.made_up import frame


@pytest.fixture(params=["odd", "medium"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(tables):
    sales_by_store = dict(
        list(pd.read_parquet(tables.path("weekly_sales")).groupby("store_id"))
    )
    rows = profiles.approx_numeric_quantiles(tables.spark, tables.folder).collect()
    assert len(rows) == len(sales_by_store) * 3 * 4
    for row in rows:
        values = sales_by_store[row.store_id][row.column_name].dropna()
        probability = row.percent / 100
        assert row.n == len(values)
        if row.n == 0:
            assert row.estimate is None
        else:
            assert (values == row.estimate).any()
            assert (values < row.estimate).sum() <= (probability + 0.002) * row.n + 1
            assert (values <= row.estimate).sum() >= (probability - 0.002) * row.n - 1


def test_small_distinct_counts_are_exact(tables):
    weekly_pdf = pd.read_parquet(tables.path("weekly_sales")).query("sales_sum > 0")
    dates = weekly_pdf.date_max.astype(str)
    periods_pdf = pd.concat(
        weekly_pdf.assign(period=p) for p in (dates.str[:7], dates.str[:4], "all")
    )
    expected = [
        (*key, column, len(group), group[column].nunique())
        for key, group in periods_pdf.groupby(["state_id", "period"])
        for column in ("id", "item_id", "store_id")
    ]
    assert (
        collect_rows(profiles.approx_distinct_counts(tables.spark, tables.folder))
        == expected
    )


def test_large_distinct_counts_ignore_duplicates_and_partitioning(spark):
    unique_df = spark.range(200_000).withColumn("day", lit(date(2015, 3, 1)))
    duplicated_df = unique_df.union(unique_df.where("id > 50000")).repartition(3)
    baseline, with_duplicates = (
        collect_rows(
            sketches.approx_distinct_by_period(df, ["id"], "day").select("estimate")
        )
        for df in (unique_df, duplicated_df)
    )
    assert baseline == with_duplicates == [(pytest.approx(200_000, rel=0.03),)] * 3


def check_frequent_items(result_rows, input_pdf):
    for column in input_pdf:
        counts = input_pdf[column].value_counts()
        n_total = input_pdf[column].count()
        reported = {row.value: row for row in result_rows if row.column_name == column}
        assert set(counts[counts >= 0.01 * n_total].index) <= set(reported)
        for value, row in reported.items():
            assert row.n_total == n_total
            assert counts[value] >= 0.008 * n_total
            assert abs(row.estimate - counts[value]) <= 0.001 * n_total


def test_frequent_values_in_daily_sales_are_within_error_bounds(tables):
    strings_pdf = pd.read_parquet(tables.path("daily_sales")).select_dtypes("object")
    check_frequent_items(
        profiles.approx_frequent_values(tables.spark, tables.folder).collect(),
        strings_pdf,
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id < 3000 THEN 'enough' WHEN id < 5300 THEN 'too few' ELSE string(id) END"
    df = spark.range(300_000).selectExpr(f"{text_expr} AS text")
    check_frequent_items(
        sketches.frequent_values(df, ["text"]).collect(), df.toArrow().to_pandas()
    )


def exact_bootstrap_quantiles(values, probabilities):
    """Compute exact quantiles of the bootstrap mean of integers by convolving their distribution."""
    n, min_value = len(values), min(values)
    pmf = np.bincount(np.array(values) - min_value) / n
    fft_size = n * len(pmf)
    cdf = np.cumsum(np.fft.irfft(np.fft.rfft(pmf, fft_size) ** n, fft_size))
    return min_value + np.searchsorted(cdf, probabilities) / n


def check_confidence_band(row, values):
    assert (row.n, row.mean_value) == (len(values), pytest.approx(np.mean(values)))
    if row.n == 1:
        assert row.band_lo is None and row.band_hi is None
    else:
        lo_min, lo_max, hi_min, hi_max = exact_bootstrap_quantiles(
            values, [0.005, 0.06, 0.94, 0.995]
        )
        assert lo_min - 1e-9 <= row.band_lo <= lo_max + 1e-9
        assert hi_min - 1e-9 <= row.band_hi <= hi_max + 1e-9


def test_bootstrap_bands_approximate_exact_quantiles(tables):
    weekly_pdf = pd.read_parquet(tables.path("weekly_sales"))
    sales_by_group = (
        weekly_pdf.groupby(["state_id", "cat_id", "date_max"])
        .sales_sum.agg(list)
        .to_dict()
    )
    rows = profiles.mean_trend_bootstrap(tables.spark, tables.folder).collect()
    assert len(rows) == len(sales_by_group)
    for row in rows:
        check_confidence_band(row, sales_by_group[row[:3]])


@pytest.mark.parametrize("values_per_shard", [5, 2_000])
def test_sharded_bootstrap_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch, values_per_shard
):
    monkeypatch.setattr(bootstrap, "VALUES_PER_SHARD", values_per_shard)
    values = [*np.random.default_rng(2).geometric(0.1, 3_000).tolist(), 900]
    input_df = frame(spark, "g string, x int", [("all", x) for x in values])
    band, repartitioned_band = (
        bootstrap.bootstrap_mean_band(df, "x", ["g"]).first()
        for df in (input_df, input_df.repartition(3))
    )
    check_confidence_band(band, values)
    assert band == repartitioned_band
