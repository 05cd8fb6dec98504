"""Tests for the statistical operators, using inputs with known results."""

import math

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import correlation
from shelfcast.operators.autocorrelation import autocorrelation
from shelfcast.operators.decomposition import ADDITIVE, decompose
from shelfcast.operators.kruskal import kruskal_wallis
from shelfcast.plans.sales_patterns import detect_store_day_outliers
from shelfcast.schemas import wide_sales
from tests.comparison import collect_rows, collect_column
from tests.made_up import SERIES, frame


def series(spark, values, dtype="long"):
    return frame(spark, f"t int, x {dtype}", enumerate(values))


def test_kruskal_wallis_corrects_for_ties(spark):
    rows = zip("aaabbbccc", "sssssssss", [1, 2, 2, 2, 3, 4, 4, 5, 6])
    df = frame(spark, "three string, one string, x int", rows)
    assert collect_rows(kruskal_wallis(df, "x", ["three", "one"])) == [
        ("one", 9, 1, None, None),
        (
            "three",
            9,
            3,
            pytest.approx(6.330435),
            pytest.approx(math.exp(-6.330435 / 2)),
        ),
    ]


def test_autocorrelation_uses_full_series_mean(spark):
    acf_df = autocorrelation(series(spark, [1, 2, 3, 4, 5]), [], "t", "x")
    assert collect_column(acf_df, "acf", "lag") == pytest.approx([1, 0.4, -0.1])
    std_errors = [0, math.sqrt(1 / 5), math.sqrt(1.32 / 5)]
    assert collect_column(acf_df, "band", "lag") == pytest.approx(
        [1.959964 * se for se in std_errors]
    )


def test_decomposition_with_even_period(spark):
    sales_df = series(spark, [2, 6, 4, 10, 6, 14])
    multiplicative = decompose(sales_df, [], period=2, time="t", value="x")
    assert collect_column(multiplicative, "trend", "t") == [None, 4.5, 6, 7.5, 9, None]
    assert collect_column(multiplicative, "seasonal", "t") == pytest.approx(
        [2 / 3, 4 / 3] * 3
    )
    assert collect_column(multiplicative, "resid", "t") == pytest.approx(
        [None, 1, 1, 1, 1, None]
    )
    additive = decompose(sales_df, [], period=2, model=ADDITIVE, time="t", value="x")
    assert collect_column(additive, "seasonal", "t") == [-2.25, 2.25] * 3
    assert collect_column(additive, "resid", "t") == [
        None,
        -0.75,
        0.25,
        0.25,
        -0.75,
        None,
    ]


def test_detects_outage_as_outlier_despite_weekly_seasonality(spark):
    noise = np.random.default_rng(4).integers(-30, 30, 140)
    daily_sales = {
        f"d_{n + 1}": 300 + 200 * (n % 7 == 0) + int(e) for n, e in enumerate(noise)
    }
    daily_sales["d_60"] = None
    wide_df = frame(
        spark, wide_sales(daily_sales), [(*SERIES[0], *daily_sales.values())]
    )
    (outlier,) = detect_store_day_outliers(wide_df).collect()
    assert (outlier.day_number, outlier.observed) == (60, 0)
    assert outlier.score < 0


def test_decompose_rejects_unknown_model(spark):
    with pytest.raises(ValueError, match="unknown model"):
        decompose(series(spark, [1]), [], model="mixed")


def test_correlation_merges_blocks_without_losing_precision(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = np.sort(rng.normal(size=600))
    pdf = pd.DataFrame(
        {
            "far": 1e9 + base,
            "gappy": np.where(
                rng.random(600) < 0.3, np.nan, base + rng.normal(size=600)
            ),
            "early": np.where(base < 0, rng.normal(size=600), np.nan),
            "flat_early": np.where(base < 0, 0.1, base),
        }
    )
    monkeypatch.setattr(correlation, "ROWS_PER_BLOCK", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    df = frame(
        session, ", ".join(f"{name} double" for name in pdf), pdf.values.tolist()
    )
    actual = correlation.correlation_matrix(df, list(pdf), decimals=9).toPandas()
    matrix = actual.pivot(index="column_a", columns="column_b", values="correlation")
    expected = pdf.assign(far=base).corr().loc[matrix.index, matrix.columns]
    assert math.isnan(matrix.loc["early", "flat_early"])
    np.testing.assert_allclose(matrix, expected, atol=1e-6)
