"""Vectorized augmented Dickey-Fuller test (Said and Dickey, 1984) for grouped time series.

The regression has a constant and no trend, and its lag order is selected by AIC. Spark aggregates
and sorts the series; each task fits equal-length series in batches as stacked matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, size

from shelfcast.functions.statistics import SIGNIFICANCE, significance_flag
from shelfcast.operators.rollup import collect_series_arrays

# MacKinnon's (1994) p-value approximation: the valid range of the test statistic, the cutoff
# between the two polynomials, and their coefficients in order of increasing degree.
STATISTIC_RANGE = (-18.83, 2.74)
SMALL_P_MAX_STATISTIC = -1.61
SMALL_P_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
LARGE_P_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon's (2010) critical values by significance level (%), as polynomials in 1 / observations.
CRITICAL_POLYNOMIALS = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.04),
    10: (-2.56677, -1.5384, -2.809),
}

# A column is treated as linearly dependent if its residual norm is below this fraction of its norm.
_DEPENDENCE_TOLERANCE = 1e-10
_SERIES_PER_FIT = 256


def dickey_fuller(
    df: DataFrame,
    by: Sequence[str],
    time: str = "date_max",
    value: str = "sales_sum",
    max_diffs: int = 0,
) -> DataFrame:
    """Test each group's aggregated time series for a unit root. Gaps are not filled.

    Returns ``n_diffs, n, used_lag, adf_statistic, pvalue``, the three critical values and the
    ``stationarity`` flag. A series that is too short, or whose maximum-lag regression is singular
    or fits exactly, cannot be tested and gets null results and flag 0. A non-stationary series is
    differenced and retested up to ``max_diffs`` times, and the last result is returned.
    """

    @pandas_udf("n_diffs int, used_lag int, adf_statistic double, pvalue double")
    def adf_udf(series: pd.Series) -> pd.DataFrame:
        results = np.empty((len(series), 4))
        lengths = series.map(len).to_numpy()
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                indices, math.ceil(len(indices) / _SERIES_PER_FIT)
            ):
                results[batch] = _test_until_stationary(
                    np.stack(series.values[batch]), max_diffs
                )
        return pd.DataFrame(
            results, columns=["n_diffs", "used_lag", "adf_statistic", "pvalue"]
        )

    results_df = collect_series_arrays(df, by, time, value).withColumn(
        "_test", adf_udf("series")
    )
    n = (size("series") - col("_test.n_diffs")).cast("long")
    n_obs = n - 1 - col("_test.used_lag")
    critical_values = [
        sum(coef * F.pow(n_obs, -power) for power, coef in enumerate(polynomial)).alias(
            f"critical_val_{level}"
        )
        for level, polynomial in CRITICAL_POLYNOMIALS.items()
    ]
    return results_df.select(
        *by,
        "_test.n_diffs",
        n.alias("n"),
        "_test.used_lag",
        "_test.adf_statistic",
        "_test.pvalue",
        *critical_values,
        significance_flag(col("_test.pvalue")).alias("stationarity"),
    )


def _test_until_stationary(series: np.ndarray, max_diffs: int) -> np.ndarray:
    """Return the differencing order, lag, statistic and p-value for each row of ``series``."""
    results = np.empty((len(series), 4))
    pending = np.arange(len(series))
    for n_diffs in range(max_diffs + 1):
        lags, statistics = _test(np.diff(series[pending], n_diffs))
        pvalues = _pvalues(statistics)
        results[pending, 0] = n_diffs
        results[pending, 1:] = np.column_stack([lags, statistics, pvalues])
        pending = pending[pvalues >= SIGNIFICANCE]
    return results


def _test(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected lag and ADF statistic for each row of ``series``; NaN if untestable."""
    n_series, n = series.shape
    lags, statistics = np.full((2, n_series), np.nan)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if max_lag < 0 or n_series == 0:
        return lags, statistics

    # With the response as the last column, one QR factorization yields the fits for all lag orders.
    design = _design_matrix(series, max_lag)
    r = np.linalg.qr(design, mode="r")
    residual_norms = np.abs(np.diagonal(r, axis1=1, axis2=2))
    testable = (residual_norms > _DEPENDENCE_TOLERANCE * np.linalg.norm(r, axis=1)).all(
        axis=1
    )
    rss = np.cumsum(r[testable, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    n_obs = design.shape[1]
    aic = n_obs * np.log(rss / n_obs) + 2 * np.arange(max_lag + 1)
    lags[testable] = aic.argmin(axis=1)

    for lag in np.unique(lags[testable]).astype(int):
        # With the level as the last regressor, its t-statistic comes from R's bottom-right block.
        column_order = [0, *range(2, lag + 2), 1, lag + 2]
        design = _design_matrix(series[lags == lag], lag)[:, :, column_order]
        r = np.linalg.qr(design, mode="r")
        residual_std = np.abs(r[:, -1, -1]) / math.sqrt(design.shape[1] - lag - 2)
        statistics[lags == lag] = np.sign(r[:, -2, -2]) * r[:, -2, -1] / residual_std
    return lags, statistics


def _design_matrix(series: np.ndarray, lag: int) -> np.ndarray:
    """Build each series' columns: constant, lagged level, ``lag`` lagged differences, response."""
    diffs = sliding_window_view(np.diff(series), lag + 1, axis=1)[:, :, ::-1]
    # Shifting the level affects only the intercept, and keeps large totals well conditioned.
    level = (series[:, lag:-1] - series[:, [lag]])[:, :, None]
    return np.concatenate(
        [np.ones_like(level), level, diffs[:, :, 1:], diffs[:, :, :1]], 2
    )


def _pvalues(statistics: np.ndarray) -> np.ndarray:
    z = np.where(
        statistics <= SMALL_P_MAX_STATISTIC,
        polyval(statistics, SMALL_P_POLYNOMIAL),
        polyval(statistics, LARGE_P_POLYNOMIAL),
    )
    normal_cdf = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in z])
    min_stat, max_stat = STATISTIC_RANGE
    return np.select(
        [statistics < min_stat, statistics > max_stat], [0.0, 1.0], normal_cdf
    )
