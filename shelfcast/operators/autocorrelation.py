"""Per-group sample autocorrelation with Bartlett's 95% confidence band."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, posexplode_outer, size

from shelfcast.functions.statistics import Z_95
from shelfcast.operators.rollup import collect_series_arrays


def autocorrelation(
    df: DataFrame, by: Sequence[str], time: str = "date_max", value: str = "sales_sum"
) -> DataFrame:
    """Return ``lag, n, acf, band`` for each group's aggregated time series. Gaps are not filled.

    Lags range from 0 to ``min(ceil(10 log10 n), n div 2)``. Every lag uses the mean and variance
    of the full series. ``band`` is the half-width of the confidence band. A constant series still
    produces rows, with null ``acf`` and ``band``.
    """

    @pandas_udf("acf array<double>, band array<double>")
    def correlogram(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_correlogram, series), columns=["acf", "band"])

    correlograms = collect_series_arrays(df, by, time, value).select(
        *by,
        size("series").cast("long").alias("n"),
        correlogram("series").alias("_found"),
    )
    lags = correlograms.select("*", posexplode_outer("_found.acf").alias("lag", "acf"))
    return lags.select(
        *by, "lag", "n", "acf", col("_found.band")[col("lag")].alias("band")
    )


def _correlogram(series: np.ndarray) -> tuple[Sequence, Sequence]:
    n = len(series)
    n_lags = min(math.ceil(10 * math.log10(max(n, 1))), n // 2)
    if n == 0 or series.min() == series.max():
        return [None] * (n_lags + 1), [None] * (n_lags + 1)
    centred = series - series.mean()
    lagged_products = np.correlate(np.concatenate([centred, np.zeros(n_lags)]), centred)
    acf = lagged_products / lagged_products[0]
    # The cumulative sum includes acf[0] ** 2 = 1, so 2 * sum - 1 equals Bartlett's 1 + 2 * S,
    # where S is the sum of squared autocorrelations at the preceding nonzero lags.
    band = Z_95 * np.sqrt((2 * np.cumsum(acf[:-1] ** 2) - 1) / n)
    return acf, np.concatenate([[0.0], band])
