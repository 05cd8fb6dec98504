"""Check the augmented Dickey-Fuller (ADF) test and its reports against a per-lag OLS reference."""

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators.dickey_fuller import dickey_fuller
from shelfcast.plans import stationarity
from shelfcast.queries import diagnostics, steps
from shelfcast.schemas import SERIES_KEYS
from shelfcast.sources import runs
from tests.comparison import collect_rows
from tests.made_up import frame

UNTESTABLE_RESULT = (None, None, None)


def fit_adf_regression(x, lag, n_obs):
    diffs = np.diff(x)
    times = range(len(diffs) - n_obs, len(diffs))
    design = np.array(
        [[x[t], 1, *[diffs[t - j] for j in range(1, lag + 1)]] for t in times]
    )
    response = diffs[-n_obs:]
    coefficients = np.linalg.lstsq(design, response)[0]
    return (
        design,
        response,
        coefficients,
        ((response - design @ coefficients) ** 2).sum(),
    )


def reference_adf_test(values):
    """Compute the ADF lag, test statistic and p-value directly from their definitions."""
    x, n = np.array(values, float), len(values)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    m = n - 1 - max_lag
    if (
        max_lag < 0
        or np.linalg.matrix_rank(np.column_stack(fit_adf_regression(x, max_lag, m)[:2]))
        < max_lag + 3
    ):
        return UNTESTABLE_RESULT
    lag = min(
        range(max_lag + 1),
        key=lambda p: m * math.log(fit_adf_regression(x, p, m)[3] / m) + 2 * p,
    )
    design, _, coefficients, rss = fit_adf_regression(x, lag, n - 1 - lag)
    variance = rss / (len(design) - lag - 2) * np.linalg.inv(design.T @ design)[0, 0]
    t = coefficients[0] / math.sqrt(variance)
    if t <= -1.61:
        z = 2.1659 + 1.4412 * t + 0.038269 * t**2
    else:
        z = 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    return lag, t, 1.0 if t > 2.74 else 0.0 if t < -18.83 else NormalDist().cdf(z)


def aggregate_weekly_sales(tables, keys):
    weekly = pd.read_parquet(tables.path("weekly_sales"))
    return {
        key: group.groupby("date_max").sales_sum.sum().tolist()
        for key, group in weekly.groupby(list(keys))
    }


def check_adf_result(row, values):
    expected = reference_adf_test(values)
    assert row.n == len(values)
    assert (row.used_lag, row.adf_statistic, row.pvalue) == pytest.approx(
        expected, abs=1e-7
    )
    assert row.stationarity == int(expected != UNTESTABLE_RESULT and expected[2] < 0.05)
    assert (row.critical_val_5 is None) == (expected == UNTESTABLE_RESULT)


def test_adf_on_known_and_degenerate_series(spark):
    noise = np.array([pow(48271, t, 2**31 - 1) % 21 - 10 for t in range(1, 121)])
    cases = {
        "noise": 100 + noise,
        "far noise": 10**12 + noise,
        "walk": 100 + noise.cumsum(),
        "growth": (1.08 ** np.arange(120)).astype(int) + noise,
        "four": [1, 5, 2, 9],
        "three": [1, 5, 2],
        "constant": [4] * 50,
        "line": range(50),
        "cycle": [1, 7, 2] * 20,
        "late start": [0] * 48 + [3, 1],
    }
    rows = [
        (name, t, int(x))
        for name, values in cases.items()
        for t, x in enumerate(values)
    ]
    adf_df = dickey_fuller(
        frame(spark, "id string, t int, x long", rows[::-1]), ["id"], "t", "x"
    )
    actual = {row.id: row for row in adf_df.collect()}

    for name, values in (cases | {"far noise": noise}).items():
        check_adf_result(actual[name], values)
    untestable = {name for name, row in actual.items() if row.pvalue is None}
    assert untestable == {"three", "constant", "line", "cycle", "late start"}
    assert actual["noise"].adf_statistic == pytest.approx(-10.528397)
    assert actual["walk"].pvalue == pytest.approx(0.808036)
    assert actual["growth"].pvalue == 1
    critical_values = [actual["walk"][f"critical_val_{level}"] for level in (1, 5, 10)]
    assert critical_values == pytest.approx([-3.486535, -2.886151, -2.579896])


@pytest.fixture(scope="module", params=["odd", "medium"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(tables):
    return diagnostics.stationarity_table(tables.spark, tables.folder).collect()


def label(row):
    return "stationary" if row.stationarity else "non-stationary"


def test_adf_matches_reference_for_every_series(tables, results):
    series = aggregate_weekly_sales(tables, SERIES_KEYS)
    assert len(results) == len(series)
    for row in results:
        check_adf_result(row, series[row[:5]])


def test_adf_matches_reference_by_state_category_and_store(tables):
    series = {
        ("state", *key, "all"): x
        for key, x in aggregate_weekly_sales(tables, ["state_id"]).items()
    }
    series |= {
        ("category", *key): x
        for key, x in aggregate_weekly_sales(tables, ["state_id", "cat_id"]).items()
    }
    for row in diagnostics.adf_by_category(tables.spark, tables.folder).collect():
        check_adf_result(row, series.pop(row[:3]))
    store_series = aggregate_weekly_sales(tables, ["store_id"])
    for row in diagnostics.adf_by_store(tables.spark, tables.folder).collect():
        check_adf_result(row, store_series.pop(row[:1]))
    assert not series and not store_series


def test_differencing_stops_once_stationary_or_untestable(tables):
    series = aggregate_weekly_sales(tables, SERIES_KEYS)
    for row in diagnostics.differencing_order(tables.spark, tables.folder).collect():
        values = series.pop(row[:5])
        *earlier, last = [
            reference_adf_test(np.diff(values, k)) for k in range(row.n_diffs + 1)
        ]
        assert all(pvalue >= 0.05 for *_, pvalue in earlier)
        assert row.n == len(values) - row.n_diffs
        assert (row.adf_statistic, row.pvalue) == pytest.approx(last[1:], abs=1e-7)
        if last == UNTESTABLE_RESULT:
            assert row.status == "untestable"
        elif last[2] < 0.05:
            assert row.status == "stationary"
        else:
            assert (row.status, row.n_diffs) == ("non-stationary", 2)
    assert not series


def test_differencing_order_is_applied_per_series(tables):
    series = aggregate_weekly_sales(tables, SERIES_KEYS)
    actual = (
        diagnostics.differenced_sales(tables.spark, tables.folder).toArrow().to_pandas()
    )
    assert actual.n_diffs.nunique() > 1
    for key, group in actual.sort_values("date_max").groupby(list(SERIES_KEYS)):
        (order,) = set(group.n_diffs)
        expected = np.diff(series.pop(key), order)
        np.testing.assert_array_equal(
            group.differenced, [np.nan] * order + list(expected)
        )
        if set(group.status) == {"stationary"}:
            assert reference_adf_test(expected)[2] < 0.05
    assert not series


def test_summary_orders_labels_by_descending_count(tables, results):
    counts = Counter((row.state_id, label(row)) for row in results)
    untestable = Counter(
        (row.state_id, label(row)) for row in results if row.pvalue is None
    )
    sorted_keys = sorted(counts, key=lambda key: (key[0], -counts[key], key[1]))
    summary_df = diagnostics.stationarity_summary(tables.spark, tables.folder)
    assert [row[:4] for row in collect_rows(summary_df, "state_id", "position")] == [
        (*key, counts[key], untestable[key]) for key in sorted_keys
    ]


def test_labels_propagate_to_weekly_rows_and_histogram_bins(tables, results):
    labels = {row[:5]: label(row) for row in results}
    actual = steps.series_labels(tables.spark, tables.folder).collect()
    assert {row[:5]: row.label for row in actual} == labels

    weekly = pd.read_parquet(tables.path("weekly_sales"))
    row_labels = [labels[tuple(key)] for key in weekly[list(SERIES_KEYS)].values]
    counts_df = (
        steps.labelled_rows(tables.spark, tables.folder).groupBy("id", "label").count()
    )
    assert {row[:2]: row[2] for row in counts_df.collect()} == Counter(
        zip(weekly.id, row_labels)
    )

    low = weekly.sales_sum.min()
    high = weekly.sales_sum.max()
    bins = np.minimum(
        (weekly.sales_sum - low) // 2.5, math.ceil((high - low) / 2.5) - 1
    )
    n_series = Counter(labels.values())
    assert collect_rows(
        diagnostics.stationarity_report(tables.spark, tables.folder)
    ) == sorted(
        (name, bin_index, low + 2.5 * bin_index, n, n_series[name])
        for (name, bin_index), n in Counter(zip(row_labels, bins)).items()
    )


def assign_equal_width_bins(values, n_bins):
    return np.minimum(
        np.floor((values - values.min()) * n_bins / np.ptp(values)), n_bins - 1
    )


def test_histograms_and_density_grid_match_reference(tables, results):
    testable = [row for row in results if row.pvalue is not None]
    flags = [row.stationarity for row in testable]
    metrics = {
        "pvalue": np.round([row.pvalue for row in testable], 4),
        "adf_statistic": np.array([row.adf_statistic for row in testable]),
    }
    expected = Counter(
        (name, *cell)
        for name, values in metrics.items()
        for cell in zip(
            flags, assign_equal_width_bins(values, len(np.histogram(values, "auto")[0]))
        )
    )
    histograms = diagnostics.stationarity_histograms(
        tables.spark, tables.folder
    ).collect()
    assert {row[:3]: row.n_series for row in histograms} == expected

    grid = diagnostics.stationarity_density(tables.spark, tables.folder).collect()
    cell_counts = Counter(
        zip(
            flags, *[assign_equal_width_bins(values, 20) for values in metrics.values()]
        )
    )
    assert {row[:3]: row.n_series for row in grid} == cell_counts


def test_report_reuses_saved_adf_results(small, output):
    first_report = stationarity.stationarity_report(small.weekly(), output)
    run_path = runs.find_latest_run(small.spark, output, "stationarity")
    second_report = stationarity.stationarity_report(
        small.weekly(), output, tests_path=run_path
    )
    assert collect_rows(second_report) == collect_rows(first_report)
    assert runs.find_latest_run(small.spark, output, "stationarity") == run_path
