"""Check what the model jobs shuffle before tree training starts."""

import re

import pytest

from shelfcast.operators.split_statistics import BinnedRows
from shelfcast.queries.catalog import all_queries

JOBS = [
    "saved_model_forecasts",
    "forecast_coming_weeks",
    "refresh_model",
]


@pytest.mark.parametrize("name", JOBS)
def test_only_rows_with_duplicate_hashes_are_shuffled(
    odd, monkeypatch, written_plans, name
):
    def abort_training(*_):
        raise InterruptedError

    monkeypatch.setattr(BinnedRows, "histograms", abort_training)
    with pytest.raises(InterruptedError):
        all_queries()[name](odd.spark, odd.folder)
    plans = [plan for _, plan in written_plans]
    assert any(re.search(r"hashpartitioning\(hash#\w+, \d+\)", plan) for plan in plans)
    full_row_shuffle_plans = [
        plan for plan in plans if re.search(r"hashpartitioning\(hash#\w+, target", plan)
    ]
    assert all("LeftSemi" in plan for plan in full_row_shuffle_plans)
    assert not any("collect_set(struct(" in plan for plan in plans)
