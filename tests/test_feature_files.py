"""Test that writing feature tables keeps disk usage low."""

from datetime import date
from pathlib import Path

import pytest

from shelfcast.plans.features import build_features
from shelfcast.sources.outputs import read_latest_snapshot
from tests.comparison import assert_tables_equal

VARIANTS = [
    {"leak_free": False},
    {"leak_free": True},
]


@pytest.mark.parametrize("variant", VARIANTS, ids=str)
def test_files_are_gzipped_and_only_test_rows_are_sorted(
    odd, output, rows_sorted_into_folders, variant
):
    features_df = build_features(odd.weekly(), output, date(2016, 6, 3), **variant)
    assert {part.suffix for part in Path(output).glob("features_*/*/part-*")} == {".gz"}
    assert rows_sorted_into_folders == [features_df.filter("split = 'test'").count()]
    assert_tables_equal(
        read_latest_snapshot(odd.spark, output, "features", features_df.schema),
        features_df,
    )
