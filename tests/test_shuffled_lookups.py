"""Check that joining labels too large to broadcast does not buffer the fact rows in memory."""

import pytest

from shelfcast.operators import lookup
from shelfcast.plans.stationarity import with_stationarity_labels
from shelfcast.schemas import SERIES_KEYS
from shelfcast.sources.workspace import measure
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize(
    ("excess", "join"), [(2, "ShuffledHashJoin"), (5, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_for_large_lookup_partitions(
    odd, monkeypatch, capsys, excess, join
):
    series_df = odd.weekly().select(*SERIES_KEYS).distinct()
    flags = measure(series_df.selectExpr("*", "pmod(hash(item_id), 2) AS stationarity"))
    expected = with_stationarity_labels(odd.weekly(), flags.frame)
    monkeypatch.setattr(type(odd.spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", flags.n_bytes // excess)
    labelled_df = with_stationarity_labels(odd.weekly(), flags.frame)
    labelled_df.explain()
    assert join in capsys.readouterr().out
    assert_tables_equal(labelled_df, expected)
