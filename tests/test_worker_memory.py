"""Test that Python workers get small Arrow batches during training, regardless of partition size."""

import pytest
from pyspark.sql import DataFrame

from shelfcast.operators.split_statistics import BinnedRows
from shelfcast.queries.catalog import all_queries

JOBS = [
    "hierarchy_forecast",
    "raw_to_forecast",
    "predicted_actual_density",
    "train_forest",
]


@pytest.mark.parametrize("name", JOBS)
def test_full_arrow_batch_of_cached_records_is_under_6_mb(odd, monkeypatch, name):
    record_sizes = []

    def measure_and_stop(binned, _):
        (cached_df,) = [
            value for value in vars(binned).values() if isinstance(value, DataFrame)
        ]
        record_sizes.extend(sum(map(len, record)) for record in cached_df.collect())
        raise InterruptedError

    monkeypatch.setattr(BinnedRows, "histograms", measure_and_stop)
    with pytest.raises(InterruptedError):
        all_queries()[name](odd.spark, odd.folder)
    records_per_batch = int(
        odd.spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert max(record_sizes) * records_per_batch < 6_000_000
