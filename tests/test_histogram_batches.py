"""Tests that histogram merge workers receive small batches for any number of upstream tasks."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.operators.split_statistics import (
    _HISTOGRAMS,
    _merge_histograms,
    _histograms_to_record_batch,
)


@pytest.mark.parametrize("n_tasks", [4, 24])
def test_shuffled_histogram_batch_size_is_bounded(spark, n_tasks):
    def emit_histograms(batches):
        for _ in batches:
            yield _histograms_to_record_batch(
                dict(enumerate(np.ones((100, 1_000), np.complex128)))
            )

    def measure_batch_sizes(batches):
        yield pa.record_batch({"n_bytes": [batch.nbytes for batch in batches]})

    histograms_df = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        emit_histograms, _HISTOGRAMS
    )
    sizes_df = histograms_df.repartition(1).mapInArrow(
        measure_batch_sizes, "n_bytes long"
    )
    sizes = [row.n_bytes for row in sizes_df.collect()]
    assert sum(sizes) >= n_tasks * 100 * 1_000 * 16
    assert max(sizes) < 3_000_000


@pytest.mark.parametrize("n_bins", [1, 16, 17, 100])
@pytest.mark.parametrize("shuffled", [False, True])
def test_merge_sums_histograms_across_batches_in_any_order(n_bins, shuffled):
    histograms = {
        request_id: np.arange(1, n_bins + 1) * (1 + 1j * request_id)
        for request_id in (7, 0, 3)
    }
    batch = pa.concat_batches(
        [_histograms_to_record_batch(histograms), _histograms_to_record_batch({})] * 5
    )
    if shuffled:
        batch = batch.take(np.random.default_rng(0).permutation(len(batch)))
    totals = _merge_histograms(
        batch.slice(offset, 4) for offset in range(0, len(batch), 4)
    )
    np.testing.assert_equal(
        totals,
        {request_id: 5 * histogram for request_id, histogram in histograms.items()},
    )
