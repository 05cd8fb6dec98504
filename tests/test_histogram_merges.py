"""Tests that merging histograms from many tasks needs memory only for the batch and the totals."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfcast.operators.split_statistics import (
    _merge_histograms,
    _histograms_to_record_batch,
)


def test_merge_sums_histograms_without_copying_batch():
    histograms = {
        request_id: np.arange(1_000) * (1 + 1j * request_id) for request_id in range(4)
    }
    batch = pa.concat_batches([_histograms_to_record_batch(histograms)] * 64)
    tracemalloc.start()
    try:
        totals = _merge_histograms(
            [batch.slice(0, 0), batch.slice(0, 3), batch.slice(3)]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 10
    np.testing.assert_equal(
        totals,
        {request_id: 64 * histogram for request_id, histogram in histograms.items()},
    )
