"""Test exact deviations against Python's arbitrary-precision integers, using synthetic vectors."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm.deviations import _compute_deviations, add_deviation
from tests.llm.made_up import collect_sorted
from tests.made_up import frame

INT64_MAX = (1 << 63) - 1


def reference_deviations(vectors, n, sums):
    return [
        sum((n * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]


def collect_deviations(spark, vectors, size):
    vectors_df = frame(
        spark, "vec_id long, embedding array<long>", list(enumerate(vectors))
    )
    conflicting_df = vectors_df.withColumns(
        dict.fromkeys(["deviation", "vector", "result"], lit("mine"))
    )
    rows = collect_sorted(add_deviation(conflicting_df, size), "vec_id")
    assert all(row.vector == row.result == "mine" for row in rows)
    return [row.deviation for row in rows]


@given(
    st.data(), st.sampled_from([100, 1 << 20, 1 << 31, INT64_MAX]), st.integers(0, 14)
)
def test_deviations_are_exact_for_any_values_and_counts(data, max_abs, count_exponent):
    vector_strategy = st.lists(st.integers(-max_abs, max_abs), min_size=3, max_size=3)
    vector_counts = data.draw(
        st.lists(
            st.tuples(vector_strategy, st.integers(1, 10**count_exponent)), min_size=1
        )
    )
    vectors = [vector for vector, _ in vector_counts]
    n = sum(count for _, count in vector_counts)
    sums = [
        sum(vector[dim] * count for vector, count in vector_counts) for dim in range(3)
    ]
    assert _compute_deviations(
        np.array(vectors), n, sums
    ).tolist() == reference_deviations(vectors, n, sums)


def test_supports_sums_and_results_beyond_int64_and_ignores_invalid_vectors(spark):
    valid_vectors = [
        [INT64_MAX - 5, -(10**15)],
        [INT64_MAX, 7],
        [INT64_MAX, 7],
        [INT64_MAX - 1, 10**14 + 1],
    ]
    expected = reference_deviations(
        valid_vectors, len(valid_vectors), list(map(sum, zip(*valid_vectors)))
    )
    assert min(expected) > INT64_MAX
    invalid_vectors = [None, [], [1, None], [1, 2, 3]]
    assert (
        collect_deviations(spark, invalid_vectors + valid_vectors, 2)
        == [None] * 4 + expected
    )


@pytest.mark.parametrize("vectors", [[], [None], [[INT64_MAX], [-INT64_MAX]]])
def test_returns_null_for_missing_vectors_or_overflow(spark, vectors):
    assert collect_deviations(spark, vectors, 1) == [None] * len(vectors)
