"""Check whitening against an in-memory NumPy reference, using synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.whitening import whiten
from shelfcast.operators import lookup
from tests.llm.made_up import write_input_table, collect_sorted
from tests.made_up import frame

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def create_vectors_df(spark, vectors):
    return frame(spark, VECTORS_SCHEMA, list(enumerate(vectors)))


def collect_whitened_vectors(result):
    return [row.whitened for row in collect_sorted(result.rows, "vec_id")]


def reference_whitening(fit_vectors, vectors):
    """Return the whitened vectors and explained variance ratios, computed by SVD."""
    _, singular_values, components = np.linalg.svd(
        fit_vectors - fit_vectors.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(fit_vectors)
    return (vectors - fit_vectors.mean(axis=0)) @ components.T / np.sqrt(
        variances
    ), variances / variances.sum()


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-6)


@pytest.mark.parametrize(
    ("count_copies", "broadcast_bytes"), [(True, 1 << 20), (False, 0)]
)
def test_duplicates_are_weighted_by_count_or_deduplicated(
    spark, monkeypatch, count_copies, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(0)
    distinct = 1e7 + rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))
    vectors = np.concatenate([distinct, distinct[:20], distinct[[7] * 110]])
    result = whiten(
        create_vectors_df(spark, vectors.tolist()),
        n_components=4,
        count_copies=count_copies,
    )
    fit_vectors = vectors if count_copies else distinct
    expected, variance_ratios = reference_whitening(fit_vectors, vectors)
    assert_equal_up_to_signs(
        np.array(collect_whitened_vectors(result)), expected[:, :4]
    )
    assert result.model.explained == pytest.approx(variance_ratios[:4])
    assert (result.model.n, result.distinct.count()) == (len(fit_vectors), 200)
    assert result.identity_error() < 1e-9


def test_invalid_vectors_are_excluded_from_fit_and_return_null(spark):
    valid = [[-1.0, 0.0], [-1.0, -0.0], [3.0, 0.0], [3.0, 0.0]]
    invalid = [
        None,
        [],
        [3.0, None, 0.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "vector", "weight", "whitened"], lit("mine")
    )
    result = whiten(
        create_vectors_df(spark, valid + invalid).withColumns(conflicting_columns)
    )
    assert collect_whitened_vectors(result) == [[-1], [-1], [1], [1]] + [None] * 6
    assert result.distinct.count() == 2
    assert set(result.rows.select("key", "vector", "weight").collect()) == {
        ("mine",) * 3
    }


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    result = whiten(create_vectors_df(spark, vectors))
    assert collect_whitened_vectors(result) == [vector and [] for vector in vectors]
    assert result.identity_error() == 0


def test_fitted_model_transforms_and_measures_error_on_new_rows(spark):
    model = whiten(create_vectors_df(spark, [[1.0], [5.0]])).model
    result = whiten(create_vectors_df(spark, [[-3.0], [9.0]]), model)
    assert (collect_whitened_vectors(result), result.identity_error()) == (
        [[-3], [3]],
        8,
    )


def check_query(spark, data_dir, n_components):
    input_rows = collect_sorted(
        queries.read_corpus_table(spark, data_dir, "embeddings"), "vec_id"
    )
    valid_rows = [
        r
        for r in input_rows
        if r.embedding and np.isfinite(np.array(r.embedding, float)).all()
    ]
    x = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in row.embedding] for row in valid_rows]
    )
    expected, variance_ratios = (
        array[..., :n_components] for array in reference_whitening(x, x)
    )
    result_df = queries.whitened_embeddings(spark, data_dir)
    schema_prefix = (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double"
    )
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    pivoted = result_df.toPandas().pivot(index="vec_id", columns="component")
    assert list(pivoted.index) == [row.vec_id for row in valid_rows]
    assert list(pivoted.n.columns) == list(range(1, n_components + 1))
    assert_equal_up_to_signs(pivoted.whitened.to_numpy(), expected)
    np.testing.assert_allclose(pivoted.explained, np.tile(variance_ratios, (len(x), 1)))
    assert (pivoted.n == len(x)).all(axis=None) and (pivoted.identity_error < 1e-9).all(
        axis=None
    )
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert pivoted.deviation.eq(deviations, axis=0).all(axis=None)


def test_query_matches_numpy_on_sample_embeddings(spark, medium):
    check_query(spark, medium.folder, 32)


def test_query_drops_invalid_rows_and_caps_components_at_rank(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(4, 40)).tolist()
    vectors += [vectors[0], None, [None] * 40, [math.inf] * 40]
    check_query(
        spark,
        write_input_table(create_vectors_df(spark, vectors), tmp_path, "embeddings"),
        3,
    )


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([[1e30], [0.0]], [None, None])]
)
def test_query_handles_empty_input_and_long_overflow(
    spark, tmp_path, vectors, expected
):
    data_dir = write_input_table(
        create_vectors_df(spark, vectors), tmp_path, "embeddings"
    )
    assert [
        r.deviation for r in queries.whitened_embeddings(spark, data_dir).collect()
    ] == expected


def test_query_returns_decimal_when_deviation_overflows_long(spark, tmp_path):
    data_dir = write_input_table(
        create_vectors_df(spark, [[-1e9], [0.0], [1e9]]), tmp_path, "embeddings"
    )
    rows = collect_sorted(queries.whitened_embeddings(spark, data_dir), "vec_id")
    overflowed = (None, (3 * 64 * 10**9) ** 2)
    assert [(row.deviation, row.large_deviation) for row in rows] == [
        overflowed,
        (0, None),
        overflowed,
    ]
