"""Check that exiting a scratch scope deletes its intermediate tables and nothing else."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.operators.lookup import build_key_set
from shelfcast.session import run_concurrently
from shelfcast.sources import workspace
from shelfcast.sources.workspace import materialize, materialize_step, scratch_scope
from shelfcast.streaming.forecasting import track_next_period_features
from shelfcast.streaming.runner import merge_stream, read_stream


@pytest.fixture
def held(spark):
    """Return a function that counts the test's intermediate tables that are still on disk."""
    checkpoint_dir = Path(workspace.get_checkpoint_dir(spark))
    preexisting = set(checkpoint_dir.glob("intermediate-*"))
    return lambda: len(set(checkpoint_dir.glob("intermediate-*")) - preexisting)


def test_nested_scopes_delete_only_their_own_tables(spark, held):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(spark.range(2))
        with scratch_scope():
            materialize(spark.range(3))
            spark.range(4).write.parquet(
                output := workspace.new_scratch_path(spark, "output")
            )
            assert held() == 3
        assert (held(), outer_df.count()) == (2, 2)
    assert (held(), unscoped_df.count(), spark.read.parquet(output).count()) == (
        1,
        1,
        4,
    )


def test_scope_cleans_up_concurrent_actions_on_failure(spark, held):
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(spark, [lambda: materialize(spark.range(1))] * 2)
        assert held() == 2
        raise ZeroDivisionError
    assert held() == 0


def test_materialize_step_retains_only_its_result(spark, held):
    result = materialize_step(
        spark, lambda df: materialize(materialize(df)), spark.range(5)
    )
    assert (held(), result.count()) == (1, 5)


def feed(tables, source_dir, n_files):
    weekly = pq.read_table(tables.path("weekly_sales"))
    source_dir.mkdir()
    for n in range(n_files):
        pq.write_table(weekly.slice(5 * n, 5), source_dir / f"{n}.parquet")
    return read_stream(
        tables.spark, str(source_dir), schemas.WEEKLY_PANEL, files_per_batch=1
    )


def test_intermediate_tables_do_not_accumulate_across_micro_batches(
    odd, tmp_path, held, output
):
    counts = []

    def merge_batch(batch_df):
        build_key_set(batch_df, ["id"])
        counts.append(held())

    merge_stream(feed(odd, tmp_path / "feed", 20), merge_batch, output)
    assert (counts, held()) == ([1] * 20, 0)


def test_streaming_merge_keeps_output_and_deletes_intermediate_tables(
    odd, tmp_path, held, output
):
    features_df = track_next_period_features(feed(odd, tmp_path / "feed", 3), output)
    assert features_df.count() > 0 and held() == 0
