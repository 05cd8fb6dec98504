"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.workspace import scratch_scope

# Larger backlogs are split into micro-batches, so committed progress survives a later failure.
MAX_FILES_PER_TRIGGER = 10_000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so wrap the file name in a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(path)


def run_stream(
    writer: DataStreamWriter, output_dir: str, every: str | None = None
) -> None:
    """Run a streaming query, resuming from its checkpoint under ``output_dir``.

    By default the query processes all available data and stops. If ``every`` is set to a trigger
    interval, such as ``"5 minutes"``, it keeps polling for new data.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpointed_writer = writer.option(
        "checkpointLocation", files.join(output_dir, "checkpoint")
    )
    query = checkpointed_writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], object],
    output_dir: str,
    every: str | None = None,
) -> None:
    """Apply ``merge_fn``, which must be idempotent, to each micro-batch.

    Intermediate tables are released after each batch, so the query can run indefinitely.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            merge_fn(batch_df)

    run_stream(stream_df.writeStream.foreachBatch(merge_batch), output_dir, every)
