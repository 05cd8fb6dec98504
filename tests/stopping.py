"""Helpers for injecting write failures and checking which files a job left unchanged."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_while_writing(part_of_path: str) -> Iterator[None]:
    """Fail the matching Parquet write, leaving data but no _SUCCESS marker, and expect the error."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer: DataFrameWriter, path: str) -> None:
        if part_of_path not in path:
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            path,
        )
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        yield


def snapshot_file_stats(directory: str) -> set[tuple[Path, int, int]]:
    """Return the path, size and modification time of every file under a directory."""
    paths = [path for path in Path(directory).rglob("*") if path.is_file()]
    return {(path, path.stat().st_size, path.stat().st_mtime_ns) for path in paths}
