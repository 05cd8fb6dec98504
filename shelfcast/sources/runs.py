"""Output directories versioned by run timestamp.

Each run writes a new directory, ``<name>_<run timestamp>``, leaving earlier runs unchanged. A run
is complete only once it has Spark's ``_SUCCESS`` marker, so partial writes are never read.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shelfcast.sources import files

SUCCESS_MARKER = "_SUCCESS"

# Sorts chronologically and avoids colons, which Hadoop paths do not allow.
_RUN_ID_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_RUN_ID_PATTERN = r"\d{8}T\d{6}\.\d{6}Z"


def new_run_id() -> str:
    """Return the current UTC time formatted as a run ID."""
    return datetime.now(timezone.utc).strftime(_RUN_ID_FORMAT)


def new_run_path(base_dir: str, name: str) -> str:
    """Return a timestamped output path for a new run."""
    return files.join(base_dir, f"{name}_{new_run_id()}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``_SUCCESS`` marker."""
    return files.exists(spark, files.join(path, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker to commit an output produced by multiple writes."""
    files.touch(spark, files.join(path, SUCCESS_MARKER))


def find_latest_run(spark: SparkSession, base_dir: str, name: str) -> str | None:
    """Return the path of the latest completed output named ``name``, or None if there is none."""
    pattern = re.compile(f"{re.escape(name)}_{_RUN_ID_PATTERN}")
    run_dirs = sorted(
        filter(pattern.fullmatch, files.list_directory(spark, base_dir)), reverse=True
    )
    paths = (files.join(base_dir, run_dir) for run_dir in run_dirs)
    return next((path for path in paths if is_complete(spark, path)), None)
