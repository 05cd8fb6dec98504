"""Writers for job outputs, and readers that load them back losslessly.

Writers never overwrite: each fails if its path exists. With ``split_by``, a single pass writes one
partition directory per value of that column, such as ``by_state_id=CA``. The data files retain the
column, so each partition can be read as a standalone table. There is no shuffle, but each task
sorts its rows by partition value.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count_if, sha2, when
from pyspark.sql.types import StructType

from shelfcast.schemas import STATES
from shelfcast.sources import files, runs

log = logging.getLogger(__name__)

# CSV files that may contain quoted newlines are not splittable, so limit each to fit one task.
CSV_ROWS_PER_FILE = 2_000_000

_CSV_WRITE_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}

# Retail data is repetitive enough to compress well even at the fastest gzip level.
GZIP, PLAIN = "gzip", "none"
_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# The default null token is empty, which would cause quoted empty strings to be read as null too.
UNUSED_NULL_TOKEN = "\0null\0"

# Values that do not match may be unsafe in directory names and are replaced by a SHA-256 digest.
_SAFE_PARTITION_VALUE_PATTERN = "[A-Za-z0-9_-]{1,60}"


def _build_writer(
    df: DataFrame, split_by: str | None, sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    partition_columns = [f"by_{split_by}"] if split_by else []
    if split_by:
        value = col(split_by).cast("string")
        safe_value = when(
            value.rlike(rf"\A{_SAFE_PARTITION_VALUE_PATTERN}\z"), value
        ).otherwise(sha2(value, 256))
        df = df.withColumn(partition_columns[0], safe_value)
    if sort_by:
        df = df.sortWithinPartitions(*partition_columns, *sort_by)
    writer = df.write.partitionBy(*partition_columns)
    return writer.option(_SUCCESS_MARKER_OPTION, True)


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows (e.g. model scores), preserving order."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows])
    return spark.createDataFrame(table, schema.toNullable()).coalesce(1)


def get_partition_path(path: str, split_by: str, value: str) -> str:
    """Return the partition directory for the rows whose ``split_by`` column equals ``value``."""
    safe_value = (
        value
        if re.fullmatch(_SAFE_PARTITION_VALUE_PATTERN, value)
        else sha256(value.encode()).hexdigest()
    )
    return files.join(path, f"by_{split_by}={safe_value}")


def write_parquet(
    df: DataFrame, path: str, split_by: str | None = None, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, each file sorted by ``sort_by``, and return a DataFrame that reads it back."""
    _build_writer(df, split_by, sort_by).parquet(path)
    return read_parquet(df.sparkSession, [path], df.schema)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read outputs of ``write_parquet``, partitioned or not, as one DataFrame."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def write_json(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write one JSON object per line."""
    _build_writer(df, split_by).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output of ``write_json``, failing on malformed records."""
    return spark.read.json(path, schema, mode="FAILFAST", recursiveFileLookup=True)


def write_csv(
    df: DataFrame, path: str, split_by: str | None = None, compression: str = PLAIN
) -> DataFrame:
    """Write CSV with a header and return a DataFrame that reads it back."""
    _build_csv_writer(df, split_by, compression).csv(path)
    return read_csv_output(df.sparkSession, path, df.schema)


def write_skewed_csv(
    df: DataFrame,
    path: str,
    split_by: str,
    dominant_value: str,
    compression: str = PLAIN,
) -> None:
    """Write partitioned CSV for a materialized table in which most rows have ``dominant_value``.

    Those rows are written in a separate pass, so only the few others are sorted by partition value.
    """
    is_dominant = col(split_by).eqNullSafe(dominant_value)
    remaining_df = df.filter(~is_dominant)
    dominant_df = df.filter(is_dominant)
    _build_csv_writer(remaining_df, split_by, compression).option(
        _SUCCESS_MARKER_OPTION, False
    ).csv(path)
    if not dominant_df.isEmpty():
        _build_csv_writer(dominant_df, None, compression).csv(
            get_partition_path(path, split_by, dominant_value)
        )
    runs.mark_complete(df.sparkSession, path)


def _build_csv_writer(
    df: DataFrame, split_by: str | None, compression: str
) -> DataFrameWriter:
    return _build_writer(df, split_by).options(
        **_CSV_WRITE_OPTIONS,
        **_GZIP_OPTIONS,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    )


def read_csv_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output of ``write_csv``, preserving nulls, empty strings, quotes and newlines."""
    return spark.read.options(
        **_CSV_WRITE_OPTIONS,
        nullValue=UNUSED_NULL_TOKEN,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    ).csv(path, schema)


def write_state_snapshot(
    df: DataFrame,
    base_dir: str,
    name: str,
    states: Sequence[str] = STATES,
    compression: str = PLAIN,
    pass_per_state: bool = False,
) -> str:
    """Write a timestamped CSV snapshot of ``states``, partitioned by state, and return its path.

    ``pass_per_state`` avoids sorting and spilling. Use it when a small input expands into many
    rows and the state filter can be pushed down to the scan.
    """
    path = runs.new_run_path(base_dir, name)

    def write_states(
        state_ids: Sequence[str], output_path: str, split_by: str | None
    ) -> None:
        observation = Observation()
        counts = [
            count_if(col("state_id") == state).alias(state) for state in state_ids
        ]
        observed_df = df.filter(col("state_id").isin(*state_ids)).observe(
            observation, *counts
        )
        write_csv(observed_df, output_path, split_by, compression)
        for state, n_rows in observation.get.items():
            log.info(
                "wrote %d rows of %s to %s",
                n_rows,
                state,
                get_partition_path(path, "state_id", state),
            )

    if pass_per_state:
        for state in states:
            write_states([state], get_partition_path(path, "state_id", state), None)
        runs.mark_complete(df.sparkSession, path)
    else:
        write_states(states, path, "state_id")
    return path


def read_latest_snapshot(
    spark: SparkSession, base_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the latest completed CSV snapshot named ``name``."""
    path = runs.find_latest_run(spark, base_dir, name)
    if path is None:
        raise FileNotFoundError(f"{base_dir} holds no finished snapshot called {name}")
    return read_csv_output(spark, path, schema)
