"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A result used by multiple stages is written once under ``spark.checkpoint.dir``. This truncates its
lineage, protects it from executor loss, and gives the planner its actual size for later stages.
The data is kept until the enclosing ``scratch_scope`` exits or, without one, the application ends.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfcast.functions.arrays import quoted
from shelfcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated uncompressed size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which uses a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = files.TemporaryFolder(
                spark, tempfile.gettempdir(), "shelfcast"
            ).path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits, even on error.

    DataFrames that read them must not be used afterwards. Scopes can be nested and are per thread,
    except that actions passed to ``run_concurrently`` share the caller's scope.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory that is deleted when the current scope exits."""
    temp_dir = files.TemporaryFolder(spark, get_checkpoint_dir(spark), "intermediate")
    if cleanup_stack := _scratch_scope.get():
        cleanup_stack.callback(temp_dir.remove)
    return temp_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to temporary Parquet and return a DataFrame that reads it back."""
    return _write_and_read_back(df, create_temp_dir(df.sparkSession))


def materialize_step(
    spark: SparkSession, step: Callable[..., DataFrame], *inputs
) -> DataFrame:
    """Materialize ``step(*inputs)`` and delete any intermediate tables that the step created."""
    path = create_temp_dir(spark)
    with scratch_scope():
        return _write_and_read_back(step(*inputs), path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measure(df: DataFrame) -> Measured:
    """Materialize ``df``, collecting its row count and estimated size during the write."""
    observation = Observation()
    n_bytes = coalesce(F.sum(estimate_row_bytes(df.schema)), lit(0))
    materialized_df = materialize(
        df.observe(observation, count("*").alias("n_rows"), n_bytes.alias("n_bytes"))
    )
    return Measured(materialized_df, **observation.get)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate in-memory row size: 8 bytes per value and for the header, plus variable-length data."""
    size_exprs = [
        _value_size_sql(quoted(field.name), field.dataType) for field in schema
    ]
    return expr(" + ".join(["8L", *size_exprs]))


def _value_size_sql(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _value_size_sql(f"{value_expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("element", data_type.elementType)
        if element_size == "8L":
            return f"coalesce(24L + 8L * array_size({value_expr}), 8L)"
        return f"coalesce(aggregate({value_expr}, 24L, (total, element) -> total + {element_size}), 8L)"
    return "8L"
