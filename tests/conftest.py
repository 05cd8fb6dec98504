"""Shared fixtures for the Spark session and test datasets."""

import logging
import os

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.operators import rows
from shelfcast.session import build_session
from shelfcast.sources.tables import TableReader
from tests import made_up


def get_supplied_data_path(name):
    """Return the path of a supplied dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small(spark):
    """The supplied dataset with 30 series."""
    return TableReader(spark, get_supplied_data_path("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark):
    """The supplied dataset with 300 series, which is enough to train a model."""
    return TableReader(spark, get_supplied_data_path("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Small synthetic tables of edge-case rows."""
    return TableReader(spark, made_up.write_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Empty tables with the expected schemas."""
    return TableReader(
        spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)
    )


@pytest.fixture
def output(tmp_path):
    """An output folder that does not exist yet."""
    return str(tmp_path / "output folder")


@pytest.fixture
def deal_out(monkeypatch):
    """Return a function that forces series to be repartitioned to about ``n_rows`` rows per task."""

    def set_rows_per_task(n_rows):
        monkeypatch.setattr(rows, "UNCOUNTED_BYTES", 0)
        monkeypatch.setattr(rows, "ROWS_PER_TASK", n_rows)

    return set_rows_per_task


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the path and physical plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **kwargs):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def rows_sorted_into_folders(monkeypatch):
    """Capture the row count of each subsequent CSV write that must sort by partition directory."""
    row_counts = []
    original_write = DataFrameWriter.csv

    def spy_write(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        if any(name.startswith("by_") for name in writer._df.columns):
            row_counts.append(writer._df.count())

    monkeypatch.setattr(DataFrameWriter, "csv", spy_write)
    return row_counts


@pytest.fixture
def logged(caplog):
    """Capture the library's log messages at INFO level and above."""
    caplog.set_level(logging.INFO, logger="shelfcast")
    return caplog
