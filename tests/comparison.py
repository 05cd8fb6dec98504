"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the rounded float columns."""
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table({**exact_cols, **rounded_cols})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with rtol=1e-7, atol=1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-7,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``order_by`` (default: all columns)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: the column itself)."""
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]


def log_r_squared(forecasts: pd.DataFrame) -> float:
    """Return the R-squared of ``predictions`` against ``actuals`` on the model's log scale."""
    actual = np.log(forecasts.actuals + 0.01)
    predicted = np.log(forecasts.predictions + 0.01)
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)
