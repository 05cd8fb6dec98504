"""Schemas, key columns and schema validation for the retail tables.

A *series* is one item in one store. A *period* is the part of a retail week that falls in one
month, so a week that spans a month end has two periods.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEYS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
SERIES_IDS = ("id", *SERIES_KEYS)
PERIOD_KEYS = ("wm_yr_wk", "month")
PRICE_JOIN_KEYS = ("store_id", "item_id", "wm_yr_wk")

# States with SNAP benefit days, mapped to their calendar flag and weekly sum columns.
SNAP_FLAG_COLUMNS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}
SNAP_SUM_COLUMNS = {state: f"{flag}_sum" for state, flag in SNAP_FLAG_COLUMNS.items()}
STATES = tuple(SNAP_FLAG_COLUMNS)

_DAY_COLUMN_PATTERN = re.compile(r"d_([0-9]+)")


class SchemaError(ValueError):
    """Raised when a required column is missing from an input or has the wrong type."""


def required(data_type: DataType, *names: str) -> list[StructField]:
    """Build non-nullable fields of the given type."""
    return [StructField(name, data_type, nullable=False) for name in names]


def nullable_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build nullable fields of the given type."""
    return [StructField(name, data_type, nullable=True) for name in names]


def verbatim(*names: str) -> list[StructField]:
    """Build nullable string fields in which CSV null markers such as ``NA`` are read literally."""
    return [
        StructField(name, StringType(), metadata={"verbatim": True}) for name in names
    ]


CALENDAR = StructType(
    required(StringType(), "d", "date")
    + required(LongType(), "wm_yr_wk")
    + required(IntegerType(), "wday", "month")
    + nullable_fields(StringType(), "event_type_1", "event_type_2")
    + required(IntegerType(), *SNAP_FLAG_COLUMNS.values())
)

# Calendar schema including weekday and event names, which most jobs do not need.
NAMED_CALENDAR = StructType(
    required(StringType(), "d", "date")
    + required(LongType(), "wm_yr_wk")
    + required(StringType(), "weekday")
    + required(IntegerType(), "wday", "month")
    + verbatim("event_name_1", "event_type_1", "event_name_2", "event_type_2")
    + required(IntegerType(), *SNAP_FLAG_COLUMNS.values())
)

PRICES = StructType(
    required(StringType(), "store_id", "item_id")
    + required(LongType(), "wm_yr_wk")
    + nullable_fields(DoubleType(), "sell_price")
)

DAILY_REPORTS = StructType(
    required(LongType(), "report_id")
    + nullable_fields(StringType(), *SERIES_IDS, "d")
    + nullable_fields(IntegerType(), "sales")
    + required(TimestampNTZType(), "reported_at")
)

PRICE_UPDATES = StructType(
    required(LongType(), "update_id")
    + nullable_fields(StringType(), "store_id", "item_id")
    + nullable_fields(LongType(), "wm_yr_wk")
    + nullable_fields(DoubleType(), "sell_price")
    + required(TimestampNTZType(), "changed_at")
)

WEEKLY_ROLLUP = StructType(
    required(StringType(), *SERIES_IDS)
    + required(LongType(), "wm_yr_wk")
    + required(IntegerType(), "month")
    + required(DateType(), "date_max")
    + required(LongType(), *SNAP_SUM_COLUMNS.values())
    + nullable_fields(DoubleType(), "sales_mean")
    + required(LongType(), "sales_sum")
    + nullable_fields(IntegerType(), "sales_max", "sales_min")
    + required(LongType(), "event_sum")
)

WEEKLY_PANEL = StructType(
    WEEKLY_ROLLUP.fields + nullable_fields(DoubleType(), "sell_price")
)

EXPORT_LINES = StructType(
    required(LongType(), "line_id")
    + required(StringType(), "file_name")
    + nullable_fields(StringType(), "line_text")
)


def day_number(column: str) -> int:
    """Parse the day number N from a column named ``d_N``."""
    return int(column.removeprefix("d_"))


def get_day_columns(columns: Iterable[str]) -> list[str]:
    """Return the ``d_N`` columns sorted by day number."""
    day_columns = sorted(filter(_DAY_COLUMN_PATTERN.fullmatch, columns), key=day_number)
    if not day_columns:
        raise SchemaError("the sales extract has no day columns (d_1, d_2, ...)")
    return day_columns


def get_id_columns(columns: Iterable[str]) -> list[str]:
    """Return the series identifier columns: ``id`` and any name containing ``_id``."""
    return [name for name in columns if name == "id" or "_id" in name]


def wide_sales(columns: Iterable[str]) -> StructType:
    """Build the wide sales extract schema from the day columns found in ``columns``."""
    return StructType(
        required(StringType(), *SERIES_IDS)
        + nullable_fields(IntegerType(), *get_day_columns(columns))
    )


def validate_columns(
    columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``SchemaError`` listing any required columns missing from ``columns``."""
    available = set(columns)
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise SchemaError(f"{source_name} lacks required columns: {', '.join(missing)}")


def validate_schema(df: DataFrame, schema: StructType, source_name: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    validate_columns(actual_types, schema.names, source_name)
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType
    ]
    if mismatches:
        raise SchemaError(
            f"{source_name} has columns of another type: {'; '.join(mismatches)}"
        )
