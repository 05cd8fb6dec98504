"""Readers that load Parquet or CSV input tables and validate them against declared schemas.

The format is detected from file contents, not file names. CSV files must have a header row. See
``csv_files`` for the CSV dialect, how large files are split, and the optional ``multi_line`` hint.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelfcast import schemas
from shelfcast.functions.arrays import literal_array, quoted
from shelfcast.functions.parsing import (
    PLAIN_NUMBER_FORMATS,
    parse_as,
    parse_plain_number,
    without_missing,
)
from shelfcast.operators.inference import infer_column_types
from shelfcast.operators.ranking import with_row_number
from shelfcast.operators.rows import with_columns_no_pushdown
from shelfcast.sources import files
from shelfcast.sources.csv_files import UNNAMED_COLUMN, read_csv

# Magic bytes at the start and end of a Parquet file, for plaintext and encrypted footers.
_PARQUET_ENDS = ((b"PAR1", b"PAR1"), (b"PARE", b"PARE"))

# Column names of a saved row index: Spark's default for an unnamed column, or pandas' default.
_INDEX_COLUMNS = (UNNAMED_COLUMN, "Unnamed: 0")

# Above this many numeric columns, the row-wise parsing code is too large for the JVM to compile.
MAX_NUMBERS_BY_ROW = 12


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool | None = None,
    if_present: Collection[str] = (),
) -> DataFrame:
    """Read the declared columns of a Parquet or CSV table from a file or directory.

    Raises ``SchemaError`` immediately if a column not listed in ``if_present`` is missing or a
    Parquet column has the wrong type. CSV headers are matched case-insensitively and in any order,
    and extra columns, such as a saved row index, are dropped. An unparsable CSV field fails the
    job with an error that gives the column name and raw value.
    """
    is_csv = is_csv_table(spark, path)
    if is_csv:
        df = _lowercase_column_names(_read_text_columns(spark, path, multi_line))
    else:
        df = spark.read.parquet(path)
    missing_optional = set(if_present) - set(df.columns)
    expected_schema = StructType(
        [field for field in schema if field.name not in missing_optional]
    )
    if is_csv:
        schemas.validate_columns(df.columns, expected_schema.names, path)
        return df.select(*_parse_columns(expected_schema))
    schemas.validate_schema(df, expected_schema, path)
    return df.select(*expected_schema.names)


def read_wide_sales(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a sales extract with the six ID columns and any number of day columns."""
    if not is_csv_table(spark, path):
        df = spark.read.parquet(path)
        schemas.validate_schema(df, schemas.wide_sales(df.columns), path)
        return df

    raw_df = _lowercase_column_names(_read_text_columns(spark, path, multi_line))
    schemas.validate_columns(raw_df.columns, schemas.SERIES_IDS, path)
    day_columns = schemas.get_day_columns(raw_df.columns)
    schema = schemas.wide_sales(raw_df.columns)
    # Parse all days as one array; an expression per column takes a minute to plan for 1,000 days.
    day_names = literal_array(day_columns, "string")
    parsed_values = transform(
        expr(f"array({', '.join(day_columns)})"),
        lambda text, index: _parse_or_fail(
            text, schema[day_columns[0]], day_names[index]
        ),
    )
    id_columns = [_parse_column(schema[name]) for name in schemas.SERIES_IDS]
    parsed_df = with_columns_no_pushdown(raw_df, parsed_values.alias("_parsed")).select(
        *id_columns, "_parsed"
    )
    day_exprs = [f"_parsed[{index}] AS {day}" for index, day in enumerate(day_columns)]
    return parsed_df.selectExpr(*schemas.SERIES_IDS, *day_exprs)


def read_csv_inferred(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV with a header, inferring bigint, double or string per column from all rows."""
    raw_df = _read_text_columns(spark, path, multi_line)
    fields_df = raw_df.select(array(*map(_quoted_col, raw_df.columns)).alias("fields"))
    type_rows = infer_column_types(fields_df, "fields", raw_df.columns).collect()
    column_types = {row.column_name: row.inferred_type for row in type_rows}
    return raw_df.select(
        *[
            without_missing(_quoted_col(name))
            .cast(column_types.get(name, "double"))
            .alias(name)
            for name in raw_df.columns
        ]
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of export lines, or CSV files as raw lines numbered from 1 per file."""
    if not is_csv_table(spark, path):
        return read_table(spark, path, schemas.EXPORT_LINES)
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line_text"),
        # Spark URI-encodes the file name, so a plus sign is literal and must not decode to a space.
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_read"),
    )
    numbered_df = with_row_number(lines_df, ["file_name"], ["_split", "_read"])
    return numbered_df.withColumnRenamed("position", "line_id").select(
        *schemas.EXPORT_LINES.names
    )


def is_csv_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has data files and the first one lacks the Parquet magic bytes."""
    first_file = files.find_first_data_file(spark, path)
    return (
        first_file is not None
        and files.read_head_and_tail(spark, first_file, 4) not in _PARQUET_ENDS
    )


def _read_text_columns(
    spark: SparkSession, path: str, multi_line: bool | None
) -> DataFrame:
    return read_csv(spark, path, multi_line).drop(*_INDEX_COLUMNS)


def _quoted_col(header: str) -> Column:
    return col(quoted(header))


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def _parse_columns(schema: StructType) -> list[Column]:
    """Build parse expressions; wide tables parse plain numbers in batches and the rest row-wise."""
    columns = {field.name: _parse_column(field) for field in schema}
    numeric_types = {
        field.name: field.dataType
        for field in schema
        if field.dataType in PLAIN_NUMBER_FORMATS
    }
    if len(numeric_types) > MAX_NUMBERS_BY_ROW:
        for name, data_type in numeric_types.items():
            columns[name] = coalesce(
                parse_plain_number(col(name), data_type), columns[name]
            )
    return [column.alias(name) for name, column in columns.items()]


def _parse_column(field: StructField) -> Column:
    return _parse_or_fail(col(field.name), field, lit(field.name)).alias(field.name)


def _parse_or_fail(text: Column, field: StructField, name: Column) -> Column:
    """Parse ``text`` or fail. Only nullable fields have null tokens, so ``NA`` is a valid ID."""
    if field.metadata.get("verbatim"):
        return text
    text = coalesce(text, lit(""))
    type_name = field.dataType.simpleString()
    error_message = format_string(
        f"column %s holds '%s', which is no {type_name}", name, text
    )
    value = coalesce(parse_as(text, field.dataType), raise_error(error_message))
    return when(without_missing(text).isNotNull(), value) if field.nullable else value
