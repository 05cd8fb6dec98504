"""Ingest raw lines from weekly CSV exports: parse, cast and merge overlapping runs.

Each line contains a row index followed by the 18 columns of the weekly panel. Export files are
named ``<snapshot>_<run time>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    lit,
    max_by,
    regexp_extract,
    rtrim,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from shelfcast.functions import parsing
from shelfcast.operators.inference import infer_column_types
from shelfcast.operators.lookup import build_key_set, lookup_join
from shelfcast.operators.rows import (
    latest_per_key,
    repartition_for_parallelism,
    with_columns_no_pushdown,
)
from shelfcast.schemas import EXPORT_LINES, WEEKLY_PANEL, required
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.sources.workspace import materialize, measure

HEADER_PREFIX = ",id,"
N_FIELDS = 1 + len(WEEKLY_PANEL)

LINE_KEY = ("line_id", "file_name")
HISTORY_KEY = ("wm_yr_wk", "month", "id")

# The key includes the line count so that a file that has grown since its last merge is reprocessed.
FILE_KEY = ("file_name", "n_lines")

TYPED_LINES_SCHEMA = StructType(
    [EXPORT_LINES[name] for name in LINE_KEY] + WEEKLY_PANEL.fields
)
REJECTED_LINES_SCHEMA = StructType(
    EXPORT_LINES.fields + required(StringType(), "reason")
)
MERGED_FILES_SCHEMA = StructType(
    required(StringType(), "file_name") + required(LongType(), "n_lines")
)
HISTORY_SCHEMA = StructType(
    TYPED_LINES_SCHEMA.fields
    + required(StringType(), "run_time")
    + required(ArrayType(StringType()), "seen_in")
)

_FILE_NAME_PATTERN = (
    rf"(?s)\A(.*)_({parsing.DATE_PATTERN})T({parsing.TIME_PATTERN})(?:\.(\d+))?\.csv\z"
)


def _split_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and split the remaining lines into a ``fields`` array."""
    line_text = col("line_text")
    data_df = repartition_for_parallelism(lines).filter(
        line_text.isNull() | ~line_text.startswith(HEADER_PREFIX)
    )
    return with_columns_no_pushdown(
        data_df, parsing.split_csv_line(line_text).alias("fields")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed panel columns, with a rejection ``reason`` if invalid."""
    typed_df = _split_data_lines(lines).withColumn(
        "fields", transform("fields", parsing.without_missing)
    )
    raw_values = {
        name: get("fields", index)
        for index, name in enumerate(WEEKLY_PANEL.names, start=1)
    }
    # Use one projection per data type to keep each generated method small enough for the JVM to compile.
    for dtype in dict.fromkeys(field.dataType for field in WEEKLY_PANEL):
        names = [field.name for field in WEEKLY_PANEL if field.dataType == dtype]
        typed_df = with_columns_no_pushdown(
            typed_df, *[parsing.parse_as(raw_values[n], dtype).alias(n) for n in names]
        )

    reason = (
        when(coalesce("line_text", lit("")) == "", "empty line")
        .when(col("fields").isNull(), "broken quoting")
        .when(size("fields") != N_FIELDS, f"not {N_FIELDS} fields")
    )
    for field in WEEKLY_PANEL:
        is_null = col(field.name).isNull()
        reason = reason.when(
            is_null & raw_values[field.name].isNotNull(), f"invalid {field.name}"
        )
        if not field.nullable:
            reason = reason.when(is_null, f"missing {field.name}")
    return typed_df.withColumn("reason", reason).drop("fields")


def _parse_and_quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Parse the lines once, quarantine new invalid lines in ``output``, and return the valid ones."""
    is_invalid = col("reason").isNotNull()
    rejected_text = when(is_invalid, col("line_text"))
    parsed_df = materialize(parse_lines(lines).withColumn("line_text", rejected_text))
    rejected_lines(lines.sparkSession, output).insert_new(parsed_df.filter(is_invalid))
    return parsed_df.filter(~is_invalid).drop("line_text", "reason")


def rejected_lines(spark: SparkSession, output: str) -> KeyedTable:
    """Return the quarantine table in ``output``, with each invalid line's text and rejection reason."""
    return KeyedTable(
        spark, files.join(output, "rejected_lines"), REJECTED_LINES_SCHEMA, LINE_KEY
    )


def ingest_exports(lines: DataFrame, output: str) -> DataFrame:
    """Idempotently insert valid lines into the typed table in ``output`` and return the table."""
    path = files.join(output, "weekly_lines")
    typed_table = KeyedTable(
        lines.sparkSession, path, TYPED_LINES_SCHEMA, LINE_KEY, split_by="state_id"
    )
    typed_table.insert_new(_parse_and_quarantine(lines, output))
    return typed_table.read()


def infer_export_schemas(lines: DataFrame) -> DataFrame:
    """Infer each column's type and role per file, using all lines with the expected field count."""
    well_formed_df = _split_data_lines(lines).filter(size("fields") == N_FIELDS)
    without_index_df = well_formed_df.withColumn(
        "fields", F.slice("fields", 2, len(WEEKLY_PANEL))
    )
    return infer_column_types(
        without_index_df, "fields", WEEKLY_PANEL.names, by=["file_name"]
    )


def list_export_files(lines: DataFrame) -> DataFrame:
    """Return ``file_name, n_lines, snapshot, run_time`` for files matching the export name pattern.

    ``run_time`` is a chronologically sortable string, so fractional seconds of any precision
    compare exactly.
    """
    snapshot, day, time, fraction = [
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    ]
    run_time = concat_ws(" ", day, time, rtrim(fraction, lit("0")))
    return (
        lines.groupBy("file_name")
        .agg(count("*").alias("n_lines"))
        .filter(parsing.parse_date(day).isNotNull())
        .withColumns({"snapshot": snapshot, "run_time": run_time})
    )


def get_latest_files(lines: DataFrame) -> DataFrame:
    """Return ``file_name, snapshot`` for each snapshot's latest export."""
    latest_df = latest_per_key(
        list_export_files(lines), ["snapshot"], ["run_time", "file_name"]
    )
    return latest_df.select("file_name", "snapshot")


def get_superseded_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from all files except each snapshot's latest export."""
    joined_df = lookup_join(lines, get_latest_files(lines), ["file_name"])
    return joined_df.filter(col("snapshot").isNull()).drop("snapshot")


def load_latest_snapshots(lines: DataFrame) -> DataFrame:
    """Return the valid lines of each snapshot's latest export, without parsing older files."""
    parsed_df = parse_lines(
        lookup_join(lines, get_latest_files(lines), ["file_name"], "inner")
    )
    return parsed_df.filter(col("reason").isNull()).select(
        "line_id", "snapshot", *WEEKLY_PANEL.names
    )


def merge_exports(lines: DataFrame, output: str) -> DataFrame:
    """Upsert exports into the history table in ``output`` and return the table.

    Keeps the valid line from the latest run for each series and period, breaking ties by highest
    ``line_id``. ``n_files`` counts the files that contained the period. A file is marked as merged
    only after its rows are stored, and merging is idempotent, so an interrupted merge can be rerun.
    """
    spark = lines.sparkSession
    history_table = KeyedTable(
        spark, files.join(output, "history"), HISTORY_SCHEMA, HISTORY_KEY
    )
    merged_files_table = KeyedTable(
        spark, files.join(output, "merged_files"), MERGED_FILES_SCHEMA, FILE_KEY
    )

    pending_files = measure(
        merged_files_table.unseen(materialize(list_export_files(lines)))
    )
    if pending_files.n_rows:
        valid_df = _parse_and_quarantine(
            lookup_join(lines, pending_files, ["file_name"], "inner"), output
        )
        history_table.upsert(_build_period_upserts(valid_df, history_table))
        merged_files_table.insert_new(pending_files.frame)

    n_files = size("seen_in").cast("long").alias("n_files")
    return history_table.read().select(*WEEKLY_PANEL.names, "file_name", n_files)


def _build_period_upserts(valid_df: DataFrame, history_table: KeyedTable) -> DataFrame:
    """Return the latest version of each period in ``valid_df``; ``seen_in`` lists its source files."""
    existing_df = history_table.matching(build_key_set(valid_df, HISTORY_KEY))
    versions_df = valid_df.unionByName(existing_df, allowMissingColumns=True)

    value_columns = [
        name for name in HISTORY_SCHEMA.names if name not in (*HISTORY_KEY, "seen_in")
    ]
    existing_file_names = coalesce(F.max("seen_in"), array())
    return (
        versions_df.groupBy(*HISTORY_KEY)
        .agg(
            max_by(struct(*value_columns), struct("run_time", "line_id")).alias(
                "_winner"
            ),
            array_union(existing_file_names, collect_set("file_name")).alias("seen_in"),
        )
        .select(*HISTORY_KEY, "_winner.*", "seen_in")
    )
