"""Parallel reader for CSV files of any size that have a header row.

All files use the same CSV dialect, regardless of file name. Lines end in LF or CRLF, quotes are
escaped by doubling, a quoted empty field is an empty string, and quoted fields may contain newlines.

Spark can split a file on line boundaries only if no field contains a newline, so the files are
first scanned in parallel for lines with an unclosed quote. Files with such lines are still split.
A task cannot know whether its split starts inside a quoted field, so it tracks the quote state for
both cases; chaining the per-split results in file order resolves the actual start state. Only the
lines of multi-line records are then shuffled for reassembly. Their sizes are validated first,
because a single stray quote would merge everything after it into one record.

Gzip files are not splittable. The first scan therefore also measures the uncompressed size of each
split, and if one far exceeds the per-core share, the rows are repartitioned after decompression.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    from_csv,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from shelfcast.functions.arrays import literal_array
from shelfcast.functions.parsing import has_unclosed_quote, split_csv_line
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.rows import union_all, with_columns_no_pushdown
from shelfcast.schemas import nullable_fields
from shelfcast.sources.outputs import UNUSED_NULL_TOKEN
from shelfcast.sources.workspace import materialize

# Spark's default name for an unnamed first column.
UNNAMED_COLUMN = "_c0"

# Maximum size of a multi-line record, which a single task has to assemble.
MAX_RECORD_BYTES = 128 << 20

_CSV_READ_OPTIONS = {"escape": '"', "nullValue": UNUSED_NULL_TOKEN, "mode": "FAILFAST"}
_NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Parser states, also used as array indices below: outside or inside a quoted field.
OUTSIDE, WITHIN = _STATES = (0, 1)

_QUOTE_STATE_SCHEMA = "starts_in array<int>, n_before array<long>"


class UnclosedQuoteError(ValueError):
    """A quoted field is never closed, or its record exceeds the size limit before it closes."""


class _CsvLayout(NamedTuple):
    """File count, paths of files with multi-line fields, and uncompressed sizes in bytes."""

    n_files: int
    broken: list[str]
    n_bytes: int
    largest_split: int


def read_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a CSV file or directory as string columns named after the header.

    Blank lines are skipped. The job fails if a record has the wrong number of fields or if headers
    differ between files. Setting ``multi_line`` skips the scan for embedded newlines:
    False assumes that no field contains one, and True reads each file in a single task.

    Without that hint, a quote still open at the end of a file or a multi-line record larger than
    ``max_record_bytes`` raises ``UnclosedQuoteError`` with the file path and record number.
    """
    column_names = (
        _build_csv_reader(spark, multi_line=True).csv(path, header=True).columns
    )
    header = list(column_names)
    if column_names[:1] == [UNNAMED_COLUMN]:
        # Spark validates each file's header against the schema, so use the field's parsed value.
        first_field = (
            _build_csv_reader(spark, multi_line=True).csv(path, header=False).first()[0]
        )
        header[0] = UNUSED_NULL_TOKEN if first_field is None else first_field
    schema = StructType(nullable_fields(StringType(), *header))

    def scan_csv(whole_files: bool) -> DataFrame:
        return _build_csv_reader(spark, whole_files).csv(path, schema, header=True)

    if multi_line is not None:
        return scan_csv(multi_line).toDF(*column_names)
    layout = _scan_layout(spark.read.text(path, recursiveFileLookup=True))
    if not layout.broken:
        return _repartition_if_skewed(
            scan_csv(whole_files=False).toDF(*column_names), layout
        )
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    dfs = []
    if len(layout.broken) < layout.n_files:
        is_multi_line_file = col("_metadata.file_path").isin(layout.broken)
        lines_df = lines_df.filter(is_multi_line_file)
        dfs.append(
            _repartition_if_skewed(
                scan_csv(whole_files=False).filter(~is_multi_line_file), layout
            )
        )
    dfs.append(
        _parse_records(
            _repartition_if_skewed(
                _assemble_records(lines_df, max_record_bytes), layout
            ),
            header,
        )
    )
    return union_all(df.toDF(*column_names) for df in dfs)


def _build_csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_READ_OPTIONS,
        enforceSchema=False,
        multiLine=multi_line,
        recursiveFileLookup=True,
    )


def _scan_layout(lines_df: DataFrame) -> _CsvLayout:
    split_stats_df = lines_df.groupBy(
        "_metadata.file_path", "_metadata.file_block_start"
    ).agg(
        bool_or(has_unclosed_quote(col("value"))).alias("broken"),
        F.sum(octet_length("value")).alias("n_bytes"),
    )
    multi_line_files = collect_set(when(col("broken"), col("file_path")))
    sizes = (coalesce(agg_fn("n_bytes"), lit(0)) for agg_fn in (F.sum, F.max))
    return _CsvLayout(
        *split_stats_df.agg(
            count_distinct("file_path"), multi_line_files, *sizes
        ).first()
    )


def _repartition_if_skewed(df: DataFrame, layout: _CsvLayout) -> DataFrame:
    """Repartition if the largest split exceeds twice the bytes Spark would assign to one core."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(conf.filesOpenCostInBytes(), layout.n_bytes / n_cores)
    if layout.largest_split <= 2 * bytes_per_core:
        return df
    partition_bytes = min(bytes_per_core, conf.filesMaxPartitionBytes())
    return df.repartition(math.ceil(layout.n_bytes / partition_bytes))


def _assemble_records(text_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble lines into ``record`` strings, each with its 1-based ``number`` within its file."""
    line = col("value")
    opens_quote = has_unclosed_quote(line)
    quote_stays_open = ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))
    lines_df = text_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        array(opens_quote, quote_stays_open).cast("array<int>").alias("ends_in"),
        array(line.rlike(_NON_BLANK_PATTERN), lit(False))
        .cast("array<long>")
        .alias("n_begun"),
        (octet_length(line) + 1).alias("n_bytes"),
        line.alias("line"),
    )
    # Materialize, because a second scan may split the files differently if the cluster is resized.
    lines_df = materialize(_propagate_quote_states(lines_df, ["file", "split"]))

    state = col("starts_in")[col("split_state")]
    n_before = col("split_before") + col("n_before")[col("split_state")]
    is_last = col("ends_in")[state] == OUTSIDE
    numbered_df = lookup_join(
        lines_df, _resolve_split_start_states(lines_df), ["file", "split"]
    ).select(
        *("file", "split", "position", "n_bytes", "line"),
        (n_before + col("n_begun")[state]).alias("number"),
        is_last.alias("is_last"),
        ((state == OUTSIDE) & is_last).alias("is_whole"),
    )
    _validate_record_boundaries(
        text_df, numbered_df.filter(~col("is_whole")), max_record_bytes
    )
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))
    multi_line_df = (
        numbered_df.filter(~col("is_whole"))
        .groupBy("file", "number")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records_df = (
        numbered_df.filter("is_whole")
        .select("number", "line")
        .union(multi_line_df.drop("file"))
    )
    record = regexp_replace("line", r"\r\z", "").alias("record")
    return records_df.filter(col("line").rlike(_NON_BLANK_PATTERN)).select(
        "number", record
    )


def _validate_record_boundaries(
    text_df: DataFrame, lines_df: DataFrame, max_record_bytes: int
) -> None:
    """Raise on a file's first unterminated or oversized record, without reading the line text."""
    invalid_record = (
        lines_df.groupBy("file", "number")
        .agg(F.sum("n_bytes").alias("n_bytes"), bool_or("is_last").alias("ends"))
        .filter(~col("ends") | (col("n_bytes") > max_record_bytes))
        .orderBy("file", "number")
        .first()
    )
    if invalid_record:
        path_col = col("_metadata.file_path")
        (file_path,) = (
            text_df.filter(xxhash64(path_col) == invalid_record.file)
            .select(path_col)
            .first()
        )
        reason = (
            f"runs on for {invalid_record.n_bytes} bytes"
            if invalid_record.ends
            else "never closes it"
        )
        raise UnclosedQuoteError(
            f"record {invalid_record.number} of {file_path} opens a quote and {reason}"
        )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's actual start state and the number of records that start before it."""
    states = [col("starts_in")[start_state] for start_state in _STATES]
    end_states = [max_by(col("ends_in")[state], "position") for state in states]
    record_counts = [F.sum(col("n_begun")[state]) for state in states]
    splits_df = lines_df.groupBy("file", "split").agg(
        array(*end_states).alias("ends_in"), array(*record_counts).alias("n_begun")
    )
    sorted_df = splits_df.repartition("file").sortWithinPartitions("file", "split")
    return _propagate_quote_states(sorted_df, ["file"]).select(
        *("file", "split"),
        col("starts_in")[OUTSIDE].alias("split_state"),
        col("n_before")[OUTSIDE].alias("split_before"),
    )


def _propagate_quote_states(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate quote states through text segments grouped by the integer ``keys`` columns.

    Each group's rows must be contiguous and ordered. The input arrays ``ends_in`` (end state) and
    ``n_begun`` (records starting in the segment) are indexed by the segment's start state. The
    added arrays ``starts_in`` (start state) and ``n_before`` (records starting earlier in the
    group) are indexed by the group's start state.
    """

    def track_quote_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, carryover = None, []
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[name].to_numpy() for name in keys])
            ends_in, n_begun = (
                _pairs_to_numpy(batch[name]) for name in ("ends_in", "n_begun")
            )
            starts_in = np.empty_like(ends_in)
            n_before = np.empty_like(n_begun)
            group_boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *group_boundaries, len(batch)]):
                if current_key != key_values[start].tolist():
                    current_key = key_values[start].tolist()
                    carryover = [(initial_state, 0) for initial_state in _STATES]
                for initial_state, (state, n_records) in enumerate(carryover):
                    states = _compute_quote_states(ends_in[start:end], state)
                    counts = np.append(
                        n_records, states[:-1].choose(n_begun[start:end].T)
                    ).cumsum()
                    starts_in[start:end, initial_state] = states[:-1]
                    n_before[start:end, initial_state] = counts[:-1]
                    carryover[initial_state] = (states[-1], counts[-1])
            batch_with_states = batch.append_column(
                "starts_in", _pairs_to_arrow(starts_in)
            )
            yield batch_with_states.append_column("n_before", _pairs_to_arrow(n_before))

    schema = StructType(
        segments_df.schema.fields + StructType.fromDDL(_QUOTE_STATE_SCHEMA).fields
    )
    return segments_df.mapInArrow(track_quote_states, schema)


def _compute_quote_states(ends_in: np.ndarray, start_state: int) -> np.ndarray:
    """Return the quote state before each segment and after the last one.

    A segment preserves the state, flips it, or resets it to a fixed value. The state is therefore
    the parity of the flips since the most recent reset.
    """
    flips = np.append(start_state, ends_in[:, OUTSIDE])
    is_reset = np.append(True, ends_in[:, OUTSIDE] == ends_in[:, WITHIN])
    n_flips = flips.cumsum()
    return (n_flips - np.maximum.accumulate(np.where(is_reset, n_flips - flips, 0))) % 2


def _pairs_to_numpy(pairs: pa.ListArray) -> np.ndarray:
    return pairs.flatten().to_numpy().reshape(-1, 2)


def _pairs_to_arrow(pairs: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(pairs) + 1) * 2, pairs.ravel())


def _parse_records(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse records into fields, dropping each file's first record, which must match the header."""
    record = col("record")
    expected_header = [name.lower().replace(UNUSED_NULL_TOKEN, "") for name in header]
    actual_header = split_csv_line(lower(replace(record, lit("\r\n"), lit("\n"))))
    header_matches = actual_header == literal_array(
        [name.replace("\r\n", "\n") for name in expected_header], "string"
    )
    error_message = concat(
        lit("CSV header does not conform to that of the other files: "), record
    )
    is_data = when(col("number") > 1, True).when(header_matches, False)
    schema = ", ".join(f"field_{i} string" for i in range(len(header)))
    fields = from_csv(record, schema, _CSV_READ_OPTIONS).alias("fields")
    data_df = records_df.filter(is_data.otherwise(raise_error(error_message)))
    return with_columns_no_pushdown(data_df, fields).select("fields.*")
