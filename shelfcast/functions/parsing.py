"""Strict parsing of CSV text. Invalid values become null whether or not ANSI mode is enabled."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Strings that represent a missing value in exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "None", "null")

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long malformed lines.
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|[^,"][^,]*+|'

# Number formats that never overflow their type and that Arrow and Spark parse identically.
PLAIN_NUMBER_FORMATS = {
    IntegerType(): (r"-?\d{1,9}", pa.int32()),
    LongType(): (r"-?\d{1,18}", pa.int64()),
    DoubleType(): (r"-?\d{1,20}(?:\.\d{1,24})?", pa.float64()),
}


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_csv_line(line: Column) -> Column:
    """Split a CSV record into fields; null if a quoted field is unclosed or has trailing text.

    Fields may be enclosed in double quotes, with embedded quotes doubled. Whitespace is preserved.
    """
    terminated = concat(line, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated, lit(f"({_FIELD}),"), 1), _unquote
    )
    return when(~line.contains('"'), split(line, ",", -1)).when(
        _full_match(terminated, f"(?:(?:{_FIELD}),)*+"), unquoted_fields
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line ends inside a quoted field, assuming it starts a record.

    A quote is only special at the start of a field, so the one in ``12" pan`` is a literal.
    """
    closed_field = rf'{_UNCLOSED_QUOTED_FIELD}"[^,]*+|[^,"][^,]*+|'
    return line.contains('"') & _full_match(
        line, f"(?:(?:{closed_field}),)*+{_UNCLOSED_QUOTED_FIELD}"
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def without_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_bigint(text: Column) -> Column:
    """Return whether the text is a 64-bit integer with no decimal point or exponent."""
    return _full_match(text, _INTEGER) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """Return whether the text is a decimal number, such as ``3``, ``3.0`` or ``1e-5``."""
    return _full_match(text, _DECIMAL)


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, discarding any trailing time of day."""
    well_formed = _full_match(text, f"{DATE_PATTERN}(?: {TIME_PATTERN})?")
    return when(well_formed, substring(text, 1, 10).try_cast("date"))


def parse_plain_number(text: Column, data_type: DataType) -> Column:
    """Vectorized ``parse_as`` for ``PLAIN_NUMBER_FORMATS``; null for any other format."""
    pattern, arrow_type = PLAIN_NUMBER_FORMATS[data_type]

    @arrow_udf(data_type)
    def parse_batch(texts: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(texts, rf"\A{pattern}\z")
        return pc.if_else(is_plain, texts, None).cast(arrow_type)

    return parse_batch(text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse trimmed text. Integers may end in ``.0``; numbers must be finite and fit the type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, TimestampNTZType):
        well_formed = _full_match(text, rf"{DATE_PATTERN}[ T]{TIME_PATTERN}(?:\.\d+)?")
        return when(well_formed, text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        digits = substring_index(text, ".", 1)
        return when(
            _full_match(text, rf"{_INTEGER}(?:\.0)?"), digits.try_cast(data_type)
        )
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return when(is_decimal(text) & (F.abs(number) < float("inf")), number)
    raise TypeError(f"cannot parse text as {data_type.simpleString()}")
