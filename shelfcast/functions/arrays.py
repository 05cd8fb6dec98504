"""Expressions over long lists of columns or literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Expressions over a thousand day columns are passed to Spark as a single SQL string, because
    building them column by column takes longer than running them on a small table.
    """
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single JSON literal, regardless of the number of values."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))
