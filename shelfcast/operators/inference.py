"""Column type inference from a full scan of a text table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode, when

from shelfcast.functions.arrays import literal_array
from shelfcast.functions.parsing import is_bigint, is_decimal, without_missing
from shelfcast.schemas import get_id_columns

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")
_BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def infer_column_types(
    records: DataFrame, fields_col: str, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer each column's type, role and missing count from records split into field arrays.

    A column with no values defaults to double. The role is ``id`` if the name marks it as an ID
    column, and otherwise ``text`` or ``numeric`` depending on the type.
    """
    text = col("_text")
    value_type = (
        when(is_bigint(text), _BIGINT)
        .when(is_decimal(text), _DOUBLE)
        .otherwise(_STRING)
    )
    is_present = without_missing(text).isNotNull()
    column_stats = (
        records.select(*by, posexplode(fields_col).alias("_position", "_text"))
        .groupBy(*by, "_position")
        .agg(
            coalesce(F.max(when(is_present, value_type)), lit(_DOUBLE)).alias("_type"),
            count_if(~is_present).alias("n_missing"),
            count_if(is_present).alias("n_present"),
        )
    )
    name = literal_array(names, "string")[col("_position")]
    role = (
        when(name.isin(get_id_columns(names)), "id")
        .when(col("_type") == _STRING, "text")
        .otherwise("numeric")
    )
    return column_stats.select(
        *by,
        name.alias("column_name"),
        literal_array(_TYPES, "string")[col("_type")].alias("inferred_type"),
        role.alias("role"),
        "n_missing",
        "n_present",
    )
