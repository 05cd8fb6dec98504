"""Incrementally append new weeks to a stored feature table using fixed encodings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.operators.lookup import broadcast_if_small
from shelfcast.plans import features
from shelfcast.schemas import SERIES_KEYS, WEEKLY_PANEL, nullable_fields, required
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.sources.workspace import materialize

STORED_FEATURES_SCHEMA = StructType(
    features.FEATURE_TABLE_SCHEMA.fields
    + required(
        StructType(nullable_fields(StringType(), *SERIES_KEYS)), features.SERIES_COLUMN
    )
)


def get_feature_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the feature table that ``append_features`` maintains in ``output``."""
    return KeyedTable(
        spark,
        files.join(output, "features"),
        STORED_FEATURES_SCHEMA,
        ["date_max", "id"],
    )


def append_features(
    weekly: DataFrame, output: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Append features for periods missing from the table in ``output`` and return the full table.

    The first call fits and saves the encodings; later calls reload them. Window features for new
    rows depend on stored rows, which are never updated, so append weeks in chronological order.
    """
    table = get_feature_table(weekly.sparkSession, output)
    encodings = features.load_or_fit_encodings(weekly, output)
    periods_df = features.get_priced_periods(weekly.select(*WEEKLY_PANEL.names))
    if table.exists():
        new_df = materialize(table.unseen(periods_df)).withColumn("_arrived", lit(True))
        combined_df = new_df.unionByName(
            _load_stored_history(table, new_df), allowMissingColumns=True
        )
        features_df = materialize(
            features.with_history_features(combined_df).filter("_arrived")
        )
    else:
        features_df = features.with_history_features(periods_df)
    table.insert_new(features.with_encodings_and_split(features_df, encodings, cutoff))
    return table.read().drop(features.SERIES_COLUMN)


def _load_stored_history(table: KeyedTable, new_df: DataFrame) -> DataFrame:
    """Load stored periods for the window partitions in ``new_df``, restoring their string ids."""
    months = [month for (month,) in new_df.select("month").distinct().collect()]
    partition_keys_df = broadcast_if_small(new_df.select(*features.SAME_MONTH_KEYS))
    return (
        table.read()
        .filter(col("month").isin(months))
        .withColumns(
            {
                name: col(features.SERIES_COLUMN)[name]
                for name in features.ENCODED_COLUMNS
            }
        )
        .select(*WEEKLY_PANEL.names)
        .join(partition_keys_df, list(features.SAME_MONTH_KEYS), "left_semi")
    )
