"""Build model features: log transforms, price change, lags, rolling statistics and encoded ids."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, WindowSpec
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, struct, when
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from shelfcast.functions.retail import HOLDOUT_START, TRAIN, split_label
from shelfcast.functions.statistics import pearson_correlation
from shelfcast.operators import windows
from shelfcast.operators.columns import mask_by_state, with_logs
from shelfcast.operators.encoding import Encodings
from shelfcast.operators.prices import filter_priced_rows
from shelfcast.operators.profile import null_counts
from shelfcast.operators.rows import deduplicate_by_series
from shelfcast.schemas import (
    SNAP_SUM_COLUMNS,
    SERIES_KEYS,
    WEEKLY_PANEL,
    nullable_fields,
    required,
    verbatim,
)
from shelfcast.sources import runs
from shelfcast.sources.inputs import read_table
from shelfcast.sources.outputs import GZIP, write_skewed_csv, write_parquet
from shelfcast.sources.workspace import materialize, measure

log = logging.getLogger(__name__)

ROW_KEY = ("id", "date_max")
TARGET = "sales_sum_log"
ROLLING_PERIODS = 4

ENCODED_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id")
LOG_COLUMNS = ("sales_sum", "sales_min", "sales_mean", "sales_max")
LAG_COLUMNS = ("sales_min_log", "sales_mean_log", "sales_max_log", TARGET)

# Window partition keys for history features. A row's history is either the priced periods of the
# same calendar month across years, or the immediately preceding priced periods.
SAME_MONTH_KEYS = (*ENCODED_COLUMNS, "month")
CONSECUTIVE_KEYS = ENCODED_COLUMNS

# Struct column that preserves the five original string keys when ids are replaced by ranks.
SERIES_COLUMN = "series"

FEATURE_TABLE_SCHEMA = StructType(
    required(StringType(), "id")
    + nullable_fields(DoubleType(), *ENCODED_COLUMNS)
    + [field for field in WEEKLY_PANEL if field.name not in ("id", *ENCODED_COLUMNS)]
    + nullable_fields(DoubleType(), *[f"{name}_log" for name in LOG_COLUMNS])
    + required(IntegerType(), "sold")
    + required(DoubleType(), "sell_price_pct_change")
    + nullable_fields(
        DoubleType(), *[windows.lag_column_name(name, 1) for name in LAG_COLUMNS]
    )
    + required(DoubleType(), *windows.rolling_column_names(TARGET, ROLLING_PERIODS))
    + required(StringType(), "split")
)

# Schema of externally supplied features: no series id or split, and any value may be null.
FEATURE_FILE_SCHEMA = StructType(
    verbatim("state_id")
    + [
        field
        for field in FEATURE_TABLE_SCHEMA.toNullable()
        if field.dataType != StringType()
    ]
)


def read_feature_file(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read the ``FEATURE_FILE_SCHEMA`` columns, plus the series ``id`` if present."""
    schema = StructType(verbatim("id") + FEATURE_FILE_SCHEMA.fields)
    return read_table(spark, path, schema, multi_line, if_present=["id"])


def get_priced_periods(
    weekly: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated rows that have a price, so history features skip unpriced periods."""
    return deduplicate_by_series(
        filter_priced_rows(weekly), ENCODED_COLUMNS, sized_like
    )


def history_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return the window for lag and rolling features, ordered by date and id."""
    return windows.series_window(partition_keys, ["date_max", "id"])


def with_history_features(
    periods_df: DataFrame, partition_keys: Sequence[str] = SAME_MONTH_KEYS
) -> DataFrame:
    """Add all features except the rank encodings to the output of ``get_priced_periods``."""
    window = history_window(partition_keys)
    price_change = windows.relative_change(
        col("sell_price"), lag("sell_price").over(window)
    )
    return (
        periods_df.transform(mask_by_state, SNAP_SUM_COLUMNS)
        .transform(with_logs, LOG_COLUMNS)
        .withColumn("sold", lit(1))
        .withColumn("sell_price_pct_change", coalesce(price_change, lit(0.0)))
        .transform(windows.with_lags, LAG_COLUMNS, window)
        .transform(windows.with_rolling, TARGET, window, ROLLING_PERIODS)
    )


def with_encodings_and_split(
    df: DataFrame, encodings: Encodings, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Encode the ids and add the train/test split label to ``with_history_features`` output."""
    labelled_df = df.withColumns(
        {
            "split": split_label(col("date_max"), cutoff),
            SERIES_COLUMN: struct(*SERIES_KEYS),
        }
    )
    return encodings.apply(labelled_df, ENCODED_COLUMNS)


def before(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the periods that end before ``cutoff``."""
    return df.filter(col("date_max") < lit(cutoff))


def filter_from_cutoff(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the periods that end on or after ``cutoff``."""
    return df.filter(col("date_max") >= lit(cutoff))


def fit_encodings_from_history(history_df: DataFrame) -> Encodings:
    """Rank items, departments, categories and stores by mean log sales of their priced periods."""
    return Encodings.fit(history_df, ENCODED_COLUMNS, TARGET)


def fit_encodings(weekly: DataFrame) -> Encodings:
    """Fit encodings directly from a weekly panel, without computing the other features."""
    periods_df = get_priced_periods(
        weekly.select(*ROW_KEY, *ENCODED_COLUMNS, "sales_sum", "sell_price")
    )
    return fit_encodings_from_history(with_logs(periods_df, ["sales_sum"]))


def load_or_fit_encodings(weekly: DataFrame, directory: str) -> Encodings:
    """Load the latest encodings from ``directory``, fitting and saving them first if none exist."""
    spark = weekly.sparkSession
    path = runs.find_latest_run(spark, directory, "encodings")
    if path is None:
        path = runs.new_run_path(directory, "encodings")
        fit_encodings(weekly).save(path)
    else:
        log.info("reusing the encodings in %s", path)
    return Encodings.load(spark, path)


def build_feature_rows(
    weekly: DataFrame,
    cutoff: date = HOLDOUT_START,
    encodings: Encodings | None = None,
    partition_keys: Sequence[str] = SAME_MONTH_KEYS,
) -> DataFrame:
    """Build the ``FEATURE_TABLE_SCHEMA`` columns and ``series``. Fit encodings on all rows if omitted."""
    history_df = with_history_features(
        get_priced_periods(weekly.select(*WEEKLY_PANEL.names)), partition_keys
    )
    if encodings is None:
        history_df = materialize(history_df)
        encodings = fit_encodings_from_history(history_df)
    return with_encodings_and_split(history_df, encodings, cutoff).select(
        *FEATURE_TABLE_SCHEMA.names, SERIES_COLUMN
    )


def build_features(
    weekly: DataFrame,
    output: str,
    cutoff: date = HOLDOUT_START,
    encodings_path: str | None = None,
    leak_free: bool = False,
    compression: str = GZIP,
) -> DataFrame:
    """Write the encodings as JSON and the train and test features as CSV; return the features.

    By default, windows are partitioned by calendar month and encodings are fitted on all rows,
    including the holdout. ``leak_free`` uses consecutive periods and fits on training rows only,
    so no data from the cutoff onward leaks into training. Encodings at ``encodings_path`` are used
    without refitting. The CSV files are gzipped unless ``compression`` is 'none'.
    """
    encodings = (
        Encodings.load(weekly.sparkSession, encodings_path) if encodings_path else None
    )

    observation = Observation()
    count_exprs = [count("*").alias("all"), count("sell_price").alias("priced")]
    observed_df = weekly.select(*WEEKLY_PANEL.names).observe(observation, *count_exprs)
    periods_df = get_priced_periods(observed_df, sized_like=filter_priced_rows(weekly))
    history = measure(
        with_history_features(
            periods_df, CONSECUTIVE_KEYS if leak_free else SAME_MONTH_KEYS
        )
    )
    # Spark prunes an empty shuffle along with its upstream observation, so count directly if empty.
    row_counts = observation.get if history.n_rows else weekly.agg(*count_exprs).first()
    log.info(
        "%d rows before the price filter, %d after it",
        row_counts["all"],
        row_counts["priced"],
    )

    if encodings is None:
        encodings = fit_encodings_from_history(
            before(history.frame, cutoff) if leak_free else history.frame
        )
        encodings.save(runs.new_run_path(output, "encodings"))
    features_df = with_encodings_and_split(history.frame, encodings, cutoff).select(
        *FEATURE_TABLE_SCHEMA.names
    )
    write_skewed_csv(
        features_df, runs.new_run_path(output, "features"), "split", TRAIN, compression
    )
    return features_df


def encode_holdout(
    weekly: DataFrame, output: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Encode the priced periods on or after the cutoff using the encodings saved in ``output``.

    If no encodings are saved, fits them on the periods before the cutoff. Logs the number of
    unseen categories (values with no rank) in each column.
    """
    encodings = load_or_fit_encodings(before(weekly, cutoff), output)
    holdout_df = (
        filter_priced_rows(filter_from_cutoff(weekly, cutoff))
        .select(*ROW_KEY, *SERIES_KEYS)
        .distinct()
    )
    encoded_df = write_parquet(
        with_encodings_and_split(holdout_df, encodings),
        runs.new_run_path(output, "encoded"),
    )

    unseen_exprs = [
        when(col(name).isNull(), col(SERIES_COLUMN)[name]).alias(name)
        for name in ENCODED_COLUMNS
    ]
    unseen_df = (
        encoded_df.unpivot([], unseen_exprs, "column_name", "value").dropna().distinct()
    )
    unseen_counts = dict(unseen_df.groupBy("column_name").count().collect())
    for name in ENCODED_COLUMNS:
        log.info("%d unseen values of %s", unseen_counts.get(name, 0), name)
    return encoded_df.select(*ROW_KEY, *ENCODED_COLUMNS)


def encoding_drift(saved: Encodings, recent: Encodings) -> DataFrame:
    """Measure drift between the saved and recent encodings for each encoded column.

    ``n_unseen`` of the ``n_recent`` values have no saved rank, so their rows cannot be scored.
    ``rank_correlation`` compares the saved and recent ranks of the remaining values. Either metric
    can indicate that the encodings need refitting.
    """
    join_keys = ["column_name", "category"]
    saved_ranks_df = saved.table.withColumnRenamed("rank", "saved_rank").hint("merge")
    return (
        recent.table.join(saved_ranks_df, join_keys, "left")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_recent"),
            count_if(col("saved_rank").isNull()).alias("n_unseen"),
            pearson_correlation(col("rank"), col("saved_rank")).alias(
                "rank_correlation"
            ),
        )
    )


def feature_null_counts(features_df: DataFrame) -> DataFrame:
    """Count the nulls in each feature column and the complete, trainable rows, per split."""
    columns = [
        name for name in FEATURE_TABLE_SCHEMA.names if name not in ("id", "split")
    ]
    return null_counts(features_df, columns, by=["split"])
