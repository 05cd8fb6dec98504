"""Streaming jobs for store reports: ingestion, weekly rollups and data quality monitoring.

Each job writes its tables and checkpoint under ``output``, and returns its table on termination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, to_date
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from shelfcast.functions.arrays import any_null
from shelfcast.operators.calendar import clean_calendar, join_calendar
from shelfcast.operators.columns import named
from shelfcast.operators.lookup import build_key_set
from shelfcast.plans.panel_refresh import WeeklyPanelStore
from shelfcast.plans.reports import ReportStore
from shelfcast.schemas import SERIES_IDS, nullable_fields, required
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.sources.workspace import measure
from shelfcast.streaming.runner import merge_stream

# Stores report overnight after each sales day; anything after that is flagged as late.
MAX_REPORT_DELAY_DAYS = 1

_STORE_DAY_KEYS = ["report_date", "store_id"]
_QUALITY_CHECK_NAMES = ("null_id", "null_sales", "unknown_day", "late")

VALIDATED_REPORTS = StructType(
    required(LongType(), "report_id")
    + required(StringType(), "store_id")
    + required(DateType(), "report_date")
    + nullable_fields(BooleanType(), *_QUALITY_CHECK_NAMES)
)
FEED_HEALTH = StructType(
    required(StringType(), "store_id")
    + required(DateType(), "report_date")
    + required(
        LongType(), "n_reports", *[f"n_{check}" for check in _QUALITY_CHECK_NAMES]
    )
)


def land_reports(
    reports: DataFrame, calendar: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Ingest valid reports and quarantine invalid ones with a rejection reason.

    Valid reports are deduplicated, joined to their calendar date and split by state.
    """
    report_store = ReportStore(calendar, output, split_by="state_id")
    merge_stream(reports, report_store.add, output, every)
    return report_store.landed.read().drop("reported_at")


def roll_up_reports(
    reports: DataFrame, calendar: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the weekly rollup, recomputing the periods affected by each batch."""
    panel_store = WeeklyPanelStore(calendar, output)
    merge_stream(reports, panel_store.merge, output, every)
    return panel_store.table.read()


def watch_feed_health(
    reports: DataFrame, calendar: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Count deduplicated reports and failed quality checks per store and report date."""
    spark = calendar.sparkSession
    calendar_lookup = measure(clean_calendar(calendar))
    checked_table = KeyedTable(
        spark,
        files.join(output, "checked_reports"),
        VALIDATED_REPORTS,
        ["report_date", "report_id"],
    )
    health_table = KeyedTable(
        spark, files.join(output, "feed_health"), FEED_HEALTH, _STORE_DAY_KEYS
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        checked_df = join_calendar(batch_df, calendar_lookup).select(
            "report_id", *_STORE_DAY_KEYS, *named(_build_quality_checks())
        )
        checked_table.insert_new(checked_df.distinct())
        failure_counts = [
            count_if(check).alias(f"n_{check}") for check in _QUALITY_CHECK_NAMES
        ]
        affected_df = checked_table.matching(build_key_set(batch_df, _STORE_DAY_KEYS))
        health_table.upsert(
            affected_df.groupBy(*_STORE_DAY_KEYS).agg(
                count("*").alias("n_reports"), *failure_counts
            )
        )

    dated_df = reports.dropna(subset="store_id").withColumn(
        "report_date", to_date("reported_at")
    )
    merge_stream(dated_df, upsert_batch, output, every)
    return health_table.read()


def _build_quality_checks() -> dict[str, Column]:
    return {
        "null_id": any_null(SERIES_IDS),
        "null_sales": col("sales").isNull(),
        "unknown_day": col("date").isNull(),
        "late": datediff("report_date", "date") > MAX_REPORT_DELAY_DAYS,
    }
