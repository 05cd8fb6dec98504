"""Aggregate weekly units and revenue from the sales and price streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from shelfcast.operators.columns import named
from shelfcast.operators.lookup import build_key_set, semi_join_keys
from shelfcast.operators.prices import join_prices
from shelfcast.plans.price_refresh import PriceStore
from shelfcast.plans.reports import ReportStore, get_latest_daily_reports
from shelfcast.schemas import required
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.streaming.runner import merge_stream

_STORE_WEEK_KEYS = ["wm_yr_wk", "store_id"]
_WEEKLY_TOTAL_KEYS = [*_STORE_WEEK_KEYS, "cat_id"]

PRICED_SALES = StructType(
    required(StringType(), "store_id", "cat_id")
    + required(LongType(), "wm_yr_wk", "units")
    + required(DoubleType(), "revenue")
    + required(LongType(), "unpriced_units")
)


def total_priced_sales(
    reports: DataFrame,
    updates: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update units and revenue per store, category and week from two streams.

    A stream-stream join cannot retract a row when a correction arrives, so the streams are unioned
    into one query instead. Each micro-batch is merged into the stored reports and prices, and the
    store-weeks affected by either are re-aggregated. A price may therefore arrive before or after
    its sales. ``prices`` is the initial snapshot, before any updates.
    """
    spark = calendar.sparkSession
    report_store = ReportStore(calendar, output)
    price_store = PriceStore(prices, output)
    totals_table = KeyedTable(
        spark, files.join(output, "priced_sales"), PRICED_SALES, _WEEKLY_TOTAL_KEYS
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        reports_df = batch_df.filter(col("report").isNotNull()).select("report.*")
        updates_df = batch_df.filter(col("update").isNotNull()).select("update.*")
        valid_df, _ = run_concurrently(
            spark,
            [
                lambda: report_store.add(reports_df),
                lambda: price_store.merge(updates_df),
            ],
        )
        changes_df = valid_df.select(*_STORE_WEEK_KEYS).union(
            updates_df.select(*_STORE_WEEK_KEYS)
        )
        affected_keys = build_key_set(changes_df, _STORE_WEEK_KEYS)
        weeks = report_store.weeks_of(affected_keys.frame)
        if weeks:
            units_df = (
                get_latest_daily_reports(
                    semi_join_keys(
                        report_store.landed.read_parts(weeks), affected_keys
                    ),
                    report_store.days,
                )
                .groupBy(*_WEEKLY_TOTAL_KEYS, "item_id")
                .agg(F.sum("sales").alias("sales"))
            )
            totals_table.upsert(
                _aggregate_weekly_totals(
                    join_prices(units_df, price_store.current(affected_keys))
                )
            )

    combined_df = reports.select(struct("*").alias("report")).unionByName(
        updates.select(struct("*").alias("update")), allowMissingColumns=True
    )
    merge_stream(combined_df, upsert_batch, output, every)
    return totals_table.read()


def _aggregate_weekly_totals(priced_items_df: DataFrame) -> DataFrame:
    units, price = col("sales"), col("sell_price")
    metrics = {
        "units": units,
        "revenue": units * price,
        "unpriced_units": when(price.isNull(), units),
    }
    aggregations = {
        name: coalesce(F.sum(metric), lit(0)) for name, metric in metrics.items()
    }
    return priced_items_df.groupBy(*_WEEKLY_TOTAL_KEYS).agg(*named(aggregations))
