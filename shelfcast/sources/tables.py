"""Reader for a directory of retail tables stored under their standard names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.sources import files
from shelfcast.sources.inputs import read_table, read_wide_sales


@dataclass(frozen=True)
class TableReader:
    """Reads ``<folder>/<table name>.parquet`` and validates it against the declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return files.join(self.folder, f"{table_name}.parquet")

    def calendar(self) -> DataFrame:
        """Read the daily calendar with retail week, month, events and benefit-day flags."""
        return read_table(self.spark, self.path("retail_calendar"), schemas.CALENDAR)

    def named_calendar(self) -> DataFrame:
        """Read the calendar, including weekday and event names."""
        return read_table(
            self.spark, self.path("retail_calendar"), schemas.NAMED_CALENDAR
        )

    def wide_sales(self) -> DataFrame:
        """Read the sales history in wide format: one row per series and one column per day."""
        return read_wide_sales(self.spark, self.path("sales_wide"))

    def prices(self) -> DataFrame:
        """Read shelf prices by store and item for each week the item was sold."""
        return read_table(self.spark, self.path("sell_prices"), schemas.PRICES)

    def reports(self) -> DataFrame:
        """Read the nightly store reports, including resent rows and corrections."""
        return read_table(self.spark, self.path("daily_sales"), schemas.DAILY_REPORTS)

    def price_updates(self) -> DataFrame:
        """Read the price change feed of inserts, updates and deletes."""
        return read_table(self.spark, self.path("price_updates"), schemas.PRICE_UPDATES)

    def weekly(self) -> DataFrame:
        """Read the weekly sales panel with prices: one row per series and period."""
        return read_table(self.spark, self.path("weekly_sales"), schemas.WEEKLY_PANEL)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of the weekly CSV exports with their source file names."""
        return read_table(
            self.spark, self.path("weekly_csv_lines"), schemas.EXPORT_LINES
        )
