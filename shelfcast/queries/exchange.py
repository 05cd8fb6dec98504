"""Queries that ingest weekly CSV exports and write weekly CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import exports, ingestion
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import new_scratch_path


def ingest_weekly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid CSV export lines into a typed table and quarantine the invalid ones."""
    lines_df = TableReader(spark, data_dir).export_lines()
    return ingestion.ingest_exports(lines_df, new_scratch_path(spark, "ingested"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and roles per export file to expose schema drift between runs."""
    return ingestion.infer_export_schemas(TableReader(spark, data_dir).export_lines())


def load_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest export of each state into one weekly table."""
    return ingestion.load_latest_snapshots(TableReader(spark, data_dir).export_lines())


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table from earlier exports, upsert the latest ones and return the result."""
    lines_df = TableReader(spark, data_dir).export_lines()
    output_dir = new_scratch_path(spark, "history")
    ingestion.merge_exports(ingestion.get_superseded_lines(lines_df), output_dir)
    return ingestion.merge_exports(lines_df, output_dir)


def snapshot_weekly_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV snapshot of the weekly rows for each SNAP state and read the snapshots back."""
    weekly_df = TableReader(spark, data_dir).weekly()
    return exports.snapshot_by_state(weekly_df, new_scratch_path(spark, "snapshots"))


def sorted_weekly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export weekly rows to CSV in date order and return each row's index, keys, sales and price."""
    weekly_df = TableReader(spark, data_dir).weekly()
    exported_df = exports.export_in_date_order(
        weekly_df, new_scratch_path(spark, "export")
    )
    return exported_df.select("row_index", "id", "date_max", "sales_sum", "sell_price")
