"""Ingest the three raw CSV inputs into typed tables and compute per-column control totals."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast import schemas
from shelfcast.functions.parsing import without_missing
from shelfcast.operators.profile import control_totals
from shelfcast.operators.rows import union_all
from shelfcast.session import run_concurrently
from shelfcast.sources import files, runs
from shelfcast.sources.inputs import read_table, read_wide_sales
from shelfcast.sources.outputs import write_parquet
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import scratch_scope

log = logging.getLogger(__name__)

RUN_NAME = "raw_tables"


def ingest_raw_files(
    spark: SparkSession,
    sales_path: str,
    calendar_path: str,
    prices_path: str,
    output: str,
) -> DataFrame:
    """Write the sales extract, calendar and prices as typed tables in a timestamped run directory.

    The files may have any size and name, and the extract may have any day columns. Empty fields and
    NA, N/A, NaN, None and null are converted to null; other strings and duplicate rows are
    preserved. The run directory uses the ``TableReader`` layout, so it can feed data preparation.

    Returns the ``control_totals`` of every column, computed from the written tables.
    """
    run_path = runs.new_run_path(output, RUN_NAME)
    calendar_schema = schemas.NAMED_CALENDAR.toNullable()
    prices_schema = schemas.PRICES.toNullable()
    readers = {
        "sales_wide": partial(read_wide_sales, spark, sales_path),
        "retail_calendar": partial(read_table, spark, calendar_path, calendar_schema),
        "sell_prices": partial(read_table, spark, prices_path, prices_schema),
    }

    def ingest_table(name: str) -> DataFrame:
        with scratch_scope():
            normalized_df = _normalize_missing_strings(readers[name]())
            written_df = write_parquet(
                normalized_df, TableReader(spark, run_path).path(name)
            )
        return control_totals(written_df).select(lit(name).alias("table_name"), "*")

    totals_df = union_all(
        run_concurrently(spark, [partial(ingest_table, name) for name in readers])
    )
    written_totals_df = write_parquet(totals_df, files.join(run_path, "control_totals"))
    runs.mark_complete(spark, run_path)
    log.info("stored the raw tables in %s", run_path)
    return written_totals_df


def _normalize_missing_strings(df: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: without_missing(col(name)) for name in string_columns})
