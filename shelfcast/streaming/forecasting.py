"""Streaming jobs for the demand model: next-period features and forecast scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DateType, DoubleType, StringType, StructType

from shelfcast.functions.retail import to_log_scale
from shelfcast.operators.forest import Forest
from shelfcast.operators.lookup import build_key_set
from shelfcast.operators.prices import filter_priced_rows
from shelfcast.operators.windows import (
    null_as_blank,
    relative_change,
    with_mean_and_median,
)
from shelfcast.plans.features import ROLLING_PERIODS, ROW_KEY
from shelfcast.plans.training import FORECAST_COLUMNS, with_forecasts
from shelfcast.schemas import WEEKLY_PANEL, nullable_fields, required
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.streaming.runner import merge_stream, run_stream

_PERIOD_SCHEMA = StructType(
    [WEEKLY_PANEL[name] for name in ("date_max", "sales_sum", "sell_price")]
)

NEXT_PERIOD_FEATURES = StructType(
    required(StringType(), "id")
    + required(DateType(), "last_date")
    + nullable_fields(DoubleType(), "last_sales_sum_log")
    + required(
        DoubleType(),
        "rolling_avg",
        "rolling_median",
        "last_price",
        "sell_price_pct_change",
    )
    + required(ArrayType(_PERIOD_SCHEMA), "recent")
)


def track_next_period_features(
    weekly: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the lag, price-change and rolling features for each series' next period.

    The table also stores each series' four latest priced periods, which is the job's only state.
    A late-arriving row changes the result only if it is among those four.
    """
    path = files.join(output, "next_period_features")
    table = KeyedTable(weekly.sparkSession, path, NEXT_PERIOD_FEATURES, ["id"])

    def upsert_batch(batch_df: DataFrame) -> None:
        periods = collect_set(struct(*_PERIOD_SCHEMA.names))
        incoming_df = batch_df.groupBy("id").agg(_latest(periods).alias("arrived"))
        recent_periods = _latest(array_union("arrived", coalesce("recent", array())))
        changed_df = (
            incoming_df.join(
                table.matching(build_key_set(batch_df, ["id"])).hint("merge"),
                "id",
                "left",
            )
            .filter(~recent_periods.eqNullSafe(col("recent")))
            .select("id", recent_periods.alias("recent"))
        )
        table.upsert(_add_next_period_features(changed_df))

    merge_stream(
        filter_priced_rows(weekly).select("id", *_PERIOD_SCHEMA.names),
        upsert_batch,
        output,
        every,
    )
    return table.read().drop("recent")


def _latest(periods: Column) -> Column:
    return F.slice(sort_array(periods, asc=False), 1, ROLLING_PERIODS)


def _add_next_period_features(series_df: DataFrame) -> DataFrame:
    last = get("recent", 0)
    previous = get("recent", 1)
    log_sales = [
        to_log_scale(get("recent", lag)["sales_sum"]) for lag in range(ROLLING_PERIODS)
    ]
    rolling_df = with_mean_and_median(
        series_df,
        array(*map(null_as_blank, log_sales)),
        len(log_sales),
        ("rolling_avg", "rolling_median"),
    )
    price_change = relative_change(last["sell_price"], previous["sell_price"])
    return rolling_df.withColumns(
        {
            "last_date": last["date_max"],
            "last_sales_sum_log": log_sales[0],
            "last_price": last["sell_price"],
            "sell_price_pct_change": coalesce(price_change, lit(0.0)),
        }
    )


def score_forecasts(
    features: DataFrame, model_path: str, output: str, every: str | None = None
) -> DataFrame:
    """Score a stream of feature rows with a saved model, and append the forecasts.

    Scoring is stateless, so Spark's file sink writes each batch exactly once.
    """
    spark = features.sparkSession
    path = files.join(output, "forecasts")
    scored_df = with_forecasts(features, Forest.load(spark, model_path))
    forecasts_df = scored_df.select(*ROW_KEY, *FORECAST_COLUMNS)
    run_stream(
        forecasts_df.writeStream.format("parquet").option("path", path), output, every
    )
    return spark.read.schema(forecasts_df.schema).parquet(path)
