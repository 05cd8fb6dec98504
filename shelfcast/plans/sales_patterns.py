"""Sales pattern analyses: hierarchy totals, extremes, and calendar, price and lag effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    median,
    pmod,
    rint,
    substring_index,
    when,
)

from shelfcast.functions.retail import value_for_state
from shelfcast.functions.statistics import MAD_TO_STD
from shelfcast.operators.autocorrelation import autocorrelation
from shelfcast.operators.calendar import EVENT_FLAGS, clean_calendar, join_calendar
from shelfcast.operators.correlation import correlations_with
from shelfcast.operators.decomposition import ADDITIVE, decompose
from shelfcast.operators.histogram import fixed_width_histogram
from shelfcast.operators.kruskal import kruskal_wallis
from shelfcast.operators.ranking import top_k_distinct
from shelfcast.operators.rollup import ALL, aggregate_hierarchy_levels, aggregate_series
from shelfcast.operators.rows import union_all
from shelfcast.operators.wide import unpivot_days
from shelfcast.schemas import SNAP_FLAG_COLUMNS, SNAP_SUM_COLUMNS
from shelfcast.sources import runs
from shelfcast.sources.outputs import write_csv
from shelfcast.sources.workspace import materialize

DAYS_PER_WEEK = 7


def category_sales_distribution(
    weekly: DataFrame, output: str, width: float = 0.2
) -> DataFrame:
    """Write a histogram of each category's per-date totals, sharing bin edges within a state."""
    totals_df = materialize(aggregate_series(weekly, ["state_id", "cat_id"]))
    histogram_df = fixed_width_histogram(
        totals_df, ["sales_sum"], width, by=["state_id"], hue=["cat_id"]
    )
    distribution_df = histogram_df.select(
        "state_id",
        col("cat_id").alias("category"),
        "bin",
        "bin_lo",
        col("n").alias("n_dates"),
    )
    return write_csv(
        distribution_df, runs.new_run_path(output, "category_distribution")
    )


def hierarchy_totals(weekly: DataFrame) -> DataFrame:
    """Aggregate row counts, units and revenue per date for each product and location level pair.

    The item-store level is omitted because it is the input panel itself. This allows pre-aggregating
    items across stores, and stores across items, before rows are expanded to each level.
    """
    measures = {
        "n_rows": lit(1),
        "sales_sum": col("sales_sum"),
        "revenue": col("sales_sum") * col("sell_price"),
    }

    def aggregate_levels(
        product_levels: list[str], location_levels: list[str]
    ) -> DataFrame:
        levels = {
            ("product_level", "product"): product_levels,
            ("location_level", "location"): location_levels,
        }
        return aggregate_hierarchy_levels(weekly, levels, ["date_max"], measures)

    upper_levels_df = aggregate_levels(
        [ALL, "cat_id", "dept_id"], [ALL, "state_id", "store_id"]
    )
    return upper_levels_df.unionByName(
        aggregate_levels(["item_id"], [ALL, "state_id"])
    ).select(
        "product_level", "location_level", "product", "location", "date_max", *measures
    )


def extreme_weeks(weekly: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest distinct weekly sales rows per store."""
    output_columns = ["id", "date_max", "sales_sum", "sell_price"]
    sales_df = weekly.select("store_id", *output_columns)
    return union_all(
        top_k_distinct(
            sales_df, ["store_id"], [sort_order, "date_max", "id"], k
        ).select(
            "store_id", lit(direction).alias("direction"), "position", *output_columns
        )
        for direction, sort_order in (
            ("highest", desc("sales_sum")),
            ("lowest", asc("sales_sum")),
        )
    )


def series_correlations(weekly: DataFrame) -> DataFrame:
    """Correlate each series' mean daily sales with its price, events and its state's SNAP days."""
    with_snap_df = weekly.withColumn("snap_sum", value_for_state(SNAP_SUM_COLUMNS))
    correlations_df = correlations_with(
        with_snap_df, "sales_mean", ["sell_price", "event_sum", "snap_sum"], ["id"]
    )
    return correlations_df.withColumnRenamed("column_name", "driver")


def revenue_differences(weekly: DataFrame) -> DataFrame:
    """Run chain-wide Kruskal-Wallis tests of weekly revenue, in cents, by hierarchy level."""
    revenue_cents = rint(col("sales_sum") * col("sell_price") * 100)
    factors = ["state_id", "cat_id", "dept_id", "store_id"]
    return kruskal_wallis(
        weekly.select(*factors, revenue_cents.alias("cents")), "cents", factors
    )


def calendar_effects(wide_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Run per-item Kruskal-Wallis tests of daily sales by weekday, event day and SNAP day."""
    factors = {
        "weekday": col("wday"),
        "event": greatest(*EVENT_FLAGS),
        "snap": value_for_state(SNAP_FLAG_COLUMNS),
    }
    # Null out sales on days missing from the calendar instead of filtering, so no item is dropped.
    daily_df = join_calendar(
        unpivot_days(wide_sales), clean_calendar(calendar)
    ).withColumns({"sales": when(col("wday").isNotNull(), col("sales")), **factors})
    counts_df = materialize(daily_df.groupBy("item_id", "sales", *factors).count())
    return kruskal_wallis(
        counts_df, "sales", list(factors), by=["item_id"], weight="count"
    )


def significant_lags(weekly: DataFrame) -> DataFrame:
    """Count series with autocorrelation outside the 95% confidence band, per department and lag."""
    return (
        autocorrelation(weekly, ["dept_id", "id"])
        .filter((col("lag") > 0) & col("acf").isNotNull())
        .groupBy("dept_id", "lag")
        .agg(
            count("*").alias("n_series"),
            count_if(F.abs("acf") > col("band")).alias("n_significant"),
            avg("acf").alias("mean_acf"),
        )
    )


def decompose_store_daily_sales(wide_sales: DataFrame) -> DataFrame:
    """Decompose each store's daily sales into additive trend, weekday seasonality and residual."""
    daily_df = unpivot_days(wide_sales).withColumn(
        "day_number", substring_index("d", "_", -1).cast("int")
    )
    return decompose(
        daily_df,
        ["store_id"],
        period=DAYS_PER_WEEK,
        model=ADDITIVE,
        time="day_number",
        value="sales",
        phase=pmod(col("day_number") - 1, DAYS_PER_WEEK),
        min_length=0,
    ).drop("status")


def detect_store_day_outliers(
    wide_sales: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return the store-days whose residual has an absolute robust z-score above ``threshold``.

    A negative ``score`` suggests an outage and a positive one a bulk order. The standard deviation
    is estimated from the median absolute deviation (MAD), which outliers cannot inflate. It is
    floored at one unit so that a store with very few sales is not flagged for every sale.
    """
    store_window = Window.partitionBy("store_id")
    centered_residual = col("resid") - median("resid").over(store_window)
    robust_std = greatest(
        MAD_TO_STD * median(F.abs("_offset")).over(store_window), lit(1.0)
    )
    return (
        decompose_store_daily_sales(wide_sales)
        .withColumn("_offset", centered_residual)
        .select(
            *("store_id", "day_number", "observed"),
            (col("trend") + col("seasonal")).alias("expected"),
            (col("_offset") / robust_std).alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )
