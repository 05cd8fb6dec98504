"""Single-pass approximate column profiling that shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    substring,
    trunc,
    when,
    xxhash64,
)

from shelfcast.operators.columns import summarize_columns

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2 ** 14 registers take at most 16 KB and give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# Tracking this many values bounds each count's error at 0.09% of the column's total count.
MAX_TRACKED_VALUES = 3_000


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return an ``estimate`` of each percentile, always one of the column's ``n`` non-null values."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary_df = summarize_columns(
        df,
        columns,
        by,
        lambda name: {
            "n": count(name),
            "_found": percentile_approx(
                col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ),
        },
    )
    exploded_df = summary_df.select(
        "*", posexplode(lit(list(percentiles))).alias("_position", "percent")
    )
    estimate = get("_found", col("_position")).alias("estimate")
    return exploded_df.select(*by, "column_name", "percent", "n", estimate)


def approx_distinct_by_period(
    df: DataFrame, columns: Sequence[str], time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each column's distinct count per month, per year and over ``all`` time.

    HyperLogLog sketches are built per month and merged for the longer periods. Estimates do not
    depend on row order or duplicates.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in columns}
    monthly_sketches = df.groupBy(*by, trunc(time_col, "month").alias("_month")).agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(hashes[name], HLL_PRECISION_BITS).alias(name)
            for name in columns
        ],
    )
    month = col("_month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))

    def build_aggregates(name: str) -> dict[str, Column]:
        merged = hll_union_agg(name)
        # Union the sketch with itself, since an unmerged sketch uses an order-dependent estimator.
        estimate = hll_sketch_estimate(hll_union(merged, merged))
        return {"n_rows": F.sum("n_rows"), "estimate": estimate}

    period_sketches = monthly_sketches.withColumn("period", explode(periods))
    return summarize_columns(
        period_sketches, columns, [*by, "period"], build_aggregates
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return string values making up at least ``min_share`` of a column's ``n_total`` values.

    Values as rare as ``0.8 * min_share`` may also appear. ``min_share`` must be at least 1%.
    """
    if not 0.01 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.01 and 1; use value_counts for rarer values"
        )
    share_threshold = 0.9 * min_share
    max_values = math.ceil(1 / share_threshold)
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_total"),
            expr(f"approx_top_k(value, {max_values}, {MAX_TRACKED_VALUES})").alias(
                "_top"
            ),
        )
        .select("column_name", inline("_top").alias("value", "estimate"), "n_total")
        .filter(col("estimate") >= share_threshold * col("n_total"))
    )
