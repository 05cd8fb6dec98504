"""The Kruskal-Wallis test (Kruskal and Wallis, 1952) for several factors and groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from shelfcast.functions.statistics import chi_squared_sf
from shelfcast.operators.columns import summarize_columns
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.ranking import with_running_total


def kruskal_wallis(
    df: DataFrame,
    value_col: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Test, within each ``by`` group, whether ``value_col`` differs across each factor's levels.

    Returns ``factor, n, k, statistic, pvalue``. The last two are null with fewer than two levels
    or if all values are equal. Rows with a null value are ignored. ``weight`` names an optional
    column of frequency weights.

    Scans ``df`` twice and never sorts it: ranks are derived from its value counts.
    """
    row_weight = when(col(value_col).isNull(), 0).otherwise(
        col(weight) if weight else 1
    )
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*by, value_col)
        .agg(F.sum(row_weight).alias("_ties"))
    )
    # The mid-rank of the tied values minus the overall mean rank.
    centred_rank = col("running") - (col("_ties") + col("total")) / 2
    ranks = with_running_total(value_counts, by, [value_col], col("_ties")).select(
        *by, value_col, centred_rank.alias("_rank")
    )

    sum_cols = ["_size", "_ranks", "_squares"]
    rank = col("_rank")
    string_factors = [col(name).cast("string").alias(name) for name in factors]
    level_sums = (
        lookup_join(df, ranks, [*by, value_col])
        .groupBy(*dict.fromkeys([*by, *factors]))
        .agg(
            F.sum(row_weight).alias("_size"),
            F.sum(row_weight * rank).alias("_ranks"),
            F.sum(row_weight * rank * rank).alias("_squares"),
        )
        .unpivot([*by, *sum_cols], string_factors, "_factor", "_level")
        .groupBy(*by, "_factor", "_level")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    results = summarize_columns(level_sums, factors, by, _h_statistic, name="factor")
    return results.withColumn("pvalue", chi_squared_sf(col("statistic"), col("k") - 1))


def _h_statistic(factor: str) -> dict[str, Column]:
    """Compute H as (n - 1) times the ratio of between-level to total rank variance.

    This equals the tie-corrected textbook formula but avoids its catastrophic cancellation.
    """
    is_factor_level = (col("_factor") == factor) & (col("_size") > 0)
    n = coalesce(F.sum(when(is_factor_level, col("_size"))), lit(0))
    k = count_if(is_factor_level)
    ss_between = F.sum(when(is_factor_level, try_divide(F.pow("_ranks", 2), "_size")))
    ss_total = F.sum(when(is_factor_level, col("_squares")))
    return {
        "n": n,
        "k": k,
        "statistic": when(k > 1, (n - 1) * try_divide(ss_between, ss_total)),
    }
