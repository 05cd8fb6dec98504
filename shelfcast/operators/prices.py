"""Joins against the shelf price table.

The price table grows with the sales data and compresses so well that file size understates its
in-memory size. It is never broadcast, and heavily duplicated rows are aggregated before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from shelfcast.operators import rows
from shelfcast.operators.lookup import lookup_join
from shelfcast.schemas import PRICE_JOIN_KEYS
from shelfcast.sources.workspace import materialize

# Expected number of sampled rows for a key at the per-task duplicate limit.
_EXPECTED_SAMPLES_PER_KEY = 100


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Return one row per store, item and week; rows sharing this key are assumed identical."""
    return prices.groupBy(*PRICE_JOIN_KEYS).agg(F.max("sell_price").alias("sell_price"))


def join_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``sell_price`` from the deduplicated prices, or null where there is no match.

    A large price table is repartitioned by store and item so that each partition fits in memory.
    ``df`` is then hash joined without a sort, and the result stays partitioned by series.
    """
    *series_cols, week_col = PRICE_JOIN_KEYS
    if n_partitions := rows.estimate_series_partitions(prices, series_cols):
        deduped_df = deduplicate_prices(
            prices.dropna(subset=week_col).repartition(n_partitions, *series_cols)
        )
        price_by_week = map_from_entries(collect_list(struct(week_col, "sell_price")))
        price_maps = deduped_df.groupBy(*series_cols).agg(
            price_by_week.alias("_prices")
        )
        joined_df = df.repartition(n_partitions, *series_cols).join(
            price_maps.hint("shuffle_hash"), series_cols, "left"
        )
        price = try_element_at("_prices", col(week_col))
        return joined_df.select(*df.columns, price.alias("sell_price"))
    priced_df = df.join(
        deduplicate_prices(prices).hint("merge"), list(PRICE_JOIN_KEYS), "left"
    )
    return priced_df.select(*df.columns, "sell_price")


def join_prices_with_duplicates(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``sell_price`` with left join semantics: one output row per matching price row.

    Uses a plain join, shuffling the prices once, unless sampling finds a skewed key. In that case
    duplicates are reduced to a count before the join and expanded afterwards, and any excess over
    the per-task limit is joined and repartitioned separately. Both paths return the same rows.
    """
    n_copies = col("count")
    max_copies = rows.COPIES_PER_PIECE
    if not _has_skewed_key(prices, max_copies):
        priced_df = df.join(prices.hint("merge"), list(PRICE_JOIN_KEYS), "left")
        return priced_df.select(*df.columns, "sell_price")
    price_counts = materialize(prices.groupBy(*PRICE_JOIN_KEYS, "sell_price").count())
    capped_copies = least(coalesce(n_copies, lit(1)), lit(max_copies)).cast("int")
    priced_df = (
        df.join(price_counts.hint("merge"), list(PRICE_JOIN_KEYS), "left")
        .withColumn("_copy", explode(array_repeat(lit(True), capped_copies)))
        .select(*df.columns, "sell_price")
    )
    excess_counts = price_counts.filter(n_copies > max_copies).withColumn(
        "count", n_copies - max_copies
    )
    if excess_counts.isEmpty():
        return priced_df
    excess_df = materialize(lookup_join(df, excess_counts, PRICE_JOIN_KEYS, "inner"))
    return priced_df.unionByName(rows.repeat_rows(excess_df, "count"))


def _has_skewed_key(prices: DataFrame, max_copies: int) -> bool:
    """Estimate from a sample whether any key has more than about ``max_copies / 2`` rows."""
    fraction = min(1.0, _EXPECTED_SAMPLES_PER_KEY / max_copies)
    sample_counts = prices.sample(fraction, seed=0).groupBy(*PRICE_JOIN_KEYS).count()
    return not sample_counts.filter(col("count") > fraction * max_copies / 2).isEmpty()


def filter_priced_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a price: weeks when the item was available, whether or not any unit sold."""
    return df.filter(col("sell_price").isNotNull())
