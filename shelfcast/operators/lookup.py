"""Joins from facts to lookup tables (one row per key), with the strategy chosen by measured size.

Spark estimates size from files, but retail ids compress so well that a few megabytes of Parquet can
take gigabytes of memory. Every join in this library is therefore sized here or given a merge hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from shelfcast.functions.arrays import quoted
from shelfcast.operators.key_filter import PrefilterResult, prefilter_by_key
from shelfcast.sources.workspace import (
    Measured,
    materialize,
    measure,
    estimate_row_bytes,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Above the broadcast threshold, hot keys are salted into buckets of about this many fact rows.
# Any key outside the 1,000 most frequent holds under 0.1% of the facts and is not salted.
ROWS_PER_SALT = 2_000_000
MAX_SALTED_KEYS = 1_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame | Measured, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``facts`` with a left or inner join on ``on``.

    The join is null-safe. A small lookup is broadcast; a larger one is shuffled, with the facts'
    hot keys salted. A sort-merge join is used only if the lookup is large even per task. Pass a
    ``Measured`` to reuse a lookup across joins. If ``on`` is empty, the lookup must have
    exactly one row, which is added as literal columns.
    """
    if not on:
        return _with_literal_columns(
            facts, lookup.frame if isinstance(lookup, Measured) else lookup
        )
    materialized = lookup if isinstance(lookup, Measured) else measure(lookup)
    if materialized.n_bytes <= MAX_BROADCAST_BYTES:
        return null_safe_join(facts, broadcast(materialized.frame), on, how)
    return _salted_join(facts, materialized, on, how)


def sparse_lookup_join(
    facts: DataFrame, lookup: Measured, on: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` optimized for wide fact tables with few matching rows.

    If the lookup is too large to broadcast, a Bloom filter lets non-matching facts bypass the
    shuffle, at the cost of one extra scan.
    """
    if lookup.n_bytes <= MAX_BROADCAST_BYTES:
        return lookup_join(facts, lookup, on)
    candidates_df, unmatched_df = prefilter_by_key(facts, lookup, on)
    return lookup_join(candidates_df, lookup, on).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan ``df`` for its size and add a broadcast or merge join hint. Assumes no hot keys."""
    (n_bytes,) = df.agg(F.sum(estimate_row_bytes(df.schema))).first()
    return broadcast(df) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else df.hint("merge")


def build_key_set(df: DataFrame, key: Sequence[str]) -> Measured:
    """Materialize the distinct keys of ``df`` and record their size."""
    return measure(df.select(*key).distinct())


def semi_join_keys(df: DataFrame, keys: Measured) -> DataFrame:
    """Return the rows whose key is in ``keys``, a result of ``build_key_set``.

    A small key set is broadcast, avoiding a shuffle. With a large one, only the rows that may
    match are shuffled.
    """
    key_cols = keys.frame.columns
    is_small = keys.n_bytes <= MAX_BROADCAST_BYTES
    candidates_df = df if is_small else _prefilter_by_keys(df, keys).possible
    hinted_keys = keys.frame.hint("broadcast" if is_small else "merge")
    return candidates_df.join(hinted_keys, key_cols, "left_semi").selectExpr(
        *map(quoted, df.columns)
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, which must not have hot keys.

    ``keys`` is scanned for its size. If it is too large to broadcast, a Bloom filter lets
    non-matching rows bypass the shuffle, at the cost of one extra scan.
    """
    size_stats = keys.agg(
        count("*"), coalesce(F.sum(estimate_row_bytes(keys.schema)), lit(0))
    ).first()
    sized_keys = Measured(keys, *size_stats)
    if sized_keys.n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(keys), keys.columns, "left_anti")
    candidates_df, unmatched_df = _prefilter_by_keys(df, sized_keys)
    return candidates_df.join(
        keys.hint("merge"), keys.columns, "left_anti"
    ).unionByName(unmatched_df)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality, preserving the left side's column order."""
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _prefilter_by_keys(df: DataFrame, keys: Measured) -> PrefilterResult:
    """Prefilter ``df`` unless key types differ: such keys can join but would hash differently."""
    key_cols = keys.frame.columns
    if df.select(*map(quoted, key_cols)).dtypes != keys.frame.dtypes:
        return PrefilterResult(df, df.limit(0))
    return prefilter_by_key(df, keys, key_cols)


def _with_literal_columns(facts: DataFrame, single_row_df: DataFrame) -> DataFrame:
    (row,) = single_row_df.take(2)
    return facts.withColumns(
        {
            field.name: lit(row[field.name]).cast(field.dataType)
            for field in single_row_df.schema
        }
    )


def _choose_shuffle_join_strategy(lookup: Measured) -> str:
    """Choose a hash join only if each lookup partition fits in memory, since it cannot spill."""
    spark = lookup.frame.sparkSession
    # Adaptive query execution may coalesce partitions down to one per core.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_partitions, spark.sparkContext.defaultParallelism)
    return (
        "shuffle_hash" if lookup.n_bytes <= n_tasks * MAX_BROADCAST_BYTES else "merge"
    )


def _salted_join(
    facts: DataFrame, lookup: Measured, on: Sequence[str], how: str
) -> DataFrame:
    hot_keys = materialize(
        facts.groupBy(*on)
        .agg(ceil(count("*") / ROWS_PER_SALT).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    # Salt by source partition id, which, unlike a row hash, also spreads out duplicate rows.
    salted_facts = null_safe_join(facts, broadcast(hot_keys), on, "left").withColumn(
        "_salt", spark_partition_id() % n_salts
    )
    salted_lookup = null_safe_join(
        lookup.frame, broadcast(hot_keys), on, "left"
    ).withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    hinted_lookup = salted_lookup.drop("_salts").hint(
        _choose_shuffle_join_strategy(lookup)
    )
    return null_safe_join(salted_facts, hinted_lookup, [*on, "_salt"], how).drop(
        "_salts", "_salt"
    )
