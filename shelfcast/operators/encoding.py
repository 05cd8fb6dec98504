"""Rank encoding: replace each category with its rank by an aggregate of a target column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from shelfcast.functions.statistics import sample_std
from shelfcast.operators.lookup import lookup_join
from shelfcast.operators.ranking import with_rank
from shelfcast.schemas import nullable_fields
from shelfcast.sources import runs
from shelfcast.sources.outputs import read_json, write_json
from shelfcast.sources.workspace import Measured, materialize, estimate_row_bytes

AGGREGATES = {"sum": F.sum, "mean": avg, "max": F.max, "std": sample_std}

# Aggregates are rounded to this precision before ranking, so summation order does not break ties.
RANK_DECIMALS = 9

_SCHEMA = StructType(
    nullable_fields(StringType(), "column_name", "category")
    + nullable_fields(DoubleType(), "rank")
)


def rank_categories(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    aggregates: Sequence[str] = ("sum",),
) -> DataFrame:
    """Rank the categories of string columns, ascending from 1, by aggregates of ``target``.

    All columns and aggregates are computed in one pass. Ties share the lowest rank and leave gaps;
    a null aggregate has a null rank. Returns ``column_name, agg, category, agg_value, rank``.
    """
    unknown = [name for name in aggregates if name not in AGGREGATES]
    if unknown:
        raise ValueError(
            f"unknown aggregates {unknown}; choose from {list(AGGREGATES)}"
        )
    measure_cols, agg_exprs = [target], [
        AGGREGATES[name](col(target)) for name in aggregates
    ]
    if list(aggregates) == ["mean"]:
        # Sums and counts are additive, so pre-aggregate by category combination before unpivoting.
        total = F.sum(col(target).cast("double")).alias("_total")
        df = df.groupBy(*columns).agg(total, count(target).alias("_count"))
        measure_cols, agg_exprs = ["_total", "_count"], [
            try_divide(F.sum("_total"), F.sum("_count"))
        ]
    aggregated = (
        df.unpivot(measure_cols, list(columns), "column_name", "category")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            *[
                expr.cast("double").alias(name)
                for name, expr in zip(aggregates, agg_exprs)
            ]
        )
        .unpivot(["column_name", "category"], list(aggregates), "agg", "agg_value")
        .withColumn("_compared", F.round("agg_value", RANK_DECIMALS))
    )
    return with_rank(aggregated, ["column_name", "agg"], "_compared").select(
        "column_name", "agg", "category", "agg_value", col("rank").cast("double")
    )


@dataclass(frozen=True)
class Encodings:
    """A fitted ``column_name, category, rank`` table, with row and byte counts per column."""

    table: DataFrame
    sizes: Mapping[str, tuple[int, int]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], target: str, aggregate: str = "mean"
    ) -> Encodings:
        """Rank each column's categories by one aggregate of ``target``."""
        ranks = rank_categories(df, columns, target, [aggregate]).dropna(subset="rank")
        observation = Observation()
        metrics = [
            struct(*_size(col("column_name") == name)).alias(name) for name in columns
        ]
        table = materialize(ranks.select(*_SCHEMA.names).observe(observation, *metrics))
        return cls(table, observation.get)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encodings:
        """Load encodings written by ``save``. Raises if the output is missing or incomplete."""
        if not runs.is_complete(spark, path):
            raise FileNotFoundError(f"no finished encodings at {path}")
        table = read_json(spark, path, _SCHEMA)
        column_sizes = table.groupBy("column_name").agg(struct(*_size(lit(True))))
        return cls(table, dict(column_sizes.collect()))

    def save(self, path: str) -> None:
        """Write the encodings as JSON, partitioned by ``column_name``."""
        write_json(self.table, path, split_by="column_name")

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each column's categories with their ranks. Unranked categories become null."""
        encoded = df
        for name in columns:
            ranks = self.table.filter(col("column_name") == name).select(
                col("category").alias(name), col("rank").alias("_rank")
            )
            lookup = Measured(ranks, *self.sizes.get(name, (0, 0)))
            encoded = lookup_join(encoded, lookup, [name]).withColumn(
                name, col("_rank")
            )
            encoded = encoded.drop("_rank")
        return encoded


def _size(condition: Column) -> tuple[Column, Column]:
    """Return aggregates for the count and estimated bytes of the rows matching ``condition``."""
    return count_if(condition), coalesce(
        F.sum(when(condition, estimate_row_bytes(_SCHEMA))), lit(0)
    )
