"""Bootstrap confidence intervals for group means, computed from value counts instead of rows.

Sampling n rows with replacement is equivalent to a multinomial draw over the distinct values, so
the cost scales with a group's cardinality, not its row count. High-cardinality groups are sharded:
each resample first allocates its n draws across the shards, then samples within each shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from shelfcast.operators.lookup import lookup_join
from shelfcast.schemas import nullable_fields
from shelfcast.sources.workspace import materialize

VALUES_PER_SHARD = 2_000

_BAND = {"band_lo": 0.025, "band_hi": 0.975}


def bootstrap_mean_band(
    df: DataFrame, column: str, by: Sequence[str], resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return each group's ``n``, ``mean_value`` and 95% percentile interval.

    The interval is null for a group with a single observation. Sampling is seeded by the group
    keys, so the result is deterministic across reruns and task retries.
    """
    counts = materialize(
        df.dropna(subset=column)
        .groupBy(*by, col(column).cast("double").alias("value"))
        .agg(count("*").alias("n"))
    )
    n_shards = counts.groupBy(*by).agg(
        ceil(count("*") / VALUES_PER_SHARD).alias("_shards")
    )
    shards = materialize(
        lookup_join(counts, n_shards, by)
        .groupBy(*by, pmod(xxhash64("value"), col("_shards")).alias("_shard"))
        .agg(
            sort_array(collect_list(struct("value", "n"))).alias("_counts"),
            F.sum("n").alias("_rows"),
            F.sum(col("value") * col("n")).alias("_sum"),
        )
        .withColumn("_seed", shiftrightunsigned(xxhash64(lit(seed), *by), 1))
    )

    @pandas_udf("array<double>")
    def resampled_sums(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_resample(*row, resamples) for row in batch.itertuples(index=False)]
        )

    inputs = struct("_counts.value", "_counts.n", "_draws", "_seed", "_shard")
    # Shards are small but CPU-intensive, so the partition count must not depend on data size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bands = (
        lookup_join(shards, _allocate_draws(shards, by, resamples), [*by, "_shard"])
        .repartition(n_partitions, *by, "_shard")
        .select(*by, posexplode(resampled_sums(inputs)).alias("_resample", "_sum"))
        .groupBy(*by, "_resample")
        .agg(F.sum("_sum").alias("_sum"))
        .groupBy(*by)
        .agg(
            *[
                percentile("_sum", quantile).alias(name)
                for name, quantile in _BAND.items()
            ]
        )
    )
    n = col("n")
    totals = shards.groupBy(*by).agg(
        F.sum("_rows").alias("n"), F.sum("_sum").alias("_sum")
    )
    return lookup_join(totals, bands, by).select(
        *by,
        "n",
        (col("_sum") / n).alias("mean_value"),
        *[when(n > 1, col(name) / n).alias(name) for name in _BAND],
    )


def _allocate_draws(shards: DataFrame, by: Sequence[str], resamples: int) -> DataFrame:
    """Allocate each resample's draws across the shards of every multi-shard group.

    A group's shards are processed in order, each taking a binomial sample of the remaining draws.
    """
    shard_window = Window.partitionBy(*by).orderBy("_shard")
    group_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shard_sizes = shards.select(
        *by,
        "_shard",
        "_seed",
        "_rows",
        (F.sum("_rows").over(shard_window) - col("_rows")).alias("_before"),
        F.sum("_rows").over(group_window).alias("_total"),
    ).where("_rows < _total")

    def allocate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = []
            for shard in batch.drop_columns(list(by)).to_pylist():
                if shard["_before"] == 0:
                    rng = np.random.default_rng([shard["_seed"], 0])
                    remaining = np.full(resamples, shard["_total"])
                probability = shard["_rows"] / (shard["_total"] - shard["_before"])
                draws.append(rng.binomial(remaining, probability))
                remaining -= draws[-1]
            yield batch.select([*by, "_shard"]).append_column("_draws", pa.array(draws))

    key_fields = shard_sizes.select(*by, "_shard").schema.fields
    return shard_sizes.mapInArrow(
        allocate,
        StructType(key_fields + nullable_fields(ArrayType(LongType()), "_draws")),
    )


def _resample(
    values: np.ndarray,
    counts: np.ndarray,
    draws: np.ndarray | None,
    seed: int,
    shard: int,
    resamples: int,
) -> np.ndarray:
    """Return a shard's partial sum for each resample. A group's only shard gets all the draws."""
    n_draws = np.full(resamples, counts.sum()) if draws is None else draws
    rng = np.random.default_rng([seed, 1 + shard])
    return rng.multinomial(n_draws, counts / counts.sum()) @ values
