"""Random forest regression with a leaf limit: training, persistence, scoring and importances.

MLlib can only limit tree depth, so the trees are grown by ``tree_growth``. A forest is saved as
two Parquet tables, nodes and features, which any engine can read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct, when
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from shelfcast.functions.arrays import any_null
from shelfcast.operators import trees
from shelfcast.operators.split_statistics import (
    DeduplicatedRows,
    binned_rows,
    deduplicate_training_rows,
)
from shelfcast.operators.tree_growth import grow_candidate_trees
from shelfcast.operators.trees import Node, Split, Tree
from shelfcast.schemas import validate_columns, nullable_fields, required
from shelfcast.sources import files, runs
from shelfcast.sources.outputs import (
    read_parquet,
    create_single_partition_df,
    write_parquet,
)
from shelfcast.sources.workspace import scratch_scope

OUTPUT = "model_output"

# Node IDs double with each level and must fit in a bigint.
MAX_TREE_DEPTH = 62

NODES_SCHEMA = StructType(
    required(IntegerType(), "tree")
    + required(LongType(), "node")
    + nullable_fields(StringType(), "feature")
    + nullable_fields(DoubleType(), "threshold", "gain")
    + required(LongType(), "n_samples")
    + required(DoubleType(), "value")
)
_FEATURES_SCHEMA = StructType(
    required(IntegerType(), "position") + required(StringType(), "feature")
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. All features are numeric and are considered at every split.

    Each tree samples about ``sample_rate`` of the rows with replacement. It grows best-first,
    taking the split that most reduces squared error, until it has ``max_leaves`` leaves or no split
    within ``max_depth`` reduces the error. Each feature is bucketed into at most ``max_bins`` bins.
    """

    n_trees: int = 50
    max_depth: int = 10
    max_leaves: int = 20
    sample_rate: float = 0.7
    max_bins: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_leaves) < 1 or self.sample_rate < 0.001:
            raise ValueError(
                "a forest needs a tree, a leaf and a sample_rate of 0.001 or more"
            )
        if not 2 <= self.max_bins <= 1 << 16:
            raise ValueError("max_bins must be between 2 and 65,536")
        if not 0 <= min(self.max_depth, self.max_leaves - 1) <= MAX_TREE_DEPTH:
            raise ValueError(f"trees can be between 0 and {MAX_TREE_DEPTH} levels deep")


@dataclass(frozen=True)
class Forest:
    """Fitted trees and the feature columns that their splits reference by index."""

    features: list[str]
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: Sequence[str],
        settings: ForestSettings = ForestSettings(),
    ) -> Forest:
        """Fit a forest on rows with non-null features and target.

        Bootstrap sampling is determined by the ``key``, feature and target values, so the same rows
        produce the same forest on any cluster. Raises ``EmptyTrainingSetError`` on an empty table.
        """
        depth = settings.max_depth
        return cls.fit_depths(df, features, target, key, settings, [depth])[depth]

    @classmethod
    def fit_depths(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        key: Sequence[str],
        settings: ForestSettings,
        max_depths: Collection[int],
    ) -> dict[int, Forest]:
        """Return the result of ``fit`` for each depth limit, sharing the passes over the data."""
        with scratch_scope():
            (deduplicated,) = deduplicate_training_rows(
                df, features, target, key, [lit(True)]
            )
            return cls.grow(deduplicated, features, settings, max_depths)

    @classmethod
    def grow(
        cls,
        rows: DeduplicatedRows,
        features: Sequence[str],
        settings: ForestSettings,
        max_depths: Collection[int],
    ) -> dict[int, Forest]:
        """Fit one forest per depth limit on a subset stored by ``deduplicate_training_rows``."""
        n_trees = settings.n_trees
        max_leaves = settings.max_leaves
        with binned_rows(rows, settings.max_bins, settings.sample_rate) as binned:
            candidates = grow_candidate_trees(
                binned, n_trees, max_leaves, max_depths, settings.seed
            )
        return {
            depth: cls(
                list(features),
                [trees.prune(tree, max_leaves, depth) for tree in candidates],
            )
            for depth in max_depths
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by ``save``. Raises if the output is missing or incomplete."""
        if not runs.is_complete(spark, path):
            raise FileNotFoundError(f"no finished model at {path}")
        feature_rows = read_parquet(
            spark, [files.join(path, "features")], _FEATURES_SCHEMA
        ).collect()
        features = [row.feature for row in sorted(feature_rows)]
        trees_by_id = {}
        for row in sorted(read_nodes(spark, path).collect()):
            split = row.feature and Split(
                features.index(row.feature), row.threshold, row.gain
            )
            trees_by_id.setdefault(row.tree, {})[row.node] = Node(
                row.n_samples, row.value, split
            )
        return cls(features, list(trees_by_id.values()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest and its feature list to a new directory."""
        nodes = [
            (tree_id, node_id, *self._describe(node.split), node.n_samples, node.value)
            for tree_id, tree in enumerate(self.trees, start=1)
            for node_id, node in tree.items()
        ]
        features = create_single_partition_df(
            spark, enumerate(self.features), _FEATURES_SCHEMA
        )
        write_parquet(
            create_single_partition_df(spark, nodes, NODES_SCHEMA),
            files.join(path, "nodes"),
        )
        write_parquet(features, files.join(path, "features"))
        runs.mark_complete(spark, path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``model_output``, the mean prediction of the trees, or null if any feature is null."""
        validate_columns(df.columns, self.features, "the table to score")
        fitted_trees = self.trees

        def predict_batch(features: Sequence[np.ndarray]) -> list[np.ndarray]:
            return [
                sum(trees.predict(tree, features) for tree in fitted_trees)
                / len(fitted_trees)
            ]

        output = score_features(self.features, predict_batch, [OUTPUT])[OUTPUT]
        return df.withColumn(OUTPUT, when(~any_null(self.features), output))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's squared-error reduction, averaged over the trees.

        Trees without splits are excluded. If no tree has a split, all importances are 0.
        """
        splits_by_tree = (
            [node.split for node in tree.values() if node.split] for tree in self.trees
        )
        tree_importances = []
        for splits in filter(None, splits_by_tree):
            features, _, gains = zip(*splits)
            tree_importances.append(
                np.bincount(features, gains, len(self.features)) / sum(gains)
            )
        means = (
            np.mean(tree_importances, axis=0)
            if tree_importances
            else np.zeros(len(self.features))
        )
        return dict(zip(self.features, means.tolist()))

    def _describe(self, split: Split | None) -> tuple:
        return (
            (self.features[split.feature], *split[1:]) if split else (None, None, None)
        )


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved forest's node table. Tree IDs start at 1, and leaves have a null feature."""
    return read_parquet(spark, [files.join(path, "nodes")], NODES_SCHEMA)


def score_features(
    features: Sequence[str],
    model: Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]],
    outputs: Sequence[str],
) -> Column:
    """Apply ``model`` to batches of the feature columns and return a struct of its ``outputs``."""

    @arrow_udf(StructType(nullable_fields(DoubleType(), *outputs)))
    def score(batch: pa.Array) -> pa.Array:
        predictions = model(
            [values.to_numpy(zero_copy_only=False) for values in batch.flatten()]
        )
        return pa.StructArray.from_arrays(
            [np.full(len(batch), pred) for pred in predictions], outputs
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it at every use, which would
    # duplicate the call exponentially in recursive forecasts.
    inputs = struct(*[col(name).cast("double").alias(name) for name in features])
    return score.asNondeterministic()(inputs)
