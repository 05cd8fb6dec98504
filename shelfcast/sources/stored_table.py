"""A keyed, merge-on-read Parquet table that supports inserts and upserts without rewrites.

Each write adds a numbered directory and never modifies existing files. A directory is committed
only once its ``_SUCCESS`` marker exists, so writes are atomic for readers and an interrupted
write can safely be retried. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, width_bucket
from pyspark.sql.types import DateType, IntegralType, StructType

from shelfcast.operators.lookup import build_key_set, semi_join_keys, anti_join_keys
from shelfcast.operators.rows import latest_per_key, union_all
from shelfcast.sources import files, runs
from shelfcast.sources.outputs import get_partition_path, read_parquet, write_parquet
from shelfcast.sources.workspace import Measured

# Reads merge every revision, so revisions are compacted into one at this count. A full compaction
# runs only if they also make up this share of the table's bytes, or at this many live directories.
MAX_REVISIONS = 16
MAX_REVISED_SHARE = 0.2
MAX_FOLDERS = 400

# Maximum number of range predicates on the first key column used to prune a scan.
MAX_RANGES = 64

# Directory types: full snapshot, inserted rows, upserted rows, or all upserts so far, compacted.
_FULL = "full"
_ADDED = "added"
_REVISED = "revised"
_ALL_REVISED = "all-revised"
_FOLDER_NAME = re.compile(rf"\d{{10}}\.(?:{_FULL}|{_ADDED}|{_REVISED}|{_ALL_REVISED})")


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row per ``key``. Key columns are never null.

    List the time-correlated key column first. Files are sorted by it, so filters on it can skip
    most files. If ``split_by`` is set, the files are partitioned by that column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    split_by: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._is_complete(name) for name in reversed(self._folders()))

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later writes; empty before the first write."""
        return self._merged(lambda df: df)

    def read_parts(self, values: Sequence) -> DataFrame:
        """Return the rows whose ``split_by`` column is in ``values``."""
        partition_filter = col(self.split_by).isin(list(values))
        live_dirs = self._live_folders()
        if any(name.endswith(_REVISED) for name in live_dirs):
            return self.read().filter(partition_filter)
        partitions = [
            get_partition_path(name, self.split_by, str(value))
            for name in live_dirs
            for value in values
        ]
        existing_partitions = [
            partition
            for partition in partitions
            if files.exists(self.spark, files.join(self.path, partition))
        ]
        return self._scan(existing_partitions)

    def matching(self, keys: Measured) -> DataFrame:
        """Return the rows that match ``keys``, a key set from ``build_key_set``.

        The key set must include the first key column, and any other columns must be immutable.
        Files are pruned by key range and unmatched rows are dropped before revisions are merged,
        so the cost scales with the key set rather than the table.
        """
        if not self.exists():
            return self.read()
        range_filter = _build_range_filter(keys.frame, self.key[0])
        return self._merged(lambda df: semi_join_keys(df.filter(range_filter), keys))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        if not self.exists():
            return df
        existing_df = self.matching(build_key_set(df, self.key)).hint("merge")
        return df.join(existing_df, list(self.key), "left_anti").select(*df.columns)

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not yet in the table. ``df`` must have one row per key."""
        self._write(self.unseen(df), _ADDED if self.exists() else _FULL)
        self._compact_if_due()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, writing only ``df``, which must have one row per key."""
        self._write(df, _REVISED if self.exists() else _FULL)
        self._compact_if_due()

    def compact(self) -> None:
        """Write a full snapshot that supersedes all earlier directories."""
        self._write(self.read(), _FULL)

    def obsolete_folders(self) -> list[str]:
        """Return the paths superseded by later writes, which a retention policy may delete."""
        live_dirs = self._live_folders()
        older_dirs = [
            name for name in self._folders() if live_dirs and name < live_dirs[-1]
        ]
        return [
            files.join(self.path, name) for name in older_dirs if name not in live_dirs
        ]

    def _compact_if_due(self) -> None:
        live_dirs = self._live_folders()
        revision_dirs = [name for name in live_dirs if name.endswith(_REVISED)]
        if len(live_dirs) >= MAX_FOLDERS:
            self.compact()
        elif len(revision_dirs) >= MAX_REVISIONS:
            if self._n_bytes(revision_dirs) >= MAX_REVISED_SHARE * self._n_bytes(
                live_dirs
            ):
                self.compact()
            else:
                self._write(self._latest(self._versions(revision_dirs)), _ALL_REVISED)

    def _merged(self, apply_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        live_dirs = self._live_folders()
        base_df = apply_filter(
            self._scan([name for name in live_dirs if not name.endswith(_REVISED)])
        )
        revision_dirs = [name for name in live_dirs if name.endswith(_REVISED)]
        if not revision_dirs:
            return base_df
        versions_df = apply_filter(self._versions(revision_dirs))
        latest_df = (
            self._latest(versions_df)
            if len(revision_dirs) > 1
            else versions_df.drop("_revision")
        )
        return latest_df.unionByName(
            anti_join_keys(base_df, versions_df.select(*self.key))
        )

    def _versions(self, revision_dirs: Sequence[str]) -> DataFrame:
        revision_dfs = (
            self._scan([name]).withColumn("_revision", lit(name))
            for name in revision_dirs
        )
        return union_all(revision_dfs)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.key, ["_revision"]).drop("_revision")

    def _n_bytes(self, names: Sequence[str]) -> int:
        return sum(
            files.size(self.spark, files.join(self.path, name)) for name in names
        )

    def _folders(self) -> list[str]:
        return sorted(
            filter(_FOLDER_NAME.fullmatch, files.list_directory(self.spark, self.path))
        )

    def _is_complete(self, name: str) -> bool:
        return runs.is_complete(self.spark, files.join(self.path, name))

    def _live_folders(self) -> list[str]:
        """List committed, non-superseded directories from the last full snapshot, oldest first."""
        live_dirs, revisions_compacted = [], False
        for name in filter(self._is_complete, reversed(self._folders())):
            if not (revisions_compacted and name.endswith(_REVISED)):
                live_dirs.append(name)
            revisions_compacted = revisions_compacted or name.endswith(_ALL_REVISED)
            if name.endswith(_FULL):
                break
        return live_dirs[::-1]

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = sorted({files.join(self.path, name) for name in names})
        return read_parquet(self.spark, paths, self.schema)

    def _write(self, df: DataFrame, kind: str) -> None:
        next_version = 1 + max(
            (int(name.split(".")[0]) for name in self._folders()), default=0
        )
        path = files.join(self.path, f"{next_version:010d}.{kind}")
        write_parquet(
            df.to(self.schema.toNullable()), path, self.split_by, self.key[:1]
        )


def _build_range_filter(keys: DataFrame, name: str) -> Column:
    """Cover a column's values with a few narrow ranges, so one old key does not widen the scan."""
    key_col = col(name)
    data_type = keys.schema[name].dataType
    bucket = lit(True)
    if isinstance(data_type, (DateType, IntegralType)):
        numeric_key = (
            unix_date(key_col) if isinstance(data_type, DateType) else key_col
        ).cast("double")
        min_key, max_key = keys.agg(F.min(numeric_key), F.max(numeric_key)).first()
        bucket = width_bucket(
            numeric_key, lit(min_key), lit(max_key), lit(MAX_RANGES - 1)
        )
    ranges = keys.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    return reduce(
        or_, (key_col.between(lower, upper) for _, lower, upper in ranges), lit(False)
    )
