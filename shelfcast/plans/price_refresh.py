"""Persistent price table maintained by merging inserts, corrections and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from shelfcast.functions.arrays import any_null
from shelfcast.operators.lookup import build_key_set
from shelfcast.operators.prices import deduplicate_prices
from shelfcast.operators.rows import latest_per_key
from shelfcast.schemas import PRICE_JOIN_KEYS, PRICE_UPDATES, PRICES, nullable_fields
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.stored_table import KeyedTable
from shelfcast.sources.workspace import Measured

# Version ordering for updates with the same key; the highest version takes precedence.
UPDATE_VERSION_COLUMNS = ("changed_at", "update_id")

STORED_PRICES_SCHEMA = StructType(
    PRICES.fields
    + nullable_fields(LongType(), "update_id")
    + nullable_fields(TimestampNTZType(), "changed_at")
)


class PriceStore:
    """Price table seeded from ``initial`` that keeps the latest update per store, item and week.

    Each row stores the version of its last update, and deletes are kept as tombstones with a null
    price. Merges are therefore idempotent and ignore older updates that arrive late.
    """

    def __init__(self, initial: DataFrame, base_path: str) -> None:
        self.spark = initial.sparkSession
        self.initial = initial
        key_columns = ["wm_yr_wk", "store_id", "item_id"]
        self.table = KeyedTable(
            self.spark,
            files.join(base_path, "prices"),
            STORED_PRICES_SCHEMA,
            key_columns,
        )
        self.rejected = KeyedTable(
            self.spark,
            files.join(base_path, "rejected_updates"),
            PRICE_UPDATES,
            ["update_id"],
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, writing those with a null key to the rejected table."""
        null_key_df = updates.filter(any_null(PRICE_JOIN_KEYS)).distinct()
        run_concurrently(
            self.spark,
            [self._store_initial, lambda: self.rejected.insert_new(null_key_df)],
        )

        version = struct(*UPDATE_VERSION_COLUMNS)
        applied_versions_df = (
            self.table.matching(build_key_set(updates, PRICE_JOIN_KEYS))
            .filter(col("update_id").isNotNull())
            .select(*PRICE_JOIN_KEYS, version.alias("_applied"))
        )
        self.table.upsert(
            latest_per_key(
                updates.dropna(subset=PRICE_JOIN_KEYS),
                PRICE_JOIN_KEYS,
                UPDATE_VERSION_COLUMNS,
            )
            .join(applied_versions_df.hint("merge"), list(PRICE_JOIN_KEYS), "left")
            .filter(col("_applied").isNull() | (version > col("_applied")))
        )

    def current(self, keys: Measured | None = None) -> DataFrame:
        """Return the current prices with their ``update_id``, which is null for initial prices.

        To limit the read, pass ``keys`` from ``build_key_set``: weeks, or stores and weeks.
        """
        is_deleted = col("update_id").isNotNull() & col("sell_price").isNull()
        stored_df = self.table.read() if keys is None else self.table.matching(keys)
        return stored_df.filter(~is_deleted).drop("changed_at")

    def _store_initial(self) -> None:
        if not self.table.exists():
            null_version_columns = dict.fromkeys(UPDATE_VERSION_COLUMNS, lit(None))
            self.table.insert_new(
                deduplicate_prices(self.initial).withColumns(null_version_columns)
            )


def upsert_prices(prices: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Merge updates into the table at ``output``, seeded from ``prices``, and return it."""
    price_store = PriceStore(prices, output)
    price_store.merge(updates)
    return price_store.current()
