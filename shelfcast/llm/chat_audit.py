"""Checksums and counts for reconciling formatted conversations with their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.chat import ChatTemplate, decode_conversations
from shelfcast.operators.columns import named

DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long"
)


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Decode the output of ``format_conversations`` and return one digest row per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. SHA-256 is
    sequential, so the parts of a very long conversation stream through one task in constant memory.
    Rows with a null id form one conversation, other columns are ignored, and empty input produces
    empty output.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    texts = {"turns_sha256": array_join(lines, ""), "loss_sha256": col("loss_text")}
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("formatted"),
        "n_tokens": size("token_ids"),
    }
    # Hash single-part conversations before the shuffle, so only multi-part ones shuffle their text.
    is_whole = col("is_whole")
    hash_or_text = {
        name: when(is_whole, sha2(text, 256)).otherwise(text)
        for name, text in texts.items()
    }
    parts = decode_conversations(formatted, template).select(
        "conv_id", "part", is_whole, *named(counts | hash_or_text)
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    count_cols = list(counts)
    hash_cols = list(texts)

    def compute_digest(conv_id: object, rows: Iterable[dict]) -> dict:
        """Sum a conversation's counts and hash its parts in order, since SHA-256 is sequential."""
        totals, hashers = dict.fromkeys(count_cols, 0), {
            name: hashlib.sha256() for name in hash_cols
        }
        for row in rows:
            if row["is_whole"]:
                return row
            totals = {name: total + row[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(row[name].encode())
        hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        return {"conv_id": conv_id, **totals, **hex_digests}

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            compute_digest(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 1000):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, schema)
