"""Token-level chat templating of conversations for training.

Each turn is formatted as ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. Roles and texts are
encoded separately and the markers are inserted as reserved token ids, so no token spans a boundary
and content cannot inject a marker. Control strings in the content are also escaped, which keeps
the decoded text unambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from shelfcast.llm.batches import (
    add_kernel_columns,
    to_list_array,
    join_lookup_table,
    sizes_to_bounds,
    column,
    list_bounds,
    split_at_bounds,
    broadcast_model,
)
from shelfcast.llm.vocabularies import BytePairTokenizer
from shelfcast.operators.ranking import with_running_total
from shelfcast.sources.workspace import measure

CHAT_MARKERS = ("<|turn|>", "<|text|>", "<|end|>")

# Control tokens from other public chat templates, which downstream tools might interpret.
OTHER_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)

PART_BYTES = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Marker tokens and loss mask settings. Marker ids directly follow the tokenizer's ids.

    The loss mask covers the texts of ``trained_roles``. With ``train_on_end`` it also covers their
    end marker, so that the model learns to stop.
    """

    tokenizer: BytePairTokenizer = field(default_factory=BytePairTokenizer)
    markers: tuple[str, str, str] = CHAT_MARKERS
    other_controls: tuple[str, ...] = OTHER_CONTROL_TOKENS
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = True

    def __post_init__(self):
        controls = (*self.markers, *self.other_controls)
        special_chars = {"\\", *(control[:1] for control in controls)}
        if any(
            len(text) < 2 or text[0] == "\\" or special_chars & set(text[1:])
            for text in controls
        ):
            raise ValueError(
                "control strings must not hold backslashes or be able to overlap"
            )

    def escape(self, text: str) -> str:
        r"""Add a backslash to each control string, even if already escaped: ``</s>`` -> ``<\/s>``."""
        return self._control.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._control.sub(lambda match: match[0].replace("\\", "", 1), text)

    def assemble(
        self, roles: Sequence[str], texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode consecutive turns and return the token ids, loss mask and turn offsets."""
        turn_start, text_start, turn_end = self.tokenizer.n_ids + np.arange(3)[:, None]
        encoded = {
            text: self.tokenizer.encode(self.escape(text)) for text in {*roles, *texts}
        }
        segments = [
            segment
            for role, text in zip(roles, texts)
            for segment in (
                turn_start,
                encoded[role],
                text_start,
                encoded[text],
                turn_end,
            )
        ]
        offsets = sizes_to_bounds(list(map(len, segments)))
        is_trained = np.array([role in self.trained_roles for role in roles])
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[3::5][is_trained]] += 1
        mask_deltas[offsets[4 + self.train_on_end :: 5][is_trained]] -= 1
        return np.concatenate(segments), np.cumsum(mask_deltas[:-1]) > 0, offsets[::5]

    def render(self, ids: np.ndarray) -> str:
        """Decode any token ids to text, including markers and leaving the content escaped."""
        markers, segments = self.split(ids)
        return segments[0] + "".join(
            self.markers[n] + text for n, text in zip(markers, segments[1:])
        )

    def split(self, ids: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Split ``ids`` on markers, returning indices into ``markers`` and the decoded segments."""
        marker_positions = np.flatnonzero(ids >= self.tokenizer.n_ids)
        spans = zip([0, *(marker_positions + 1)], [*marker_positions, len(ids)])
        segments = [self.tokenizer.decode(ids[start:end]) for start, end in spans]
        return ids[marker_positions] - self.tokenizer.n_ids, segments

    @cached_property
    def _control(self) -> re.Pattern:
        controls = (*self.markers, *self.other_controls)
        return re.compile(
            "|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    part_bytes: int = PART_BYTES,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each conversation into (conv_id, part, is_whole, n_turns, token_ids, loss_mask).

    A conversation larger than ``part_bytes`` is split at turn boundaries into rows with increasing
    ``part``, so no task collects all of it and nothing is truncated. Turns are ordered by turn
    number (nulls last), then by role and text. A null role or text is treated as empty, duplicate
    rows are kept as repeated turns, rows with a null id form one conversation, and other columns
    are ignored.
    """
    template_bc = broadcast_model(turns, template or ChatTemplate())
    normalized = turns.select(
        column(id_col).alias("conv_id"),
        column(turn_col).isNull().alias("unnumbered"),
        column(turn_col).alias("turn"),
        coalesce(column(role_col), lit("")).alias("role"),
        coalesce(column(text_col), lit("")).alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct(*normalized.columns[1:], "copies")))
    by_part = _assign_parts(normalized, part_bytes).groupBy("conv_id", "part")
    parts = by_part.agg(
        every("is_whole").alias("is_whole"), sorted_turns.alias("turns")
    )

    def assemble_tokens(turn_lists: pa.ListArray) -> list:
        *_, roles, texts, copies = turn_lists.flatten().flatten()
        turn_indices = np.repeat(np.arange(len(copies)), copies.to_numpy())
        ids, mask, turn_bounds = template_bc.value.assemble(
            roles.take(turn_indices).to_pylist(), texts.take(turn_indices).to_pylist()
        )
        first_turns = sizes_to_bounds(copies.to_numpy())[list_bounds(turn_lists)]
        bounds = turn_bounds[first_turns]
        return [
            np.diff(first_turns),
            to_list_array(ids, bounds),
            to_list_array(mask, bounds),
        ]

    schema = "n_turns long, token_ids array<int>, loss_mask array<boolean>"
    return add_kernel_columns(parts, [col("turns")], assemble_tokens, schema).drop(
        "turns"
    )


def decode_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Decode ``token_ids`` and ``loss_mask`` back to text.

    Adds ``formatted`` (the text with markers), ``turns`` (the unescaped role and text of each turn)
    and ``loss_text`` (all unescaped text covered by the mask). Null arrays are treated as empty.
    """
    template_bc = broadcast_model(formatted, template or ChatTemplate())

    def decode_tokens(*columns: pa.ListArray) -> list:
        chat_template = template_bc.value
        arrays = (
            split_at_bounds(c.flatten().to_numpy(zero_copy_only=False), list_bounds(c))
            for c in columns
        )
        rendered, turns, loss_texts = [], [], []
        for ids, mask in zip(*arrays):
            segments = [
                chat_template.unescape(text) for text in chat_template.split(ids)[1]
            ]
            loss_spans = np.flatnonzero(
                np.diff(mask, prepend=False, append=False)
            ).reshape(-1, 2)
            loss_segments = (
                text
                for start, end in loss_spans
                for text in chat_template.split(ids[start:end])[1]
            )
            rendered.append(chat_template.render(ids))
            turns.append(list(zip(segments[1::3], segments[2::3])))
            loss_texts.append("".join(map(chat_template.unescape, loss_segments)))
        return [rendered, turns, loss_texts]

    schema = "formatted string, turns array<struct<role:string,text:string>>, loss_text string"
    return add_kernel_columns(
        formatted, [col("token_ids"), col("loss_mask")], decode_tokens, schema
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's ``part`` and its ``copies`` in that part. Only sorts oversized conversations."""
    turn_bytes = (
        octet_length("role").cast("long")
        + octet_length("text")
        + len("".join(CHAT_MARKERS))
    )
    totals = turns.groupBy(col("conv_id").alias("key")).agg(
        F.sum(turn_bytes).alias("n_bytes")
    )
    oversized = measure(totals.filter(col("n_bytes") > part_bytes))
    single_part_cols = {"part": expr("0L"), "is_whole": lit(True), "copies": expr("1L")}
    if not oversized.n_rows:
        return turns.withColumns(single_part_cols)

    joined = join_lookup_table(turns, col("conv_id"), oversized)
    turn_counts = joined.filter("n_bytes IS NOT NULL").groupBy(*turns.columns).count()
    n_copies = col("count")
    offset = col("running") - n_copies * turn_bytes

    def copies_before(part: Column) -> Column:
        return greatest(
            lit(0), least(n_copies, ceil((part * part_bytes - offset) / turn_bytes))
        )

    starts = (offset, col("running") - turn_bytes)
    multi_part = (
        with_running_total(
            turn_counts, ["conv_id"], turns.columns[1:], n_copies * turn_bytes
        )
        .withColumn(
            "part", explode(sequence(*(floor(start / part_bytes) for start in starts)))
        )
        .withColumn(
            "copies", copies_before(col("part") + 1) - copies_before(col("part"))
        )
        .withColumn("is_whole", lit(False))
        .filter("copies > 0")
    )
    single_part = (
        joined.filter("n_bytes IS NULL").drop("n_bytes").withColumns(single_part_cols)
    )
    return single_part.union(multi_part.select(*single_part.columns))
