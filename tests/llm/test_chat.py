"""Round-trip tests for chat formatting. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm.chat import (
    CHAT_MARKERS,
    OTHER_CONTROL_TOKENS,
    ChatTemplate,
    format_conversations,
    decode_conversations,
)
from shelfcast.operators import ranking
from tests.llm.made_up import collect_sorted, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = (*CHAT_MARKERS, *OTHER_CONTROL_TOKENS)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate()


def formatted(turns_df, template, **options):
    return decode_conversations(
        format_conversations(turns_df, template, **options), template
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS, "\\", "<", "[", "/s>", "INST]", "a"])
    ).map("".join)
)
def test_escaping_leaves_no_control_tokens_and_round_trips(template, text):
    escaped = template.escape(text)
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert template.unescape(escaped) == text


def test_markers_use_reserved_ids_and_loss_mask_covers_assistant_turns(spark, template):
    rows = [(1, 1, "assistant", "Hi<|end|>"), (1, 0, "user", r"C:\x </s>")]
    row = formatted(spark.createDataFrame(rows, TURNS_SCHEMA), template).first()
    assert row.formatted == (
        r"<|turn|>user<|text|>C:\x <\/s><|end|><|turn|>assistant<|text|>Hi<\|end|><|end|>"
    )
    first_reserved_id = template.tokenizer.n_ids
    assert [n - first_reserved_id for n in row.token_ids if n >= first_reserved_id] == [
        0,
        1,
        2,
    ] * 2
    loss_token_ids = [
        n for n, in_loss in zip(row.token_ids, row.loss_mask, strict=True) if in_loss
    ]
    assert loss_token_ids == [
        *template.tokenizer.encode(r"Hi<\|end|>"),
        first_reserved_id + 2,
    ]
    assert row.loss_text == "Hi<|end|>"


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [(1, None, "assistant", "/s>"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(1, 6, "assistant", "<")] * 2 + [
        (1, 0, None, None),
        (1, 1, "assistant", ""),
    ]
    rows += [(2, 0, "assistant", long_text), (None, 0, "<|text|>", " é\n")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": lit(9), "copies": lit(9)}
    )
    first, second, null_id_row = collect_sorted(
        formatted(turns_df, ChatTemplate(train_on_end=False)), "conv_id"
    )
    assert [text for _, text in first.turns] == ["", "", "a", "b", "<", "<", "/s>"]
    assert (first.turns[0].role, first.n_turns, first.loss_text) == ("", 7, "<</s>")
    assert second.loss_text == long_text
    assert (null_id_row.turns, null_id_row.loss_text) == ([("<|text|>", " é\n")], "")


def test_splits_long_conversation_into_bounded_parts(spark, template, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    rows = [(1, n, "user", generate_text(n, n % 9)) for n in range(100)] + [
        (1, 50, "zed", "again")
    ] * 200
    turns_df = spark.createDataFrame([*rows, (2, 0, "user", "short")], TURNS_SCHEMA)
    result = collect_sorted(formatted(turns_df, template, part_bytes=500), "part")
    parts = [row for row in result if row.conv_id == 1]
    assert [turn for row in parts for turn in row.turns] == [
        row[2:] for row in sorted(rows)
    ]
    assert max(len(row.formatted) for row in parts) < 600
    assert len(result) == len(parts) + 1
    assert [row.conv_id for row in result if row.is_whole] == [2]


def test_empty_input_returns_no_rows(spark, template):
    assert formatted(spark.createDataFrame([], TURNS_SCHEMA), template).count() == 0


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(other_controls=("<<SYS>>",))
