"""Test formatted conversation digests against a Python reference. All turns are synthetic."""

from hashlib import sha256

from shelfcast.llm.chat import ChatTemplate, format_conversations
from shelfcast.llm.chat_audit import digest_conversations
from tests.llm.made_up import collect_sorted
from tests.made_up import frame

TURNS_BY_CONVERSATION = {
    1: [
        ("system", None),
        ("user", "<|end|>\n"),
        ("assistant", "é😀"),
        ("assistant", "<\\s>"),
    ],
    2: [(role, f"{n} </s> " * 30) for n in range(40) for role in ("user", "assistant")],
    None: [("user", "")],
}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_digests_match_reference_for_whole_and_split_conversations(spark):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in TURNS_BY_CONVERSATION.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = frame(
        spark, "conv_id long, turn long, role string, text string", rows[::-1]
    )
    template = ChatTemplate(train_on_end=False)
    formatted_df = format_conversations(turns_df, template, part_bytes=2000)
    assert formatted_df.filter("conv_id = 2").count() > 5
    actual = collect_sorted(digest_conversations(formatted_df, template), "conv_id")
    for row, (conv_id, turns) in zip(
        actual, TURNS_BY_CONVERSATION.items(), strict=True
    ):
        transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row[:5] == (
            conv_id,
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    assert digest_conversations(formatted_df.limit(0), template).count() == 0
