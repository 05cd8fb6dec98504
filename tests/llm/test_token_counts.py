"""Check per-section token counts against reference offsets from the `tokenizers` library."""

import os
import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.token_counts import ATTRIBUTION_RULES, count_tokens, concat_fields
from tests.llm.made_up import documents, collect_sorted

SPAN_DOCS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name:string,start:int,end:int>>"
)


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def reference_token_counts(token_offsets, start, end, rule):
    overlap_ratios = [
        max(0, min(b, end) - max(a, start)) / (b - a) for a, b in token_offsets
    ]
    counts = {
        "first": sum(start <= a < end for a, _ in token_offsets),
        "last": sum(start < b <= end for _, b in token_offsets),
        "proportional": sum(overlap_ratios),
    }
    return pytest.approx(
        (counts[rule], sum(0 < ratio < 1 for ratio in overlap_ratios)), abs=1e-5
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_span_counts_match_reference(spark, offsets, rule):
    rng = random.Random(0)
    fragments = [
        "information",
        " the",
        "é",
        " 😀",
        "漢字",
        ". ",
        "\n\n",
        "<|endoftext|>",
        "'s",
        "2024",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(60)]
    rows = [
        (
            doc_id,
            text,
            [("", *sorted(rng.choices(range(len(text) + 1), k=2))) for _ in range(15)],
        )
        for doc_id, text in enumerate(texts)
    ]
    counts_df = count_tokens(
        spark.createDataFrame(rows, SPAN_DOCS_SCHEMA), rule=rule, sections_col="spans"
    )
    for row in counts_df.collect():
        token_offsets = offsets(row.text)
        assert row.n_tokens == len(token_offsets)
        for span, section in zip(row.spans, row.sections, strict=True):
            assert tuple(section[2:]) == reference_token_counts(
                token_offsets, span.start, span.end, rule
            )


def test_token_spanning_two_fields_is_split_proportionally(spark):
    fields_df = spark.createDataFrame(
        [("infor", None, "mation")], "a string, b string, c string"
    )
    row = count_tokens(
        concat_fields(fields_df, ["a", "b", "c"], ""), sections_col="field_spans"
    ).first()
    assert row.n_tokens == 1
    assert [section.n_tokens for section in row.sections] == pytest.approx(
        [5 / 11, 0, 6 / 11], abs=1e-5
    )


def test_handles_edge_case_texts_and_spans(spark):
    spans = [("", None, None), None, ("", -5, 99), ("", 5, 2)]
    rows = [
        (0, None, spans),
        (1, "", []),
        (2, "two words", None),
        (3, "\n" * 1_100_000 + "x", []),
    ]
    rows += [(None, "two words", spans)] * 2
    docs_df = spark.createDataFrame(rows, SPAN_DOCS_SCHEMA).withColumn(
        "n_tokens", lit("old")
    )
    result = collect_sorted(count_tokens(docs_df, sections_col="spans"))
    assert [row.n_tokens for row in result] == [0, 0, 2, 550_002, 2, 2]
    clamped = [(0, 9, 2, 0)] * 3 + [(5, 5, 0, 0)]
    assert [row.sections for row in result] == [
        [(0, 0, 0, 0)] * 4,
        [],
        [],
        [],
        clamped,
        clamped,
    ]
    assert count_tokens(documents(spark, [])).count() == 0


def test_rejects_unknown_attribution_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        count_tokens(documents(spark, []), rule="middle")


def test_sentence_counts_sum_to_document_total(spark, small, offsets):
    docs = collect_sorted(queries.read_corpus_table(spark, small.folder, "documents"))
    rows = collect_sorted(queries.sentence_token_counts(spark, small.folder))
    for doc, row in zip(docs, rows, strict=True):
        assert (
            sum(section.n_tokens for section in row.sections)
            == row.n_tokens
            == len(offsets(doc.text))
        )
        assert (
            "".join(doc.text[section.start : section.end] for section in row.sections)
            == doc.text
        )
