"""Test substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.repeated_passages import remove_repeated_passages
from shelfcast.operators import lookup
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.made_up import (
    DOCS_SCHEMA,
    documents,
    collect_sorted,
    generate_text,
    words,
)


def reference_deduplicate_passages(texts, window):
    """Return the words left in each text after removing every repeated window."""
    tokenized = [text.split() for text in texts]
    ngrams_by_text = [
        [tuple(tokens[n : n + window]) for n in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokenized, ngrams_by_text):
        removed_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduplicated.append(
            [word for n, word in enumerate(tokens) if n not in removed_positions]
        )
    return deduplicated


def generate_text_with_repeats(seed):
    """Generate a text from random slices of shared passages, a repeating pattern and new words."""
    rng, tokens = random.Random(seed), []
    for _ in range(rng.randrange(6)):
        new_words = words(rng.random(), 90)
        source = rng.choice(
            [words(1, 90), words(2, 400, 3), ["a", "b"] * 40, new_words]
        )
        start = rng.randrange(len(source))
        tokens += source[start : start + rng.randrange(60)]
    return rng.choice([" ", "\n", " \t"]).join(tokens)


@pytest.mark.parametrize(
    ("window", "max_variants", "broadcast"), [(35, 500, True), (12, 2, False)]
)
def test_passage_removal_matches_brute_force(
    spark, monkeypatch, window, max_variants, broadcast
):
    if not broadcast:
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    texts = [generate_text_with_repeats(seed) for seed in [*range(300), 5, 5, 6]]
    docs = documents(spark, texts)
    rows = collect_sorted(
        remove_repeated_passages(docs, window=window, max_variants=max_variants)
    )
    expected = reference_deduplicate_passages(texts, window)
    assert [row.kept_text.split() for row in rows] == expected
    assert [row.n_words - row.n_removed for row in rows] == list(map(len, expected))


def test_passage_removal_handles_edge_cases(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    long_text = generate_text(3, 200_000)
    rows = [
        (0, None),
        (1, ""),
        (2, f" first\n{passage}\tlast é\n"),
        (3, f"{long_text} {passage}"),
        (4, f"{short_passage} x {short_passage} {passage.upper()}"),
        (5, "echo " * 50_000),
        (None, generate_text(4, 40)),
        (None, generate_text(4, 40)),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"key": lit(7), "n_words": lit("old")}
    )
    result = collect_sorted(remove_repeated_passages(docs))
    assert [row.n_removed for row in result] == [0, 0, 35, 35, 0, 50_000, 40, 40]
    expected_texts = [
        None,
        "",
        " first\nlast é\n",
        f"{long_text} ",
        rows[4][1],
        "",
        "",
        "",
    ]
    assert [row.kept_text for row in result] == expected_texts
    assert (result[2].n_words, result[2].removed_spans, result[2].key) == (
        38,
        [(1, 36)],
        7,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium):
    expected = run_sql(medium.folder, queries_sql.REPEATED_PASSAGES)
    assert any(expected["n_removed"].to_pylist())
    assert_tables_equal(queries.repeated_passages(spark, medium.folder), expected)
