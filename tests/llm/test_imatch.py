"""Test I-Match fingerprints against a set-based reference implementation."""

import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from shelfcast.llm.imatch import (
    SUBSET_FRACTIONS,
    add_fingerprints,
    build_lexicon,
    likeness,
)
from tests.llm.made_up import documents, collect_sorted, generate_text

TEXTS = [f"the {generate_text(n, 120, 3000)} of rare{n}" for n in range(100)]


def term(word):
    return int.from_bytes(xxhash.xxh3_64_digest(word.encode()), signed=True)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, [*TEXTS, None, ""]))


def collect_fingerprints(spark, lexicon, texts, **options):
    rows = collect_sorted(add_fingerprints(documents(spark, texts), lexicon, **options))
    return [row.fingerprint for row in rows]


def test_lexicon_filters_terms_by_document_frequency(lexicon):
    doc_freqs = Counter(word for text in TEXTS for word in set(text.split()))
    expected = {term(word): n for word, n in doc_freqs.items() if 2 <= n <= 102 / 5}
    rows = lexicon.frame.collect()
    assert {row.term: row.n_documents for row in rows} == expected
    assert all(
        row.idf == pytest.approx(math.log(102 / row.n_documents)) for row in rows
    )


def test_first_signature_hashes_sorted_distinct_terms(spark, lexicon):
    lexicon_terms = {row.term for row in lexicon.frame.collect()}
    for text, fingerprint in zip(
        TEXTS, collect_fingerprints(spark, lexicon, TEXTS), strict=True
    ):
        terms = sorted(lexicon_terms & set(map(term, text.split())))
        assert fingerprint[:16] == xxhash.xxh3_64_hexdigest(
            struct.pack(f"<{len(terms)}q", *terms)
        )


def splitmix64(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_lexicon_subsets(text, lexicon_terms):
    """Return the text's sorted terms in each random subset of the lexicon."""
    terms = sorted(lexicon_terms & set(map(term, text.split())))
    salts = (
        splitmix64(n * 0x9E3779B97F4A7C15 % 2**64)
        for n in range(1, len(SUBSET_FRACTIONS) + 1)
    )
    return [
        [
            term_hash
            for term_hash in terms
            if splitmix64(term_hash % 2**64 ^ salt) < fraction * 2**64
        ]
        for fraction, salt in zip(SUBSET_FRACTIONS, salts)
    ]


def test_signatures_and_similarity_match_reference(spark, lexicon):
    lexicon_terms = {row.term for row in lexicon.frame.collect()}
    rows = [(text, " ".join(text.split()[n:])) for n, text in enumerate(TEXTS)]
    pairs_df = spark.createDataFrame(rows, "text string, edited string")
    fingerprinted_df = add_fingerprints(pairs_df, lexicon, {"text": "a", "edited": "b"})
    for row in fingerprinted_df.withColumn(
        "likeness", likeness(col("a"), col("b"))
    ).collect():
        subsets_a, subsets_b = reference_lexicon_subsets(
            row.text, lexicon_terms
        ), reference_lexicon_subsets(row.edited, lexicon_terms)
        packed = [struct.pack(f"<{len(terms)}q", *terms) for terms in subsets_a]
        assert row.a.split(":") == [
            xxhash.xxh3_64_hexdigest(b) if b else "" for b in packed
        ]
        matches = [
            left == right for left, right in zip(subsets_a, subsets_b) if left or right
        ]
        assert row.likeness == sum(matches) / len(matches)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    rows = [
        (
            n_replaced,
            text,
            " ".join(other.split()[:n_replaced] + text.split()[n_replaced:]),
        )
        for text, other in zip(TEXTS, TEXTS[1:])
        for n_replaced in (0, 3, 20, 200)
    ]
    pairs_df = spark.createDataFrame(rows, "n int, text string, edited string")
    fingerprinted_df = add_fingerprints(pairs_df, lexicon, {"text": "a", "edited": "b"})
    means_df = fingerprinted_df.groupBy("n").agg(avg(likeness(col("a"), col("b"))))
    identical, small_edit, large_edit, unrelated = (
        row[1] for row in collect_sorted(means_df, "n")
    )
    assert 1 == identical > small_edit > 0.4 > large_edit > 0.02 > unrelated


def test_fingerprints_edge_cases_with_and_without_broadcast(spark, lexicon):
    reworded = "Typo, THE " + "; ".join(reversed(TEXTS[0].upper().split()))
    texts = [None, "", "the", "of", TEXTS[0], reworded, f"{TEXTS[0]} " * 2000]
    texts.append(texts[-1] + TEXTS[1])
    fingerprints = collect_fingerprints(spark, lexicon, texts)
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        7,
    ]
    assert (
        collect_fingerprints(spark, lexicon, texts, max_broadcast_terms=0)
        == fingerprints
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert collect_fingerprints(spark, empty_lexicon, []) == []
    docs = documents(spark, ["a"]).withColumns(
        {"known_terms": lit(1), "fingerprint": lit(2)}
    )
    row = add_fingerprints(docs, empty_lexicon, max_broadcast_terms=-1).first()
    assert (row.known_terms, len(row.fingerprint.strip(":"))) == (1, 16)
