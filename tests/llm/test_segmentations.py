"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from shelfcast.llm import queries, segmentations
from shelfcast.llm.lattice import PieceVocabulary
from shelfcast.llm.segmentations import RUN_BYTES, decode_pieces, sample_segmentations
from tests.llm.made_up import (
    DOCS_SCHEMA,
    generate_language_text,
    documents,
    collect_sorted,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(vocabulary, text, alpha):
    """Return the probability of every segmentation of the text, keyed by its piece IDs."""
    piece_to_id = {vocabulary.spellings[n].decode(): n for n in vocabulary.normal_ids}

    def segment(suffix):
        prefixes = [
            suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in piece_to_id
        ]
        paths = [
            (piece_to_id[prefix], *tail)
            for prefix in prefixes
            for tail in segment(suffix[len(prefix) :])
        ]
        return paths if suffix else [()]

    paths = segment(f" {text}")
    weights = {
        path: math.exp(alpha * sum(vocabulary.scores[list(path)])) for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


@pytest.mark.parametrize("run_bytes", [RUN_BYTES, 1])
def test_returns_each_segmentation_once_when_k_exceeds_total(
    spark, vocabulary, run_bytes
):
    expected = enumerate_segmentations(vocabulary, "the 1 cat", 0.5)
    docs = documents(spark, ["the 1 cat"])
    rows = sample_segmentations(docs, vocabulary, k=100, run_bytes=run_bytes).collect()
    assert sorted(row.rank for row in rows) == list(range(1, len(expected) + 1))
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in rows} == {0}


@pytest.mark.parametrize("run_bytes", [RUN_BYTES, 1])
def test_frequencies_match_sampling_without_replacement(spark, vocabulary, run_bytes):
    n_docs = 6000
    probs = enumerate_segmentations(vocabulary, "to be", 0.15)
    docs = documents(spark, ["to be"] * n_docs).repartition(8)
    sampled_df = sample_segmentations(
        docs, vocabulary, k=4, alpha=0.15, run_bytes=run_bytes
    )
    freqs_by_rank = defaultdict(Counter)
    weighted_freqs = Counter()
    for row in sampled_df.collect():
        freqs_by_rank[row.rank][tuple(row.piece_ids)] += 1 / n_docs
        weighted_freqs[tuple(row.piece_ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / n_docs
        )
    for path, p_first in probs.items():
        p_second = sum(
            p * p_first / (1 - p) for other, p in probs.items() if other != path
        )
        for observed, expected in (
            (freqs_by_rank[1], p_first),
            (freqs_by_rank[2], p_second),
            (weighted_freqs, p_first),
        ):
            assert observed[path] == pytest.approx(
                expected, abs=4.5 * math.sqrt(expected / n_docs)
            )


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(
        spark,
        [
            generate_language_text(n % 20, "the an ing er re st ou", 80)
            for n in range(40)
        ],
    )

    def collect_samples(df, seed=0):
        return sorted(sample_segmentations(df, vocabulary, seed=seed).collect())

    rows = collect_samples(docs)
    assert rows == collect_samples(docs.repartition(7)) != collect_samples(docs, seed=1)
    assert len({tuple(row.piece_ids) for row in rows}) == 120


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "7",
        "  a\tb\r\n▁ ﬁ 😀\x00𒀀 <s> ",
        "a" * 5000,
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"seed": lit(1), "rank": lit(2)}
    )
    result = decode_pieces(sample_segmentations(docs, vocabulary), vocabulary).collect()
    counts = Counter(row.doc_id for row in result)
    assert counts == {0: 1, 1: 1, 2: 2, 3: 1, 4: 3, 5: 3, 6: 3, None: 6}
    assert len({tuple(row.piece_ids) for row in result if row.doc_id is None}) == 3
    for row in result:
        assert row.round_trip and row.text == dict(rows)[row.doc_id]
        assert row.piece_ids is None or library.decode(row.piece_ids) == row.text
        assert row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
    assert sample_segmentations(documents(spark, []), vocabulary).count() == 0


def test_long_text_is_sampled_in_full_within_memory_limit(vocabulary):
    data = (
        f" {generate_language_text(1, 'the an ing er re st ou', 100_000)}".encode() * 25
    )
    sampler = segmentations._SegmentationSampler(vocabulary, 3, 0.5)
    byte_counts = []
    piece_sizes = np.array(list(map(len, vocabulary.spellings)), np.uint8)
    tracemalloc.start()
    runs = segmentations._split_runs(vocabulary, data, RUN_BYTES)
    for _, ids, *_, (round_trip,) in sampler.sample_long(runs, np.ones(1, np.uint64)):
        byte_counts.append(round_trip and piece_sizes[ids.flatten().to_numpy()].sum())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert byte_counts == [len(data)] * 3 and len(data) > 13e6
    assert peak_bytes < 12 * len(data)


def test_decodes_sentencepiece_ids_and_invalid_ids(spark, vocabulary, library):
    rows = [[1, *library.encode("Grüße  😀\n"), 2], [0], [None], [99_999], [3 + 0xE2]]
    encoded_df = spark.createDataFrame(
        list(enumerate(rows)), "doc_id long, piece_ids array<int>"
    )
    texts = [
        row.text.strip(" ")
        for row in collect_sorted(decode_pieces(encoded_df, vocabulary))
    ]
    assert texts == ["Grüße  😀\n", "⁇", "⁇", "⁇", "\ufffd"]


def test_corpus_documents_get_distinct_segmentations(spark, small, library):
    docs = queries.read_corpus_table(spark, small.folder, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    rows = queries.sampled_pieces(spark, small.folder).collect()
    assert {row.doc_id for row in rows} == set(texts)
    assert (
        len({(row.doc_id, *row.piece_ids) for row in rows})
        == len(rows)
        > 2.9 * len(texts)
    )
    assert all(library.decode(row.piece_ids) == texts[row.doc_id] for row in rows)
