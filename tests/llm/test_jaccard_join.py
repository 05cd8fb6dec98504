"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import jaccard_join as joining
from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from shelfcast.llm.minhash import SimilarityConfig
from shelfcast.operators import lookup
from shelfcast.sources.workspace import measure
from tests.llm.made_up import (
    DOCS_SCHEMA,
    documents,
    collect_sorted,
    generate_text,
    words,
)


def reference_jaccard_clusters(texts):
    """Return the cluster ID and link count of each text by comparing all pairs."""
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in tokenized
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, link_counts))


def edited(text_seed, edit_seed, n_edits):
    rng = random.Random(edit_seed)
    tokens = words(text_seed, 150)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(50)}"
    return " ".join(tokens)


@pytest.mark.parametrize("block_nodes", [1024, 7])
def test_clusters_and_link_counts_match_brute_force(spark, block_nodes):
    texts = [edited(n % 3, n, n % 5) for n in range(150)]
    texts += [
        " ".join(words(9, 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(10, 60)} {generate_text(n, 25)}" for n in range(100, 140)
    ]
    random.Random(0).shuffle(texts)
    rows = collect_sorted(
        jaccard_join(documents(spark, texts), block_nodes=block_nodes)
    )
    assert [(row.class_id, row.n_links) for row in rows] == reference_jaccard_clusters(
        texts
    )


def test_deduplication_of_loose_and_adjacent_clusters_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    texts = [
        f"{edited(1, n, n % 7)} {generate_text(n % 2, 30)}" for n in range(160)
    ] * 2
    rows = collect_sorted(drop_near_duplicates(documents(spark, texts), block_nodes=16))
    assert [row.doc_id for row in rows] == sorted(
        {cluster_id for cluster_id, _ in reference_jaccard_clusters(texts)}
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the row and byte counts shuffled to build blocks, then tiles."""
    shuffle_sizes, map_groups = [], joining.map_groups

    def spy_map_groups(df, *args):
        measured = measure(df)
        shuffle_sizes.append((measured.n_rows, measured.n_bytes))
        return map_groups(measured.frame, *args)

    monkeypatch.setattr(joining, "map_groups", spy_map_groups)
    return shuffle_sizes


def test_tight_cluster_links_are_counted_without_pairwise_comparison(spark, shuffled):
    texts = [edited(1, n, 1) for n in range(3000)]
    rows = jaccard_join(documents(spark, texts), block_nodes=64).collect()
    assert {(row.class_id, row.n_links) for row in rows} == {(0, 2999)}
    assert shuffled == [(0, 0), (0, 0)]


def make_text_with_unique_suffix(suffix_id, n_words):
    """Build a text with 296 shared shingles and ``n_words`` shingles unique to ``suffix_id``."""
    return " ".join(
        [generate_text(1, 300), *(f"{suffix_id}.{n}" for n in range(n_words))]
    )


# With 37-word suffixes, every pair is exactly at the similarity threshold.
@pytest.mark.parametrize("n_words, n_links", [(37, 255), (38, 0)])
def test_templated_texts_skip_pairwise_comparison_on_both_sides_of_threshold(
    spark, shuffled, n_words, n_links
):
    docs = documents(
        spark, [make_text_with_unique_suffix(n, n_words) for n in range(256)]
    )
    assert {row.n_links for row in jaccard_join(docs, block_nodes=64).collect()} == {
        n_links
    }
    assert shuffled == [(0, 0), (0, 0)]


def test_loose_cluster_shuffles_no_text_when_link_counts_are_not_needed(
    spark, shuffled
):
    texts = [f"{generate_text(1, 300)} {generate_text(n, 22)}" for n in range(2, 258)]
    assert drop_near_duplicates(documents(spark, texts), block_nodes=64).count() == 1
    assert shuffled == [(0, 0), (0, 0)]


def test_each_text_is_shuffled_once_when_bounds_are_inconclusive(spark, shuffled):
    docs = documents(
        spark,
        [f"{make_text_with_unique_suffix(n // 2, 38)} end{n}" for n in range(256)],
    )
    rows = collect_sorted(jaccard_join(docs, block_nodes=64))
    assert [(row.class_id, row.n_links) for row in rows] == [
        (n - n % 2, 1) for n in range(256)
    ]
    (n_texts, text_bytes), (n_blocks, block_bytes) = shuffled
    # Each of the four blocks is replicated to four tiles and is under a third the size of its texts.
    assert (n_texts, n_blocks) == (256, 4 * 4) and block_bytes / 4 < text_bytes / 3


def test_outliers_keep_links_to_cluster_core_and_other_texts(spark):
    texts = [make_text_with_unique_suffix(n, n % 90) for n in range(180)]
    texts += [
        make_text_with_unique_suffix(n, n % 90 - 3) for n in range(40, 90, 7)
    ] + texts[60:64]
    rows = collect_sorted(jaccard_join(documents(spark, texts), block_nodes=32))
    assert [(row.class_id, row.n_links) for row in rows] == reference_jaccard_clusters(
        texts
    )


@pytest.fixture
def odd_documents(spark):
    long_text = generate_text(3, 200_000)
    texts = [
        None,
        None,
        "",
        " ",
        "Hi there",
        "hi\nTHERE",
        generate_text(1, 14),
        generate_text(1, 12),
        generate_text(1, 10),
    ]
    rows = [
        *enumerate([*texts, long_text, f"{long_text} more"]),
        (20, "twice"),
        (20, "twice"),
    ]
    rows += [(None, "twice"), (None, "alone")]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(2)
    return docs.withColumns({"verdict": lit(1), "key": lit(2), "class_id": lit("old")})


def test_clustering_handles_edge_cases(odd_documents):
    rows = collect_sorted(jaccard_join(odd_documents))
    actual = [(row.class_id, row.class_size, row.n_links) for row in rows]
    assert actual[:4] == [(doc_id, 1, 0) for doc_id in range(4)]
    assert (
        actual[4:11]
        == [(4, 2, 1)] * 2 + [(6, 2, 1)] * 2 + [(8, 1, 0)] + [(9, 2, 1)] * 2
    )
    assert sorted(actual[11:], key=str) == [(20, 3, 2)] * 3 + [(None, 1, 0)]


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_cluster(
    odd_documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    rows = collect_sorted(deduplicated_df)
    assert [row.doc_id for row in rows] == [0, 1, 2, 3, 4, 6, 8, 9, 20, None]
    assert {row[2:] for row in rows} == {(1, 2, "old")}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_corpus_clusters_match_brute_force(spark, small):
    docs = collect_sorted(queries.read_corpus_table(spark, small.folder, "documents"))
    rows = collect_sorted(queries.near_duplicate_classes(spark, small.folder))
    expected = reference_jaccard_clusters([doc.text for doc in docs])
    assert [(r.class_id, r.n_links) for r in rows] == [
        (docs[n].doc_id, k) for n, k in expected
    ]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        density[80_000:].sum() / density.sum()
    )


def test_minhash_estimates_jaccard_similarity_and_prunes_dissimilar_pairs():
    config = SimilarityConfig()
    texts = [generate_text(seed, n + 4) for seed in range(300) for n in (100, 80, 30)]
    shingles, offsets = config.shingles(pa.array(texts))
    signatures = config.signatures(shingles, offsets[:-1])
    full_text_idx = np.arange(0, len(texts), 3)
    agreement = (signatures[full_text_idx] == signatures[full_text_idx + 1]).mean(
        axis=1
    )
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / config.n_hashes) ** 0.5, rel=0.2
    )
    assert len(config.prune(signatures, full_text_idx, full_text_idx + 1)[0]) == 300
    assert len(config.prune(signatures, full_text_idx, full_text_idx + 2)[0]) == 0


def test_long_chain_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(101, 100)] * 2
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 60)] + [
        (101, 100)
    ]
