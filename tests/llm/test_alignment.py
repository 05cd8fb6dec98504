"""Test token alignment against a plain Python grouping of both libraries' full-text encodings."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfcast.llm import queries, tokenizer_pair
from shelfcast.llm.alignment import (
    AlignmentFragment,
    align_tokens,
    count_links,
    score_links,
)
from shelfcast.llm.tokenizer_pair import TokenizerPair
from shelfcast.llm.vocabularies import BytePairTokenizer
from shelfcast.llm.words import concat_utf8
from tests.llm.made_up import (
    DOCS_SCHEMA,
    write_input_table,
    generate_language_text,
    documents,
    collect_sorted,
)
from tests.made_up import frame

# Synthetic edge cases where an optimized encoding is most likely to differ from the two tokenizers.
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\0",
]
TEXT_FRAGMENTS += [
    "the",
    "'s",
    "'",
    "s",
    "Ähre",
    "мир",
    "抹茶",
    "😀",
    "2024",
    "...",
    "—",
    "<s>",
    "<0x41>",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "\ufffd", "e\u0301"]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair()


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference function that maps a text to its aligned [A IDs, B IDs] token groups."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    a_bytes_by_id = {
        token_id: token for token, token_id in BytePairTokenizer().ranks.items()
    }

    def decode_b_token(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        if not text:
            return []
        token_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        token_bytes = [a_bytes_by_id[n] for n in token_ids[0]], [
            decode_b_token(n) for n in token_ids[1]
        ]
        if {b"".join(tokens) for tokens in token_bytes} != {f" {text}".encode()}:
            return []
        boundaries = [accumulate(map(len, tokens), initial=0) for tokens in token_bytes]
        offset_maps = [
            {offset: i for i, offset in enumerate(offsets)} for offsets in boundaries
        ]
        spans = pairwise(sorted(offset_maps[0].keys() & offset_maps[1].keys()))
        return [
            [
                ids[index[start] : index[end]]
                for ids, index in zip(token_ids, offset_maps)
            ]
            for start, end in spans
        ]

    return compute_groups


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


@pytest.mark.parametrize(("range_bytes", "fan_in"), [(1 << 16, 16), (7, 3), (1, 64)])
def test_groups_are_independent_of_text_chunking(
    spark, pair, plain_groups, range_bytes, fan_in
):
    rng = random.Random(range_bytes)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(400)
    ]
    texts += [None, "", " ", "a ", "lost in the ▁ middle of it", "x" * 300, " " * 300]
    options = {"with_text": True, "range_bytes": range_bytes, "fan_in": fan_in}
    rows = collect_sorted(align_tokens(documents(spark, texts), pair, **options))
    for row, groups in zip(rows, map(plain_groups, texts), strict=True):
        assert row.groups == format_groups(groups)
        assert row.links == [a[-1] << 32 | b[-1] for a, b in groups]
        for side, (ids, sizes) in enumerate(
            [(row.a_ids, row.a_sizes), (row.b_ids, row.b_sizes)]
        ):
            assert ids == [token_id for group in groups for token_id in group[side]]
            assert sizes == [len(group[side]) for group in groups]


def test_word_cache_eviction_preserves_token_ids(pair, monkeypatch):
    small_cache_pair = TokenizerPair()
    for seed in range(4):
        chunk = concat_utf8(
            pa.array([generate_language_text(seed, "the an ing er ü 7", 500), "a▁b"]),
            lead=b" ",
        )
        expected, _ = pair.encode(*chunk)
        with monkeypatch.context() as patch:
            patch.setattr(tokenizer_pair, "CACHE_BYTES", 1000)
            ids, lossless = small_cache_pair.encode(*chunk)
        assert all(map(np.array_equal, ids, expected)) and lossless.tolist() == [
            True,
            False,
        ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@st.composite
def fragments(draw):
    sizes = np.array(
        draw(st.lists(st.tuples(*[st.integers(0, 3)] * 2), min_size=1, max_size=4))
    ).T
    ids = [
        np.arange(side_sizes.sum()) + draw(st.integers(0, 99)) for side_sizes in sizes
    ]
    return AlignmentFragment(*ids, *sizes, draw(st.booleans()))


@given(fragments(), fragments(), fragments())
def test_fragments_form_a_monoid(first, second, third):
    def are_equal(left, right):
        return all(map(np.array_equal, left, right))

    assert are_equal(first.then(second).then(third), first.then(second.then(third)))
    assert are_equal(first.then(AlignmentFragment.empty()), first) and are_equal(
        AlignmentFragment.empty().then(first), first
    )


def test_only_long_texts_are_shuffled_for_tree_reduction(spark, pair):
    def n_shuffles(**options):
        aligned_df = align_tokens(
            frame(spark, DOCS_SCHEMA, [(0, "ab " * 100)]), pair, **options
        )
        return (
            aligned_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )

    assert n_shuffles() == 0
    assert [n_shuffles(range_bytes=10, fan_in=fan_in) for fan_in in (31, 6, 2)] == [
        2,
        3,
        6,
    ]


def test_preserves_rows_with_null_or_duplicate_doc_ids(spark, pair):
    rows = [
        (None, "one two three"),
        (None, "one two three"),
        (4, "five six seven"),
        (4, "a"),
    ]
    docs_df = frame(spark, DOCS_SCHEMA, rows).withColumns(
        {"id": lit(1), "links": lit(2)}
    )
    aligned_rows = align_tokens(docs_df, pair, range_bytes=4).collect()
    actual = Counter((row.doc_id, len(row.links)) for row in aligned_rows)
    assert actual == {(None, 3): 2, (4, 3): 1, (4, 1): 1}


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    tied_1, tied_2, rare, other = (
        a << 32 | b for a, b in [(1, 7), (2, 7), (3, 7), (3, 8)]
    )
    rows = [
        (0, [tied_1, tied_1, tied_2, rare]),
        (1, [tied_2, other]),
        (2, []),
        (3, None),
        (4, [9, tied_1]),
    ]
    aligned_df = frame(spark, "doc_id long, links array<long>", rows)
    counts_df = count_links(aligned_df.filter("doc_id < 4"))
    expected = [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 1, True)]
    assert sorted(counts_df.collect()) == expected
    scored_rows = collect_sorted(
        score_links(aligned_df.withColumn("n_best", lit("old")), counts_df)
    )
    assert [row[2:] for row in scored_rows] == [(3, 7), (2, 3), (0, 0), (0, 0), (1, 2)]


@pytest.mark.parametrize("range_bytes", [1 << 16, 50])
def test_compact_output_preserves_links_and_scores(spark, pair, range_bytes):
    docs_df = documents(
        spark,
        [
            None,
            "",
            "a▁b",
            *(generate_language_text(n, "the an ü 7", 40 * n) for n in range(5)),
        ],
    )
    full_df = align_tokens(docs_df, pair)
    compact_df = align_tokens(docs_df, pair, compact=True, range_bytes=range_bytes)
    scored_results = (
        collect_sorted(score_links(df, count_links(df))) for df in (full_df, compact_df)
    )
    for full_row, compact_row in zip(*scored_results, strict=True):
        assert (
            np.frombuffer(zstandard.decompress(compact_row.links), "<i8").tolist()
            == full_row.links
        )
        assert compact_row[1:5] == tuple(
            map(len, (full_row.a_ids, full_row.b_ids, full_row.a_sizes, full_row.links))
        )
        assert (compact_row.n_best, compact_row.count_sum) == (
            full_row.n_best,
            full_row.count_sum,
        )


def check_query(spark, data_dir, plain_groups):
    docs = collect_sorted(queries.read_corpus_table(spark, data_dir, "documents"))
    doc_groups = [plain_groups(doc.text) for doc in docs]
    counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    rows = collect_sorted(queries.token_alignment(spark, data_dir))
    for doc, groups, row in zip(docs, doc_groups, rows, strict=True):
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        assert row.asDict() == {
            "doc_id": doc.doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(link_counts),
            "n_best": sum(count == max_count for count, max_count in link_counts),
            "count_sum": sum(count for count, _ in link_counts),
            "groups_sha256": (
                sha256(format_groups(groups).encode()).hexdigest() if groups else ""
            ),
        }


def test_query_matches_reference_on_sample_documents(spark, small, plain_groups):
    check_query(spark, small.folder, plain_groups)


@pytest.mark.parametrize("n_words", [0, 250_000])
def test_query_handles_empty_input_edge_cases_and_long_texts(
    spark, tmp_path, plain_groups, n_words
):
    texts = (
        [None, "", "a▁b", generate_language_text(1, "the an ing er ü", n_words)]
        if n_words
        else []
    )
    check_query(
        spark,
        write_input_table(documents(spark, texts), tmp_path, "documents"),
        plain_groups,
    )
