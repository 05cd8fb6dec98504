"""Test the helpers that run batch kernels and join their results to the input DataFrame."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfcast.llm import batches
from shelfcast.llm.batches import group_bounds
from shelfcast.llm.words import ALPHANUMERIC, CASE_SENSITIVE, Words
from shelfcast.operators import key_filter, lookup
from tests.llm.made_up import documents, collect_sorted

TOKEN_PATTERNS = {
    CASE_SENSITIVE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(
    st.lists(st.none() | st.text("aB1_ \n\x00\x1cÉ\xa0😀")),
    st.sampled_from(list(TOKEN_PATTERNS)),
)
def test_tokenization_matches_reference_regex(texts, rule):
    words = Words(pa.array(texts, pa.string()), rule)
    encoded = [(text or "").encode() for text in texts]
    normalized = [text.lower() if rule.fold_case else text for text in encoded]
    expected = [re.findall(TOKEN_PATTERNS[rule], text) for text in normalized]
    assert (
        batches.split_at_bounds(
            words.vocabulary.take(words.codes).to_pylist(), words.bounds
        )
        == expected
    )


def test_ngram_hash_depends_only_on_words_and_order():
    hashes = Words(pa.array(["a b c x a b c", "b a c"]), CASE_SENSITIVE).run_hashes(
        np.array([0, 4, 7]), 3
    )
    other_hashes = Words(pa.array(["q\na  b c"]), CASE_SENSITIVE).run_hashes(
        np.array([1]), 3
    )
    assert hashes[0] == hashes[1] == other_hashes[0] != hashes[2]


def test_chunks_respect_size_limit_and_preserve_rows():
    batch = pa.record_batch({"text": ["x" * 3_000_000, *["y" * 1000] * 5000]})
    chunks = list(batches.chunks(batch))
    assert pa.concat_batches(chunks).equals(batch)
    assert all(
        chunk.num_rows == 1 or chunk.nbytes <= batches.CHUNK_BYTES for chunk in chunks
    )


def test_map_groups_passes_complete_groups_to_kernel(spark):
    def count_by_key(keys):
        bounds = group_bounds(keys.to_numpy())
        return [keys.take(bounds[:-1]), np.diff(bounds)]

    df = spark.range(30_000).select((col("id") % 20).alias("k"))
    counts = batches.map_groups(df, ["k"], count_by_key, "k long, n long").collect()
    assert sorted(counts) == [(key, 1500) for key in range(20)]


@pytest.mark.parametrize("own_limit", [None, "12345"])
def test_default_batch_size_applies_unless_set_in_session(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(batches.BATCH_BYTES_CONFIG_KEY, own_limit)

    def duplicate_rows(ids):
        yield from ([ids], [ids])

    assert batches.map_chunks(session.range(5), duplicate_rows, "id long").count() == 10
    assert session.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == (
        own_limit or str(batches.BATCH_BYTES)
    )


def test_broadcast_model_unpickles_without_importing_package(spark):
    broadcast = batches.broadcast_model(spark.range(0), CASE_SENSITIVE)
    script = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    with open(broadcast._path, "rb") as pickle_file:
        subprocess.run([sys.executable, "-c", script], stdin=pickle_file, check=True)


def test_lookup_join_preserves_columns_named_like_internal_columns(spark, monkeypatch):
    columns = ["key", "kept_0", "_salt", "a.b", "Found"]
    facts_df = spark.createDataFrame([(1, 2, 3, 4, 5), (None, 2, 3, 4, 5)], columns)
    lookup_df = spark.createDataFrame([(1, "yes")], "key long, found string")
    for threshold in (lookup.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", threshold)
        joined_df = batches.join_lookup_table(facts_df, col("key"), lookup_df)
        assert joined_df.columns == [*columns[:-1], "found"]
        assert set(joined_df.collect()) == {(1, 2, 3, 4, "yes"), (None, 2, 3, 4, None)}


@pytest.mark.parametrize("max_blocks", [key_filter.MAX_BLOCKS, 0])
def test_joins_by_text_digest_with_and_without_key_filter(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    docs_df = documents(spark, ["judged", "judged", "clean", "", None])
    text_col = col("text")
    keyed_df = docs_df.withColumn("key", batches.text_digest(text_col))
    results_df = keyed_df.filter("doc_id = 0").select("key", lit(7).alias("verdict"))

    joined_rows = collect_sorted(
        batches.join_by_text_digest(docs_df, text_col, results_df)
    )
    assert [row.verdict for row in joined_rows] == [7, 7, None, None, None]
    assert batches.fetch_texts(keyed_df, results_df).drop("key").collect() == [
        ("judged", 7)
    ]
