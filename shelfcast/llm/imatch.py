"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a range, which
excludes stop words and typos. A signature is the hash of a text's sorted, distinct terms from one
random subset of the lexicon, and a fingerprint consists of one signature per subset. Editing a
text changes only the signatures whose subset contains an added or removed term.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_set,
    log,
    split,
    when,
    zip_with,
)

from shelfcast.functions.arrays import quoted
from shelfcast.llm.batches import (
    add_kernel_columns,
    join_lookup_table,
    column,
    map_chunks,
    bounds_to_parent_indices,
    split_at_bounds,
    broadcast_model,
    text_digest,
    unique_column_name,
)
from shelfcast.llm.words import ALPHANUMERIC, GOLDEN_GAMMA, Words, distinct, mix64
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import Measured, measure

# Natural-log IDF bounds, for terms that occur in between 1 in 5 and 1 in 10,000 documents.
IDF_BAND = (math.log(5), math.log(10_000))

# Fraction of the lexicon in each subset. A match on any of the first four marks a near-duplicate.
# Smaller subsets tolerate larger edits and measure the similarity of partially overlapping texts.
SUBSET_FRACTIONS = (
    1.0,
    *[2 / 3] * 3,
    *[1 / 4] * 4,
    *[1 / 16] * 4,
    *[1 / 64] * 8,
    *[1 / 256] * 12,
)

MAX_BROADCAST_TERMS = 4_000_000
SEPARATOR = ":"


def build_lexicon(
    docs: DataFrame,
    *,
    idf_band: tuple[float, float] = IDF_BAND,
    min_documents: int = 2,
    text_col: str = "text",
) -> Measured:
    """Materialize a (term, n_documents, idf) table of the terms whose IDF is within ``idf_band``.

    A term is the 64-bit hash of a run of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Every row counts as a document, including null, empty and duplicate rows.
    """

    def count_terms(texts: pa.Array) -> list:
        words = Words(texts, ALPHANUMERIC)
        _, codes = _distinct_terms(words, np.arange(len(words.vocabulary)))
        return [words.vocabulary_hashes.view(np.int64), np.bincount(codes)]

    return measure(
        map_chunks(
            repartition_for_parallelism(docs).select(column(text_col)),
            count_terms,
            "term long, n long",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n_documents"))
        .withColumn("idf", log(docs.count() / col("n_documents")))
        .filter((col("n_documents") >= min_documents) & col("idf").between(*idf_band))
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: Measured,
    output_cols: Mapping[str, str] | None = None,
    *,
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add fingerprint columns, each holding one hex signature per subset, separated by colons.

    ``output_cols`` maps text columns to output columns, by default ``text`` to ``fingerprint``. A
    signature is empty if the text has no term in that subset. If all are empty, the first falls
    back to a hash of the raw bytes, so that only exact duplicates match. Null is treated as empty.
    Long texts are not truncated, and identical texts get identical fingerprints. Existing columns
    with an output name are overwritten, and empty input produces empty output.

    A lexicon larger than ``max_broadcast_terms`` is joined instead of broadcast, with the same result.
    """
    docs, output_cols = repartition_for_parallelism(docs), output_cols or {
        "text": "fingerprint"
    }
    fields = {
        source_col: f"{quoted(name)} string" for source_col, name in output_cols.items()
    }
    if lexicon.n_rows <= max_broadcast_terms:
        terms = lexicon.frame.select("term").toArrow()["term"].to_numpy()
        terms_bc = broadcast_model(docs, np.sort(terms))

        def fingerprint_broadcast(*columns: pa.Array) -> list:
            return [
                _compute_fingerprints(texts, terms_bc.value, subset_fractions, seed)
                for texts in columns
            ]

        return add_kernel_columns(
            docs,
            list(map(column, fields)),
            fingerprint_broadcast,
            ", ".join(fields.values()),
        )

    def fingerprint_joined(texts: pa.Array, matched_terms: pa.ListArray) -> list:
        return [
            _compute_fingerprints(
                texts,
                distinct(matched_terms.flatten().to_numpy()),
                subset_fractions,
                seed,
            )
        ]

    result_df = docs
    for source_col, field in fields.items():
        text = column(source_col)
        terms_col = unique_column_name(result_df, "known_terms")
        joined_df = join_lookup_table(
            result_df,
            text_digest(text),
            _match_lexicon_terms(docs, text, lexicon.frame, terms_col),
        )
        result_df = add_kernel_columns(
            joined_df, [text, col(terms_col)], fingerprint_joined, field
        ).drop(terms_col)
    return result_df


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are empty."""
    matches = zip_with(
        split(left, SEPARATOR),
        split(right, SEPARATOR),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )
    n_matches = array_size(F.filter(matches, lambda is_match: is_match))
    return n_matches / array_size(array_compact(matches))


def _match_lexicon_terms(
    docs: DataFrame, text: Column, lexicon_df: DataFrame, output_col: str
) -> DataFrame:
    """Collect the lexicon terms found in each distinct text, keyed by text digest."""

    def explode_terms(keys: pa.Array, texts: pa.Array) -> list:
        words = Words(texts, ALPHANUMERIC)
        rows, codes = _distinct_terms(words, np.arange(len(words.vocabulary)))
        return [keys.take(rows), words.vocabulary_hashes.view(np.int64)[codes]]

    texts_df = docs.select(text_digest(text).alias("key"), text.alias("text"))
    return (
        map_chunks(texts_df, explode_terms, "key binary, term long")
        .join(lexicon_df.select("term").hint("merge"), "term", "left_semi")
        .groupBy("key")
        .agg(collect_set("term").alias(output_col))
    )


def _distinct_terms(
    words: Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term id) pairs, skipping negative term ids."""
    token_ids = term_ids[words.codes]
    pairs = distinct(
        (bounds_to_parent_indices(words.bounds) << 32 | token_ids)[token_ids >= 0]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, subset_fractions: Sequence[float], seed: int
) -> list[str]:
    words = Words(texts, ALPHANUMERIC)
    terms, term_ids = np.unique(
        words.vocabulary_hashes.view(np.int64), return_inverse=True
    )
    in_lexicon = np.searchsorted(lexicon, terms, "right") > np.searchsorted(
        lexicon, terms
    )
    rows, term_ids = _distinct_terms(
        words, np.where(in_lexicon, np.cumsum(in_lexicon) - 1, -1)[term_ids]
    )
    terms = terms[in_lexicon].astype("<i8").view("<u8")

    signatures = []
    salts = mix64(
        np.arange(1, len(subset_fractions) + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed)
    )
    for fraction, salt in zip(subset_fractions, salts):
        in_subset = ((mix64(terms ^ salt) >> np.uint64(11)) < fraction * (1 << 53))[
            term_ids
        ]
        bounds = np.searchsorted(rows[in_subset], np.arange(len(texts) + 1))
        term_buffers = split_at_bounds(terms[term_ids[in_subset]].tobytes(), 8 * bounds)
        signatures.append(
            [
                xxhash.xxh3_64_hexdigest(buffer) if buffer else ""
                for buffer in term_buffers
            ]
        )
    return [
        ("" if any(text_signatures) else xxhash.xxh3_64_hexdigest(text))
        + SEPARATOR.join(text_signatures)
        for text, text_signatures in zip(
            split_at_bounds(words.data, words.text_bounds), zip(*signatures)
        )
    ]
