"""Predefined corpus queries, each called as ``query(spark, data_dir)``.

``data_dir`` contains the documents, pages, benchmark, labels, conversations and embeddings tables,
each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    when,
)

from shelfcast.functions.arrays import literal_array
from shelfcast.llm.alignment import align_tokens, count_links, score_links
from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.deviations import add_deviation
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.language_id import identify_language, train_language_model
from shelfcast.llm.quality import score_quality, train_quality_model
from shelfcast.llm.repeated_passages import remove_repeated_passages
from shelfcast.llm.segmentations import sample_segmentations
from shelfcast.llm.simhash import add_components, add_simhash
from shelfcast.llm.site_templates import extract_main_text
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.whitening import is_valid_vector, whiten
from shelfcast.operators.rows import with_columns_no_pushdown
from shelfcast.sources.tables import TableReader
from shelfcast.sources.workspace import materialize

MIN_QUALITY_SCORE = 0.3

# Embeddings are quantized to integers before whitening, with step 1/64 and zero point 1,000,000.
QUANTIZATION_SCALE = 64
QUANTIZATION_ZERO_POINT = 1_000_000
N_COMPONENTS = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(TableReader(spark, data_dir).path(name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars", "n_template_subtrees"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and benchmark items each document matches, based on 13-gram overlap."""
    flagged_docs = decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 35-grams, and hash the rest."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_family",
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with a round-trip check."""
    return sample_segmentations(_read_documents(spark, data_dir))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and their distribution across its sentences."""
    return count_tokens(_read_documents(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds of labels from training."""
    held_out = _fold_id(5) == 0
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "compression_gain",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count (Jaccard 0.8, five-word shingles)."""
    return jaccard_join(_read_documents(spark, data_dir)).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (minimum id) at Hamming radius 3."""
    fingerprinted = materialize(
        add_simhash(_read_documents(spark, data_dir)).drop("text")
    )
    fingerprint = format_string("%016x", "simhash").alias("fingerprint")
    return add_components(fingerprinted).select(
        "doc_id", fingerprint, "component_id", "component_size"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each finite embedding, one row per component.

    ``deviation`` is the exact squared distance from the mean times n squared. If it overflows a
    long, as happens with tens of millions of rows, it is null and the value is stored in the
    decimal column ``large_deviation``. Embedding entries that overflow are clamped to long range.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    valid_df = embeddings.select("vec_id", "embedding").filter(
        is_valid_vector(col("embedding"))
    )
    quantized_df = with_columns_no_pushdown(
        valid_df, transform("embedding", _quantize).alias("x")
    ).drop("embedding")
    result = whiten(quantized_df, n_components=N_COMPONENTS, vector_col="x")
    model = result.model
    n = lit(result.model.n).cast("long")
    deviation_long = col("deviation").try_cast("long")
    vectors_df = add_deviation(result.rows, len(model.mean), vector_col="x").select(
        "vec_id",
        "whitened",
        deviation_long.alias("deviation"),
        when(deviation_long.isNull(), col("deviation")).alias("large_deviation"),
    )
    return vectors_df.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        literal_array(model.explained.tolist(), "double")[col("pos")].alias(
            "explained"
        ),
        lit(result.identity_error()).alias("identity_error"),
        "large_deviation",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score its links by corpus frequency."""
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    aligned_with_text = align_tokens(
        _read_documents(spark, data_dir), with_text=True, compact=True
    )
    aligned = materialize(
        aligned_with_text.withColumn("groups_sha256", digest).drop("groups")
    )
    return score_links(aligned, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _quantize(entry: Column) -> Column:
    scaled = floor(entry.cast("double") * QUANTIZATION_SCALE)
    return coalesce(try_add(scaled, lit(QUANTIZATION_ZERO_POINT)), scaled)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
