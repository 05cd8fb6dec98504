"""Cleaning stages that apply an operator's results and preserve the input columns.

Stages expect ``text`` and ``lang`` columns, and update ``n_chars`` if present. All other columns
pass through unchanged, even if their names collide with an operator's output columns. Texts of
any length are processed in full, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.language_id import (
    LETTER,
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from shelfcast.llm.repeated_passages import remove_repeated_passages


def filter_by_language_score(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``.

    The model is trained on the documents' own labels. A null language does not cause a row to be
    dropped, but text that is null or has no letters does. If no row is labelled, only those texts
    are dropped. Duplicate rows are all kept or all dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER))
    predictions = identify_language(_alias_input_columns(docs), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    return _restore_input_columns(predictions.filter(is_confident), docs)


def deduplicate_passages(docs: DataFrame) -> DataFrame:
    """Remove all repeated passages and drop documents that have every word removed.

    Null and empty texts are kept. Duplicate rows count as repeats of each other, so all copies are
    dropped unless they are shorter than a passage.
    """
    deduplicated = remove_repeated_passages(_alias_input_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _with_cleaned_text(deduplicated, docs)


def remove_benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest.

    Null and empty texts count as clean and are kept. Duplicate rows are all kept or all dropped.
    """
    return _with_cleaned_text(
        decontaminate(_alias_input_columns(docs), items).filter("NOT contaminated"),
        docs,
    )


def _column_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name == "text" else f"given_{i}" for i, name in enumerate(docs.columns)
    ]


def _alias_input_columns(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_column_aliases(docs))


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_column_aliases(docs)).toDF(*docs.columns)


def _with_cleaned_text(result: DataFrame, docs: DataFrame) -> DataFrame:
    restored = _restore_input_columns(result.withColumn("text", col("kept_text")), docs)
    if "n_chars" not in docs.columns:
        return restored
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return restored.withColumn("n_chars", n_chars)
