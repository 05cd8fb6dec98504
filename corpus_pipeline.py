"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
result is materialized to shared storage and read back as the next stage's ``docs``. Every stage
except the last preserves the input schema, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import stages
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.queries import read_corpus_table
from shelfcast.llm.segmentations import sample_segmentations
from shelfcast.session import build_session
from shelfcast.sources.workspace import materialize_step


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the learned languages."""
    return stages.filter_by_language_score(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word span and drop documents that are left empty."""
    return stages.deduplicate_passages(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return stages.remove_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations of each document."""
    return sample_segmentations(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The final stage is evaluated lazily."""
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(
    spark: SparkSession, sf_dir: str, chosen: Sequence[tuple[str, Callable]]
) -> DataFrame:
    """Run the stages in order, materializing upstream results to free their intermediates and inputs."""
    *upstream, (_, final_stage) = chosen
    if upstream:
        return final_stage(
            spark, materialize_step(spark, _run_stages, spark, sf_dir, upstream), sf_dir
        )
    return final_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the Parquet result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
