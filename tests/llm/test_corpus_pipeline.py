"""Test the pipeline on a small synthetic corpus with known dirty records."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfcast.llm.segmentations import decode_pieces
from shelfcast.sources.workspace import materialize, get_checkpoint_dir
from tests.llm.made_up import generate_language_text, collect_sorted

SYLLABLES = {"en": "the an ing er wh re st ou", "es": "ra co mi ta os la ñe ll"}
CORPUS_SCHEMA = "doc_id long, text string, lang string"


def generate_english_text(seed, n_words):
    return generate_language_text(seed, SYLLABLES["en"], n_words)


ITEM = generate_english_text(-1001, 20)
OTHER_ITEM = generate_english_text(-1002, 15)
PASSAGE = generate_english_text(-1003, 60)
CLEAN_DOCS = [
    (n, generate_language_text(n, SYLLABLES[lang], 80), lang)
    for n, lang in enumerate(["en", "es"] * 15)
]
CLEAN_DOCS += [
    (30, generate_english_text(30, 80), None),
    (31, generate_english_text(31, 100_000), "en"),
]
DIRTY_DOCS = [
    (100, None, "en"),
    (101, "", "en"),
    (102, "12 34", None),
    CLEAN_DOCS[0],
    (103, CLEAN_DOCS[0][1], "en"),
    (104, f"{CLEAN_DOCS[2][1]} too", "en"),
    (105, f"{generate_english_text(105, 80)} x\n{PASSAGE}", "en"),
    (106, PASSAGE, "en"),
    (107, f"{generate_english_text(107, 80)} {ITEM}", "en"),
    (108, f"{OTHER_ITEM} {generate_english_text(108, 400)}", "en"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (2, OTHER_ITEM)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    conflicting_cols = {
        name: lit("mine") for name in ("lang_pred", "kept_text", "key", "contaminated")
    }
    docs_df = spark.createDataFrame(CLEAN_DOCS + DIRTY_DOCS, CORPUS_SCHEMA).coalesce(2)
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long"), **conflicting_cols}
    )
    input_dtypes, remaining_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        remaining_ids.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id >= 100").collect())
        )
    assert remaining_ids == [
        [*range(103, 109)],
        [105, 106, 107, 108],
        [105, 107, 108],
        [105, 108],
    ]

    expected = {doc_id: text for doc_id, text, _ in CLEAN_DOCS}
    expected |= {
        105: f"{generate_english_text(105, 80)} x\n",
        108: generate_english_text(108, 400),
    }
    rows = docs_df.collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected.items())
    assert all(row[3:] == (len(row.text), *["mine"] * 4) for row in rows)
    decoded_df = decode_pieces(corpus_pipeline.encode_pieces(spark, docs_df, folder))
    assert sorted(decoded_df.select("doc_id", "text").collect()) == sorted(
        [*expected.items()] * 3
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, 4, 5, None]),
        ("near_duplicates", [0, 1, 2, 3, 4, 5, None]),
        ("substring_dedup", [0, 1, 2, 3, 3, 5, None]),
        ("decontamination", [0, 1, 2, 3, 3, 4, 4, 5, None]),
        ("sentencepiece", [0, 1, 2, 3, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, kept):
    texts = {
        0: None,
        1: "",
        2: " \n",
        3: "the end",
        4: generate_english_text(4, 40),
        None: generate_english_text(6, 40),
    }
    texts[5] = generate_english_text(5, 60_000)
    rows = [(n, texts[n], "en" if n else None) for n in [*texts, 3, 4]]
    conflicting_cols = dict.fromkeys(
        ["n_words", "result", "verdict", "rank"], lit("mine")
    )
    docs_df = (
        spark.createDataFrame(rows, CORPUS_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_cols)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    if name == "sentencepiece":
        result_df = decode_pieces(result_df.filter("rank = 1"))
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert [(row.doc_id, row.text) for row in collect_sorted(result_df)] == [
        (n, texts[n]) for n in kept
    ]


def test_retains_texts_when_ids_and_languages_are_null(spark, folder):
    rows = [
        (None, text, None)
        for text in ("Some words", "Some words", "Others", "12", None)
    ]
    spark.createDataFrame(rows, CORPUS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/documents.parquet"
    )
    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder).filter("rank = 1"))
    assert sorted(row.text for row in decoded_df.collect()) == ["Others", "Some words"]


def test_handles_empty_corpus_and_retains_only_last_checkpoint(spark, folder):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    spark.createDataFrame([], CORPUS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert "piece_ids" in result_df.columns and result_df.count() == 0
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
