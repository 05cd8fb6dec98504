"""Test the compression-based quality classifier on held-out texts. The spam is synthetic."""

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from shelfcast.llm import quality, queries
from shelfcast.llm.fitting import PlattCalibrator
from shelfcast.llm.quality import score_quality, train_quality_model
from tests.comparison import assert_tables_equal
from tests.llm.made_up import (
    write_input_table,
    generate_language_text,
    documents,
    collect_sorted,
)

GOOD = "the an ing er tion re st ou"
BAD = "BUY $$$ NOW !!! 4U FREE"


def train(spark, rows):
    """Train on (text, quality) rows, duplicating the first with the same ID and with a null ID."""
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    rows_with_ids += [(n, *row) for n in (0, None) for row in rows[:1]]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, quality int"
    ).coalesce(1)
    return train_quality_model(df.drop("quality"), df.drop("text"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_language_text(n, GOOD, 200), 1) for n in range(90)]
    rows += [(generate_language_text(n, BAD, 200), 0) for n in range(30)]
    rows += [(None, 1), ("", 0), ("text", None), ("text", 5), *rows[:3]]
    return train(spark, rows)


def test_classifies_unseen_texts(spark, model):
    texts = [
        generate_language_text(n, syllables, 100)
        for syllables in (GOOD, BAD)
        for n in range(200, 220)
    ]
    scores = [
        row.quality_score
        for row in collect_sorted(score_quality(documents(spark, texts), model))
    ]
    assert min(scores[:20]) > 0.8 and max(scores[20:]) < 0.2


def test_scores_match_reference_blockwise_compression(spark, model):
    def compressed_size(data, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False)
        return sum(
            len(compressor.compress(data[n : n + 1024]))
            for n in range(0, len(data), 1024)
        )

    texts = [
        f"é {generate_language_text(n, GOOD, 90 * n)} {generate_language_text(n, BAD, 400)}"
        for n in range(12)
    ]
    for text, row in zip(
        texts, collect_sorted(score_quality(documents(spark, texts), model))
    ):
        good_ratio, bad_ratio = (
            compressed_size(text.encode(), dictionary) / (len(text) + 1)
            for dictionary in (model.good, model.bad)
        )
        logit = np.dot(
            model.calibration.slopes,
            [bad_ratio - good_ratio, min(good_ratio, bad_ratio)],
        )
        expected = 1 / (1 + np.exp(-logit - model.calibration.intercept))
        assert (row.compression_gain, row.quality_score) == pytest.approx(
            (bad_ratio - good_ratio, expected)
        )


def test_training_uses_every_block_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "_dictionary", lambda blocks, _: b"".join(blocks))
    good_text = generate_language_text(1, GOOD, 100_000)
    bad_text = generate_language_text(1, BAD, 50_000)
    trained_model = train(spark, [(good_text, 1), (bad_text, 0)])
    assert (trained_model.good, trained_model.bad) == (
        good_text.encode(),
        bad_text.encode(),
    )


def test_dictionary_includes_content_from_end_of_sample():
    blocks = quality._blocks(
        f"{generate_language_text(1, GOOD, 90_000)} {generate_language_text(1, BAD, 10_000)}".encode()
    )
    assert b"FREE" in quality._dictionary(blocks, 20_000)


def test_scoring_handles_edge_cases(spark, model):
    long_text = f"{generate_language_text(1, GOOD, 5_000)} {generate_language_text(1, BAD, 200_000)}"
    docs = documents(spark, [None, "", "é", "é", long_text]).withColumn(
        "quality_score", lit("old")
    )
    rows = collect_sorted(score_quality(docs, model))
    assert rows[0][2:] == rows[1][2:] and rows[0].compression_gain == 0
    assert rows[2][2:] == rows[3][2:]
    assert (
        all(0 <= row.quality_score <= 1 for row in rows) and rows[4].quality_score < 0.2
    )


@pytest.mark.parametrize("rows", [[], [("a", 1)], [("a", 1), ("b", 0)]])
def test_score_defaults_to_one_half_with_too_few_labels(spark, rows):
    untrained_model = train(spark, rows)
    assert (
        score_quality(documents(spark, ["text"]), untrained_model).first().quality_score
        == 0.5
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(documents(spark, []), model).count() == 0


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    scores = [rng.normal(size=20_000), rng.normal(2, 3, size=20_000)]
    fitted = PlattCalibrator.fit(
        scores, rng.random(20_000) < PlattCalibrator((3, 0.5), -1)(*scores)
    )
    assert (*fitted.slopes, fitted.intercept) == pytest.approx((3, 0.5, -1), abs=0.1)


def test_predicts_held_out_corpus_labels(spark, medium):
    labels = queries.read_corpus_table(spark, medium.folder, "labels")
    scores_pdf = (
        queries.quality_scores(spark, medium.folder).join(labels, "doc_id").toPandas()
    )
    held_out = scores_pdf[scores_pdf.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.8
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    docs = queries.read_corpus_table(spark, small.folder, "documents")
    labels = queries.read_corpus_table(spark, small.folder, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    label = col("quality")
    write_input_table(
        labels.withColumn("quality", F.abs(is_held_out.cast("int") - label)),
        tmp_path,
        "labels",
    )
    actual_df = queries.quality_scores(
        spark, write_input_table(docs, tmp_path, "documents")
    )
    assert_tables_equal(actual_df, queries.quality_scores(spark, small.folder))
