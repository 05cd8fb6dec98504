"""A compression-based text quality classifier that uses two zstandard dictionaries.

One dictionary is trained on good text and one on bad text. A text that compresses better with the
good dictionary is more likely to be good, so the bytes saved per input byte are calibrated into a
probability. Repetitive text gains little from either dictionary, so the calibration also uses the
compression ratio as a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from shelfcast.llm.batches import (
    add_kernel_columns,
    join_lookup_table,
    column,
    group_bounds,
    map_chunks,
    map_groups,
    broadcast_model,
)
from shelfcast.llm.fitting import PlattCalibrator, sample_per_label
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.workspace import materialize

GOOD, BAD = 1, 0

# Compress in blocks, because back-references within a long text soon outweigh the dictionary.
BLOCK_BYTES = 1024
LEVEL = 3
N_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the calibrator that maps compression features to a probability."""

    good: bytes
    bad: bytes
    calibration: PlattCalibrator = PlattCalibrator((0.0, 0.0))

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's compression gain (bad ratio minus good) and best ratio, capped at 1."""
        compressors = [
            zstandard.ZstdCompressor(
                LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
            )
            for dictionary in (self.good, self.bad)
        ]
        ratios = np.zeros((len(texts), 2))
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            if text:
                blocks = _blocks(text)
                ratios[row] = [
                    sum(map(len, map(cctx.compress, blocks))) for cctx in compressors
                ]
                ratios[row] /= len(text)
        return ratios[:, 1] - ratios[:, 0], ratios.min(axis=1).clip(max=1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 2000,
    dictionary_bytes: int = 110 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a quality model on up to ``sample_size`` documents per label (1 is good, 0 is bad).

    ``sample_size`` is the only limit on training data: each dictionary is trained in a single task
    on all blocks of its label's texts. Calibration uses out-of-fold features, weighted to restore
    each label's share of all rows. Rows with a null or unknown label, or with null or empty text,
    are ignored. If either label has fewer than two texts, calibration is skipped and every score
    is 0.5.
    """
    key = column(id_col).alias("key")
    valid_labels = labels.select(key, column(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(F.col("label").isin(GOOD, BAD))
    # Sample ids first so the join stays a broadcast join, however many documents are labelled.
    sampled_ids, label_counts = sample_per_label(valid_labels, sample_size, "key")
    texts = docs.select(key, column(text_col).alias("text")).filter("text != ''")
    labelled = (
        join_lookup_table(texts, F.col("key"), sampled_ids, "inner")
        .select("label", "text")
        .distinct()
    )
    sample, _ = sample_per_label(materialize(labelled), sample_size)

    *fold_models, full_model = _build_models(sample, dictionary_bytes)
    if sample.filter("position = 2").count() < 2:
        return full_model
    labels, *features = _compute_out_of_fold_features(sample, fold_models)
    weights = np.array(
        [label_counts[label] / np.sum(labels == label) for label in labels]
    )
    return replace(
        full_model, calibration=PlattCalibrator.fit(features, labels == GOOD, weights)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``compression_gain``, ``compression_ratio`` and ``quality_score`` columns.

    The score is the probability that the text is good. Null or empty text gets a gain and ratio of
    0 and the corresponding score. Identical texts get identical scores, and long texts are never
    truncated. Existing columns with these names are overwritten. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> list:
        features = model.measure(texts)
        return [*features, model.calibration(*features)]

    schema = "compression_gain double, compression_ratio double, quality_score double"
    return add_kernel_columns(
        repartition_for_parallelism(docs), [column(text_col)], score_batch, schema
    )


def _build_models(sample: DataFrame, size: int) -> list[QualityModel]:
    """Train one model per held-out fold, followed by one on the full sample."""

    def train_dictionaries(*columns: pa.Array) -> Iterator[list]:
        model_ids, labels, positions = (col.to_numpy() for col in columns[:-1])
        texts = columns[-1].cast(pa.binary())
        for start, end in pairwise(group_bounds(model_ids, labels)):
            rows = start + positions[start:end].argsort()
            blocks = [block for row in rows for block in _blocks(texts[row].as_py())]
            yield [[model_ids[start]], [labels[start]], [_dictionary(blocks, size)]]

    model_ids = range(N_FOLDS + 1)
    model_id_col = explode(lit(list(model_ids))).alias("model")
    exploded_df = sample.select(model_id_col, "label", "position", "text")
    trained_df = map_groups(
        exploded_df.filter(F.col("position") % N_FOLDS != F.col("model")),
        ["model", "label"],
        train_dictionaries,
        "model int, label int, dictionary binary",
        2 * len(model_ids),
    )
    dictionaries = {
        (model_id, label): bytes(dictionary)
        for model_id, label, dictionary in trained_df.collect()
    }
    return [
        QualityModel(dictionaries.get((i, GOOD), b""), dictionaries.get((i, BAD), b""))
        for i in model_ids
    ]


def _compute_out_of_fold_features(
    sample: DataFrame, models: list[QualityModel]
) -> np.ndarray:
    """Return labels, gains and ratios, measuring each text with the model that held out its fold."""
    broadcast_models = broadcast_model(sample, models)

    def compute_features(labels: pa.Array, folds: pa.Array, texts: pa.Array) -> list:
        features = np.zeros((2, len(texts)))
        for fold, model in enumerate(broadcast_models.value):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            features[:, rows] = model.measure(texts.take(rows))
        return [labels, *features]

    folds_df = sample.select(
        "label", (F.col("position") % N_FOLDS).alias("fold"), "text"
    )
    rows = map_chunks(
        folds_df, compute_features, "label int, gain double, ratio double"
    ).collect()
    return np.array(sorted(rows)).T


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        # Train on all blocks; by default, zstandard holds out the last quarter for testing.
        trained = zstandard.train_dictionary(
            size, blocks, k=200, d=6, split_point=1, level=LEVEL
        )
        return trained.as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so use the deduplicated blocks as a raw dictionary.
        return b"".join(dict.fromkeys(blocks))
