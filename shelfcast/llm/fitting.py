"""Shared training utilities for the lightweight classifiers: sampling and score calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.operators.ranking import top_k
from shelfcast.sources.workspace import materialize

MAX_LABELS = 1000

# A small L2 penalty on the standardised coefficients keeps them finite when scores are separable.
RIDGE_PENALTY = 0.05


def sample_per_label(
    labelled_df: DataFrame,
    size: int,
    value_col: str = "text",
    max_labels: int = MAX_LABELS,
) -> tuple[DataFrame, dict]:
    """Return a sample of up to ``size`` distinct values per label, and each label's row count.

    ``labelled_df`` has the columns ``label`` and ``value_col``. Values are sampled by hash and
    ranked in a 1-based ``position`` column, so the result is independent of partitioning and a
    heavily duplicated value cannot dominate the sample. Only about twice the sample size is
    shuffled. Raises ``ValueError`` if there are more than ``max_labels`` labels; labels are never
    silently dropped.
    """
    uniform_hash = shiftrightunsigned(xxhash64(value_col), 11) / float(1 << 53)
    label_stats = (
        labelled_df.groupBy("label")
        .agg(
            count("*").alias("n_rows"),
            approx_count_distinct(uniform_hash).alias("n_values"),
        )
        .take(max_labels + 1)
    )
    if len(label_stats) > max_labels:
        raise ValueError(
            f"there are more than max_labels={max_labels} different labels"
        )
    rate = lit(0.0)
    if label_stats:
        rates = (
            lit(value)
            for row in label_stats
            for value in (row.label, 2 * size / row.n_values)
        )
        rate = create_map(*rates)[col("label")]
    oversampled_df = labelled_df.filter(uniform_hash < rate).distinct()
    sample_df = materialize(
        top_k(oversampled_df, ["label"], [uniform_hash, value_col], size)
    )
    return sample_df, {row.label: row.n_rows for row in label_stats}


@dataclass(frozen=True)
class PlattCalibrator:
    """Maps one or more raw scores to the probability of the positive class (Platt, 1999)."""

    slopes: tuple[float, ...]
    intercept: float = 0.0

    def __call__(self, *scores: np.ndarray) -> np.ndarray:
        terms = (
            slope * score for slope, score in zip(self.slopes, scores, strict=True)
        )
        return _logistic(sum(terms) + self.intercept)

    @classmethod
    def fit(
        cls,
        scores: Sequence[np.ndarray],
        is_positive: np.ndarray,
        weights: np.ndarray | float = 1.0,
    ) -> PlattCalibrator:
        """Fit a logistic regression with Newton's method. Empty input gives a constant 0.5."""
        if not len(is_positive):
            return cls((0.0,) * len(scores))
        weights = weights / np.mean(weights)
        raw = np.column_stack(scores).astype(np.float64)
        means = raw.mean(axis=0)
        scales = np.where(np.ptp(raw, axis=0) > 0, raw.std(axis=0), 1)
        inputs = np.column_stack([(raw - means) / scales, np.ones(len(raw))])

        def loss(coefficients: np.ndarray) -> float:
            logits = inputs @ coefficients
            log_loss = np.sum(
                weights * (np.logaddexp(0, logits) - is_positive * logits)
            )
            return log_loss + RIDGE_PENALTY / 2 * coefficients @ coefficients

        params = np.zeros(inputs.shape[1])
        for _ in range(100):
            predicted = _logistic(inputs @ params)
            gradient = (
                inputs.T @ (weights * (predicted - is_positive))
                + RIDGE_PENALTY * params
            )
            hessian = inputs.T * (weights * predicted * (1 - predicted)) @ inputs
            step = np.linalg.solve(
                hessian + RIDGE_PENALTY * np.eye(len(params)), gradient
            )
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-9:
                break
        slopes = params[:-1] / scales
        return cls(tuple(slopes.tolist()), float(params[-1] - slopes @ means))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
