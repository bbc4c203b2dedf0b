"""Quality classifier using kernel ridge regression on document statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to a small system of normal equations summed across partitions. All labelled rows are used
for training, and their leave-one-out predictions are used for calibration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    split,
    sqrt,
    stddev_pop,
)

from tablewright.llm.batches import sum_over_partitions
from tablewright.llm.calibration import IsotonicCurve, deduplicate_labels
from tablewright.llm.expressions import SYMBOL_PATTERN, null_to_empty, extract_words
from tablewright.session import checkpoint

NUM_FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 0.1

_DEFAULT_SCORE = 0.5
_MIN_STDDEV = 0.01
_CALIBRATION_BINS = 1000
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scales: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``count`` features in cosine/sine pairs, given the per-axis length ``scales``."""
        samples = np.random.default_rng(seed).standard_normal((len(centre), count // 2))
        return cls(centre, samples / scales[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (points - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. It has no intercept, so out-of-distribution texts tend to score low."""

    features: FourierFeatures
    weights: np.ndarray
    calibrate: IsotonicCurve

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for the output of :func:`compute_document_statistics`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw_scores = self.features(batch["statistics"]) @ self.weights
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": self.calibrate(raw_scores)}
                )

        scored = doc_stats.mapInArrow(score_batches, "doc_id bigint, score double")
        # Round to hide floating-point differences caused by the order of summing partitions.
        return scored.withColumn("score", F.round("score", 6))


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Fit a model on the documents that have ``labels`` (doc_id, label), then score all documents.

    Returns one row per input row with ``doc_id`` and ``score``, the probability of label 1. The
    score depends only on the text, which is read once and in full. ``options`` are passed to
    :func:`fit_quality_model`.

    Null texts are scored as empty strings. Null and conflicting labels are ignored. If there are
    no labels, every score is 0.5.
    """
    doc_stats = checkpoint(compute_document_statistics(docs))
    model = fit_quality_model(
        doc_stats.join(deduplicate_labels(labels), "doc_id"), **options
    )
    if model is None:
        return doc_stats.select("doc_id", lit(_DEFAULT_SCORE).alias("score"))
    return model.score(doc_stats)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array of text length, diversity and composition."""
    tokenized = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).withColumns(
        {
            "words": extract_words("text"),
            "lines": split("text", "\n"),
            "chars": length("text"),
        }
    )
    return tokenized.select("doc_id", array(*_statistic_columns()).alias("statistics"))


def fit_quality_model(
    examples: DataFrame,
    feature_count: int = NUM_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model on the ``statistics`` and ``label`` columns, or return None for empty input.

    ``bandwidth`` is the kernel's length scale, in standard deviations of each statistic.
    """
    examples = checkpoint(examples.select("statistics", "label"))
    stat_cols = [col("statistics")[k] for k in range(len(_statistic_columns()))]
    num_examples, means, stddevs = examples.agg(
        F.count("*"), array(*map(avg, stat_cols)), array(*map(stddev_pop, stat_cols))
    ).first()
    if not num_examples:
        return None
    examples = examples.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    scales = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    features = FourierFeatures.draw(np.array(means), scales, feature_count, seed)

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = features(batch["statistics"])
        return np.column_stack(
            [design.T @ design, design.T @ batch["label"].to_numpy()]
        )

    equations = sum_over_partitions(
        examples, compute_normal_equations, (len(features), len(features) + 1)
    )
    inverse = _invert_matrix(equations[:, :-1] + ridge * np.eye(len(features)))
    weights = inverse @ equations[:, -1]

    def bin_leave_one_out_scores(batch: pa.RecordBatch) -> np.ndarray:
        design = features(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = ((design @ weights - leverage * labels) / (1 - leverage)).clip(0, 1)
        bins = (scores * (_CALIBRATION_BINS - 1)).round().astype(int)
        bin_weights = (None, scores, labels)
        return np.column_stack(
            [np.bincount(bins, w, _CALIBRATION_BINS) for w in bin_weights]
        )

    bin_totals = sum_over_partitions(
        examples, bin_leave_one_out_scores, (_CALIBRATION_BINS, 3)
    )
    return QualityModel(features, weights, IsotonicCurve.fit(bin_totals))


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using Gauss-Jordan elimination.

    Avoids ``np.linalg.inv``, which can deadlock in OpenBLAS's threads after the process forks, as
    it does when starting Spark.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for pivot in range(len(matrix)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= augmented[:, [pivot]] * pivot_row
        augmented[pivot] = pivot_row
    return augmented[:, len(matrix) :]


def _statistic_columns() -> list[Column]:
    num_words = size("words")
    num_lines = size("lines")
    num_chars = col("chars")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def sqrt_char_fraction(pattern: str) -> Column:
        # These fractions are small in prose, so take the square root to spread them out.
        return sqrt(safe_divide(regexp_count("text", lit(pattern)), num_chars))

    return [
        log1p(num_words),
        1 / sqrt(num_words + 1),
        log1p(safe_divide(num_chars, num_words)),
        log1p(safe_divide(num_words, num_lines)),
        safe_divide(size(array_distinct("words")), num_words),
        safe_divide(size(array_distinct("lines")), num_lines),
        sqrt(safe_divide(regexp_count("text", lit(f"{SYMBOL_PATTERN}+")), num_words)),
        sqrt_char_fraction(r"\p{Lu}"),
        sqrt_char_fraction(r"\p{N}"),
        sqrt_char_fraction("[.,;:!?]"),
    ]
