"""Label preparation and probability calibration for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_NEWTON_STEPS = 25
_NEWTON_RIDGE = 1e-6


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    label = col("label").cast("int")
    return (
        labels_df.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("least"), F.max(label).alias("label"))
        .where("least = label")
        .drop("least")
    )


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise-linear calibration curve, constant outside the fitted range."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, bins: np.ndarray) -> IsotonicCurve:
        """Fit by pool adjacent violators (PAVA) on ascending (count, score sum, label sum) bins."""
        pools: list[np.ndarray] = []
        for pool in bins[bins[:, 0] > 0]:
            while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
                pool = pool + pools.pop()
            pools.append(pool)
        counts, score_sums, label_sums = np.transpose(pools)
        return cls(score_sums / counts, label_sums / counts)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


@dataclass(frozen=True)
class LogisticCurve:
    """A logistic calibration curve and its log loss on the training data."""

    weights: np.ndarray
    loss: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> LogisticCurve:
        """Fit by Platt scaling. Label smoothing keeps the weights finite for separable classes."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        design = np.column_stack([np.ones(len(scores)), scores])
        weights = np.zeros(design.shape[1])
        ridge = _NEWTON_RIDGE * np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge
            weights += np.linalg.solve(
                hessian, design.T @ (targets - probs) - ridge @ weights
            )
        logits = design @ weights
        return cls(weights, float(np.mean(np.logaddexp(0, logits) - targets * logits)))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[0] + self.weights[1] * scores)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
