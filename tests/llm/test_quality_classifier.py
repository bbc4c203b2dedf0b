"""Tests for the quality classifier and its calibration."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm.calibration import IsotonicCurve, deduplicate_labels
from tablewright.llm.quality_classifier import (
    RIDGE,
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tablewright.llm.queries import quality_scores
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_pandas

LABELS_SCHEMA = "doc_id bigint, label int"


def test_classifies_held_out_documents(spark, largest_sample_dir):
    scores = quality_scores(spark, largest_sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(read_pandas(largest_sample_dir, "labels"))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.95


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(np.zeros(3), scales, 20_000, seed=0)(
        pa.array(points.tolist())
    )
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.03


def test_distributed_fit_matches_closed_form_ridge_solution(spark, odd_docs):
    num_statistics = len(compute_document_statistics(odd_docs).first().statistics)
    random_exprs = ", ".join(f"randn({seed})" for seed in range(num_statistics))
    examples = spark.range(25_000, numPartitions=6).selectExpr(
        f"array({random_exprs}) AS statistics"
    )
    examples = examples.selectExpr("*", "int(abs(statistics[0]) < 1) AS label")
    model = fit_quality_model(examples, feature_count=64)
    table = examples.toArrow()
    design_matrix = model.features(table["statistics"].combine_chunks())
    labels = table["label"].to_numpy()
    expected_weights = np.linalg.solve(
        design_matrix.T @ design_matrix + RIDGE * np.eye(64), design_matrix.T @ labels
    )
    assert np.allclose(model.weights, expected_weights)
    assert model.calibrate(design_matrix @ expected_weights).mean() == pytest.approx(
        labels.mean(), abs=0.01
    )


def test_isotonic_fit_pools_adjacent_violators():
    bins = np.array([[4, 0.4, 1], [0, 0, 0], [2, 0.6, 2], [6, 3.0, 2], [1, 0.9, 1]])
    assert list(IsotonicCurve.fit(bins)(np.array([-1, 0.1, 0.45, 2]))) == [
        0.25,
        0.25,
        0.5,
        1,
    ]


def test_drops_duplicate_conflicting_and_invalid_labels(frame):
    labels = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (5, 7),
    ]
    assert_rows_equal(
        deduplicate_labels(frame(LABELS_SCHEMA, labels)), [(1, 1), (4, 0)]
    )


def test_handles_edge_case_documents(frame, odd_docs):
    labels = frame(
        LABELS_SCHEMA,
        [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (None, 1), (7, None)],
    )
    rows = collect_sorted_rows(score_quality(odd_docs, labels))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    scores = dict(rows)
    assert scores[1] == scores[2] < scores[5]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(8, 1)], 1.0), ([(5, 0)], 0.0)]
)
def test_returns_constant_score_with_too_few_labels(frame, odd_docs, labels, score):
    scores = score_quality(odd_docs, frame(LABELS_SCHEMA, labels))
    assert_rows_equal(scores.select("score"), [(score,)] * len(EDGE_CASE_DOCUMENTS))


def test_handles_empty_input(frame, no_docs):
    assert score_quality(no_docs, frame(LABELS_SCHEMA, [(1, 1)])).collect() == []
