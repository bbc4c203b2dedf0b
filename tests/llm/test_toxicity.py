"""Tests for compression-based toxicity scoring. All insults are synthetic."""

import random

import numpy as np
import pytest

from tablewright.llm.calibration import LogisticCurve
from tablewright.llm.queries import toxicity_scores
from tablewright.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    get_query_plan,
    generate_text,
    read_pandas,
)

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["grumpwhistle", "fwazzock", "plonkhead", "zörkwit"]


def generate_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for insult in rng.choices(INSULTS, k=num_words // 25):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_documents_df(frame, texts):
    return frame(
        DOCUMENTS_SCHEMA, [(n, text, None, None) for n, text in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def labelled(frame):
    texts = [
        generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80)
        for n in range(400)
    ]
    # Near-duplicates of one toxic text must not make its harmless words score as toxic.
    near_duplicates = [
        f"{generate_toxic_text(0)} marmalade parsnip {n}" for n in range(20)
    ]
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(420)]
    return make_documents_df(frame, texts + near_duplicates), frame(
        LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(*labelled)


def test_held_out_documents_are_classified(spark, largest_sample_dir):
    result_df = toxicity_scores(spark, largest_sample_dir)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("ArrowEvalPython") == 1
    )
    scores = result_df.toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    holdout = scores[scores.held_out].merge(read_pandas(largest_sample_dir, "labels"))
    rejection_rates = holdout.groupby("toxic").predicted.mean()
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.02


def test_insults_are_detected_at_any_position(frame, model):
    toxic = [
        generate_toxic_text(1000),
        "FWAZZOCK, you Plonkhead!",
        f"{LONG_TEXT} {generate_toxic_text(1001, 200)}",
    ]
    clean = [generate_text(1000, 80), LONG_TEXT, "marmalade parsnip"]
    filtered_df = drop_toxic(make_documents_df(frame, toxic + clean), model)
    assert_rows_equal(filtered_df.select("text"), zip(clean))


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    docs_df, labels_df = labelled
    refit_model = fit_toxicity_model(docs_df.repartition(5), labels_df.repartition(3))
    assert (refit_model.dictionaries, refit_model.threshold) == (
        model.dictionaries,
        model.threshold,
    )
    assert fit_toxicity_model(docs_df, labels_df, examples_per_class=1) is None


def test_edge_case_documents_are_not_flagged(odd_docs, model):
    rows = collect_sorted_rows(score_toxicity(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score < 0.5 for _, score in rows
    )
    assert [score for doc_id, score in rows if doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes and filtered_df.count() == len(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (5, 1)], [(1, 1), (5, 1), (6, 0), (None, 0)]]
)
def test_no_documents_are_dropped_with_too_few_labels(frame, odd_docs, labels):
    model = fit_toxicity_model(odd_docs, frame(LABELS_SCHEMA, labels))
    assert_rows_equal(
        score_toxicity(odd_docs, model).select("score").distinct(), [(0.0,)]
    )
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_DOCUMENTS)


def test_logistic_calibration_recovers_true_weights():
    rng = np.random.default_rng(5)
    scores = rng.random(20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(3 - 8 * scores))
    assert LogisticCurve.fit(scores, labels).weights == pytest.approx([-3, 8], rel=0.05)


def test_handles_empty_input(frame, no_docs, model):
    assert fit_toxicity_model(no_docs, frame(LABELS_SCHEMA, [(1, 1), (2, 0)])) is None
    assert score_toxicity(no_docs, model).collect() == []
