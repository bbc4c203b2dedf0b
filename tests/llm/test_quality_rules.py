"""Tests for document-level and host-level quality rules."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import upper

from tablewright.llm.duckdb_sql import QUALITY_VERDICTS
from tablewright.llm.quality_rules import apply_quality_rules, fit_beta_prior
from tablewright.llm.queries import quality_verdicts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_corpus_sql,
    generate_text,
    read_pandas,
    write_documents,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_host_documents(frame, counts_by_host):
    """Build a DataFrame with the given (valid, too short) document counts for each host."""
    texts = [
        (generate_text(n, 40) if n < num_valid else "short", host)
        for host, (num_valid, num_short) in counts_by_host.items()
        for n in range(num_valid + num_short)
    ]
    return frame(
        DOCUMENTS_SCHEMA,
        [(n, text, None, host) for n, (text, host) in enumerate(texts)],
    )


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = quality_verdicts(spark, data_dir)
    assert_matches_corpus_sql(result, QUALITY_VERDICTS, data_dir, "documents")


def test_overlapping_repeats_match_sql(spark, frame, tmp_path):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\n", "b\n\n", " #\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(n, text, None, f"s{len(text) // 20}") for n, text in enumerate(texts)]
    data_dir = write_documents(frame(DOCUMENTS_SCHEMA, rows), tmp_path)
    result = quality_verdicts(spark, data_dir)
    assert_matches_corpus_sql(result, QUALITY_VERDICTS, data_dir, "documents")


def test_metrics_match_hand_computed_values(frame):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e X a b\nc d e": (11, 11, 0, 0, 10),
        "é😀\u00a0<b>\n \n \né😀\u00a0<b>\né😀\u00a0<b> ": (3, 18, 6, 1, 0),
    }
    docs = frame(
        DOCUMENTS_SCHEMA, [(n, text, None, None) for n, text in enumerate(cases)]
    )
    expected = [(n, *counts) for n, counts in enumerate(cases.values())]
    assert_rows_equal(
        apply_quality_rules(docs).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_drops_valid_documents_from_low_quality_hosts_but_not_small_hosts(frame):
    counts_by_host = {f"host{n}": (45 + n % 3, 4) for n in range(30)}
    docs = make_host_documents(
        frame, {**counts_by_host, "spam": (10, 50), "tiny": (1, 2), None: (5, 50)}
    )
    valid_df = apply_quality_rules(docs, host=upper("source")).where("NOT rule_failed")
    assert_rows_equal(
        valid_df.where("NOT kept").groupBy("host").count(), [("SPAM", 10)]
    )
    assert 0.1 < valid_df.where("host = 'TINY'").first().host_failure_rate < 0.5


def test_single_host_is_never_rejected(frame):
    assert (
        apply_quality_rules(make_host_documents(frame, {"only": (2, 20)}))
        .where("kept")
        .count()
        == 2
    )


def test_fit_recovers_beta_prior_parameters(frame):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 80, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = fit_beta_prior(
        frame("documents bigint, failures bigint", zip(sizes, failures))
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_keeps_high_quality_and_drops_low_quality_documents(spark, larger_sample_dir):
    verdicts = (
        quality_verdicts(spark, larger_sample_dir).where("NOT base_failed").toPandas()
    )
    retention_rates = (
        verdicts.merge(read_pandas(larger_sample_dir, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.5


def test_handles_empty_input(no_docs):
    assert apply_quality_rules(no_docs).collect() == []
