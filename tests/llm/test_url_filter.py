"""Tests for URL filter rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tablewright.llm.duckdb_sql import URL_RULE_MATCHES
from tablewright.llm.queries import URL_RULES, url_verdicts
from tablewright.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, score_urls
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string"


def extract_char_ngrams(url, order):
    padded = "\x02" * order + url.lower() + "\x03"
    return [padded[i : i + order + 1] for i in range(len(url) + 1)]


def fit_witten_bell(urls, order, min_count):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_char_ngrams(url, order)):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if ngram[1:] else 1 / 256
        counts = counts_by_context[ngram[:-1]]
        if counts.total() < min_count:
            return backoff_prob
        return (counts[ngram[-1]] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return probability


def test_rule_verdicts_match_sql(spark, larger_sample_dir):
    verdicts_df = url_verdicts(spark, larger_sample_dir)
    matched_df = verdicts_df.where("rule IS NOT NULL").drop(
        "score", "block_probability"
    )
    assert_matches_corpus_sql(matched_df, URL_RULE_MATCHES, larger_sample_dir, "pages")
    assert_rows_equal(
        verdicts_df.where("rule IS NULL").select("verdict").distinct(),
        [(ALLOW,), (BLOCK,)],
    )


def test_handles_edge_case_urls(frame):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.org/es/", "", "", None),
        ("http://ORG", "org", "", None),
        ("http://ORG/?/es/", "org", "/", "org/"),
        ("http://notorg/", "notorg", "/", None),
        (
            "x://É.Example.org/es/A#://b.com/de/",
            "É.example.org",
            "/es/A",
            "example.org/es/",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("://example.org/en/1\n😀", "example.org", "/en/1\n😀", "example.org/en/1"),
        (
            "http://a.com/de/" + "x" * 100_000,
            "a.com",
            "/de/" + "x" * 100_000,
            "com/de/",
        ),
    ] * 2
    pages_df = with_clashing_columns(
        frame(PAGES_SCHEMA, [(None, url) for url, *_ in cases])
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    expected = [(*case, verdict_by_rule.get(case[-1], ALLOW)) for case in cases]
    verdicts_df = filter_urls(pages_df, URL_RULES)
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_scores_match_reference_implementation(frame):
    rng = random.Random(3)
    urls = ["".join(rng.choices("abC/é😀\n", k=rng.randint(1, 12))) for _ in range(200)]
    labels = rng.choices([ALLOW, BLOCK, None], k=len(urls))
    allow_model, block_model = (
        fit_witten_bell(
            [url for url, url_label in zip(urls, labels) if url_label == label], 3, 2
        )
        for label in (ALLOW, BLOCK)
    )
    expected = [
        sum(
            math.log(block_model(ngram) / allow_model(ngram))
            for ngram in extract_char_ngrams(url, 3)
        )
        / (len(url) + 1)
        for url in urls
    ]
    urls_df = frame(
        "row bigint, url string, label string", zip(range(len(urls)), urls, labels)
    )
    scores = [score for _, score in collect_sorted_rows(score_urls(urls_df, 3, 2))]
    assert scores == pytest.approx(expected, abs=1e-8)


def test_unmatched_urls_get_verdict_of_similar_rule_matched_urls(frame):
    words_by_topic = {
        "good": "news science report city",
        "spam": "casino pills free bonus",
    }
    topic_by_url = {
        f"https://{host}.example/{generate_text(n, 3, words).replace(' ', '-')}": topic
        for topic, words in words_by_topic.items()
        for n, host in enumerate([topic] * 150 + ["other"] * 50)
    }
    rules = [UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "spam.example")]
    verdicts_df = filter_urls(frame(PAGES_SCHEMA, enumerate(topic_by_url)), rules)
    expected = [
        (url, BLOCK if topic == "spam" else ALLOW)
        for url, topic in topic_by_url.items()
    ]
    assert_rows_equal(verdicts_df.select("url", "verdict"), expected)


def test_handles_empty_pages_and_rules(frame):
    assert filter_urls(frame(PAGES_SCHEMA, []), []).collect() == []
