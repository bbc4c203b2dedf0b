"""URL filtering with allow/block rules and a fallback classifier trained on rule-matched URLs.

Two variable-order character Markov models are trained, one on allowed and one on blocked URLs.
Each interpolates all context lengths with Witten-Bell smoothing, and backs off to a shorter context
when a longer one is rare. A URL's score is its per-character log-likelihood ratio. Rule-matched
URLs held out from training are used to calibrate the score into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    substring,
    var_pop,
    when,
)

from tablewright.llm.expressions import ascii_lower, null_to_empty, hash_uniform
from tablewright.operators.joins import join_group_aggregates
from tablewright.session import checkpoint

ALLOW = "allow"
BLOCK = "block"

MAX_CONTEXT = 4
MIN_CONTEXT_COUNT = 3
CALIBRATION_FRACTION = 0.2

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    block_threshold: float = 0.5,
    max_context: int = MAX_CONTEXT,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule, falling back to the character models.

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, ``rule`` (null if none
    matches), ``score``, ``block_probability`` and ``verdict``. An unmatched URL is blocked if its
    probability is at least ``block_threshold``. Block rules win ties between equal-length rules.

    A URL that is null or lacks ``://`` has an empty host and path. Null and empty URLs get no
    score and are allowed. All unmatched URLs are allowed if too few URLs match rules to calibrate
    both classes. Duplicate rows are each counted and get the same verdict. URLs are not truncated.
    """
    labelled = apply_url_rules(pages, rules).withColumn(
        "row", monotonically_increasing_id()
    )
    labelled = checkpoint(
        labelled.withColumn("held_back", hash_uniform("url") < CALIBRATION_FRACTION)
    )
    training_label = when(~col("held_back"), col("verdict")).alias("label")
    scores = score_urls(
        labelled.select("row", "url", training_label), max_context, min_context_count
    )
    scored = checkpoint(labelled.join(scores, "row", "left"))
    probability = _calibrate_score(col("score"), scored.where("held_back"))
    predicted_verdict = when(probability >= block_threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "score",
        probability.alias("block_probability"),
        coalesce("verdict", predicted_verdict).alias("verdict"),
    )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each URL and find its longest matching rule.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def score_urls(urls: DataFrame, max_context: int, min_context_count: int) -> DataFrame:
    """Return a ``score`` per ``row`` with a non-empty ``url``; positive scores favour blocking.

    The models are trained on all rows whose ``label`` is a verdict. An n-gram is a character plus
    its preceding context. Each distinct n-gram is scored once, and frequent ones are broadcast.
    """
    padded = concat(lit(_START * max_context), ascii_lower("url"), lit(_END))
    # The lookahead matches at every position, extracting overlapping n-grams in one pass.
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_context + 1}}}))."))
    ngrams = urls.where("url <> ''").select(
        "row", "label", explode(ngram_array).alias("gram")
    )
    label_counts = [
        count_if(col("label") == label).alias(label) for label in (ALLOW, BLOCK)
    ]
    counts = checkpoint(
        ngrams.groupBy("gram").agg(F.count("*").alias("uses"), *label_counts)
    )
    log_ratio = log(col(f"p_{BLOCK}") / col(f"p_{ALLOW}"))
    ngram_scores = _with_ngram_probabilities(
        counts, max_context, min_context_count
    ).select(
        # Decimal sums are order-independent, so identical URLs get exactly the same score.
        "gram",
        "uses",
        log_ratio.cast("decimal(18,9)").alias("ratio"),
    )
    scored = join_group_aggregates(
        ngrams.drop("label"), checkpoint(ngram_scores), ["gram"], "uses"
    )
    return scored.groupBy("row").agg(
        (F.sum("ratio").cast("double") / F.count("*")).alias("score")
    )


def _with_ngram_probabilities(
    counts: DataFrame, context_length: int, min_context_count: int
) -> DataFrame:
    """Add each model's probability of an n-gram's last character as ``p_allow`` and ``p_block``.

    Skew is bounded: no window partition or join key has more rows than the alphabet size.
    """
    labels = (ALLOW, BLOCK)
    if context_length == 0:
        ngrams = counts.withColumns(
            {f"p_{label}": lit(_UNSEEN_CHARACTER_PROBABILITY) for label in labels}
        )
    else:
        ngrams = counts.withColumn("tail", substring("gram", 2, context_length))
        suffix_counts = ngrams.groupBy(col("tail").alias("gram")).agg(
            *(F.sum(label).alias(label) for label in labels)
        )
        lower_order = _with_ngram_probabilities(
            suffix_counts, context_length - 1, min_context_count
        )
        ngrams = ngrams.join(
            lower_order.drop(*labels).withColumnRenamed("gram", "tail"), "tail"
        )
    by_context = Window.partitionBy(substring("gram", 1, context_length))

    def smoothed_probability(label: str) -> Column:
        count, backoff = col(label), col(f"p_{label}")
        total = F.sum(count).over(by_context)
        num_distinct = count_if(count > 0).over(by_context)
        has_support = total >= max(min_context_count, 1)
        return when(
            has_support, (count + num_distinct * backoff) / (total + num_distinct)
        ).otherwise(backoff)

    return ngrams.withColumns(
        {f"p_{label}": smoothed_probability(label) for label in labels}
    ).drop("tail")


def _calibrate_score(score: Column, examples: DataFrame) -> Column:
    """Convert a score to a block probability, assuming Gaussian classes with a shared variance.

    Returns null if either class is missing from the examples, or if the mean blocked score doesn't
    exceed the mean allowed score.
    """
    moments = (
        examples.dropna(subset=["verdict", "score"])
        .groupBy("verdict")
        .agg(
            F.count("*").alias("n"),
            avg("score").alias("mean"),
            var_pop("score").alias("variance"),
        )
    )
    stats_by_verdict = {row.verdict: row for row in moments.collect()}
    allowed = stats_by_verdict.get(ALLOW)
    blocked = stats_by_verdict.get(BLOCK)
    if allowed is None or blocked is None or blocked.mean <= allowed.mean:
        return lit(None).cast("double")
    pooled_variance = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    slope = (blocked.mean - allowed.mean) / max(pooled_variance, _MIN_VARIANCE)
    midpoint = (blocked.mean + allowed.mean) / 2
    log_odds = slope * (score - midpoint) + math.log(blocked.n / allowed.n)
    return 1 / (1 + exp(-log_odds))
