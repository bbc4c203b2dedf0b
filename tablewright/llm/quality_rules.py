"""Rule-based quality filters at the document and host level.

If most of a host's documents fail, its remaining documents are rejected too. Failure rates are
noisy for small hosts, so each rate is shrunk towards a beta prior fitted across all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tablewright.llm.expressions import (
    let,
    null_to_empty,
    word_shingles,
    symbol_count,
    extract_words,
)
from tablewright.operators.joins import join_group_aggregates
from tablewright.session import checkpoint

# Bounds on the prior's effective sample size, in documents.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. Percentages are of the word count, or line count for duplicate lines."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 30
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, defined by its mean and effective sample size in documents."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and mark each document as kept if both it and its host pass.

    Returns one row per input row with ``doc_id``, ``host``, the counts from :func:`text_metrics`,
    ``base_failed`` (too short or repetitive), ``rule_failed`` (``base_failed``, or too many symbols
    or duplicate lines), the columns from :func:`evaluate_hosts` and ``kept``.

    Null or empty texts have no words and fail. Documents with a null host skip the host-level
    check. Duplicate rows each count towards their host. Texts are read once, in full.
    """
    doc_metrics = docs.select(
        "doc_id", null_to_empty("text").alias("text"), coalesce(host).alias("host")
    ).withColumn("words", extract_words("text"))
    metric_cols = text_metrics(col("text"), col("words"), rules.repeat_window)
    doc_metrics = checkpoint(doc_metrics.withColumns(metric_cols).drop("text", "words"))

    def exceeds_percent(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > max_percent * col(total_col)

    is_short = col("n_words") < rules.min_words
    base_failed = is_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbol_percent, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    flagged_docs = doc_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )
    host_stats = evaluate_hosts(flagged_docs, rules.max_host_failure_rate)
    joined = join_group_aggregates(flagged_docs, host_stats, ["host"], "host_documents")
    return joined.withColumn("kept", ~col("rule_failed") & ~col("host_rejected"))


def text_metrics(text: Column, words: Column, repeat_window: int) -> dict[str, Column]:
    """Return the count expressions used by the quality rules, keyed by column name.

    Blank lines are ignored. ``n_repeat_words`` counts the words covered by any duplicated n-gram of
    ``repeat_window`` words, including its first occurrence.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": symbol_count(text),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": let(
            word_shingles(words, repeat_window),
            lambda shingles: when(_count_duplicates(shingles) == 0, 0).otherwise(
                _count_covered_positions(_duplicate_positions(shingles), repeat_window)
            ),
        ),
    }
    return {name: value.cast("long") for name, value in metrics.items()}


def evaluate_hosts(flagged_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return ``host_documents``, smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``.

    A host is rejected if its smoothed rate exceeds both ``max_failure_rate`` and the overall
    failure rate across hosts.
    """
    host_counts = checkpoint(
        flagged_docs.groupBy("host").agg(
            count("*").alias("documents"), count_if("rule_failed").alias("failures")
        )
    )
    has_host = col("host").isNotNull()
    prior = fit_beta_prior(host_counts.where(has_host))
    smoothed_rate = prior.shrink(col("failures"), col("documents"))
    is_above_mean = col("failures") / col("documents") > prior.mean
    return host_counts.select(
        "host",
        col("documents").alias("host_documents"),
        when(has_host, smoothed_rate).alias("host_failure_rate"),
        (has_host & is_above_mean & (smoothed_rate > max_failure_rate)).alias(
            "host_rejected"
        ),
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failures`` counts.

    Uses the method of moments (Kleinman, 1973). Greater overdispersion across hosts gives a weaker
    prior. The strength is at its maximum when hosts are statistically indistinguishable, such as
    with a single host or one document per host.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sq_rates = (
        host_counts.agg(
            count("*"),
            F.sum(documents),
            F.sum(failures),
            F.sum(documents * documents),
            F.sum(failures * failures / documents),
        ).first()
    )
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == num_docs or mean in (0.0, 1.0):
        return BetaPrior(mean, _MAX_PRIOR_STRENGTH)
    dispersion = (weighted_sq_rates - mean * num_failures) / (mean * (1 - mean))
    correlation = (dispersion - (num_hosts - 1)) / (
        num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_PRIOR_STRENGTH
    return BetaPrior(mean, min(max(strength, _MIN_PRIOR_STRENGTH), _MAX_PRIOR_STRENGTH))


def _count_duplicates(items: Column) -> Column:
    """Count duplicate array elements, excluding the first occurrence of each."""
    return size(items) - size(array_distinct(items))


def _duplicate_positions(shingles: Column) -> Column:
    """Return the ascending positions of duplicated shingles, by comparing sorted neighbours."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.run.isin(get(entries, i - 1).run, get(entries, i + 1).run)

        return sort_array(F.filter(entries, is_duplicate).start)

    indexed = transform(shingles, lambda x, i: struct(x.alias("run"), i.alias("start")))
    return let(sort_array(indexed), find_duplicate_starts)


def _count_covered_positions(starts: Column, length: int) -> Column:
    """Count the positions covered by spans of ``length`` beginning at the ascending ``starts``."""

    def sum_coverage(offsets: Column) -> Column:
        # The last offset has no successor, so get() returns null, which least() ignores.
        widths = transform(
            offsets, lambda x, i: least(get(offsets, i + 1) - x, lit(length))
        )
        return aggregate(widths, lit(0), lambda acc, x: acc + x)

    return let(starts, sum_coverage)
