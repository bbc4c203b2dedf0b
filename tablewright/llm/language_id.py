"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own piece probabilities, fitted by expectation maximisation. The forward
algorithm sums a text's likelihood over all segmentations, so no language is penalised by a
segmentation that favours another. Text is lowercased and only letters are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    split,
    when,
)

from tablewright.llm.batches import sum_over_partitions, split_text_batches
from tablewright.llm.expressions import normalize_tokens, hash_uniform
from tablewright.llm.lattice import Lattice
from tablewright.llm.pieces import Vocabulary, split_words
from tablewright.session import checkpoint

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 4000
ITERATIONS = 3
MAX_LANGUAGES = 512

_SMOOTHING = 0.01
_MAX_WORD_LETTERS = 256
_LANGUAGE_BATCH_SIZE = 8
_WORDS_PER_TASK = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a (pieces, languages) matrix of log probabilities."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely ``language`` and its posterior as ``score``.

        The prediction uses the full text and no other column. Null texts and texts without letters
        get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken by
        the code point order of the language names. No shuffle is required.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                best_idx = np.full(len(batch), len(self.languages))
                score = np.zeros(len(batch))
                if self.languages:
                    valid_idx = pc.indices_nonzero(batch["text"].is_valid()).to_numpy()
                    log_joint = (self.log_likelihoods(batch["text"]) + self.log_priors)[
                        valid_idx
                    ]
                    best_idx[valid_idx] = log_joint.argmax(axis=1)
                    score[valid_idx] = 1 / np.exp(
                        log_joint - log_joint.max(axis=1, keepdims=True)
                    ).sum(axis=1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "language": labels.take(best_idx),
                        "score": score,
                    }
                )

        texts = docs.select(
            col("doc_id").cast("long"), _extract_letter_words(col("text")).alias("text")
        )
        return texts.mapInArrow(
            predict_batches, "doc_id bigint, language string, score double"
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) log-likelihood matrix, scoring each distinct word once."""
        totals = np.zeros((len(self.languages), len(texts)))
        for words in split_words(texts):
            lattice = Lattice(self.vocabulary, words.distinct)
            for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                log_weights = self.log_probabilities[
                    :, start : start + _LANGUAGE_BATCH_SIZE
                ].copy()
                for lang_idx, scores in enumerate(
                    lattice.log_likelihoods(log_weights).T, start
                ):
                    totals[lang_idx] += np.bincount(
                        words.text, scores[words.index], len(texts)
                    )
        return totals.T


def fit_language_model(
    examples: DataFrame,
    vocabulary: Vocabulary,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language.

    Languages with more than ``examples_per_language`` rows are downsampled by hash to that many
    rows on average. Priors use the row counts before sampling. Languages whose texts contain no
    letters are excluded from the model.
    """
    examples = examples.where("lang IS NOT NULL")
    row_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages.")
    sample_fractions = map_from_arrays(
        lit(list(row_counts)).cast("array<string>"),
        lit([examples_per_language / n for n in row_counts.values()]).cast(
            "array<double>"
        ),
    )
    word_counts = checkpoint(
        examples.where(hash_uniform("doc_id", "text") < sample_fractions[col("lang")])
        .select(
            "lang",
            explode(split(_extract_letter_words(col("text")), " ")).alias("word"),
        )
        .groupBy("lang", concat(lit(" "), "word").alias("word"))
        .count()
    )
    distinct_word_counts = dict(word_counts.groupBy("lang").count().collect())
    languages = sorted(distinct_word_counts)
    num_partitions = max(
        1, math.ceil(sum(distinct_word_counts.values()) / _WORDS_PER_TASK)
    )

    log_probabilities = np.full(
        (len(vocabulary), len(languages)), -math.log(len(vocabulary))
    )
    for _ in range(iterations):
        counts = _compute_expected_counts(
            word_counts.coalesce(num_partitions),
            vocabulary,
            languages,
            log_probabilities,
        )
        # Smooth with a uniform distribution so unseen pieces are penalised equally in all languages.
        uniform_mass = _SMOOTHING / len(vocabulary)
        log_probabilities = np.log(
            (1 - _SMOOTHING) * counts / counts.sum(axis=0) + uniform_mass
        )
    priors = np.array([row_counts[language] for language in languages], float)
    return LanguageModel(
        vocabulary, languages, np.log(priors / priors.sum()), log_probabilities
    )


def _extract_letter_words(text: Column) -> Column:
    """Normalise text to words of letters and combining marks, or null if it has no letters."""
    return when(
        text.rlike(r"\p{L}"), normalize_tokens(text, r"\p{L}\p{M}", _MAX_WORD_LETTERS)
    )


def _compute_expected_counts(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    languages: list[str],
    log_weights: np.ndarray,
) -> np.ndarray:
    """Compute each language's expected piece counts over all segmentations (the E-step)."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros_like(log_weights)
        for language in batch["lang"].unique().to_pylist():
            lang_rows = batch.filter(pc.equal(batch["lang"], language))
            lang_idx = languages.index(language)
            lattice = Lattice(vocabulary, lang_rows["word"])
            counts[:, lang_idx] = lattice.expected_counts(
                log_weights[:, lang_idx], lang_rows["count"].to_numpy()
            )
        return counts

    return sum_over_partitions(word_counts, count_batch, log_weights.shape)
