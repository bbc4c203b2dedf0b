"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and counts as a hit if the toxic dictionary's compression gain
reaches a threshold. The score is derived from the hit density. The threshold and score are
calibrated out of fold: each labelled document is compressed with dictionaries trained without it.

Even a toxic document is mostly non-toxic words, so dictionaries trained on whole documents differ
mainly by noise. Windows are therefore single words, and each toxic document contributes only its
most discriminative windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    first,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from tablewright.llm.batches import split_text_batches
from tablewright.llm.calibration import LogisticCurve, deduplicate_labels
from tablewright.llm.expressions import normalize_tokens
from tablewright.session import checkpoint

EXAMPLES_PER_CLASS = 5000
REJECT_THRESHOLD = 0.5

_WINDOW_CHARACTERS = 24
# Hit density is measured over the whole text and over its densest passage of this many windows.
_PASSAGE_WINDOWS = 200
# Pseudocount added to each text's length, so one hit in a very short text doesn't dominate.
_PRIOR_WINDOWS = 50

# A discriminative window needs this toxic document frequency and this lift over non-toxic texts.
_MIN_SUPPORT = 2
_MIN_LIFT = 8
# Take the top windows of each toxic text, dropping any below this fraction of its highest lift.
_WINDOWS_PER_TOXIC_TEXT = 2
_MIN_SHARE = 0.25
_NON_TOXIC_WINDOWS = 2000

_NUM_FOLDS = 4
_THRESHOLDS = np.arange(0.19, 0.9, 0.04)
_LOSS_TOLERANCE = 1.02
_SLICE_BYTES = 8 << 20
_COMPRESSION_LEVEL = 6
# Many windows share a prefix, so the match finder needs a deeper search than the default.
_SEARCH_LOG = 8
# Zstandard stores tiny inputs uncompressed unless padding makes compression worthwhile.
_PADDING = bytes(16)
# Minimum frame size: the headers plus one match, which every window needs for its padding.
_FRAME_BYTES = 11
_MIN_TRAINING_SAMPLES = 32


@dataclass(frozen=True)
class _WindowBatch:
    """Dictionary-encoded windows of a batch of texts, in order, with each window's text index."""

    distinct: pa.Array
    index: np.ndarray
    text: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WindowBatch:
        windows = pc.split_pattern(texts, " ")
        encoded = windows.flatten().dictionary_encode()
        window_counts = windows.value_lengths().to_numpy()
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), window_counts)
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy(),
            text_idx,
            window_counts,
        )

    def densities(self, is_hit: np.ndarray) -> np.ndarray:
        """Average the square roots of each text's overall and densest-passage hit densities."""
        positions = np.flatnonzero(is_hit)
        text_idx = self.text[positions].astype(np.int64)
        # Insert a gap between texts so that a passage can't span two of them.
        positions += text_idx * _PASSAGE_WINDOWS
        passage_hits = np.searchsorted(
            positions, positions + _PASSAGE_WINDOWS
        ) - np.arange(len(positions))
        max_passage_hits = np.zeros(len(self.per_text), np.int64)
        np.maximum.at(max_passage_hits, text_idx, passage_hits)
        hits = np.column_stack(
            [np.bincount(text_idx, minlength=len(max_passage_hits)), max_passage_hits]
        )
        sizes = np.column_stack(
            [self.per_text, np.minimum(self.per_text, _PASSAGE_WINDOWS)]
        )
        return np.sqrt(hits / (sizes + _PRIOR_WINDOWS)).mean(axis=1)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return each window's relative size reduction with the toxic vs. non-toxic dictionary."""
        padded = _pad_windows(windows.to_numpy(zero_copy_only=False))
        return 1 - _compressed_lengths(padded, self.toxic) / _compressed_lengths(
            padded, self.ordinary
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    threshold: float
    calibrate: LogisticCurve

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic given all its windows, or 0 if it has none."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in split_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            ):
                windows = _WindowBatch.of(batch["text"])
                is_hit = self.dictionaries.gains(windows.distinct) >= self.threshold
                scores.append(self.calibrate(windows.densities(is_hit[windows.index])))
            return pc.if_else(
                pc.equal(texts, ""), 0.0, pa.array(np.concatenate(scores))
            )

        return toxicity(_tokenize_windows(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score is 0 for text that is null or has no letters or digits, and for all rows if ``model``
    is None. Identical texts get identical scores. No shuffle is required.
    """
    return docs.select(
        "doc_id", (model.score("text") if model else lit(0.0)).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | None,
    reject_threshold: float = REJECT_THRESHOLD,
) -> DataFrame:
    """Keep the documents that :func:`score_toxicity` scores below ``reject_threshold``."""
    return docs.where(model.score("text") < reject_threshold) if model else docs


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel | None:
    """Fit a model on a sample of the documents that have ``labels`` (doc_id, label; 1 is toxic).

    The sample is hash-based, with at most ``examples_per_class`` distinct, untruncated texts per
    class. The texts stay on the executors. Null and conflicting labels are ignored, and an id with
    multiple texts uses the lexicographically smallest. Returns None if a class is missing or no
    window discriminates between the classes.
    """
    examples = checkpoint(_sample_examples(docs, labels, examples_per_class))
    *fold_dictionaries, dictionaries = _train_dictionaries(examples)
    if dictionaries is None:
        return None
    is_toxic, densities = _out_of_fold_densities(examples, fold_dictionaries)
    curves = [LogisticCurve.fit(column, is_toxic) for column in densities.T]
    losses = np.array([curve.loss for curve in curves])
    # Pick the median of the near-optimal thresholds to leave a margin on both sides.
    near_optimal = np.flatnonzero(losses <= _LOSS_TOLERANCE * losses.min())
    selected_idx = near_optimal[len(near_optimal) // 2]
    return ToxicityModel(
        dictionaries, float(_THRESHOLDS[selected_idx]), curves[selected_idx]
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample training rows: tokenized ``text``, ``is_toxic``, ``example`` (a hash) and ``fold``."""
    labels = checkpoint(
        deduplicate_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    non_toxic, toxic = (
        labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    example_hash = xxhash64("is_toxic", "text")
    return (
        docs.select("doc_id", "text")
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", (col("label") == 1).alias("is_toxic"))
        .agg(F.min(_tokenize_windows("text")).alias("text"))
        .where("text <> ''")
        .drop("doc_id")
        .distinct()
        .withColumns(
            {"example": example_hash, "fold": pmod(example_hash, lit(_NUM_FOLDS))}
        )
    )


def _train_dictionaries(examples: DataFrame) -> list[CompressionDictionaries | None]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all examples."""
    splits = range(_NUM_FOLDS + 1)
    is_toxic = col("is_toxic")
    class_counts = [
        array(
            *(
                count_if(in_class & (col("fold") != held_out_fold))
                for held_out_fold in splits
            )
        )
        for in_class in (is_toxic, ~is_toxic)
    ]
    class_ratios = [
        non_toxic / max(toxic, 1)
        for toxic, non_toxic in zip(*examples.agg(*class_counts).first())
    ]
    exploded_window = explode(array_distinct(F.split("text", " ")))
    example_windows = examples.withColumn("window", exploded_window).drop("text")
    doc_freqs = checkpoint(
        example_windows.groupBy("window")
        .agg(*class_counts)
        .toDF("window", "toxic", "ordinary")
    )

    held_out_fold = col("left_out")
    lift = (
        col("support")
        / (col("ordinary")[held_out_fold] + 0.5)
        * lit(class_ratios)[held_out_fold]
    )
    candidates = (
        doc_freqs.select(
            "window", "ordinary", posexplode("toxic").alias("left_out", "support")
        )
        .where((col("support") >= _MIN_SUPPORT) & (lift >= _MIN_LIFT))
        .select("window", "left_out", lift.alias("lift"))
    )
    by_lift_desc = Window.partitionBy("example", "left_out").orderBy(
        desc("lift"), "window"
    )
    discriminative_rows = (
        example_windows.where(is_toxic)
        .join(candidates, "window")
        .where(col("fold") != held_out_fold)
        .withColumn("rank", row_number().over(by_lift_desc))
        .withColumn("share", col("lift") / first("lift").over(by_lift_desc))
        .where((col("rank") <= _WINDOWS_PER_TOXIC_TEXT) & (col("share") >= _MIN_SHARE))
        .select("left_out", "window")
        .distinct()
        .collect()
    )
    non_toxic_freq = col("ordinary")[_NUM_FOLDS]
    frequent_rows = (
        doc_freqs.where(non_toxic_freq > 0)
        .orderBy(non_toxic_freq.desc(), "window")
        .take(_NON_TOXIC_WINDOWS)
    )

    def train_pair(split: int) -> CompressionDictionaries | None:
        toxic = {row.window for row in discriminative_rows if row.left_out == split}
        non_toxic = {row.window for row in frequent_rows} - toxic
        return (
            CompressionDictionaries(
                _train_zstd_dictionary(toxic), _train_zstd_dictionary(non_toxic)
            )
            if toxic
            else None
        )

    return [train_pair(split) for split in splits]


def _train_zstd_dictionary(windows: set[str]) -> bytes:
    samples = _pad_windows(window.encode() for window in sorted(windows))
    samples += [_PADDING] * (_MIN_TRAINING_SAMPLES - len(samples))
    total_bytes = sum(map(len, samples))
    # Use one segment spanning all samples, plus room for the entropy tables, so none is dropped.
    return zstandard.train_dictionary(
        total_bytes + 1024,
        samples,
        k=total_bytes,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


def _out_of_fold_densities(
    examples: DataFrame, fold_dictionaries: list[CompressionDictionaries | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' labels and their out-of-fold hit densities at each threshold."""

    def compute_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            for fold in batch["fold"].unique().to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                dictionaries = fold_dictionaries[fold]
                windows = _WindowBatch.of(fold_batch["text"])
                gains = np.zeros(len(windows.index))
                if dictionaries:
                    gains = dictionaries.gains(windows.distinct)[windows.index]
                densities = np.column_stack(
                    [windows.densities(gains >= t) for t in _THRESHOLDS]
                )
                columns = fold_batch.select(["example", "is_toxic"])
                yield columns.append_column("densities", pa.array(list(densities)))

    schema = "example bigint, is_toxic boolean, densities array<double>"
    results = (
        examples.mapInArrow(compute_densities, schema).toArrow().sort_by("example")
    )
    return results["is_toxic"].to_numpy(), np.stack(results["densities"].to_numpy())


def _tokenize_windows(text: Column | str) -> Column:
    return normalize_tokens(text, r"\p{L}\p{M}\p{N}", _WINDOW_CHARACTERS)


def _pad_windows(windows: Iterable[bytes]) -> list[bytes]:
    return [b" %b %b" % (window, _PADDING) for window in windows]


def _compressed_lengths(padded_windows: list[bytes], dictionary: bytes) -> np.ndarray:
    """Return each window's compressed size minus frame overhead, capped at its raw size."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=4 * _WINDOW_CHARACTERS,
        dict_size=len(dictionary),
        search_log=_SEARCH_LOG,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    )
    lengths = np.fromiter(
        map(len, map(compressor.compress, padded_windows)),
        np.float32,
        len(padded_windows),
    )
    raw_lengths = np.fromiter(
        map(len, padded_windows), np.float32, len(padded_windows)
    ) - len(_PADDING)
    return (lengths - _FRAME_BYTES).clip(1, raw_lengths)
