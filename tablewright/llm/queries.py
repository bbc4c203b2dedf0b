"""Queries that each apply one operator to a full corpus, read from a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for
a subset of the documents, and ``pages`` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, lit, lower, lpad

from tablewright.llm.documents import read_table
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.llm.language_id import fit_language_model
from tablewright.llm.mixing import plan_mix, cyclic_weights
from tablewright.llm.pieces import Vocabulary
from tablewright.llm.quality_classifier import score_quality
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.sharding import ShardTree, assign_shards
from tablewright.llm.simhash import find_near_duplicates
from tablewright.llm.tokenization import encode_texts
from tablewright.llm.toxicity import (
    REJECT_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from tablewright.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

SOURCE_WEIGHTS = (5, 2, 1)
GOOD_QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Two full regions of three racks with four shards each, so the next shard starts a third region.
SHARD_TREE = ShardTree.balanced(24)
EXPANDED_SHARD_TREE = SHARD_TREE.with_shard(region=2, rack=6, shard=24)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized reweighted mix."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "quality",
    )


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and verify the round trip."""
    docs = read_table(spark, sf_dir, "documents")
    encoded = encode_texts(docs, Vocabulary.load(), verify=True)
    return encoded.withColumn("n_pieces", array_size("piece_ids"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_language_model(docs.where(~held_out), Vocabulary.load())
    return model.identify(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by similarity to rule-matched URLs."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good, using a 20% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_quality(docs, training_labels(spark, sf_dir, "quality"))
    return _with_prediction(scores, GOOD_QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using its source as the host."""
    return apply_quality_rules(
        read_table(spark, sf_dir, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(docs).select(
        "doc_id", fingerprint_hex, "component_id", "component_size", "kept"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being labelled toxic, using a 20% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, sf_dir, "toxic"))
    return _with_prediction(score_toxicity(docs, model), REJECT_THRESHOLD)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_exact_duplicates(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its assignment if one more shard is added."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARD_TREE).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        EXPANDED_SHARD_TREE.place(col("doc_id").cast("long")).shard.alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )


def training_labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    """Return ``doc_id`` and the given label column as ``label``, excluding held-out documents."""
    labels = read_table(spark, sf_dir, "labels").where(~_in_fold(0, of=5))
    return labels.select("doc_id", col(column).alias("label"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of the id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )
