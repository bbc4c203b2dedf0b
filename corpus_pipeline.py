"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.documents import read_table
from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.mixing import mix_sources, cyclic_weights
from tablewright.llm.pieces import Vocabulary
from tablewright.llm.queries import SOURCE_WEIGHTS, training_labels
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.tokenization import encode_texts
from tablewright.llm.toxicity import drop_toxic, fit_toxicity_model
from tablewright.session import create_scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, training_labels(spark, sf_dir, "toxic"))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the lowest id in each group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input's total word count, with one row per sampled copy."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, sampled ``piece_ids`` and a ``round_trip`` decoding check."""
    return encode_texts(docs, Vocabulary.load(), verify=True)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Intermediate results are written to shared storage, so losing an executor only requires
    recomputing part of one stage.
    """
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
