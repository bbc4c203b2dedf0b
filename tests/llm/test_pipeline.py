"""Tests for the corpus pipeline and its stages."""

import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tablewright.llm.documents import read_table
from tablewright.llm.queries import (
    exact_duplicates,
    near_duplicates,
    source_mix,
    toxicity_scores,
)
from tablewright.llm.tokenization import decode_pieces
from tablewright.sources.tables import source_path
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import write_documents

# Maps each selection stage to its report query and a SQL expression for the copies per document.
STAGE_DECISIONS = {
    "toxicity": (toxicity_scores, "1 - predicted"),
    "exact_dedup": (exact_duplicates, "int(kept)"),
    "near_dedup": (near_duplicates, "int(kept)"),
    "mixing": (source_mix, "copies"),
}


def test_each_stage_output_matches_its_operator_report(
    spark, larger_sample_dir, vocabulary, tmp_path
):
    sample_df = read_table(spark, larger_sample_dir, "documents")
    # Add synthetic near-duplicates.
    overrides = {"doc_id": -1 - col("doc_id"), "text": concat("text", lit(" again"))}
    near_duplicates_df = sample_df.where("length(text) > 10000").withColumns(overrides)
    source_dir = data_dir = write_documents(
        sample_df.union(near_duplicates_df), tmp_path / "source"
    )
    shutil.copy(source_path(larger_sample_dir, "labels"), source_dir)
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs, (report, copies_expr) = (
            read_table(spark, data_dir, "documents"),
            STAGE_DECISIONS[name],
        )
        expected_copies = dict(
            report(spark, data_dir).selectExpr("doc_id", copies_expr).collect()
        )
        assert 0 in expected_copies.values()
        data_dir = write_documents(stage(spark, docs, source_dir), tmp_path / name)
        output_df = read_table(spark, data_dir, "documents")
        assert output_df.dtypes == docs.dtypes
        assert_rows_equal(
            output_df,
            [row for row in docs.collect() for _ in range(expected_copies[row.doc_id])],
        )
    decoded_df = decode_pieces(corpus_pipeline.run(spark, source_dir), vocabulary)
    assert_rows_equal(
        decoded_df, collect_sorted_rows(output_df.select("doc_id", "text"))
    )


@pytest.mark.parametrize("documents", ["odd_docs", "no_docs"])
def test_handles_edge_case_and_empty_corpora(
    spark, frame, request, tmp_path, documents
):
    docs = request.getfixturevalue(documents)
    data_dir = write_documents(docs, tmp_path)
    labels = frame("doc_id bigint, toxic int", [(4, 0), (5, 1), (None, 1), (6, None)])
    labels.write.parquet(source_path(data_dir, "labels"))
    round_trips = corpus_pipeline.run(spark, data_dir).select("round_trip").distinct()
    assert_rows_equal(round_trips, [] if docs.isEmpty() else [(True,)])


def test_runs_without_package_installed_on_executors(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(corpus_pipeline.__file__)!r})
from tablewright.llm import queries
from tablewright.session import build_session
spark = build_session("isolated", "local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for query in (queries.sampled_pieces, queries.document_languages, queries.quality_scores,
              queries.near_duplicates, queries.toxicity_scores):
    assert query(spark, {sample_dir!r}).collect()
"""
    environment = {**os.environ, "PYTHONPATH": ""}
    environment.pop("OMP_NUM_THREADS", None)
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
