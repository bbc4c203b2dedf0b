"""Tests for exact deduplication."""

import pytest
from pyspark.sql.functions import length

from tablewright.llm.duckdb_sql import EXACT_DUPLICATES
from tablewright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tablewright.llm.queries import exact_duplicates
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import assert_matches_corpus_sql


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = exact_duplicates(spark, data_dir)
    assert_matches_corpus_sql(result, EXACT_DUPLICATES, data_dir, "documents")


def test_hash_collisions_do_not_merge_distinct_texts(odd_docs):
    weak_hash_df = find_exact_duplicates(odd_docs, digest=lambda text: length(text) % 5)
    assert weak_hash_df.select("digest").distinct().count() <= 5
    assert_rows_equal(
        weak_hash_df.drop("digest"),
        collect_sorted_rows(find_exact_duplicates(odd_docs).drop("digest")),
    )


def test_groups_duplicates_across_partitions(spark):
    text_expr = "CASE WHEN id % 3 = 1 THEN 'hot' || repeat(' ', id % 2 + 1) ELSE string(id) END AS text"
    docs = spark.range(3000, numPartitions=12).selectExpr("id AS doc_id", text_expr)
    expected = [
        (n, 1, 1000, n == 1) if n % 3 == 1 else (n, n, 1, True) for n in range(3000)
    ]
    assert_rows_equal(
        find_exact_duplicates(docs, salts=5).drop("digest", "row_hash"), expected
    )


def test_keeps_one_unmodified_row_per_duplicate_group(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([None, 1, 3, 4, 4, 5, 6, 7, 8, -(2**63), 2**63 - 1]),
    )
    columns = ["doc_id", "text", "lang", "source", "digest"]
    assert deduplicated_df.select(columns).exceptAll(odd_docs.select(columns)).isEmpty()


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
