"""Tests for mixing sources according to target weights."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from tablewright.llm.documents import read_table, repeat_rows
from tablewright.llm.duckdb_sql import SOURCE_SIZES
from tablewright.llm.expressions import hash_exponential
from tablewright.llm.mixing import (
    mix_sources,
    weights_by_name,
    plan_mix,
    cyclic_weights,
)
from tablewright.llm.queries import source_mix
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_corpus_sql,
    get_query_plan,
    generate_text,
)


def compute_redistributed_targets(sizes):
    """Allocate the total size across sources using the cyclic weights 5, 2, 1.

    Each source is capped at three times its size, and the excess is redistributed until no source
    exceeds its cap.
    """
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_sources_meet_their_targets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    mix = source_mix(spark, data_dir)
    sizes = mix.select("doc_id", "size", "source_size")
    assert_matches_corpus_sql(sizes, SOURCE_SIZES, data_dir, "documents")
    rows = mix.collect()
    for source, target in compute_redistributed_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = {row.copies for row in source_rows if row.size} or {0}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)
        assert all(row.taken == row.copies * row.size for row in source_rows)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'one' AS text", "'web' AS source"
    )
    options = {"budget": 21_000, "quality": expr("IF(doc_id % 2 = 0, 4, 1)")}

    def get_upsampled_ids(df, seed=0):
        plan = plan_mix(df, weights_by_name({"web": 1}), seed=seed, **options)
        return {row.doc_id for row in plan.where("copies = 2").collect()}

    upsampled_ids = get_upsampled_ids(docs)
    assert len(upsampled_ids) == 1000
    assert sum(doc_id % 2 == 0 for doc_id in upsampled_ids) == pytest.approx(
        795, abs=45
    )
    assert get_upsampled_ids(docs.repartition(7)) == upsampled_ids
    assert len(get_upsampled_ids(docs, seed=1) & upsampled_ids) < 200


def test_sample_is_prefix_of_each_source_in_key_order(spark):
    source_expr = "IF(id % 3 = 0, NULL, 'web') AS source"
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('a ', id % 7 + 1) AS text", source_expr
    )
    sampling_hash = xxhash64(lit(0), "doc_id", "text")
    plan = plan_mix(
        docs, cyclic_weights([1]), budget=10_000, quality=col("doc_id") % 5 + 1
    )
    joined_df = plan.join(docs.drop("source"), "doc_id")
    rows = joined_df.withColumn(
        "key", hash_exponential(col("quality"), sampling_hash)
    ).toPandas()
    for _, group in rows.sort_values("key").groupby("source", dropna=False):
        assert (
            group.copies == (group["size"].cumsum() - group["size"] / 2 < 5000)
        ).all()


def test_caps_copies_and_excludes_sources_without_weights(frame):
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(1, "a b", None, "web"), (2, "c", None, "spam"), (3, "d", None, None)],
    )
    plan = plan_mix(
        docs, weights_by_name({"web": 1}), budget=100, quality=lit(float("nan"))
    )
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_default_quality_penalizes_repetitive_and_symbol_heavy_text(frame):
    texts = [
        generate_text(1, 200),
        "spam " * 200,
        generate_text(1, 200).replace(" ", "### "),
    ]
    docs = frame(
        DOCUMENTS_SCHEMA, [(n, text, None, "web") for n, text in enumerate(texts)]
    )
    plan = plan_mix(docs, cyclic_weights([1]))
    clean_score, *noisy_scores = (
        quality for _, quality in collect_sorted_rows(plan.select("doc_id", "quality"))
    )
    assert clean_score > 0.8 and max(noisy_scores) < 0.2


def test_mixed_corpus_repeats_rows_as_planned(odd_docs):
    weights = cyclic_weights([5, 2, 1])
    mixed_df = mix_sources(odd_docs, weights)
    planned_counts = Counter()
    for row in plan_mix(odd_docs, weights).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    assert mixed_df.dtypes == odd_docs.dtypes
    assert_rows_equal(mixed_df.select("doc_id", "source"), planned_counts.elements())


def test_duplicate_row_can_be_sampled_thousands_of_times(frame):
    docs = frame(DOCUMENTS_SCHEMA, [(1, "same", None, "web")] * 2000)
    assert mix_sources(docs, cyclic_weights([1]), budget=3073).count() == 3073


def test_hot_key_is_sampled_proportionally_and_spread_across_tasks(spark):
    doc_id_expr = "IF(id % 3 = 0, NULL, id) AS doc_id"
    docs = spark.range(60_000).selectExpr(
        doc_id_expr, "'same' AS text", "'web' AS source"
    )

    def count_hot_key_rows_per_task(df):
        mixed_df = mix_sources(df, cyclic_weights([1]), budget=30_000)
        assignments = mixed_df.select(
            "doc_id", spark_partition_id().alias("task")
        ).toPandas()
        assert len(assignments) == 30_000
        return assignments[assignments.doc_id.isna()].task.value_counts()

    counts = count_hot_key_rows_per_task(docs)
    assert counts.sum() == pytest.approx(10_000, rel=0.03)
    assert counts.max() < counts.sum() / 4
    assert count_hot_key_rows_per_task(docs.repartition(7)).sum() == counts.sum()


def test_repeat_indices_are_contiguous(frame):
    counts = [1, 1023, 1024, 1025, 2048, 2049]
    repeated_df = repeat_rows(
        frame("name bigint, times bigint", zip(counts, counts)), "times"
    )
    assert_rows_equal(
        repeated_df, [(count, index) for count in counts for index in range(count)]
    )


def test_mix_query_plan_scans_documents_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mixed_df = mix_sources(
        read_table(spark, sample_dir, "documents"), cyclic_weights([1])
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert get_query_plan(mixed_df).count("FileScan parquet") == 1


def test_handles_empty_input_and_null_text(frame, no_docs):
    for docs in (no_docs, frame(DOCUMENTS_SCHEMA, [(1, None, None, None)])):
        assert mix_sources(docs, cyclic_weights([1])).collect() == []
