"""Tests for hierarchical shard assignment."""

import zlib

import pytest
from pyspark.sql.functions import crc32, ifnull, lit

from tablewright.llm.queries import shard_manifest
from tablewright.llm.sharding import ShardTree, assign_shards, write_shards
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

NUM_KEYS = 60_000
SHARD_TREE = ShardTree.balanced(24)


def get_shard_moves(spark, old_tree, new_tree):
    """Return the old and new shard of each key that is reassigned between the two trees."""
    shard_columns = [tree.place("id").shard for tree in (old_tree, new_tree)]
    return (
        spark.range(NUM_KEYS)
        .select(shard_columns)
        .toDF("old", "new")
        .where("old <> new")
        .toPandas()
    )


@pytest.mark.parametrize(
    ("tree", "shares"),
    [
        (ShardTree.balanced(14), [1 / 14] * 14),
        (ShardTree.balanced(4, 2, 1).reweighted((1,), 6), [1 / 8, 1 / 8, 3 / 8, 3 / 8]),
        (ShardTree.balanced(4, 2, 1).reweighted((0, 0, 1), 4), [0.1, 0.4, 0.25, 0.25]),
    ],
)
def test_key_distribution_matches_weights(spark, tree, shares):
    counts = collect_sorted_rows(
        spark.range(NUM_KEYS).groupBy(tree.place("id").shard).count()
    )
    assert [count / NUM_KEYS for _, count in counts] == pytest.approx(shares, rel=0.06)


@pytest.mark.parametrize(
    ("region", "rack", "givers", "share"),
    [
        (0, 1, range(4, 8), 1 / 30),
        (1, 6, range(12, 24), 1 / 26),
        (2, 6, range(24), 1 / 25),
    ],
    ids=["known rack", "new rack", "new region"],
)
def test_adding_shard_moves_keys_only_within_its_subtree(
    spark, region, rack, givers, share
):
    moves = get_shard_moves(spark, SHARD_TREE, SHARD_TREE.with_shard(region, rack, 24))
    assert set(moves.new) == {24} and set(moves.old) == set(givers)
    assert len(moves) / NUM_KEYS == pytest.approx(share, rel=0.08)


def test_increasing_rack_weight_moves_keys_only_within_its_region(spark):
    moves = get_shard_moves(spark, SHARD_TREE, SHARD_TREE.reweighted((0, 0), 8))
    assert set(moves.new) == set(range(4)) and set(moves.old) == set(range(4, 12))


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {(0, 0, 0): 1},
        {**SHARD_TREE.weights, (5,): 1},
        {**SHARD_TREE.weights, (0, 0, 5): 1},
    ]
    + [{**SHARD_TREE.weights, (0,): weight} for weight in (0, float("nan"))],
)
def test_rejects_malformed_tree(weights):
    with pytest.raises(ValueError):
        ShardTree(weights)


def test_slots_in_large_shards_are_contiguous_and_ordered_by_doc_id(spark):
    docs = spark.range(9000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 7, id) doc_id", "'' text"
    )
    manifest = assign_shards(docs, ShardTree.balanced(2)).toPandas()
    for _, shard in manifest.sort_values("slot").groupby("shard"):
        assert (
            list(shard.slot) == list(range(len(shard)))
            and shard.doc_id.is_monotonic_increasing
        )


def test_manifest_handles_edge_case_documents(spark, odd_dir):
    manifest = shard_manifest(spark, odd_dir)
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in contents
    ]
    assert_rows_equal(manifest.select("doc_id", "size", "text_crc32", "law"), expected)
    rows = manifest.toPandas()
    assert rows.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in rows.groupby("shard")
    )


def test_scale_out_moves_manifest_rows_only_to_new_shard(spark, larger_sample_dir):
    moved_df = shard_manifest(spark, larger_sample_dir).where("shard <> grown_shard")
    assert_rows_equal(moved_df.select("grown_shard").distinct(), [(24,)])


def test_written_shards_match_manifest(spark, odd_docs, tmp_path):
    write_shards(odd_docs, SHARD_TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.select("document.*").columns == odd_docs.columns
    checksum = crc32(ifnull("document.text", lit("")).cast("binary"))
    manifest = assign_shards(odd_docs, SHARD_TREE).drop("size", "slot")
    assignments = written_df.select(
        "document.doc_id", checksum, "region", "rack", "shard"
    )
    assert_rows_equal(assignments, collect_sorted_rows(manifest))


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, SHARD_TREE).collect() == []
