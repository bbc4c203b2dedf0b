"""Tests for file I/O, stored tables and JDBC tables."""

import csv
import random
import uuid

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tablewright.sources import files
from tablewright.sources.database import DatabaseTable
from tablewright.sources.stored import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    StoredTable,
    key_bucket,
)
from tests.comparison import assert_rows_equal

SCHEMA = "k int, v string"


def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path):
    rng = random.Random(6)

    def random_text():
        return "".join(rng.choices('a ,"\\\n\r\t#é😀', k=rng.randint(0, 5)))

    rows = [
        (None, 0, ""),
        ("", 1, None),
        *((random_text(), key, random_text()) for key in range(2, 2000)),
    ]
    df = frame("a string, k int, b string", rows)
    files.write_csv(df, str(tmp_path))
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path), df.schema, multiline=True), rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_columns_are_read_by_position_with_any_line_ending(
    spark, tmp_path, line_end
):
    (tmp_path / "a.csv").write_bytes(
        line_end.join(["x,y", "1, NA", "oops, b"]).encode()
    )
    df = files.read_csv(spark, str(tmp_path), SCHEMA, padded=True)
    assert_rows_equal(df, [(1, "NA"), (None, "b")])


def test_write_overwrites_previous_output_but_not_unrelated_files(
    spark, frame, tmp_path
):
    output_path = str(tmp_path / "output")
    for value in ("old", "new"):
        files.write_json(frame(SCHEMA, [(1, value)]), output_path, route_by=["v"])
    assert_rows_equal(files.read_json(spark, output_path, SCHEMA), [(1, "new")])
    with pytest.raises(FileExistsError):
        files.write_csv(frame(SCHEMA, []), str(tmp_path))


def test_append_is_idempotent_per_load_id(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for load_id, value in [(1, "a"), (1, "again"), (10, "b")]:
        table.append(frame("v string, k bigint", [(value, load_id)]), load_id)
    assert_rows_equal(table.read(), [(1, "a"), (10, "b")])
    assert_rows_equal(table.read(before_load=10), [(1, "a")])
    with pytest.raises(ValueError, match="older"):
        table.append(frame(SCHEMA, []), 2)


def test_loads_without_id_do_not_consume_streaming_load_ids(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    load_ids = [None, 1, None, 2]
    for load_id in load_ids:
        table.append(frame(SCHEMA, [(load_id, "a")]), load_id)
    assert_rows_equal(table.read(), [(load_id, "a") for load_id in load_ids])
    assert_rows_equal(table.read(before_load=1), [(None, "a")])


def test_failed_load_leaves_table_unchanged(spark, frame, tmp_path):
    def fail_validation(_):
        raise ValueError("refused")

    table = StoredTable(spark, str(tmp_path), "k int, v string NOT NULL")
    table.append(frame(SCHEMA, [(1, "a")]))
    with pytest.raises(SparkRuntimeException, match="v must not be null"):
        table.replace(frame(SCHEMA, [(2, "b"), (3, None)]).repartition(2))
    with pytest.raises(ValueError, match="refused"):
        table.replace(frame(SCHEMA, [(2, "b")]), check=fail_validation)
    assert_rows_equal(table.read(), [(1, "a")])
    table.replace(frame(SCHEMA, [(2, "b")]))
    assert_rows_equal(table.read(), [(2, "b")])
    assert (
        len(table.unused_folders())
        == len(list(tmp_path.glob("*/load_*/part=*"))) - 1
        >= 2
    )


@pytest.mark.parametrize("partition_by", [None, "k % 3"])
def test_merge_applies_upserts_and_deletes_across_compactions(
    spark, frame, tmp_path, partition_by
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], partition_by, compact_every=2
    )
    rng, expected = random.Random(8), {}
    for load_id in range(6):
        keys = rng.sample([None, *range(6)], 4)
        changes = [(key, f"load {load_id}", rng.random() < 0.3) for key in keys]
        table.merge(frame(f"{SCHEMA}, {TOMBSTONE_COLUMN} boolean", changes), load_id)
        expected.update(
            {key: None if is_deleted else value for key, value, is_deleted in changes}
        )
        assert_rows_equal(table.read(), [row for row in expected.items() if row[1]])


def test_compaction_consolidates_folders_and_preserves_load_history(
    spark, frame, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for load_id in (1, 2):
        table.append(frame(SCHEMA, [(load_id, "a")]), load_id)
    table.compact()
    assert len(table.unused_folders()) == 2
    for load_id in (2, 3):
        table.append(frame(SCHEMA, [(load_id, "b")]), load_id)
    assert_rows_equal(table.read(), [(1, "a"), (2, "a"), (3, "b")])


def test_lookup_prunes_partitions_by_key(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], key_bucket("k", 8))
    for value in ("old", "new"):
        table.merge(frame(SCHEMA, [(key, value) for key in range(100)]))
    matched_df = table.look_up(frame("k bigint", [(7,)]))
    assert_rows_equal(matched_df, [(7, "new")])
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (2, 16)
    with pytest.raises(ValueError, match="partitioned by"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], key_bucket("k", 9)).read()


def test_loads_are_discovered_across_parent_folders(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("tablewright.sources.stored._LOADS_PER_FOLDER", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for load_id in (1, 2, 3, 5, 6, 2):
        table.append(
            frame(SCHEMA, [(load_id, "a")]),
            load_id,
            notes={f"at_{load_id % 2}": load_id},
        )
    assert len(list(tmp_path.iterdir())) == 3 and not table.has_load(4)
    assert table.notes() == {"at_0": 6, "at_1": 5}
    assert_rows_equal(table.read(before_load=3), [(1, "a"), (2, "a")])


def test_exchange_replaces_only_specified_rows(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.replace(frame(SCHEMA, [(1, "other"), (2, "same"), (3, "old"), (4, "gone")]))
    replacement_df = frame(SCHEMA, [(2, "same"), (3, None), (5, "new")])
    table.exchange(table.read().where("k > 1"), replacement_df)
    assert_rows_equal(table.read(), [(1, "other"), (2, "same"), (3, None), (5, "new")])


def test_database_append_is_idempotent_and_read_is_parallel(spark, frame):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    table = DatabaseTable(
        url, "people", {"k": "BIGINT NOT NULL", "v": "CLOB"}, "k", connections=4
    )
    rows = [(-(2**63), None), (0, ""), (1, " o'x,\"é😀 "), (2**63 - 1, "x" * 100_000)]
    for batch in (rows[:2], rows, rows):
        table.append_new(frame("k bigint, v string", batch))
    assert_rows_equal(table.read(spark), rows)
    assert table.read(spark).select(spark_partition_id()).distinct().count() > 1
