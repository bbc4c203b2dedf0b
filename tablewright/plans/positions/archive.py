"""Position archive partitioned by event date and compacted between small incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from tablewright.functions.times import from_epoch_seconds
from tablewright.operators.changes import split_by_id_range
from tablewright.plans.positions.feed import parse_valid_positions
from tablewright.session import create_scratch_dir
from tablewright.sources.stored import ROWS_PER_FILE, StoredTable
from tablewright.sources.tables import read_source

_ARCHIVE_SCHEMA = """poll_id bigint NOT NULL, satellite_id bigint NOT NULL, latitude double NOT NULL,
    longitude double NOT NULL, event_timestamp timestamp_ntz NOT NULL, event_date date NOT NULL"""


def position_archive(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _ARCHIVE_SCHEMA, partition_by="event_date")


def archive_polls(archive: StoredTable, polls: DataFrame, batch_id: int) -> None:
    """Append valid polls to their event date partitions, regardless of how late they arrive."""
    event_time = from_epoch_seconds(col("event_second"))
    time_cols = {"event_timestamp": event_time, "event_date": event_time.cast("date")}
    archive.append(parse_valid_positions(polls).withColumns(time_cols), batch_id)


def position_log_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    num_batches: int = 12,
) -> DataFrame:
    """Archive the feed in small batches, compact twice, and return rows with their file paths."""
    archive = position_archive(
        spark, target or create_scratch_dir(spark, "position-archive")
    )
    polls = read_source(spark, data_dir, "position_feed")
    for batch_id, batch in enumerate(
        split_by_id_range(polls, "poll_id", num_batches), start=1
    ):
        archive_polls(archive, batch, batch_id)
        if batch_id in (num_batches // 2, num_batches):
            archive.compact(rows_per_file)
    return archive.read().withColumn("data_file", input_file_name())
