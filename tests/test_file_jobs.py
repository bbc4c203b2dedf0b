"""End-to-end tests for file-based batch jobs. All people and phones are synthetic."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql.functions import col, input_file_name

from tablewright.cli import parse_arguments
from tablewright.operators.missing import nan_to_null
from tablewright.plans.phones import duckdb_sql as phone_sql
from tablewright.plans.phones.merge import prepare_phones
from tablewright.plans.phones.profiling import PHONE_TABLES, profile_csv_files
from tablewright.plans.phones.staging import stage_phone_files
from tablewright.plans.positions import duckdb_sql as position_sql
from tablewright.plans.positions.archive import archive_polls, position_archive
from tablewright.plans.positions.feed import parse_valid_positions
from tablewright.plans.world import duckdb_sql as world_sql
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.tables import read_source, source_path
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.interruption import interrupted_at


def run_command(spark, *arguments):
    options = parse_arguments(list(map(str, arguments)))
    options.run(spark, options)


def test_phones_are_prepared_from_plain_csv_files(spark, sample_dir, tmp_path):
    def read_table(name):
        return pd.read_parquet(
            source_path(sample_dir, name), dtype_backend="numpy_nullable"
        )

    for name in PHONE_TABLES:
        records = read_table(name).sort_values("row_no").drop(columns="row_no")
        records.to_csv(tmp_path / f"{name}.csv", index=False)
    read_table("price_ranges").to_csv(
        tmp_path / "price_ranges.csv", index=False, lineterminator="\r"
    )
    output_dir = tmp_path / "output"
    run_command(spark, "prepare-phones", tmp_path, output_dir)
    schema = prepare_phones(spark, str(tmp_path), str(output_dir)).schema

    merged_df = read_csv(
        spark, str(output_dir / "analysis_table"), schema, multiline=True
    )
    assert_matches_sql(merged_df, phone_sql.ANALYSIS_TABLE, sample_dir)
    cleaned_df = spark.read.csv(
        str(output_dir / "cleaned_specs"), header=True, inferSchema=True
    )
    expected = connect_duckdb(sample_dir).execute(phone_sql.CLEANED_SPECS)
    assert cleaned_df.columns == [column[0] for column in expected.description[1:]]
    assert_rows_equal(cleaned_df, [row[1:] for row in expected.fetchall()])


def test_rerun_overwrites_staged_phones(spark, awkward_dir, tmp_path):
    specs_df, listings_df = (
        nan_to_null(read_source(spark, awkward_dir, name)) for name in PHONE_TABLES
    )
    paths = [str(tmp_path / name) for name in ("specs", "listings", "target")]
    for df, path in zip((specs_df, listings_df), paths):
        write_csv(df.select(df.columns[::-1]), path)
    run_command(spark, "stage-phones", *paths)
    expected_df = specs_df.join(listings_df.replace("", None), "row_no", "full")
    assert_rows_equal(
        stage_phone_files(spark, *paths), collect_sorted_rows(expected_df)
    )


def test_csv_files_with_unknown_schema_are_profiled(spark, awkward_dir, tmp_path):
    paths = {name: str(tmp_path / name) for name in PHONE_TABLES}
    for name, path in paths.items():
        write_csv(nan_to_null(read_source(spark, awkward_dir, name)), path)
    assert_matches_sql(
        profile_csv_files(spark, paths), phone_sql.CSV_COLUMN_TYPES, awkward_dir
    )


def test_compaction_rewrites_only_changed_partitions_into_few_files(
    spark, sample_dir, tmp_path
):
    def count_rows_per_file():
        counts_df = (
            archive.read()
            .groupBy("event_date", input_file_name().alias("file"))
            .count()
        )
        return counts_df.toPandas()

    archive = position_archive(spark, str(tmp_path / "archive"))
    polls_df = read_source(spark, sample_dir, "position_feed")
    is_late = col("poll_id") == parse_valid_positions(polls_df).first().poll_id
    batches = [
        *polls_df.where(~is_late).randomSplit([1.0] * 3, seed=1),
        polls_df.where(is_late),
    ]
    for batch_id, batch_df in enumerate(batches[:3]):
        archive_polls(archive, batch_df, batch_id)
    rows_before = collect_sorted_rows(archive.read())
    with interrupted_at("archive"):
        archive.compact(rows_per_file=20)
    assert_rows_equal(archive.read(), rows_before)
    archive.compact(rows_per_file=20)
    previous_files = set(count_rows_per_file().file)
    for batch_id in (1, 3):
        archive_polls(archive, batches[batch_id], batch_id)
    archive.compact(rows_per_file=20)

    assert_matches_sql(archive.read(), position_sql.ARCHIVED_POSITIONS, sample_dir)
    file_stats = count_rows_per_file()
    assert (
        file_stats[~file_stats.file.isin(previous_files)].event_date.nunique() == 1
        and file_stats["count"].max() <= 20
    )
    for _, partition_files in file_stats.groupby("event_date"):
        assert len(partition_files) <= 2 * math.ceil(
            partition_files["count"].sum() / 20
        )


def test_report_command_writes_parquet_output(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "report")
    run_command(spark, "report", "country_summary", sample_dir, "--output", output_dir)
    assert_matches_sql(
        spark.read.parquet(output_dir), world_sql.COUNTRY_SUMMARY, sample_dir
    )


def test_stream_command_requires_data_dir_for_lookup(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["stream", "position-log", "landing", "target"])
    assert "needs --data-dir" in capsys.readouterr().err
