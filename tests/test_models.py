"""Tests for publishing models as views and tables. All card numbers are synthetic."""

import shutil
import uuid

import pyarrow.parquet as pq
import pytest

from tablewright.cli import parse_arguments
from tablewright.plans.refresh import refresh_models
from tablewright.plans.shop.orders import orders_by_date
from tablewright.plans.world import duckdb_sql as world_sql
from tablewright.plans.world.models import language_speakers
from tablewright.sources.tables import MissingSourceError, read_source, source_path
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture
def data_dir(awkward_dir, tmp_path):
    """Return a temporary copy of the source tables that the test can modify."""
    return str(shutil.copytree(awkward_dir, tmp_path / "sources"))


@pytest.fixture
def target(tmp_path):
    return {
        "database": f"models_{uuid.uuid4().hex}",
        "location": str(tmp_path / "tables"),
    }


def rewrite_source_table(data_dir, table_name, transform):
    path = source_path(data_dir, table_name)
    pq.write_table(transform(pq.read_table(path)), path)


def test_report_reads_sources_from_catalog_database(
    spark, awkward_dir, target, tmp_path
):
    database = target["database"]
    output_dir = str(tmp_path / "report")
    spark.sql(f"CREATE DATABASE {database}")
    for source in ("world_cities", "world_countries"):
        read_source(spark, awkward_dir, source).write.saveAsTable(
            f"{database}.{source}"
        )
    command = [
        "report",
        "largest_city_per_country",
        f"catalog:{database}",
        "--output",
        output_dir,
    ]
    options = parse_arguments(command)
    options.run(spark, options)
    assert_matches_sql(
        spark.read.parquet(output_dir), world_sql.LARGEST_CITY_PER_COUNTRY, awkward_dir
    )


def test_nothing_is_published_if_source_or_column_is_missing(spark, data_dir, target):
    rewrite_source_table(
        data_dir, "world_cities", lambda table: table.drop_columns("population")
    )
    with pytest.raises(MissingSourceError, match="world_cities .* lacks population"):
        refresh_models(spark, data_dir, **target)
    with pytest.raises(MissingSourceError, match="not found"):
        refresh_models(spark, f"{data_dir}/elsewhere", **target)
    with pytest.raises(ValueError, match="Unknown models: fraud"):
        refresh_models(spark, data_dir, select=["fraud"], **target)
    assert not spark.catalog.databaseExists(target["database"])


@pytest.mark.parametrize("query", [orders_by_date])
def test_dates_are_sorted_ascending_with_nulls_last(spark, awkward_dir, query):
    dates = [row.orderdate for row in query(spark, awkward_dir).collect()]
    assert None in dates and dates == [
        *sorted(filter(None, dates)),
        *[None] * dates.count(None),
    ]


def test_languages_are_sorted_by_speakers_descending(spark, sample_dir):
    amounts = [row.amount for row in language_speakers(spark, sample_dir).collect()]
    non_null_amounts = [amount for amount in amounts if amount is not None]
    assert amounts[: len(non_null_amounts)] == sorted(non_null_amounts, reverse=True)
