"""Load incoming phone files into a staging table. Source columns may be in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import run_concurrently
from tablewright.sources.csv_records import read_csv_records
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import source_schema


def stage_phone_files(
    spark: SparkSession, specs_path: str, listings_path: str, target: str
) -> DataFrame:
    """Overwrite the staging table under ``target`` with the specs and listings, and return it.

    The inputs are full outer joined on ``row_no`` and are typed but not cleaned. The listing's
    ``id`` is renamed to ``listing_id``, and empty fields become null.
    """
    specs, listings = run_concurrently(
        spark,
        partial(
            read_csv_records, spark, specs_path, source_schema("phone_specs"), True
        ),
        partial(
            read_csv_records,
            spark,
            listings_path,
            source_schema("phone_listings"),
            True,
        ),
    )
    listings = listings.replace("", None).withColumnRenamed("id", "listing_id")
    phones = specs.join(listings, "row_no", "full")
    table = StoredTable(spark, f"{target}/staged_phones", phones.schema)
    table.replace(phones)
    return table.read()
