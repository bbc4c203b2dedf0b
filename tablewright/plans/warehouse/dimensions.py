"""Warehouse dimensions: dates, and SCD Type 1, SCD Type 2 and multi-source customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from tablewright.functions.times import time_literal
from tablewright.operators.changes import (
    MIN_VALID_FROM,
    to_inserts,
    extract_table_changes,
    build_validity_periods,
)
from tablewright.operators.dimensions import UNKNOWN, DateDimension, Dimension
from tablewright.plans.shop.customers import TRACKED_COLUMNS
from tablewright.session import create_scratch_dir
from tablewright.sources.tables import read_source, read_sources

OPEN_END_DATE = datetime(2200, 1, 1)


def load_calendar(dates: DataFrame, target: str) -> DateDimension:
    """Extend the date dimension under ``target`` to cover the single-column DataFrame ``dates``."""
    calendar = DateDimension(dates.sparkSession, f"{target}/dim_date")
    calendar.cover(dates)
    return calendar


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the first to the last order date."""
    dates = read_source(spark, data_dir, "store_orders").select("orderdate")
    return load_calendar(dates, create_scratch_dir(spark, "warehouse")).members()


def load_customers(customers: DataFrame, target: str) -> Dimension:
    """Upsert customers into the SCD Type 1 dimension, overwriting changed attributes."""
    dimension = Dimension(
        customers.sparkSession,
        f"{target}/dim_customer",
        key="customer_key",
        columns="customerid bigint, firstname string, lastname string, city string, country string",
        natural_key=["customerid"],
    )
    dimension.upsert(customers)
    return dimension


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store's customer dimension, with one surrogate key per customer."""
    customers = read_source(spark, data_dir, "store_customers")
    return load_customers(customers, create_scratch_dir(spark, "warehouse")).members()


def load_customer_versions(
    customers: DataFrame,
    change_log: DataFrame,
    target: str,
    start: datetime = MIN_VALID_FROM,
) -> Dimension:
    """Update the SCD Type 2 dimension, which has one row per customer and validity period.

    The initial ``customers`` rows are valid from ``start``. A version keeps its surrogate key as
    long as its ``valid_from`` is unchanged. If a late-arriving change merges a version into its
    predecessor, that version is deleted, so reload the facts afterwards.
    """
    dimension = Dimension(
        customers.sparkSession,
        f"{target}/dim_customer_version",
        key="customer_key",
        columns="""customerid bigint, country string, creditcard string, valid_from timestamp_ntz,
            valid_to timestamp_ntz, is_current boolean""",
        natural_key=["customerid", "valid_from"],
    )
    changes = to_inserts(
        customers.select("customerid", *TRACKED_COLUMNS), start
    ).unionByName(extract_table_changes(change_log, "customerid", TRACKED_COLUMNS))
    versions = build_validity_periods(
        changes.fillna(UNKNOWN), "customerid", TRACKED_COLUMNS
    ).withColumns(
        {
            "valid_to": coalesce("valid_to", time_literal(OPEN_END_DATE)),
            "is_current": isnull("valid_to"),
        }
    )
    dimension.upsert(versions, remove_others=True)
    return dimension


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's country and credit card history, with one surrogate key per version."""
    customers, change_log = read_sources(
        spark, data_dir, "store_customers", "source_edits"
    )
    return load_customer_versions(
        customers, change_log, create_scratch_dir(spark, "warehouse")
    ).members()


def multi_source_dimension(spark: SparkSession, target: str) -> Dimension:
    """Return the customer dimension shared by all source systems, whose IDs may collide."""
    return Dimension(
        spark,
        f"{target}/dim_customer_source",
        key="customer_key",
        columns="""source_system string, source_id bigint, customer_name string, country string,
            first_load int""",
        natural_key=["source_system", "source_id"],
    )


def customers_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store and partner customers, tagging each row with its ``source_system``."""
    store, partner, nations = read_sources(
        spark, data_dir, "store_customers", "customer", "nation"
    )
    partner_with_nation = partner.join(
        nations, col("c_nationkey") == col("n_nationkey"), "left"
    )
    return (
        store.select(lit("store"), "customerid", "lastname", "country")
        .union(
            partner_with_nation.select(lit("partner"), "c_custkey", "c_name", "n_name")
        )
        .toDF("source_system", "source_id", "customer_name", "country")
    )


def dim_multi_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared customer dimension in two loads: the store only, then both sources."""
    dimension = multi_source_dimension(spark, create_scratch_dir(spark, "warehouse"))
    customers = customers_from_all_sources(spark, data_dir)
    for load_id, batch in enumerate(
        [customers.where("source_system = 'store'"), customers], start=1
    ):
        dimension.add(batch.withColumn("first_load", lit(load_id)))
    return dimension.members()
