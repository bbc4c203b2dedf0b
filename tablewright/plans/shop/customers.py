"""Replicate the customer table through change log upserts or into a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tablewright.operators.changes import (
    DELETE,
    to_inserts,
    extract_table_changes,
    split_by_id_range,
    change_precedence,
    get_latest_changes,
)
from tablewright.session import create_scratch_dir
from tablewright.sources.database import Database
from tablewright.sources.stored import KEY_BUCKETS, KeyedTable, key_bucket
from tablewright.sources.tables import read_source, read_sources

TRACKED_COLUMNS = ("country", "creditcard")
TEXT_COLUMNS = ("firstname", "lastname", *TRACKED_COLUMNS)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "store_customers")


class CustomerTable:
    """A persisted customer table, updated by merging numbered loads of the change log.

    Each row records the edit that last updated it, and deletes are soft deletes, so a
    late-arriving older edit has no effect.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = KEY_BUCKETS):
        schema = """customerid bigint NOT NULL, firstname string, lastname string, country string,
            creditcard string, edited_at timestamp_ntz, edit_id bigint, op string NOT NULL"""
        bucket = key_bucket("customerid", num_buckets)
        self._table = KeyedTable(spark, path, schema, ["customerid"], bucket)

    def start(self, customers: DataFrame) -> None:
        """Write the initial customer snapshot as load 0, unless the table already exists."""
        if not self._table.exists():
            self._table.replace(to_inserts(customers, at=None), load=0)

    def changes(self, change_log: DataFrame, load_id: int) -> DataFrame:
        """Return the rows that a load upserts, even if that load has already been written.

        Each row includes its previous values as ``old_country``, ``old_creditcard`` and ``old_op``.
        """
        edits = extract_table_changes(change_log, "customerid", TRACKED_COLUMNS)
        existing = self._table.look_up(
            edits.select("customerid").distinct(), before_load=load_id
        )
        old_values = existing.select(
            "customerid",
            "firstname",
            "lastname",
            change_precedence().alias("standing"),
            *(col(name).alias(f"old_{name}") for name in (*TRACKED_COLUMNS, "op")),
        )
        joined = get_latest_changes(edits, ["customerid"]).join(
            old_values, "customerid", "left"
        )
        is_newer = isnull("standing") | (change_precedence() > col("standing"))
        return joined.where(is_newer).drop("standing")

    def store(self, changes: DataFrame, load_id: int) -> None:
        self._table.merge(changes, load_id)

    def merge(self, change_log: DataFrame, load_id: int) -> None:
        self.store(self.changes(change_log, load_id), load_id)

    def read(self) -> DataFrame:
        """Return the non-deleted customers, with their last edit time as ``updated_at``."""
        return _select_active_customers(self._table.read())

    def look_up(self, customer_ids: DataFrame, before_load: int) -> DataFrame:
        """Like :meth:`read`, but for the given ``customerid`` values as they were before a load."""
        return _select_active_customers(self._table.look_up(customer_ids, before_load))


def customer_upsert(
    spark: SparkSession, data_dir: str, num_loads: int = 3
) -> DataFrame:
    """Upsert the full change log in ``num_loads`` edit id ranges and return the customer table."""
    customers, change_log = read_sources(
        spark, data_dir, "store_customers", "source_edits"
    )
    table = CustomerTable(spark, create_scratch_dir(spark, "customers"))
    table.start(customers)
    for load_id, edits in enumerate(
        split_by_id_range(change_log, "edit_id", num_loads), start=1
    ):
        table.merge(edits, load_id)
    return table.read()


def load_customers_into_database(
    customers: DataFrame, database: Database, table_name: str = "store_customers"
) -> DataFrame:
    """Append the customers that are not yet in a database table, then read the table back."""
    text_ddl = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
    target = database.table(
        table_name, f"customerid bigint NOT NULL, {text_ddl}", key="customerid"
    )
    target.append_new(customers)
    return target.read(customers.sparkSession)


def database_customer_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the customers into a relational database and read them back.

    ``database`` defaults to a new embedded database, which only works on a single machine.
    """
    customers = read_customers(spark, data_dir)
    return load_customers_into_database(customers, database or Database.embedded())


def _select_active_customers(df: DataFrame) -> DataFrame:
    updated_at = col("edited_at").alias("updated_at")
    return df.where(col("op") != DELETE).select("customerid", *TEXT_COLUMNS, updated_at)
