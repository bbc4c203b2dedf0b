"""Inferred dimension members for orders that arrive before their customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, min_by, struct

from tablewright.functions.times import time_literal
from tablewright.operators.changes import MIN_VALID_FROM, DELETE, extract_table_changes
from tablewright.operators.dimensions import UNKNOWN, UNKNOWN_KEY, Dimension
from tablewright.operators.joins import join_null_safe
from tablewright.session import checkpoint, create_scratch_dir
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import read_sources


class InferredMemberLoader:
    """Loads a customer dimension and order facts under ``target`` without ever rekeying the facts.

    An order whose customer is missing references a placeholder instead of the unknown member. When
    the customer record arrives, the placeholder is updated and keeps its surrogate key.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.dimension = Dimension(
            spark,
            f"{target}/dim_customer_inferred",
            key="customer_key",
            columns="""customerid bigint, inferred_at timestamp_ntz, early_order_count bigint,
                is_resolved boolean, country string""",
            natural_key=["customerid"],
        )
        self.facts = StoredTable(
            spark,
            f"{target}/fact_order_inferred",
            """orderid bigint NOT NULL, customer_key bigint NOT NULL, netamount decimal(12,2),
            entered_at timestamp_ntz, is_early boolean NOT NULL""",
        )

    def load_customers(self, customers: DataFrame) -> None:
        """Resolve matching placeholders with the customer's ``country``, and insert new customers."""
        if self.dimension.exists():
            unresolved = (
                self.dimension.members().where("NOT is_resolved").drop("country")
            )
            resolved = unresolved.join(
                customers.select("customerid", "country"), "customerid"
            )
            self.dimension.update(resolved.withColumn("is_resolved", lit(True)))
        non_inferred_defaults = {
            "inferred_at": time_literal(MIN_VALID_FROM),
            "early_order_count": lit(0),
            "is_resolved": lit(True),
        }
        self.dimension.add(customers.withColumns(non_inferred_defaults))

    def load_orders(self, orders: DataFrame) -> None:
        """Insert a placeholder for each missing customer, then append the facts not yet stored."""
        placeholders = (
            orders.dropna(subset=["customerid"])
            .groupBy("customerid")
            .agg(
                F.min("entered_at").alias("inferred_at"),
                count("*").alias("early_order_count"),
            )
            .withColumns({"is_resolved": lit(False), "country": lit(UNKNOWN)})
        )
        self.dimension.add(placeholders)
        key_lookup = self.dimension.members().selectExpr(
            "customerid", "customer_key", "NOT is_resolved AS is_early"
        )
        new_facts = self.facts.without_stored(orders, ["orderid"]).join(
            key_lookup, "customerid", "left"
        )
        self.facts.append(
            new_facts.fillna({"customer_key": UNKNOWN_KEY, "is_early": False})
        )
        self._recount_early_orders()

    def inferred_members(self) -> DataFrame:
        """Return the members that were created as placeholders."""
        return self.dimension.members().where("early_order_count > 0")

    def _recount_early_orders(self) -> None:
        """Recompute early order statistics from the stored facts, so retries cannot double-count."""
        early_orders = self.facts.read().where("is_early").groupBy("customer_key")
        stats = early_orders.agg(
            F.min("entered_at").alias("first"), count("*").alias("orders")
        )
        members_with_stats = self.inferred_members().join(stats, "customer_key")
        updates = {"inferred_at": col("first"), "early_order_count": col("orders")}
        self.dimension.update(
            members_with_stats.where("orders <> early_order_count").withColumns(updates)
        )


def get_first_customer_records(change_log: DataFrame) -> DataFrame:
    """Return the timestamp and country of each customer's first non-delete change."""
    changes = extract_table_changes(change_log, "customerid", ["country"]).where(
        col("op") != DELETE
    )
    # Bitwise NOT reverses the ID order, so timestamp ties resolve to the highest edit_id.
    sort_key = struct("edited_at", bitwise_not("edit_id"))
    return changes.groupBy("customerid").agg(
        F.min("edited_at").alias("arrived_at"),
        min_by("country", sort_key).alias("country"),
    )


def inferred_customer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inferred from early-arriving orders, and whether each is now resolved.

    Loads the existing customers first, then the early-arriving orders, then the late-arriving
    customers, and finally the remaining orders.
    """
    orders, customers, change_log = read_sources(
        spark, data_dir, "store_orders", "store_customers", "source_edits"
    )
    orphan_orders = orders.dropna(subset=["customerid"]).join(
        customers, "customerid", "left_anti"
    )
    late_customers = checkpoint(
        get_first_customer_records(
            change_log.join(customers, "customerid", "left_anti")
        )
    )
    orders_with_arrival = join_null_safe(
        orphan_orders, late_customers, ["customerid"], "left"
    )
    loader = InferredMemberLoader(spark, create_scratch_dir(spark, "warehouse"))
    loader.load_customers(customers)
    loader.load_orders(
        checkpoint(
            orders_with_arrival.where("arrived_at IS NULL OR entered_at < arrived_at")
        )
    )
    loader.load_customers(late_customers)
    loader.load_orders(orders)
    return loader.inferred_members()
