"""Point-in-time reports that track each customer's card through the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tablewright.functions.cards import luhn_valid
from tablewright.functions.numbers import MONEY_TOTAL_TYPE
from tablewright.operators.changes import DELETE, to_inserts, extract_table_changes
from tablewright.operators.ordered import OrderedRows, join_as_of, previous, running_sum
from tablewright.plans.shop.customers import TRACKED_COLUMNS
from tablewright.session import checkpoint
from tablewright.sources.tables import read_source, read_sources


def build_card_states(customers: DataFrame, change_log: DataFrame) -> DataFrame:
    """Union each customer's initial row and changes, with the country and card ``is_valid`` flag.

    The initial row has a null timestamp, so it sorts first. ``is_valid`` is null after a delete.
    """
    initial = to_inserts(customers.select("customerid", *TRACKED_COLUMNS), at=None)
    is_valid = when(col("op") != DELETE, luhn_valid("creditcard"))
    return initial.unionByName(
        extract_table_changes(change_log, "customerid", TRACKED_COLUMNS)
    ).select(
        "customerid", "edited_at", "edit_id", "country", is_valid.alias("is_valid")
    )


def fraud_loss_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily loss per country using the card on file when each order was entered.

    Unlike the published loss, this does not change when a card is corrected later.
    """
    orders = read_source(spark, data_dir, "store_orders").drop("tax", "totalamount")
    flagged_orders = join_as_of(
        orders,
        _read_card_states(spark, data_dir),
        key="customerid",
        fact_time="entered_at",
        state_time="edited_at",
        fact_id="orderid",
        state_id="edit_id",
    )
    return (
        flagged_orders.where("NOT is_valid")
        .groupBy("orderdate", "country")
        .agg(count("*").alias("order_count"), F.sum("netamount").alias("netamount"))
    )


def card_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits that made an invalid card valid, with the count and amount of prior orders."""
    # A redelivered edit sorts after its duplicate, whose card is valid, so it is not counted twice.
    corrections = checkpoint(
        OrderedRows.of(
            _read_card_states(spark, data_dir), ["edited_at", "edit_id"], ["customerid"]
        )
        .add(was_invalid=previous(col("is_valid").eqNullSafe(False)))
        .rows.where("is_valid AND was_invalid")
        .selectExpr(
            "customerid",
            "edited_at AS at",
            "0 AS orders",
            "edit_id AS id",
            "0 AS amount",
        )
    )
    orders = (
        read_source(spark, data_dir, "store_orders")
        .join(corrections, "customerid", "left_semi")
        .selectExpr("customerid", "entered_at", "1", "orderid", "ifnull(netamount, 0)")
    )
    events = checkpoint(corrections.union(orders))
    # Corrections sort before orders with the same timestamp, so only earlier orders are counted.
    return (
        OrderedRows.of(events, ["at", "orders", "id"], by=["customerid"])
        .add(
            cleared_orders=running_sum(col("orders")),
            cleared_amount=running_sum(col("amount")),
        )
        .rows.where("orders = 0")
        .select(
            col("id").alias("edit_id"),
            "customerid",
            col("at").alias("edited_at"),
            "cleared_orders",
            col("cleared_amount").cast(MONEY_TOTAL_TYPE),
        )
    )


def _read_card_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card states, checkpointed so that repeated scans do not revalidate the cards."""
    customers, change_log = read_sources(
        spark, data_dir, "store_customers", "source_edits"
    )
    return checkpoint(build_card_states(customers, change_log))
