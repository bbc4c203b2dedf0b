"""SCD Type 2 history of the daily fraud loss as orders arrive and cards are corrected."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tablewright.functions.times import time_literal
from tablewright.operators.changes import apply_changes, change_precedence
from tablewright.operators.history import SnapshotHistory, versions_as_of
from tablewright.plans.shop.corrections import build_card_states
from tablewright.plans.shop.customers import TRACKED_COLUMNS
from tablewright.plans.shop.models import FRAUD_LOSS
from tablewright.session import checkpoint, create_scratch_dir
from tablewright.sources.tables import read_sources

QUARTER_ENDS = (
    datetime(2024, 4, 1),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
)
AUDIT_TIMESTAMPS = (datetime(2024, 3, 1), datetime(2024, 8, 15), datetime(2024, 10, 1))


def snapshot_fraud_loss(
    spark: SparkSession,
    data_dir: str,
    target: str,
    snapshot_times: Sequence[datetime],
    close_absent: bool = False,
) -> SnapshotHistory:
    """Record the loss as of each of ``snapshot_times`` in the history table at ``target``.

    By default, a row that is missing from a later snapshot stays current. This happens, for
    example, when a day's only invalid card is corrected.
    """
    orders, customers, change_log = read_sources(
        spark, data_dir, "store_orders", "store_customers", "source_edits"
    )
    history = SnapshotHistory(
        spark,
        target,
        columns="id string, orderdate date, country string, netamount decimal(22,2)",
        key="id",
        checked=["netamount"],
        close_absent=close_absent,
    )
    snapshot_times = history.unrecorded(snapshot_times)
    if not snapshot_times:
        return history
    losses = checkpoint(
        _compute_loss_snapshots(
            orders, build_card_states(customers, change_log), snapshot_times
        )
    )

    def get_loss_snapshot(snapshot_time: datetime) -> DataFrame:
        snapshot = losses.where(col("snapshot") == snapshot_times.index(snapshot_time))
        return spark.sql(
            FRAUD_LOSS.query, fraud_orders=snapshot.withColumn("is_valid", lit(False))
        )

    history.record_each(get_loss_snapshot, snapshot_times)
    return history


def fraud_loss_history(
    spark: SparkSession,
    data_dir: str,
    snapshot_times: Sequence[datetime] = QUARTER_ENDS,
) -> DataFrame:
    """Return every version of the loss per day and country across ``snapshot_times``."""
    history = snapshot_fraud_loss(
        spark, data_dir, create_scratch_dir(spark, "loss-history"), snapshot_times
    )
    return history.read().drop("end_reason")


def fraud_loss_history_with_deletes(
    spark: SparkSession,
    data_dir: str,
    snapshot_times: Sequence[datetime] = QUARTER_ENDS,
) -> DataFrame:
    """Return the loss history with ``end_reason``, closing rows that drop out of a snapshot."""
    target = create_scratch_dir(spark, "loss-history")
    history = snapshot_fraud_loss(
        spark, data_dir, target, snapshot_times, close_absent=True
    )
    return history.read().select(
        "id", "netamount", "valid_from", "valid_to", "end_reason"
    )


def fraud_loss_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = AUDIT_TIMESTAMPS,
    snapshot_times: Sequence[datetime] = QUARTER_ENDS,
) -> DataFrame:
    """Query the history table for the reported loss at each of ``as_of_times``."""
    history = snapshot_fraud_loss(
        spark, data_dir, create_scratch_dir(spark, "loss-history"), snapshot_times
    )
    return versions_as_of(history.read(), as_of_times).select(
        "as_of", "id", "netamount", "valid_from"
    )


def card_history(
    spark: SparkSession,
    data_dir: str,
    snapshot_times: Sequence[datetime] = QUARTER_ENDS,
) -> DataFrame:
    """Return each customer's card versions, with the country as of each one's first snapshot."""
    customers, change_log = read_sources(
        spark, data_dir, "store_customers", "source_edits"
    )
    customers = customers.select("customerid", *TRACKED_COLUMNS)
    history = SnapshotHistory(
        spark,
        create_scratch_dir(spark, "card-history"),
        columns="customerid bigint, country string, creditcard string",
        key="customerid",
        checked=["creditcard"],
    )
    history.record_each(
        lambda ts: apply_changes(customers, change_log, "customerid", ts),
        snapshot_times,
    )
    return history.read().select(*customers.columns, "valid_from", "valid_to")


def cards_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = AUDIT_TIMESTAMPS,
) -> DataFrame:
    """Query the card history for each customer's card at each of ``as_of_times``."""
    versions = versions_as_of(card_history(spark, data_dir), as_of_times)
    return versions.select("as_of", "customerid", "creditcard")


def _compute_loss_snapshots(
    orders: DataFrame, card_states: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Compute the loss per day, country and ``snapshot``.

    ``snapshot`` is a zero-based index into ``snapshot_times``, which must be ascending. Orders are
    aggregated and cards are validated only once, regardless of the number of snapshots.
    """
    cutoffs = [time_literal(ts) for ts in snapshot_times]
    first_seen = coalesce(
        *(when(col("entered_at") <= ts, i) for i, ts in enumerate(cutoffs))
    )
    order_totals = (
        orders.where(col("entered_at") <= cutoffs[-1])
        .groupBy("customerid", "orderdate", first_seen.alias("first_seen"))
        .agg(F.sum("netamount").alias("netamount"))
    )
    card = struct("country", "is_valid")
    is_initial = isnull("edited_at")
    latest_cards = (
        max_by(card, when(is_initial | (col("edited_at") <= ts), change_precedence()))
        for ts in cutoffs
    )
    customer_cards = card_states.groupBy("customerid").agg(
        array(*latest_cards).alias("cards")
    )
    return (
        order_totals.join(
            customer_cards.where(array_contains("cards.is_valid", False)), "customerid"
        )
        .select("*", posexplode("cards").alias("snapshot", "card"))
        .where("snapshot >= first_seen AND NOT card.is_valid")
        .groupBy("snapshot", "orderdate", "card.country")
        .agg(F.sum("netamount").alias("netamount"))
    )
