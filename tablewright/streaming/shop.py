"""Streaming jobs on the shop's orders and change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.changes import (
    to_inserts,
    extract_table_changes,
    build_validity_periods,
)
from tablewright.operators.joins import join_null_safe
from tablewright.plans.shop.customers import TRACKED_COLUMNS
from tablewright.plans.shop.incremental import (
    LossTable,
    aggregate_customer_daily_totals,
)
from tablewright.plans.shop.reports import invalid_card_holders
from tablewright.session import checkpoint
from tablewright.sources.stored import KEY_BUCKETS, KeyedTable, StoredTable, key_bucket
from tablewright.streaming.landing import start_loads


def follow_fraud_loss(
    orders: DataFrame, customers: DataFrame, target: str, drain: bool = False
) -> StreamingQuery:
    """Aggregate streaming orders on invalid cards into :func:`loss_table`.

    Invalid cards are identified from the static ``customers`` snapshot.
    """
    table = loss_table(orders.sparkSession, target)
    card_holders = checkpoint(invalid_card_holders(customers))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        losses = aggregate_customer_daily_totals(batch_df).join(
            card_holders, "customerid"
        )
        table.adjust(losses.withColumn("sign", lit(1)), batch_id)

    return start_loads(orders, process_batch, target, drain, "fraud-loss")


def loss_table(spark: SparkSession, target: str) -> LossTable:
    return LossTable(spark, f"{target}/loss")


def customer_history_table(
    spark: SparkSession, target: str, buckets: int = KEY_BUCKETS
) -> KeyedTable:
    schema = """customerid bigint NOT NULL, country string, creditcard string,
        valid_from timestamp_ntz NOT NULL, valid_to timestamp_ntz"""
    key_columns = ["customerid", "valid_from"]
    bucket = key_bucket("customerid", buckets)
    return KeyedTable(spark, f"{target}/history", schema, key_columns, bucket)


def follow_customer_history(
    log: DataFrame,
    customers: DataFrame,
    target: str,
    drain: bool = False,
    buckets: int = KEY_BUCKETS,
) -> StreamingQuery:
    """Maintain :func:`customer_history_table` (SCD Type 2) from a CDC stream.

    The table is initialized from the ``customers`` snapshot. A late-arriving change can split or
    merge stored versions, or make an earlier no-op change take effect. All changes are therefore
    retained, and each micro-batch recomputes the versions of the affected customers and writes only
    those that differ. Only the buckets of those customers are read, so set ``buckets`` much higher
    than the number of customers per batch.
    """
    spark = log.sparkSession
    history = customer_history_table(spark, target, buckets)
    changes_table = StoredTable(
        spark,
        f"{target}/edits",
        """customerid bigint NOT NULL, country string, creditcard string,
        edited_at timestamp_ntz NOT NULL, edit_id bigint, op string NOT NULL""",
        key_bucket("customerid", buckets),
    )
    if not history.exists():
        initial_df = to_inserts(customers)
        changes_table.append(initial_df, load=0)
        history.replace(
            initial_df.selectExpr("*", "edited_at AS valid_from", "NULL AS valid_to"), 0
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = extract_table_changes(batch_df, "customerid", TRACKED_COLUMNS)
        changes_table.append(new_changes, batch_id)
        affected_keys = checkpoint(new_changes.select("customerid").distinct())
        stored_changes = changes_table.read(
            partitions=changes_table.partitions_of(affected_keys)
        )
        stored_changes = join_null_safe(
            stored_changes, affected_keys, ["customerid"], "left_semi"
        )
        versions = build_validity_periods(stored_changes, "customerid", TRACKED_COLUMNS)
        history.exchange(history.look_up(affected_keys), versions, batch_id)

    return start_loads(log, process_batch, target, drain, "customer-history")
