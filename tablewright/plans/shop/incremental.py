"""Maintain the daily fraud loss incrementally, processing only what changed in each load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tablewright.functions.cards import luhn_valid
from tablewright.functions.times import in_time_range
from tablewright.operators.changes import DELETE
from tablewright.operators.joins import join_null_safe
from tablewright.plans.shop.customers import CustomerTable
from tablewright.plans.shop.reports import invalid_card_holders
from tablewright.session import checkpoint, run_concurrently, create_scratch_dir
from tablewright.sources.stored import (
    KEY_BUCKETS,
    TOMBSTONE_COLUMN,
    KeyedTable,
    StoredTable,
    key_bucket,
)
from tablewright.sources.tables import read_sources

LOAD_CUTOFFS = (datetime(2024, 7, 1), datetime(2024, 12, 1))

_DAY_KEY = ["orderdate", "country"]
_TOTAL_COLUMNS = ["order_count", "amount_count", "netamount"]


def aggregate_customer_daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer and day, which limits join skew from high-volume customers."""
    return orders.groupBy("customerid", "orderdate").agg(
        count("*").alias("order_count"),
        count("netamount").alias("amount_count"),
        F.sum("netamount").alias("netamount"),
    )


class LossTable:
    """The persisted loss per day and country, updated by adding or retracting order totals.

    Non-null amounts are counted too, so that a sum reverts to null when the last one is retracted.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = """orderdate date, country string, order_count bigint NOT NULL,
            amount_count bigint NOT NULL, netamount decimal(22,2)"""
        self._table = KeyedTable(spark, path, schema, _DAY_KEY)

    def adjust(self, signed_totals: DataFrame, load_id: int) -> None:
        """Apply :func:`aggregate_customer_daily_totals` rows to the stored loss.

        Each row also needs a ``country`` and a ``sign``: 1 adds the totals and -1 retracts them.
        """
        deltas = signed_totals.groupBy(_DAY_KEY).agg(
            *(
                expr(f"sum(IF(sign < 0, -{c}, {c})) AS {c}_change")
                for c in _TOTAL_COLUMNS
            )
        )
        updated_totals = join_null_safe(
            deltas, self._table.read(), _DAY_KEY, "left"
        ).selectExpr(
            *_DAY_KEY,
            *(f"ifnull({c}, 0) + ifnull({c}_change, 0) AS {c}" for c in _TOTAL_COLUMNS),
        )
        derived_columns = {
            "netamount": when(col("amount_count") > 0, col("netamount")),
            TOMBSTONE_COLUMN: col("order_count") == 0,
        }
        self._table.merge(updated_totals.withColumns(derived_columns), load_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("amount_count")


class IncrementalFraudLossLoader:
    """Maintain the loss table under ``target``, along with its customer and daily total tables.

    Each load evaluates its new orders against the current cards. Earlier orders are reprocessed
    only if an edit changes the customer's country or whether the card is invalid. Customers and
    daily totals are bucketed by customer, so a load reads only the affected buckets.
    """

    def __init__(
        self, spark: SparkSession, target: str, num_buckets: int = KEY_BUCKETS
    ):
        self.customers = CustomerTable(spark, f"{target}/customers", num_buckets)
        self.loss = LossTable(spark, f"{target}/loss")
        schema = """customerid bigint, orderdate date, order_count bigint, amount_count bigint,
            netamount decimal(22,2)"""
        bucket = key_bucket("customerid", num_buckets)
        self._days = StoredTable(spark, f"{target}/orders", schema, bucket)

    def load(self, orders: DataFrame, change_log: DataFrame, load_id: int) -> None:
        """Ingest new orders and edits. A partially completed load is safe to retry."""
        spark = orders.sparkSession
        changes, daily_totals = run_concurrently(
            spark,
            lambda: checkpoint(self.customers.changes(change_log, load_id)),
            lambda: checkpoint(aggregate_customer_daily_totals(orders)),
        )
        run_concurrently(
            spark,
            lambda: self.customers.store(changes, load_id),
            lambda: self._days.append(daily_totals, load_id),
        )
        buyers = self.customers.look_up(
            daily_totals.select("customerid").distinct(), before_load=load_id + 1
        )
        new_losses = daily_totals.join(
            invalid_card_holders(buyers), "customerid"
        ).withColumn("sign", lit(1))
        adjustments = checkpoint(_get_loss_adjustments(changes))
        prior_totals = self._days.read(
            before_load=load_id, partitions=self._days.partitions_of(adjustments)
        )
        self.loss.adjust(
            prior_totals.join(adjustments, "customerid").unionByName(new_losses),
            load_id,
        )


def fraud_loss_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Ingest all orders and edits in loads split at ``cutoffs`` and return the loss table."""
    orders, customers, change_log = read_sources(
        spark, data_dir, "store_orders", "store_customers", "source_edits"
    )
    loader = IncrementalFraudLossLoader(spark, create_scratch_dir(spark, "fraud-loss"))
    loader.customers.start(customers)
    for load_id, period in enumerate(pairwise([None, *sorted(cutoffs), None]), start=1):
        new_orders = orders.where(in_time_range("entered_at", *period))
        loader.load(
            new_orders, change_log.where(in_time_range("edited_at", *period)), load_id
        )
    return loader.loss.read()


def _get_loss_adjustments(changes: DataFrame) -> DataFrame:
    """Return the countries where a changed customer's orders must be added or retracted.

    ``sign`` is 1 to add the orders to the country's loss and -1 to retract them.
    """
    signed_states = changes.selectExpr(
        "customerid",
        """stack(2, country, creditcard, op, 1, old_country, old_creditcard, old_op, -1)
            AS (country, creditcard, op, sign)""",
    )
    return (
        signed_states.where((col("op") != DELETE) & ~luhn_valid("creditcard"))
        .groupBy("customerid", "country")
        .agg(F.sum("sign").alias("sign"))
        .where("sign <> 0")
    )
