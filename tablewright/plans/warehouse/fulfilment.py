"""An accumulating snapshot fact table: one row per order, updated as its line items ship."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, explode, expr

from tablewright.functions.times import in_time_range
from tablewright.operators.audit import ForeignKey, enforce_rules
from tablewright.operators.dimensions import DateDimension
from tablewright.plans.warehouse.dimensions import load_calendar
from tablewright.session import checkpoint, create_scratch_dir
from tablewright.sources.stored import KEY_BUCKETS, KeyedTable, key_bucket
from tablewright.sources.tables import read_sources

LOAD_CUTOFFS = (datetime(1997, 1, 1), datetime(2000, 1, 1))

_MILESTONES = ("order_date", "first_ship_date", "last_ship_date")
_FULFILMENT_SCHEMA = """orderid bigint NOT NULL, order_date_key int NOT NULL,
    first_ship_date_key int NOT NULL, last_ship_date_key int NOT NULL, line_count bigint NOT NULL,
    amount double, days_to_first_ship int, days_to_last_ship int, has_order boolean NOT NULL,
    order_date date, first_ship_date date, last_ship_date date"""


class OrderFulfilmentTable:
    """The fact table under ``target``, with date keys for each order's milestones.

    Line items that arrive before their order are aggregated into a row that ``read`` excludes
    until the order is loaded.
    """

    def __init__(
        self, spark: SparkSession, target: str, num_buckets: int = KEY_BUCKETS
    ):
        path = f"{target}/fact_order_fulfilment"
        bucket_expr = key_bucket("orderid", num_buckets)
        self._table = KeyedTable(
            spark, path, _FULFILMENT_SCHEMA, ["orderid"], bucket_expr
        )
        self._target = target

    def read(self) -> DataFrame:
        return self._table.read().where("has_order").drop("has_order", *_MILESTONES)

    def load(self, orders: DataFrame, lines: DataFrame, load_id: int) -> None:
        """Merge new orders and newly shipped line items. Idempotent for a given ``load_id``."""
        if self._table.has_load(load_id):
            return
        order_events = orders.selectExpr(
            "o_orderkey AS orderid",
            "true AS has_order",
            "date(o_orderdate) AS order_date",
        )
        ship_events = lines.selectExpr(
            "l_orderkey AS orderid",
            "date(l_shipdate) AS first_ship_date",
            "date(l_shipdate) AS last_ship_date",
            "1L AS line_count",
            "nanvl(l_extendedprice, NULL) AS amount",
        )
        updates = checkpoint(
            _aggregate_by_order(
                order_events.unionByName(ship_events, True).dropna(subset=["orderid"])
            )
        )
        existing = self._table.look_up(updates.select("orderid")).select(
            updates.columns
        )
        milestone_dates = updates.select(explode(array(*_MILESTONES)))
        calendar = load_calendar(milestone_dates, self._target)

        def validate(written: DataFrame) -> None:
            rules = [
                ForeignKey(f"facts.{name}_key", "calendar.date_key")
                for name in _MILESTONES
            ]
            enforce_rules({"facts": written, "calendar": calendar.read()}, rules)

        derived_columns = {
            **{f"{name}_key": DateDimension.key_of(col(name)) for name in _MILESTONES},
            "days_to_first_ship": datediff("first_ship_date", "order_date"),
            "days_to_last_ship": datediff("last_ship_date", "order_date"),
        }
        self._table.merge(
            _aggregate_by_order(updates.union(existing)).withColumns(derived_columns),
            load_id,
            validate,
        )


def fact_order_fulfilment(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Return each order's milestones and lead times after incremental loads split at ``cutoffs``."""
    orders, lines = read_sources(spark, data_dir, "orders", "lineitem")
    facts = OrderFulfilmentTable(spark, create_scratch_dir(spark, "warehouse"))
    for load_id, period in enumerate(pairwise([None, *sorted(cutoffs), None]), start=1):
        new_orders = orders.where(in_time_range("o_orderdate", *period))
        facts.load(
            new_orders, lines.where(in_time_range("l_shipdate", *period)), load_id
        )
    return facts.read()


def _aggregate_by_order(df: DataFrame) -> DataFrame:
    return df.groupBy("orderid").agg(
        expr("ifnull(max(has_order), false) AS has_order"),
        expr("min(order_date) AS order_date"),
        expr("min(first_ship_date) AS first_ship_date"),
        expr("max(last_ship_date) AS last_ship_date"),
        expr("ifnull(sum(line_count), 0) AS line_count"),
        expr("sum(amount) AS amount"),
    )
