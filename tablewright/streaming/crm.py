"""Streaming jobs for the CRM feed of new customers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.crm.load import CrmTables, parse_once
from tablewright.plans.crm.trend import AgeTrend, births, send_trend_alerts
from tablewright.session import run_concurrently
from tablewright.streaming.landing import start_loads


def ingest_customers(
    lines: DataFrame, target: str, drain: bool = False
) -> StreamingQuery:
    """Load each incoming line into the ``CrmTables`` at ``target`` exactly once."""
    tables = CrmTables(lines.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.store(parse_once(batch_df), batch_id)

    return start_loads(lines, process_batch, target, drain, "crm-ingest", ["customers"])


def follow_age_trend(
    lines: DataFrame, target: str, drain: bool = False
) -> StreamingQuery:
    """Load incoming customers, add each run to the ``AgeTrend`` at ``target`` and send alerts.

    If a later batch updates a run, its alert is updated too, so each run has one alert in one
    output.
    """
    spark = lines.sparkSession
    tables = CrmTables(spark, target)
    trend = AgeTrend(spark, target)

    def update_trend_and_alert(parsed_df: DataFrame, batch_id: int) -> None:
        read_prior_customers = partial(tables.customers.read, before_load=batch_id)
        runs_df = trend.extend(
            births(parsed_df.where("reason IS NULL")), read_prior_customers, batch_id
        )
        send_trend_alerts(runs_df, target, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_once(batch_df)
        run_concurrently(
            spark,
            partial(tables.store, parsed_df, batch_id),
            partial(update_trend_and_alert, parsed_df, batch_id),
        )

    return start_loads(lines, process_batch, target, drain, "age-trend", ["customers"])
