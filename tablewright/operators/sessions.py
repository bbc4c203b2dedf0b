"""Sessionization: merge overlapping or nearby time intervals into sessions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    sequence,
    when,
)

from tablewright.functions.times import SECONDS_PER_DAY

Totals = Mapping[str, Callable[[str], Column]]


def merge_intervals(
    intervals_df: DataFrame,
    key_col: str,
    max_gap: int,
    aggregations: Totals,
    label: str | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` seconds apart.

    An interval runs from ``first_second`` to ``last_second``; pre-aggregate duplicate intervals
    before calling. If ``label`` is set, a change in that column also starts a new session, and
    intervals must not overlap. ``aggregations`` maps columns to aggregate functions that can be
    reapplied to their partial results, such as ``F.sum`` and ``F.min``.

    Intervals are first merged within each day, which bounds a window partition to 86,400 seconds.
    Only the few sessions near midnight are then merged across days, so no task sorts a key's
    entire history.
    """
    label_cols = [label] if label else []

    def sessionize(df: DataFrame, partition_col: str, across_days: bool) -> DataFrame:
        window = Window.partitionBy(key_col, partition_col).orderBy(
            "first_second", "last_second"
        )
        prev_max_end = F.max("last_second").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = col("first_second") - prev_max_end <= max_gap
        if label:
            is_same_session &= col(label).eqNullSafe(lag(label).over(window))
        if across_days:
            is_same_session &= col("_day") != lag("_day").over(window)
        return (
            df.withColumn("_starts", when(is_same_session, 0).otherwise(1))
            .withColumn("_session", F.sum("_starts").over(window))
            .groupBy(key_col, partition_col, "_session", *label_cols)
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
            .drop("_session")
        )

    daily_df = sessionize(
        _split_at_midnight(intervals_df, aggregations), "_day", across_days=False
    )
    day_start = col("_day") * SECONDS_PER_DAY
    is_interior = (col("first_second") > day_start + max_gap) & (
        col("last_second") < day_start + (SECONDS_PER_DAY - max_gap)
    )
    bucketed_df = daily_df.withColumn("_lane", when(is_interior, col("_day")))
    return sessionize(bucketed_df, "_lane", across_days=True).drop("_lane")


def _split_at_midnight(intervals_df: DataFrame, aggregations: Totals) -> DataFrame:
    """Split each interval into one row per ``_day`` it spans.

    Only the first row keeps the values to aggregate, which avoids double counting.
    """
    first_day = floor(col("first_second") / SECONDS_PER_DAY)
    last_day = floor(col("last_second") / SECONDS_PER_DAY)
    day_start = col("_day") * SECONDS_PER_DAY
    return intervals_df.withColumn(
        "_day", explode(sequence(first_day, last_day))
    ).withColumns(
        {
            "first_second": greatest("first_second", day_start),
            "last_second": least("last_second", day_start + SECONDS_PER_DAY),
            **{
                name: when(col("_day") == first_day, col(name)) for name in aggregations
            },
        }
    )
