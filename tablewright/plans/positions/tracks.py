"""Reports on position feed quality and satellite ground tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, min_by, struct, when

from tablewright.functions.geo import haversine_km
from tablewright.functions.times import to_epoch_seconds, from_epoch_seconds
from tablewright.operators.sessions import merge_intervals
from tablewright.plans.positions.feed import (
    MAX_GAP_SECONDS,
    parse_polls,
    read_country_lookup,
    read_polls,
    read_positions,
)

LATE_THRESHOLD_SECONDS = 60


def position_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late polls per satellite and ingestion date."""
    polls = parse_polls(read_polls(spark, data_dir))
    delay = to_epoch_seconds(col("landed_at")) - col("event_second")
    poll_stats = polls.groupBy(
        "satellite_id", "event_second", col("landed_at").cast("date").alias("landed_on")
    ).agg(
        count("*").alias("polls"),
        F.min("poll_id").alias("first_poll"),
        count_if(delay > LATE_THRESHOLD_SECONDS).alias("late"),
        F.max(delay).alias("delay"),
    )
    # The window sees one row per position and ingestion date, regardless of the duplicate count.
    first_poll_id = F.min("first_poll").over(
        Window.partitionBy("satellite_id", "event_second")
    )
    return (
        poll_stats.withColumn(
            "originals", (col("first_poll") == first_poll_id).cast("int")
        )
        .groupBy("satellite_id", "landed_on")
        .agg(
            expr("sum(polls) AS poll_count"),
            expr("sum(nvl2(event_second, 0, polls)) AS unusable_count"),
            expr("sum(nvl2(event_second, polls - originals, 0)) AS repeated_count"),
            expr("sum(late) AS late_count"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's latest position by event time, with its nearest country."""
    latest_struct = F.max(struct("event_second", "poll_id", "latitude", "longitude"))
    latest = (
        read_positions(spark, data_dir)
        .groupBy("satellite_id")
        .agg(latest_struct.alias("newest"))
    )
    country_lookup = read_country_lookup(spark, data_dir)
    geocoded = country_lookup.attach_to(latest.select("satellite_id", "newest.*"))
    return geocoded.select(
        "satellite_id",
        "poll_id",
        from_epoch_seconds(col("event_second")).alias("event_timestamp"),
        "latitude",
        "longitude",
        "country",
        "distance_km",
    )


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Keep the position with the lowest ``poll_id`` for each satellite and event second."""
    return positions.groupBy("satellite_id", "event_second").agg(
        min_by("latitude", "poll_id").alias("latitude"),
        min_by("longitude", "poll_id").alias("longitude"),
    )


def country_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each satellite's track into contiguous visits with the same nearest country."""
    track = deduplicate_positions(read_positions(spark, data_dir))
    intervals = (
        read_country_lookup(spark, data_dir)
        .attach_to(track)
        .selectExpr(
            "satellite_id",
            "struct(line_no, country) AS nearest",
            "event_second AS first_second",
            "event_second AS last_second",
            "1 AS position_count",
            "distance_km AS closest_km",
        )
    )
    aggregations = {"position_count": F.sum, "closest_km": F.min}
    visits = merge_intervals(
        intervals, "satellite_id", MAX_GAP_SECONDS, aggregations, label="nearest"
    )
    return visits.dropna(subset=["closest_km"]).select(
        "satellite_id",
        from_epoch_seconds(col("first_second")).alias("first_seen"),
        from_epoch_seconds(col("last_second")).alias("last_seen"),
        "nearest.country",
        *aggregations,
    )


def ground_track_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground distance and number of tracking gaps per satellite and day.

    Segments between consecutive positions are measured within each day. The segment that crosses
    midnight is added from each day's first and last positions, so no window partition sorts more
    than one day of a track.
    """
    points = deduplicate_positions(read_positions(spark, data_dir)).select(
        "satellite_id",
        "event_second",
        from_epoch_seconds(col("event_second")).cast("date").alias("event_date"),
        struct("event_second", "latitude", "longitude").alias("point"),
    )
    intraday_window = Window.partitionBy("satellite_id", "event_date").orderBy(
        "event_second"
    )
    metrics = _segment_metrics(col("previous"), col("point"))
    daily_totals = (
        points.withColumn("previous", lag("point").over(intraday_window))
        .groupBy("satellite_id", "event_date")
        .agg(
            count("*").alias("position_count"),
            *(F.sum(value).alias(name) for name, value in metrics.items()),
            F.min("point").alias("point"),
            F.max("point").alias("last_point"),
        )
    )
    cross_day_window = Window.partitionBy("satellite_id").orderBy("event_date")
    return (
        daily_totals.withColumn("previous", lag("last_point").over(cross_day_window))
        .withColumns({name: col(name) + value for name, value in metrics.items()})
        .drop("previous", "point", "last_point")
    )


def _segment_metrics(start: Column, end: Column) -> dict[str, Column]:
    """Return the leg count, gap count and distance for the segment between two points.

    A segment of at most ``MAX_GAP_SECONDS`` is a leg. A longer one is a gap and adds no distance.
    All metrics are zero if ``start`` is null.
    """
    is_leg = end["event_second"] - start["event_second"] <= MAX_GAP_SECONDS
    distance_km = haversine_km(
        start["latitude"], start["longitude"], end["latitude"], end["longitude"]
    )
    return {
        "leg_count": when(is_leg, 1).otherwise(0),
        "gap_count": when(~is_leg, 1).otherwise(0),
        "distance_km": when(is_leg, distance_km).otherwise(0.0),
    }
