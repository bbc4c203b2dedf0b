"""Individual pipeline steps from poll ingestion to alerting, each run over the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.geo import haversine_km
from tablewright.functions.times import to_epoch_seconds, from_epoch_seconds
from tablewright.plans.positions.feed import read_country_lookup, read_positions
from tablewright.session import create_scratch_dir
from tablewright.sources.files import read_json, write_json


def ingestion_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid poll's event time and ingestion delay in seconds."""
    return read_positions(spark, data_dir).select(
        "poll_id",
        from_epoch_seconds(col("event_second")).alias("event_timestamp"),
        (to_epoch_seconds(col("landed_at")) - col("event_second")).alias(
            "delay_seconds"
        ),
    )


def distances_from_station(
    spark: SparkSession, data_dir: str, latitude: float = 0.0, longitude: float = 0.0
) -> DataFrame:
    """Compute the great-circle distance from a ground station to each position."""
    distance_km = haversine_km(
        lit(latitude), lit(longitude), col("latitude"), col("longitude")
    )
    return read_positions(spark, data_dir).select(
        "poll_id", distance_km.alias("distance_km")
    )


def nearest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's nearest country and exact distance, or null if none is in range."""
    geocoded = read_country_lookup(spark, data_dir).attach_to(
        read_positions(spark, data_dir)
    )
    return geocoded.select(
        "poll_id", "latitude", "longitude", "country", "continent", "distance_km"
    )


def export_nearest_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write :func:`nearest_countries` as JSON under ``output_dir``, and read the files back."""
    records = nearest_countries(spark, data_dir)
    path = f"{output_dir or create_scratch_dir(spark, 'positions')}/nearest_country"
    write_json(records, path)
    return read_json(spark, path, records.schema)
