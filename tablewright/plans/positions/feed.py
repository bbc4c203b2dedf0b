"""Parse position service responses and build the country lookup for reverse geocoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from tablewright.functions.records import evaluate_once, parse_json_object
from tablewright.functions.text import full_match, strip
from tablewright.operators.nearest import NearestPlace
from tablewright.session import repartition_if_few_splits
from tablewright.sources.csv_records import read_csv_records
from tablewright.sources.tables import read_source, source_schema

# Coordinates arrive as JSON numbers or strings. Reading both as strings preserves precision.
PAYLOAD_SCHEMA = (
    "timestamp bigint, iss_position struct<latitude string, longitude string>"
)

COORDINATE_TYPE = "decimal(9,6)"
MAX_EPOCH_SECONDS = 9_999_999_999
MAX_DISTANCE_KM = 9999
MAX_GAP_SECONDS = 300

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?"


def extract_payloads(files: DataFrame) -> DataFrame:
    """Split raw response files read by the ``binaryFile`` source into one row per payload.

    A file contains either a single, possibly multiline, JSON object or one payload per line. Its
    parent directory name ends in the ``satellite_id``. Each file is loaded whole by one task, so
    this is intended for small files.
    """
    text = regexp_replace(col("content").cast("string"), r"\n\z", "")
    is_single_object = parse_json_object(text, PAYLOAD_SCHEMA).isNotNull()
    payloads = when(is_single_object, array(text)).otherwise(split(text, "\n"))
    satellite_id = regexp_extract("path", "[/=](-?[0-9]+)/[^/]*$", 1).try_cast("bigint")
    return files.select(
        col("path").alias("file"),
        satellite_id.alias("satellite_id"),
        posexplode(payloads).alias("payload_no", "payload"),
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each poll's ``payload`` into columns, all of which are null if it is invalid.

    Adds ``event_second``, ``latitude`` and ``longitude``, plus the coordinates rounded to six
    decimals as ``iss_latitude`` and ``iss_longitude``. A valid payload is one complete JSON object
    with a timestamp in integer epoch seconds and both coordinates in range.
    """
    event_second = col("_answer.timestamp")
    latitude, longitude = (
        col(f"_answer.iss_position.{c}") for c in ("latitude", "longitude")
    )
    is_valid = (
        event_second.between(0, MAX_EPOCH_SECONDS)
        & _is_within_limit(latitude, 90)
        & _is_within_limit(longitude, 180)
    )
    return (
        polls.withColumn(
            "_answer", evaluate_once(parse_json_object(col("payload"), PAYLOAD_SCHEMA))
        )
        .withColumn("_answer", evaluate_once(when(is_valid, col("_answer"))))
        .select(
            *polls.columns,
            event_second.alias("event_second"),
            latitude.cast("double").alias("latitude"),
            longitude.cast("double").alias("longitude"),
            _to_coordinate(latitude).alias("iss_latitude"),
            _to_coordinate(longitude).alias("iss_longitude"),
        )
    )


def parse_valid_positions(polls: DataFrame) -> DataFrame:
    """Apply :func:`parse_polls`, then drop invalid polls and the raw ``payload`` column."""
    return parse_polls(polls).where("event_second IS NOT NULL").drop("payload")


def build_country_lookup(points: DataFrame) -> NearestPlace:
    """Build a nearest-neighbour lookup that adds ``country``, ``continent`` and ``line_no``."""
    countries = points.withColumns(
        {"country": col("country_name"), "continent": strip(col("continent"))}
    )
    return NearestPlace(
        countries, "line_no", ["line_no", "country", "continent"], MAX_DISTANCE_KM
    )


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(
        read_source(spark, data_dir, "position_feed"), "poll_id"
    )


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's valid polls, with nested payload fields flattened into columns."""
    return parse_valid_positions(read_polls(spark, data_dir))


def read_country_lookup(spark: SparkSession, data_dir: str) -> NearestPlace:
    return build_country_lookup(read_source(spark, data_dir, "country_points"))


def read_country_file(spark: SparkSession, path: str) -> NearestPlace:
    """Build the country lookup from a CSV file, mapping columns by position.

    Ties between equidistant countries are broken by file order.
    """
    schema = source_schema("country_points")
    return build_country_lookup(
        read_csv_records(spark, path, schema, multiline=True, by_position=True)
    )


def _to_coordinate(text: Column) -> Column:
    """Cast a string directly to decimal to preserve precision, falling back to a cast via double.

    The fallback is needed because Spark rejects large exponents even for zero, as in ``0e99``.
    """
    return coalesce(
        text.try_cast(COORDINATE_TYPE), text.cast("double").cast(COORDINATE_TYPE)
    )


def _is_within_limit(text: Column, limit: int) -> Column:
    return full_match(text, _NUMBER_PATTERN) & (F.abs(text.try_cast("double")) <= limit)
