"""Parse the compound text columns of the phone listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, when

from tablewright.functions.text import (
    LIST_SEPARATORS,
    extract_before_unit,
    contains_any,
    extract_first_match,
    split_list_items,
    split_dimensions,
    to_decimal,
    extract_variant_label,
)
from tablewright.sources.csv_records import read_csv_records
from tablewright.sources.tables import read_source, source_schema

# Values of at most these lengths are placeholders, such as "-" or "5 lines".
PLACEHOLDER_LENGTHS = {"body_weight": 10, "display_resolution": 20}
DEFAULT_CONFIG = "Standard"
WEIGHT_UNIT = "g"
BODY_DIMENSIONS = ("height", "width", "depth")

_RESOLUTION_PATTERN = r"(?<![0-9])([0-9]++) x ([0-9]++) pixels"
_ASPECT_RATIO_PATTERN = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?:[0-9]++(?:\.[0-9]++)?) ratio"
_PIXEL_DENSITY_PATTERN = r"(?<![0-9])([0-9]++) ppi"


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "phone_listings")


def drop_placeholders(listings: DataFrame) -> DataFrame:
    """Filter out listings whose weight or display resolution is null or a placeholder."""
    for name, length in PLACEHOLDER_LENGTHS.items():
        listings = listings.where(F.length(name) > length)
    return listings


def has_multiple_weights() -> Column:
    return contains_any(col("body_weight"), LIST_SEPARATORS)


def explode_weights(listings: DataFrame) -> DataFrame:
    """Explode ``body_weight`` into one row per item (``piece``), with a 1-based ``config_no``."""
    items = posexplode(split_list_items(col("body_weight"))).alias("config_no", "piece")
    return listings.select("*", items).withColumn("config_no", col("config_no") + 1)


def parse_body_dimensions() -> dict[str, Column]:
    """Return height, width and depth in millimetres as string columns."""
    return dict(zip(BODY_DIMENSIONS, split_dimensions(col("body_dimensions"))))


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Return one row per phone and configuration, with weight and dimensions as strings.

    Configuration labels are only extracted from listings with multiple weights. In other listings
    the parentheses contain the weight in ounces.
    """
    label = when(
        has_multiple_weights(), extract_variant_label(col("piece"), WEIGHT_UNIT)
    )
    passthrough_cols = [
        name for name in listings.columns if name not in ("row_no", "picture_url_small")
    ]
    return explode_weights(drop_placeholders(listings)).select(
        "row_no",
        "config_no",
        *passthrough_cols,
        coalesce(label, lit(DEFAULT_CONFIG)).alias("config"),
        extract_before_unit(col("piece"), WEIGHT_UNIT).alias("weight"),
        *(dimension.alias(name) for name, dimension in parse_body_dimensions().items()),
    )


def normalize_listing_files(spark: SparkSession, listings_path: str) -> DataFrame:
    """Read the CSV files at ``listings_path`` and apply :func:`normalize_listings`."""
    schema = source_schema("phone_listings")
    return normalize_listings(
        read_csv_records(spark, listings_path, schema, multiline=True)
    )


def typed_body_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each listing's first weight and dimensions to decimals and flag if all four parse."""
    raw_cols = {
        "weight_g": extract_before_unit(col("body_weight"), WEIGHT_UNIT),
        **{
            f"{name}_mm": dimension
            for name, dimension in parse_body_dimensions().items()
        },
    }
    decimal_cols = (
        to_decimal(raw_cols[name], whole_digits=6, scale=2).alias(name)
        for name in raw_cols
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in raw_cols))
    typed = read_listings(spark, data_dir).select("row_no", *decimal_cols)
    return typed.withColumn("is_complete", is_complete)


def parse_display_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first resolution, aspect ratio and pixel density from ``display_resolution``."""
    text = col("display_resolution")
    return read_listings(spark, data_dir).select(
        "row_no",
        extract_first_match(text, _RESOLUTION_PATTERN, 1)
        .try_cast("int")
        .alias("px_width"),
        extract_first_match(text, _RESOLUTION_PATTERN, 2)
        .try_cast("int")
        .alias("px_height"),
        extract_first_match(text, _ASPECT_RATIO_PATTERN).alias("screen_ratio"),
        extract_first_match(text, _PIXEL_DENSITY_PATTERN).try_cast("int").alias("ppi"),
    )
