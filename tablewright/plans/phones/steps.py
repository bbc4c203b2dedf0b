"""Individual phone pipeline steps, each applied to the raw data to show its effect in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tablewright.functions.text import (
    extract_before_unit,
    normalize_separators,
    to_decimal,
    extract_variant_label,
)
from tablewright.operators.duplicates import drop_duplicates_keep_first
from tablewright.operators.joins import join_with_suffix
from tablewright.operators.missing import fill_backward, fill_forward, fill_median
from tablewright.operators.quantiles import measure_counts, quantiles
from tablewright.operators.ranking import sample_n_rows
from tablewright.plans.phones.listings import (
    WEIGHT_UNIT,
    parse_body_dimensions,
    drop_placeholders,
    has_multiple_weights,
    read_listings,
    explode_weights,
)
from tablewright.plans.phones.merge import read_prices
from tablewright.plans.phones.specs import MEASURES, READABLE_NAMES, read_specs
from tablewright.session import create_scratch_dir
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.tables import read_source


def specs_with_readable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the spec columns to match the cleaned table."""
    return read_specs(spark, data_dir).withColumnsRenamed(READABLE_NAMES)


def sample_specs(
    spark: SparkSession, data_dir: str, count: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the specs."""
    return sample_n_rows(read_specs(spark, data_dir), ["row_no"], count, seed)


def distinct_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the specs, keeping the first occurrence."""
    return drop_duplicates_keep_first(read_specs(spark, data_dir), "row_no")


def specs_missing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specs with a null weight, which median imputation would fill."""
    return read_specs(spark, data_dir).where("mobile_wt IS NULL")


def complete_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specs with no missing values."""
    return read_source(spark, data_dir, "phone_specs").dropna()


def specs_with_zero_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null front camera values with 0, meaning no front camera."""
    return read_specs(spark, data_dir).fillna({"fc": 0.0})


def specs_with_median_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null weights with the median."""
    return fill_median(read_specs(spark, data_dir), ["mobile_wt"])


def specs_with_listed_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spec's weight, falling back to the listing with the same ``row_no`` if null."""
    grams = to_decimal(
        extract_before_unit(col("body_weight"), WEIGHT_UNIT), whole_digits=6, scale=2
    )
    listing_weights = read_listings(spark, data_dir).select(
        "row_no", grams.alias("listed")
    )
    joined = read_specs(spark, data_dir).join(listing_weights, "row_no", "left")
    return joined.select("row_no", coalesce("mobile_wt", "listed").alias("mobile_wt"))


def specs_with_backfilled_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null RAM values from the next non-null value in file order."""
    return fill_backward(read_specs(spark, data_dir), ["ram"], ["row_no"])


def specs_with_forward_filled_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null RAM values in file order within each price range."""
    return fill_forward(
        read_specs(spark, data_dir), ["ram"], ["row_no"], by=["price_range"]
    )


def quartiles_by_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact quartiles and interquartile range per price range."""
    counts = measure_counts(read_specs(spark, data_dir), MEASURES, ["price_range"])
    return quantiles(counts, ["price_range", "measure"]).withColumn(
        "iqr", expr("q3 - q1")
    )


def listings_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out listings whose weight or display resolution is null or a placeholder."""
    return drop_placeholders(read_listings(spark, data_dir))


def listings_with_multiple_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose ``body_weight`` contains a list separator."""
    return read_listings(spark, data_dir).where(has_multiple_weights())


def first_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's first weight in grams as a string."""
    weight = extract_before_unit(col("body_weight"), WEIGHT_UNIT)
    return read_listings(spark, data_dir).select("row_no", weight.alias("weight"))


def delimited_weight_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the list separators in ``body_weight`` to the ``//`` split delimiter."""
    delimited = normalize_separators(col("body_weight"))
    return read_listings(spark, data_dir).select(
        "row_no", delimited.alias("body_weight")
    )


def exploded_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing's ``body_weight`` into one row per list item."""
    return explode_weights(read_listings(spark, data_dir)).select(
        "row_no", "config_no", "piece"
    )


def configuration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weight list items per configuration label. Unlabelled items are grouped under null."""
    label = extract_variant_label(col("piece"), WEIGHT_UNIT).alias("config")
    exploded = explode_weights(listings_with_multiple_weights(spark, data_dir))
    return exploded.groupBy(label).agg(F.count("*").alias("piece_count"))


def listing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's height, width and depth as strings."""
    dimensions = (
        dimension.alias(name) for name, dimension in parse_body_dimensions().items()
    )
    return read_listings(spark, data_dir).select("row_no", *dimensions)


def specs_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the specs and listings on file position (``row_no``)."""
    specs = read_specs(spark, data_dir)
    listings = read_listings(spark, data_dir)
    return join_with_suffix(specs, listings, ["row_no"], "_of_listing", "inner")


def specs_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the price range bounds to the specs, dropping rows with no matching range."""
    return read_specs(spark, data_dir).join(read_prices(spark, data_dir), "price_range")


def export_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listings as CSV to ``output_dir/listings`` and read the files back."""
    listings = read_listings(spark, data_dir)
    path = f"{output_dir or create_scratch_dir(spark, 'phones')}/listings"
    write_csv(listings, path)
    return read_csv(spark, path, listings.schema, multiline=True)
