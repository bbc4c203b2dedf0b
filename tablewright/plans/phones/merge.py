"""Join the phone specs with the listings and price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    try_divide,
)

from tablewright.functions.numbers import percent_of
from tablewright.functions.text import strip
from tablewright.operators.joins import join_null_safe
from tablewright.operators.quantiles import MEDIAN, quantiles
from tablewright.plans.phones.listings import normalize_listing_files, read_listings
from tablewright.plans.phones.specs import clean_specs_files, read_specs
from tablewright.session import checkpoint, run_concurrently
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.tables import read_source

PRICE_SCHEMA = "price_range bigint, min_price int, max_price int"
ANALYSIS_TABLE_FOLDER = "analysis_table"


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "price_ranges").withColumnRenamed(
        "range_id", "price_range"
    )


def join_by_position(
    specs: DataFrame, listings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join specs and listings on file position (``row_no``) and add the price range bounds.

    Unmatched rows are dropped. The listing's ``id`` is renamed to ``listing_id``.
    """
    listings = listings.withColumnRenamed("id", "listing_id")
    merged = specs.join(listings, "row_no").join(prices, "price_range")
    return merged.select(
        *dict.fromkeys([*specs.columns, *listings.columns, *prices.columns])
    )


def prepare_phones(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean and join the phone files into one row per phone and configuration.

    ``input_dir`` contains ``phone_specs.csv``, ``phone_listings.csv`` and ``price_ranges.csv``,
    each a file or a directory. Overwrites the CSV directories ``cleaned_specs`` and
    ``analysis_table`` in ``output_dir``, and returns the analysis table.
    """
    specs, listings = run_concurrently(
        spark,
        lambda: clean_specs_files(spark, f"{input_dir}/phone_specs.csv", output_dir),
        lambda: normalize_listing_files(spark, f"{input_dir}/phone_listings.csv"),
    )
    prices = read_csv(spark, f"{input_dir}/price_ranges.csv", PRICE_SCHEMA)
    merged = join_by_position(specs, listings, prices)
    table = checkpoint(
        merged.select(*dict.fromkeys(["row_no", "config_no", *merged.columns]))
    )
    write_csv(table, f"{output_dir}/{ANALYSIS_TABLE_FOLDER}")
    return table


def join_by_phone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each spec to a listing on phone ID to expose mismatches in the positional join.

    If several listings share the ID, prefer the one with the spec's ``row_no``, then the first.
    """
    listings = (
        read_listings(spark, data_dir)
        .dropna(subset=["id"])
        .select(
            "row_no",
            expr("id AS phone_id"),
            struct("row_no", "brand", "phone").alias("beside"),
        )
    )
    listings_by_id = listings.groupBy("phone_id").agg(
        count("*").alias("candidates"), min_by("beside", "row_no").alias("earliest")
    )
    specs = read_specs(spark, data_dir).join(listings, ["row_no", "phone_id"], "left")
    return (
        join_null_safe(specs, listings_by_id, ["phone_id"], "left")
        .join(read_prices(spark, data_dir), "price_range", "left")
        .withColumn("listing", coalesce("beside", "earliest"))
        .selectExpr(
            "row_no",
            "phone_id",
            "listing.row_no AS listing_row_no",
            "ifnull(candidates, 0) AS candidate_count",
            """CASE WHEN beside IS NOT NULL THEN 'same_position'
                WHEN earliest IS NOT NULL THEN 'other_position'
                ELSE 'no_listing' END AS alignment""",
            "listing.brand",
            "listing.phone",
            "price_range",
            "min_price",
            "max_price",
        )
    )


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize phones by brand and price range.

    Reports the phone count, its share of the brand total, median RAM and mean battery power.
    """
    group_cols = ["brand", "price_range", "min_price", "max_price"]
    brand = coalesce(nullif(lower(strip(col("brand"))), lit("")), lit("unknown"))
    listings = read_listings(spark, data_dir).withColumn("brand", brand)
    # One pass over the join yields the RAM frequencies and the other metrics' partial aggregates.
    counts = checkpoint(
        join_by_position(
            read_specs(spark, data_dir), listings, read_prices(spark, data_dir)
        )
        .groupBy(*group_cols, col("ram").alias("value"))
        .agg(
            count("*").alias("frequency"),
            F.sum("battery_power").alias("power"),
            count("battery_power").alias("batteries"),
        )
    )
    totals = counts.groupBy(group_cols).agg(
        F.sum("frequency").alias("phone_count"),
        try_divide(F.sum("power"), F.sum("batteries")).alias("mean_battery_power"),
    )
    return (
        totals.join(
            quantiles(counts.dropna(subset=["value"]), group_cols, MEDIAN),
            group_cols,
            "left",
        )
        .withColumn(
            "brand_count", F.sum("phone_count").over(Window.partitionBy("brand"))
        )
        .select(
            *group_cols,
            "phone_count",
            percent_of("phone_count", "brand_count")
            .cast("decimal(4,1)")
            .alias("perc_of_brand"),
            col("median").alias("median_ram"),
            "mean_battery_power",
        )
    )
