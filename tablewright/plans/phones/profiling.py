"""Profile the phone data: previews, null counts, distinct counts and distributions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.functions.text import strip
from tablewright.operators import profile
from tablewright.operators.ranking import top_n_rows, sample_n_rows
from tablewright.plans.phones.listings import read_listings
from tablewright.plans.phones.specs import MEASURES, read_specs
from tablewright.session import repartition_if_few_splits
from tablewright.sources.csv_records import read_csv_text
from tablewright.sources.tables import read_source

PHONE_TABLES = ("phone_specs", "phone_listings")


def profile_tables(
    tables: Mapping[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profiler`` to each table and union the results, tagged with ``table_name``."""
    profiles = (
        profiler(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def profile_csv_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Infer column types for CSV files with unknown schemas. ``paths`` is keyed by table name."""
    tables = {name: read_csv_text(spark, path) for name, path in paths.items()}
    return profile_tables(tables, profile.text_column_kinds)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both phone tables' shapes, with each column's type and non-null and null counts."""
    return profile_tables(_read_phone_tables(spark, data_dir), profile.missing_counts)


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of every phone column, counting null as one value."""
    return profile_tables(_read_phone_tables(spark, data_dir), profile.distinct_counts)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for all order and listing columns without shuffling the values."""
    table_names = ("store_orders", "phone_listings")
    tables = {name: read_source(spark, data_dir, name) for name in table_names}
    return profile_tables(tables, profile.approximate_distinct_counts).drop("column_no")


def profile_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's count, mean, standard deviation, min, max and exact quartiles."""
    return profile.describe(read_specs(spark, data_dir), MEASURES)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's box plot statistics: quartiles, whiskers and outlier counts."""
    return profile.box_plots(read_specs(spark, data_dir), MEASURES).drop("value_count")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of measures over the rows where both are present."""
    specs = repartition_if_few_splits(
        read_source(spark, data_dir, "phone_specs"), "row_no"
    )
    return profile.correlations(specs, MEASURES)


def distinct_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per brand after trimming whitespace from the brand names."""
    brands = read_listings(spark, data_dir).select("brand").dropna()
    return brands.groupBy(strip(col("brand")).alias("brand")).agg(
        F.count("*").alias("listing_count")
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the first ``count`` listings in file order."""
    return top_n_rows(read_listings(spark, data_dir), ["row_no"], count)


def sample_rows(
    spark: SparkSession, data_dir: str, count: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the listings."""
    preview_cols = ["row_no", "id", "brand", "phone", "body_weight"]
    listings = read_listings(spark, data_dir).select(preview_cols)
    return sample_n_rows(listings, ["row_no"], count, seed)


def lowest_front_cameras(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the phones with the lowest front camera resolution, treating null as 0."""
    cameras = read_specs(spark, data_dir).selectExpr(
        "row_no", "id", "phone_id", "ifnull(fc, 0) AS fc_megapixel"
    )
    return top_n_rows(cameras, ["fc_megapixel", "row_no"], count)


def _read_phone_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_source(spark, data_dir, name).drop("row_no") for name in PHONE_TABLES
    }
