"""Reports on countries, their cities and their languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, min_by, struct, when

from tablewright.functions.numbers import percent_of
from tablewright.functions.text import composite_key
from tablewright.operators.joins import join_with_suffix
from tablewright.operators.ranking import rank_in_group, top_n_per_group
from tablewright.plans.world.models import SPEAKERS_SQL
from tablewright.sources.tables import read_source, read_sources


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with city totals, urban population share and language stats."""
    countries_df, cities_df, languages_df = read_sources(
        spark, data_dir, "world_countries", "world_cities", "world_languages"
    )
    country_code = col("countrycode").alias("code")
    city_stats_df = cities_df.groupBy(country_code).agg(
        count("*").alias("city_count"), F.sum("population").alias("city_population")
    )
    sort_key = when(
        isnotnull("percentage"), struct(-col("percentage"), "language_name")
    )
    language_stats_df = languages_df.groupBy(country_code).agg(
        count("*").alias("language_count"),
        min_by("language_name", sort_key).alias("main_language"),
    )
    return (
        countries_df.join(city_stats_df, "code", "left")
        .join(language_stats_df, "code", "left")
        .fillna(0, ["city_count", "city_population", "language_count"])
        .select(
            "code",
            "country_name",
            "city_count",
            "city_population",
            percent_of("city_population", "population").alias("urban_perc"),
            "language_count",
            "main_language",
        )
    )


def cities_with_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cities to countries. Country columns are null for unmatched country codes."""
    cities_df, countries_df = read_sources(
        spark, data_dir, "world_cities", "world_countries"
    )
    countries_df = countries_df.withColumnRenamed("code", "countrycode")
    return join_with_suffix(cities_df, countries_df, ["countrycode"], "_of_country")


def ambiguous_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (country name, city name) keys, for which history cannot be tracked."""
    cities_df, countries_df = read_sources(
        spark, data_dir, "world_cities", "world_countries"
    )
    return (
        cities_df.join(countries_df, col("countrycode") == col("code"))
        .groupBy(composite_key(col("country_name"), col("city_name")).alias("id"))
        .agg(count("*").alias("city_count"))
        .where("city_count > 1")
    )


def district_population_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's total city population as a share of its country's population."""
    cities_df, countries_df = read_sources(
        spark, data_dir, "world_cities", "world_countries"
    )
    return (
        cities_df.groupBy("countrycode", "district")
        .agg(F.sum("population").alias("city_population"))
        .join(countries_df, col("countrycode") == col("code"))
        .select(
            "countrycode",
            "district",
            "city_population",
            percent_of("city_population", "population").alias("perc_of_country_pop"),
        )
    )


def language_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages within each country by share of speakers, with nulls first."""
    languages_df = read_source(spark, data_dir, "world_languages")
    return rank_in_group(languages_df, ["countrycode"], "percentage", "language_rank")


def largest_city_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked city by population in each district, including ties."""
    cities_df = read_source(spark, data_dir, "world_cities")
    return top_n_per_group(
        cities_df, ["countrycode", "district"], "population", 1, "rank"
    ).drop("rank")


def official_speakers_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of speakers of official and unofficial languages per continent."""
    languages_df, countries_df = read_sources(
        spark, data_dir, "world_languages", "world_countries"
    )
    joined_df = languages_df.join(countries_df, col("countrycode") == col("code"))
    return joined_df.groupBy("continent", "isofficial").agg(
        expr(SPEAKERS_SQL).alias("amount")
    )
