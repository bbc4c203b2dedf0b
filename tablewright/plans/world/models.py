"""Published population models: speakers per language, city shares and the largest cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.numbers import percent_of_sql
from tablewright.sources.catalog import TABLE, VIEW, Model, Publisher

# The sum is in hundredths of a person. Round to hundreds before dividing to avoid double rounding.
SPEAKERS_SQL = "bigint(round(sum(population * percentage), -2) / 100)"

LANGUAGE_SPEAKERS = Model(
    name="language_speakers",
    sources=("world_countries", "world_languages"),
    materialized=TABLE,
    query=f"""
        SELECT language_name, {SPEAKERS_SQL} AS amount
        FROM {{world_languages}}
        JOIN {{world_countries}} ON countrycode = code
        GROUP BY language_name
        ORDER BY amount DESC NULLS LAST, language_name""",
)

# RANK() would sort all of a country's cities in one task. Instead, compute the rank as one plus the
# number of larger cities, counted per distinct population: first within population buckets (bands)
# of width 65,536, then across the higher buckets. Null populations form a bucket that sorts first.
CITY_POPULATION_SHARE = Model(
    name="city_population_share",
    sources=("world_cities", "world_countries"),
    query=f"""
        WITH placed AS (
            SELECT city_id, city_name, country_name, city.population,
                shiftright(city.population, 16) AS band, country.population AS country_population
            FROM {{world_cities}} AS city
            JOIN {{world_countries}} AS country ON countrycode = code
        ), counted AS (
            SELECT country_name, band, population, count(*) AS cities
            FROM placed
            GROUP BY country_name, band, population
        ), within_band AS (
            SELECT country_name, band, population, sum(cities) OVER (
                PARTITION BY country_name, band ORDER BY population DESC) - cities AS larger
            FROM counted
        ), above_band AS (
            SELECT country_name, band, sum(sum(cities)) OVER (
                PARTITION BY country_name ORDER BY band DESC NULLS FIRST) - sum(cities) AS larger
            FROM counted
            GROUP BY country_name, band
        ), ranks AS (
            SELECT w.country_name, w.population, a.larger + w.larger + 1 AS city_rank_in_country
            FROM within_band AS w
            JOIN above_band AS a ON w.country_name <=> a.country_name AND w.band <=> a.band
        )
        SELECT city_id, ifnull(p.country_name, '') || '|' || ifnull(city_name, '') AS id,
            p.country_name, city_name,
            {percent_of_sql("p.population", "country_population")} AS perc_of_country_pop,
            city_rank_in_country
        FROM placed AS p
        JOIN ranks AS r ON p.country_name <=> r.country_name AND p.population <=> r.population""",
)

LARGEST_CITY = Model(
    name="largest_city_per_country",
    builds_on=CITY_POPULATION_SHARE,
    query="""
        SELECT city_id, country_name, city_name
        FROM {city_population_share}
        WHERE city_rank_in_country = 1""",
)


def language_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total speakers per language as a table and return it in descending order."""
    speakers_df = Publisher(spark, data_dir).publish(LANGUAGE_SPEAKERS)
    return speakers_df.orderBy(speakers_df["amount"].desc_nulls_last(), "language_name")


def language_speakers_as_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish speakers per language as a view, which reflects source updates without a rerun."""
    publisher = Publisher(spark, data_dir, materialized={LANGUAGE_SPEAKERS.name: VIEW})
    return publisher.publish(LANGUAGE_SPEAKERS)


def city_population_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each city's share of its country's population, and its rank by population.

    Ranks are partitioned by country name, with null populations first.
    """
    return Publisher(spark, data_dir).publish(CITY_POPULATION_SHARE)


def largest_city_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top-ranked city in each country, including ties."""
    return Publisher(spark, data_dir).publish(LARGEST_CITY)
