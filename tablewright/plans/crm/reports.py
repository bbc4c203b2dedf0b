"""Age and duplicate reports for the customer feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lower, trim

from tablewright.functions.times import EPOCH, age_in_years, time_literal
from tablewright.operators.ages import mean_of_ages
from tablewright.plans.crm.feed import read_people
from tablewright.sources.tables import read_source


def last_run(feed_df: DataFrame) -> Column:
    """Return the feed's latest run timestamp as a literal column."""
    return time_literal(feed_df.agg(F.max("run_at")).first()[0] or EPOCH)


def customer_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's reported age and computed ages at ingestion and at the latest run."""
    last_run_at = last_run(read_source(spark, data_dir, "crm_feed"))
    birth_date = col("dob_date")
    return read_people(spark, data_dir).select(
        "file_id",
        "line_no",
        "nat",
        "gender",
        "dob_age",
        age_in_years(birth_date, col("run_at")).alias("age_on_arrival"),
        age_in_years(birth_date, last_run_at).alias("age"),
    )


def age_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current ages and count misreported ages by nationality and gender."""
    return (
        customer_ages(spark, data_dir)
        .groupBy("nat", "gender")
        .agg(
            count("*").alias("person_count"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            mean_of_ages(F.sum("age"), count("*")).alias("mean_age"),
            count_if(col("dob_age") != col("age_on_arrival")).alias("misstated_count"),
        )
    )


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean customer age at the latest run, or no rows for no customers."""
    summary_df = customer_ages(spark, data_dir).agg(
        count("*").alias("person_count"),
        mean_of_ages(F.sum("age"), count("*")).alias("mean_age"),
    )
    return summary_df.where("person_count > 0")


def crm_repeated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers in the feed, which are overweighted in the mean age.

    Records are matched on birth timestamp and first and last name, ignoring case and leading or
    trailing spaces.
    """
    normalized_names = (
        lower(trim(name)).alias(name) for name in ("name_first", "name_last")
    )
    return (
        read_people(spark, data_dir)
        .groupBy(*normalized_names, "dob_date")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
        .where("line_count > 1")
    )
