"""Publish all shop and world models in one run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablewright.plans.shop.models import FRAUD_LOSS, FRAUD_ORDERS
from tablewright.plans.world.models import (
    CITY_POPULATION_SHARE,
    LANGUAGE_SPEAKERS,
    LARGEST_CITY,
)
from tablewright.sources.catalog import Publisher
from tablewright.sources.tables import read_source

MODELS = {
    model.name: model
    for model in (
        FRAUD_ORDERS,
        FRAUD_LOSS,
        LANGUAGE_SPEAKERS,
        CITY_POPULATION_SHARE,
        LARGEST_CITY,
    )
}


def refresh_models(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
    select: Sequence[str] | None = None,
    materialized: dict[str, str] | None = None,
) -> DataFrame:
    """Publish all models, or those named in ``select`` and their upstream dependencies.

    Nothing is published unless all required sources exist. Returns one row per published model,
    with the row count of its table or view. See ``Publisher`` for the other arguments.
    """
    unknown_names = {*(select or ()), *(materialized or ())} - set(MODELS)
    if unknown_names:
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown_names))}.")
    selected_models = [MODELS[name] for name in select or MODELS]
    publisher = Publisher(spark, data_dir, database, location, materialized)
    for source in sorted(
        set().union(*(model.all_sources() for model in selected_models))
    ):
        read_source(spark, data_dir, source)
    for model in selected_models:
        publisher.create(model)
    summaries = (
        publisher.read(model).agg(
            lit(model.name).alias("model"),
            lit(publisher.kind_of(model)).alias("materialized"),
            lit(model.builds_on and model.builds_on.name)
            .cast("string")
            .alias("depends_on"),
            count("*").alias("row_count"),
        )
        for model in publisher.published
    )
    return reduce(DataFrame.union, summaries)
