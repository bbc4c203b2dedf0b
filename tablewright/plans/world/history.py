"""History of city population shares and ranks across population updates, renames, inserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.changes import apply_changes
from tablewright.operators.history import SnapshotHistory
from tablewright.plans.world.models import CITY_POPULATION_SHARE
from tablewright.session import checkpoint, create_scratch_dir
from tablewright.sources.tables import read_sources

HALF_YEAR_SNAPSHOT_TIMES = (
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1),
)


def snapshot_city_shares(
    spark: SparkSession, data_dir: str, target: str, snapshot_times: Sequence[datetime]
) -> SnapshotHistory:
    """Record the city shares at each of ``snapshot_times`` in the history table at ``target``.

    The key is country name plus city name, so cities that share a name within a country have
    duplicate keys and are excluded.
    """
    cities, countries, change_log = _read_world_tables(spark, data_dir)
    history = SnapshotHistory(
        spark,
        target,
        columns="""id string, country_name string, city_name string,
            perc_of_country_pop decimal(22,1), city_rank_in_country bigint""",
        key="id",
        checked=["perc_of_country_pop", "city_rank_in_country"],
    )

    def build_snapshot(as_of: datetime) -> DataFrame:
        return _compute_city_shares(
            checkpoint(apply_changes(cities, change_log, "city_id", as_of)), countries
        )

    history.record_each(build_snapshot, snapshot_times)
    return history


def city_population_history(
    spark: SparkSession,
    data_dir: str,
    snapshot_times: Sequence[datetime] = HALF_YEAR_SNAPSHOT_TIMES,
) -> DataFrame:
    """Return every version of each city's population share and rank across ``snapshot_times``."""
    history = snapshot_city_shares(
        spark, data_dir, create_scratch_dir(spark, "city-history"), snapshot_times
    )
    return history.read().drop("end_reason")


def city_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities whose rank within their country differs after applying the full change log."""
    cities, countries, change_log = _read_world_tables(spark, data_dir)
    old_shares = _compute_city_shares(cities, countries)
    new_shares = _compute_city_shares(
        checkpoint(apply_changes(cities, change_log, "city_id")), countries
    )
    joined = old_shares.alias("old").join(new_shares.alias("new"), "city_id", "full")
    ranks = joined.selectExpr(
        "city_id",
        "nvl2(new.id, new.country_name, old.country_name) AS country_name",
        "nvl2(new.id, new.city_name, old.city_name) AS city_name",
        "old.city_rank_in_country AS old_rank",
        "new.city_rank_in_country AS new_rank",
    )
    return ranks.where("NOT old_rank <=> new_rank").selectExpr(
        "*",
        """CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement""",
    )


def _read_world_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    cities, countries, change_log = read_sources(
        spark, data_dir, "world_cities", "world_countries", "source_edits"
    )
    return cities.drop("district"), countries, change_log


def _compute_city_shares(cities: DataFrame, countries: DataFrame) -> DataFrame:
    return CITY_POPULATION_SHARE.build(
        cities.sparkSession, world_cities=cities, world_countries=countries
    )
