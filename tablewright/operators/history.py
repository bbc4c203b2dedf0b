"""Slowly changing dimension (SCD) Type 2 history of a keyed table, built from its snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnull, struct
from pyspark.sql.types import StructType

from tablewright.functions.times import EPOCH, naive_utc, time_literal
from tablewright.session import checkpoint, run_concurrently
from tablewright.sources.stored import KeyedTable, StoredTable

logger = logging.getLogger(__name__)

_VERSION_COLUMNS = """version_id string NOT NULL, updated_at timestamp_ntz NOT NULL,
    valid_from timestamp_ntz NOT NULL, valid_to timestamp_ntz, end_reason string"""
_VALID_KEY_CONDITION = "key IS NOT NULL AND row_count = 1"


class SnapshotHistory:
    """Persisted SCD Type 2 history of a table with the DDL schema ``columns`` and unique ``key``.

    A new key opens a version. A change in a ``checked`` column closes the open version with
    ``end_reason`` set to ``changed`` and opens a new one; changes in other columns are ignored. A
    key missing from a snapshot stays open, or is closed as ``vanished`` if ``close_absent`` is set.
    ``valid_to`` is exclusive, and null while a version is open.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        checked: Sequence[str],
        close_absent: bool = False,
    ):
        self._spark = spark
        self._key = key
        self._columns = StructType.fromDDL(columns).names
        self._checked = list(checked)
        self._close_absent = close_absent
        self._versions = KeyedTable(
            spark,
            f"{path}/versions",
            f"{columns}, {_VERSION_COLUMNS}",
            [key, "valid_from"],
        )
        self._set_aside = StoredTable(
            spark,
            f"{path}/set_aside",
            "key string, row_count bigint, snapshot_at timestamp_ntz",
        )

    def read(self) -> DataFrame:
        return self._versions.read()

    def set_aside(self) -> DataFrame:
        """Return each snapshot's quarantined null and duplicate keys, which count as absent."""
        return self._set_aside.read()

    def unrecorded(self, snapshot_times: Sequence[datetime]) -> list[datetime]:
        """Return the ``snapshot_times`` that have not been recorded yet, in ascending order."""
        pending_times = (
            ts
            for ts in snapshot_times
            if not self._versions.has_load(_to_load_number(ts))
        )
        return sorted(pending_times, key=naive_utc)

    def record(self, df: DataFrame, snapshot_at: datetime) -> None:
        """Merge ``df`` as the snapshot at ``snapshot_at``. Recording a time again is a no-op."""
        self.record_each(lambda _: df, [snapshot_at])

    def record_each(
        self,
        get_snapshot: Callable[[datetime], DataFrame],
        snapshot_times: Sequence[datetime],
    ) -> None:
        """Compute several snapshots concurrently and :meth:`record` them in time order."""
        pending_times = self.unrecorded(snapshot_times)

        def aggregate_by_key(ts: datetime) -> DataFrame:
            grouped = get_snapshot(ts).groupBy(col(self._key).alias("key"))
            row = F.min(struct(*self._columns))
            return checkpoint(
                grouped.agg(count("*").alias("row_count"), row.alias("new"))
            )

        snapshots = run_concurrently(
            self._spark, *(partial(aggregate_by_key, ts) for ts in pending_times)
        )
        if pending_times:
            self._set_unsound_keys_aside(dict(zip(pending_times, snapshots)))
        for ts, snapshot in zip(pending_times, snapshots):
            changes = self._changes(
                snapshot.where(_VALID_KEY_CONDITION), time_literal(ts)
            )
            self._versions.merge(changes, _to_load_number(ts))

    def _set_unsound_keys_aside(self, snapshots: dict[datetime, DataFrame]) -> None:
        timestamped = (
            df.withColumn("snapshot_at", time_literal(ts))
            for ts, df in snapshots.items()
        )
        invalid_keys = reduce(DataFrame.union, timestamped).where(
            f"NOT ({_VALID_KEY_CONDITION})"
        )
        if invalid_count := invalid_keys.count():
            self._set_aside.append(
                self._set_aside.without_stored(invalid_keys, ["snapshot_at"])
            )
            logger.warning(
                "The snapshots set %d null or repeated keys aside.", invalid_count
            )

    def _changes(self, snapshot: DataFrame, snapshot_at: Column) -> DataFrame:
        """Return the versions that the snapshot closes and opens."""
        stored = self._versions.read().where("valid_to IS NULL")
        open_versions = stored.select(
            col(self._key).alias("key"), struct("*").alias("old")
        )
        joined = snapshot.join(
            open_versions, "key", "full" if self._close_absent else "left"
        )
        is_unchanged = " AND ".join(
            f"old.`{name}` <=> new.`{name}`" for name in self._checked
        )
        return (
            joined.where(f"old IS NULL OR new IS NULL OR NOT ({is_unchanged})")
            .select(
                "*",
                snapshot_at.alias("at"),
                expr("explode(array(true, false)) AS closes"),
            )
            .where("IF(closes, old IS NOT NULL, new IS NOT NULL)")
            .selectExpr(
                *(
                    f"IF(closes, old.`{name}`, new.`{name}`) AS `{name}`"
                    for name in self._columns
                ),
                "IF(closes, old.version_id, md5(key || '|' || at)) AS version_id",
                "IF(closes, old.updated_at, at) AS updated_at",
                "IF(closes, old.valid_from, at) AS valid_from",
                "IF(closes, at, NULL) AS valid_to",
                "IF(closes, nvl2(new, 'changed', 'vanished'), NULL) AS end_reason",
            )
        )


def versions_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each timestamp, adding the timestamp as ``as_of``."""

    def is_valid_at(ts: Column) -> Column:
        has_not_ended = isnull("valid_to") | (ts < col("valid_to"))
        return (col("valid_from") <= ts) & has_not_ended

    as_of_times = array(*map(time_literal, dict.fromkeys(timestamps))).cast(
        "array<timestamp_ntz>"
    )
    return history.select(
        explode(F.filter(as_of_times, is_valid_at)).alias("as_of"), *history.columns
    )


def _to_load_number(snapshot_at: datetime) -> int:
    return (naive_utc(snapshot_at) - EPOCH) // timedelta(microseconds=1)
