"""Apply a change data capture (CDC) log to a keyed table.

Each change has an ``edit_id``, an effective time ``edited_at``, an ``op`` and the full new row.
``delete`` removes the row and any other op upserts it. For each key, the latest change wins, with
ties broken by the highest id, so changes may arrive late, duplicated or out of order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tablewright.functions.times import time_literal
from tablewright.operators.joins import join_null_safe
from tablewright.operators.ordered import OrderedRows, lead_non_null, previous
from tablewright.session import checkpoint

DELETE = "delete"
MIN_VALID_FROM = datetime(1900, 1, 1)


def change_precedence() -> Column:
    """Return the sort key for changes to the same key. The highest value takes precedence."""
    return struct("edited_at", "edit_id")


def extract_table_changes(
    change_log: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Select one table's changes from a change log shared by several tables."""
    return change_log.where(col(key).isNotNull()).select(
        key, *value_columns, "edited_at", "edit_id", "op"
    )


def split_by_id_range(
    df: DataFrame, id_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into ``num_batches`` batches by equal-width ranges of ``id_column``."""
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(id_column), F.max(id_column)).first()
    )
    bounds = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.where(col(id_column).between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def to_inserts(df: DataFrame, at: datetime | None = MIN_VALID_FROM) -> DataFrame:
    """Convert a table's initial rows to inserts at ``at``. ``None`` sorts before any timestamp."""
    edited_at = time_literal(at) if at else lit(None).cast("timestamp_ntz")
    return df.withColumns(
        {
            "edited_at": edited_at,
            "edit_id": lit(None).cast("bigint"),
            "op": lit("insert"),
        }
    )


def get_latest_changes(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest change in each group."""
    latest = max_by(struct(*changes.columns), change_precedence())
    return changes.groupBy(*by).agg(latest.alias("_winner")).select("_winner.*")


def apply_changes(
    df: DataFrame, change_log: DataFrame, key: str, at: datetime | None = None
) -> DataFrame:
    """Apply the changes up to and including ``at`` to the table, or all changes by default."""
    changes = extract_table_changes(
        change_log, key, [name for name in df.columns if name != key]
    )
    if at:
        changes = changes.where(col("edited_at") <= time_literal(at))
    upserts = (
        get_latest_changes(changes, [key]).where(col("op") != DELETE).select(df.columns)
    )
    unchanged = join_null_safe(df, changes.select(key).distinct(), [key], "left_anti")
    return unchanged.unionByName(upserts)


def build_validity_periods(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and period of unchanged values, from ``valid_from`` to ``valid_to``.

    ``valid_to`` is exclusive, and null while the period is open. A delete closes a period, and a
    no-op change extends it.
    """
    # Treat a delete as a state of its own, so that it closes the preceding period.
    is_delete = col("op") == DELETE
    state_values = (when(~is_delete, col(name)).alias(name) for name in value_columns)
    state = struct(is_delete.alias("_deleted"), *state_values)
    deduplicated = get_latest_changes(changes, [key, "edited_at"])
    states = checkpoint(deduplicated.select(key, "edited_at", state.alias("_state")))
    return (
        OrderedRows.of(states, ["edited_at"], by=[key])
        .add(_before=previous(col("_state")))
        .where("NOT _state <=> _before")
        .add(valid_to=lead_non_null(col("edited_at")))
        .rows.where("NOT _state._deleted")
        .select(key, "_state.*", col("edited_at").alias("valid_from"), "valid_to")
        .drop("_deleted")
    )
