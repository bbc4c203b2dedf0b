"""Join helpers that handle data skew, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr

from tablewright.session import checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 16_384


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow aggregate and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark can't estimate that an aggregate of a large table is small, and would shuffle the other
    side of a join before finding out. A large aggregate falls back to the usual shuffle join.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name, treating nulls as equal, as ``groupBy`` does.

    Also use this to join rows to an aggregate on the same keys. A plain join would reuse the
    aggregate's shuffle, but adaptive query execution only splits a skewed partition when both sides
    were shuffled for the join itself. Null-safe join keys force that shuffle.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def hot_key_condition(aggregates: DataFrame, count_column: str) -> Column:
    """Return a condition matching hot keys, based on the row counts in ``count_column``.

    A key is hot if it has more than one row and more than ``1 / MAX_HOT_KEYS`` of all rows, so
    fewer than ``MAX_HOT_KEYS`` keys can match.
    """
    total_rows = aggregates.agg(F.sum(count_column)).first()[0] or 0
    return col(count_column) > max(total_rows // MAX_HOT_KEYS, 1)


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Join each row to its group's columns in ``aggregates``, which has one narrow row per group.

    ``count_column`` holds each group's row count. The aggregates of the few hot keys are broadcast,
    so only the rows of small groups are shuffled. Null keys are treated as equal. Both inputs are
    read more than once, so checkpoint them if they are expensive to compute.
    """
    is_hot = hot_key_condition(aggregates, count_column)
    hot_aggregates = broadcast(aggregates.where(is_hot))
    non_hot_df = join_null_safe(df, hot_aggregates, keys, "left_anti")
    return join_null_safe(df, hot_aggregates, keys).unionByName(
        join_null_safe(non_hot_df, aggregates.where(~is_hot), keys)
    )


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffix: str,
    how: str = "left",
) -> DataFrame:
    """Join on ``keys``, adding ``suffix`` to right-side non-key columns whose names collide.

    Names are compared case-insensitively, since Spark doesn't distinguish ``id`` from ``ID``.
    """
    left_columns = {name.lower() for name in left.columns} - {
        key.lower() for key in keys
    }
    renames = {
        name: name + suffix for name in right.columns if name.lower() in left_columns
    }
    return left.join(right.withColumnsRenamed(renames), list(keys), how)
