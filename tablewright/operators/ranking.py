"""Top-N selection, sampling and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, isnull, lit, xxhash64

from tablewright.operators.joins import broadcast_if_small, join_null_safe
from tablewright.operators.quantiles import cumulative_counts, value_counts


def top_n_rows(df: DataFrame, order_cols: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, numbered from 1 in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    return (
        df.orderBy(*order_cols).limit(n).select(row_number.alias("place"), *df.columns)
    )


def sample_n_rows(
    df: DataFrame, key_cols: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows without replacement, or return all rows if there are fewer.

    Rows are selected by a hash of ``key_cols``, which must form a unique key, so the sample is
    deterministic for a given seed regardless of row order or partitioning.
    """
    return df.orderBy(xxhash64(lit(seed), *key_cols), *key_cols).limit(n)


def rank_in_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its group, ordered by ``value_col`` descending with nulls first.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Ranks are derived from value counts to
    avoid sorting a large group or a large set of ties in a single task.
    """
    counts_df = value_counts(df, group_cols, value_col).withColumn(
        "_is_null", isnull("value")
    )
    ranks_df = cumulative_counts(counts_df, ["_is_null", "value"], group_cols).select(
        *group_cols,
        col("value").alias(value_col),
        (col("total") - col("reached") + 1).alias(rank_col),
    )
    return join_null_safe(df, ranks_df, [*group_cols, value_col])


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return rows whose :func:`rank_in_group` is at most ``n``, with their rank, including ties."""
    window = Window.partitionBy(*group_cols).orderBy(desc_nulls_first(value_col))
    ranks_df = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("_ties"))
        # Spark also applies this limit before the shuffle, so each group's task receives few values.
        .withColumn("_place", F.row_number().over(window))
        .where(col("_place") <= n)
        .select(
            *group_cols,
            value_col,
            (F.sum("_ties").over(window) - col("_ties") + 1).alias(rank_col),
        )
        .where(col(rank_col) <= n)
    )
    return join_null_safe(df, broadcast_if_small(ranks_df), [*group_cols, value_col])
