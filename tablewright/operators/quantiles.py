"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This
module instead aggregates rows into value counts, then uses a distributed cumulative sum of the
counts to locate the values at the target positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablewright.operators.ordered import OrderedRows, group_sum, running_sum
from tablewright.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}


def present_values(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot measures to ``id_cols``, ``measure`` and ``value``, dropping null and NaN values."""
    unpivoted_df = df.unpivot(list(id_cols), list(measures), "measure", "value")
    return unpivoted_df.where("value IS NOT NULL AND NOT isnan(value)")


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return checkpointed value counts per group: ``group_cols``, ``value`` and ``frequency``."""
    grouped = df.groupBy(*group_cols, col(value_col).alias("value"))
    return checkpoint(grouped.agg(count("*").alias("frequency")))


def measure_counts(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`value_counts` per group and ``measure``, ignoring nulls and NaNs."""
    return value_counts(
        present_values(df, measures, group_cols), [*group_cols, "measure"]
    )


def cumulative_counts(
    counts_df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum (``reached``) and the group sum (``total``) of ``frequency``."""
    frequency = col("frequency")
    ordered = OrderedRows.of(counts_df, order_cols, group_cols)
    return ordered.add(reached=running_sum(frequency), total=group_sum(frequency)).rows


def quantiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles per group from the output of :func:`value_counts`.

    Returns ``value_count`` and one column per entry in ``probabilities``. Each quantile is linearly
    interpolated at the zero-based sorted position ``probability * (n - 1)``. Decimal values are
    interpolated with exact arithmetic. Values must not be null.
    """
    cumulative_df = cumulative_counts(counts_df, ["value"], group_cols)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("frequency").alias("value_count"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def medians(df: DataFrame, measures: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each measure, omitting measures with no values."""
    medians_df = quantiles(measure_counts(df, measures), ["measure"], MEDIAN)
    return dict(medians_df.select("measure", "median").collect())


def _interpolate_quantile(probability: float) -> Column:
    decimal_prob = Decimal(str(probability))
    numerator, denominator = decimal_prob.as_integer_ratio()
    position = f"(total - 1) * {numerator} div {denominator}"
    lower = f"min(value) FILTER (WHERE reached > {position})"
    upper = f"min(value) FILTER (WHERE reached > {position} + 1)"
    weight = f"({decimal_prob}BD * (max(total) - 1) % 1)"
    interpolated = f"{lower} + ({upper} - {lower}) * {weight}"
    return expr(f"IF({weight} = 0 OR {lower} = {upper}, {lower}, {interpolated})")
