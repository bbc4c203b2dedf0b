"""Missing value imputation. Missing means null; use :func:`nan_to_null` to include NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tablewright.operators.joins import broadcast_if_small, join_null_safe
from tablewright.operators.ordered import OrderedRows, last_non_null, next_non_null
from tablewright.operators.quantiles import MEDIAN, measure_counts, quantiles


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark otherwise treats NaN as a value greater than any number."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def fill_forward(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the previous non-null value, at any distance. Leading nulls remain."""
    scans = {name: last_non_null(col(name)) for name in columns}
    return OrderedRows.of(df, order_by, by).add(**scans).rows


def fill_backward(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the next non-null value, at any distance. Trailing nulls remain."""
    scans = {name: next_non_null(col(name)) for name in columns}
    return OrderedRows.of(df, order_by, by).add(**scans).rows


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each floating-point column with its mean. An all-null column stays null."""
    means = df.selectExpr(*(f"avg(`{name}`)" for name in columns)).first()
    return _fill_nulls(df, dict(zip(columns, means)))


def fill_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in each floating-point column with its exact median.

    With ``by``, use the group's median, falling back to the global median for all-null groups.
    """
    counts = measure_counts(df, columns, by)
    if by:
        median_columns = {column: f"_median_{column}" for column in columns}
        medians = quantiles(counts, [*by, "measure"], MEDIAN)
        group_medians = (
            medians.groupBy(*by).pivot("measure", list(columns)).max("median")
        )
        group_medians = broadcast_if_small(
            group_medians.withColumnsRenamed(median_columns)
        )
        df = (
            join_null_safe(df, group_medians, by, "left")
            .withColumns(
                {
                    column: coalesce(column, name)
                    for column, name in median_columns.items()
                }
            )
            .drop(*median_columns.values())
        )
        counts = counts.groupBy("measure", "value").agg(
            F.sum("frequency").alias("frequency")
        )
    global_medians = quantiles(counts, ["measure"], MEDIAN).select("measure", "median")
    return _fill_nulls(df, dict(global_medians.collect()))


def _fill_nulls(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    non_null_values = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return df.fillna(non_null_values) if non_null_values else df
