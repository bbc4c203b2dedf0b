"""Drop or flag duplicate records, which are equal in every column except the order column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tablewright.operators.joins import join_null_safe


def drop_duplicates_keep_first(df: DataFrame, order_column: str) -> DataFrame:
    """Deduplicate, keeping the first occurrence. ``dropDuplicates`` would keep an arbitrary one."""
    dedup_columns = [name for name in df.columns if name != order_column]
    return (
        df.groupBy(dedup_columns)
        .agg(F.min(order_column).alias(order_column))
        .select(df.columns)
    )


def flag_duplicates(df: DataFrame, order_column: str) -> DataFrame:
    """Add ``is_duplicate``, ``first_<order_column>`` (the first occurrence) and ``copy_count``."""
    first_column = f"first_{order_column}"
    dedup_key = struct(*(name for name in df.columns if name != order_column))
    keyed = df.withColumn("_content", dedup_key)
    # Join back only the groups with duplicates, which are usually a small part of the table.
    duplicate_groups = (
        keyed.groupBy("_content")
        .agg(F.min(order_column).alias(first_column), count("*").alias("copy_count"))
        .where("copy_count > 1")
    )
    first_position = coalesce(first_column, order_column)
    return join_null_safe(keyed, duplicate_groups, ["_content"], "left").select(
        *df.columns,
        (first_position != col(order_column)).alias("is_duplicate"),
        first_position.alias(first_column),
        coalesce("copy_count", lit(1)).alias("copy_count"),
    )
