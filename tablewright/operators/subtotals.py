"""Pre-aggregate rows before a shuffle when doing so reduces shuffle size or skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    xxhash64,
)

# A key is hot if its row count exceeds both 1 / MAX_HOT_KEYS of all rows and MIN_HOT_KEY_ROWS.
MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 100

# A subtotal is shuffled twice: once to aggregate and once to repartition by key.
_SHUFFLES_PER_TOTAL = 2


def subtotals_by_key(
    df: DataFrame, key_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Repartition by key, returning ``key_col``, ``period_col``, ``count`` and ``amount``.

    The output may have several rows per key and period. Their ``count`` sums to the input row
    count, and their ``amount`` to the sum of ``value_col``, treating nulls as 0. Hot keys are
    pre-aggregated to avoid skew. Other rows are shuffled once without aggregation, unless
    pre-aggregating them would shuffle less data.
    """
    df = df.select(period_col, key_col, value_col)
    should_preaggregate = _preaggregation_condition(df, key_col, period_col)
    subtotals_df = (
        df.where(should_preaggregate)
        .groupBy(period_col, key_col)
        .agg(F.count("*").alias("_count"), F.sum(value_col).alias("_total"))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Unaggregated rows can outnumber their subtotals two to one, so double the partition count.
    return (
        df.where(~should_preaggregate)
        .unionByName(subtotals_df, allowMissingColumns=True)
        .repartition(_SHUFFLES_PER_TOTAL * num_partitions, key_col)
        .select(
            key_col,
            period_col,
            coalesce("_count", lit(1)).alias("count"),
            coalesce("_total", value_col, lit(0)).alias("amount"),
        )
    )


def _preaggregation_condition(df: DataFrame, key_col: str, period_col: str) -> Column:
    """Build a predicate matching hot and null keys, or all rows if that would shuffle less data.

    Uses fixed-size sketches, whose estimation error affects the shuffle but not the final totals.
    """
    row_count, approx_group_count, top_keys = df.agg(
        F.count("*"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64(key_col, period_col))),
        expr(f"approx_top_k(`{key_col}`, {MAX_HOT_KEYS}, {MAX_HOT_KEYS})"),
    ).first()
    threshold = max(row_count // MAX_HOT_KEYS, MIN_HOT_KEY_ROWS)
    hot_key_counts = {key: count for key, count in top_keys if count > threshold}
    if (
        row_count - sum(hot_key_counts.values())
        >= _SHUFFLES_PER_TOTAL * approx_group_count
    ):
        return lit(True)
    return isnull(key_col) | col(key_col).isin(sorted(hot_key_counts.keys() - {None}))
