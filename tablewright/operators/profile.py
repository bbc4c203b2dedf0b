"""Column-level table profiling. Each profile covers all its columns in a single table scan."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    when,
)

from tablewright.operators.missing import nan_to_null
from tablewright.operators.outliers import box_statistics
from tablewright.operators.quantiles import QUARTILES, measure_counts, quantiles
from tablewright.session import checkpoint

KIND_TYPES = {"integer": "bigint", "fraction": "double", "text": "string"}

# HLL sketches with 2^14 registers have a 0.8% standard error and are near-exact at low cardinality.
SKETCH_BITS = 14

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|Infinity)\z"
)


def missing_counts(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type, and total, non-missing and missing counts."""
    dtypes = dict(rows.dtypes)

    def build_agg_sql(name: str) -> str:
        return f"""{_string_literal_sql(dtypes[name])} AS data_type, count(*) AS row_count,
            count(`{name}`) AS present_count, count(*) - count(`{name}`) AS missing_count"""

    return _aggregate_per_column(nan_to_null(rows), build_agg_sql)


def approximate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count`` and ``null_count``, and a ``distinct_estimate``.

    Null counts as one distinct value.
    """

    def build_agg_sql(name: str) -> str:
        # Hash first so the sketch accepts any data type and counts nulls and empty strings, which
        # it would otherwise skip.
        sketch = f"hll_sketch_agg(xxhash64(`{name}`), {SKETCH_BITS})"
        return f"""count(*) AS row_count, count(*) - count(`{name}`) AS null_count,
            hll_sketch_estimate({sketch}) AS distinct_estimate"""

    return _aggregate_per_column(rows, build_agg_sql)


def text_column_kinds(rows: DataFrame) -> DataFrame:
    """Infer each string column's type from all its values: integer, fraction or text.

    Returns ``inferred_kind``, ``row_count``, ``present_count`` and, for text, the total
    ``text_length``.
    """
    # Rank types from narrowest to widest: 1 integer, 2 fraction, 3 text. A column takes the widest.
    type_rank = f"""CASE WHEN value IS NULL THEN NULL
        WHEN value RLIKE r'{_INTEGER_PATTERN}' AND try_cast(value AS bigint) IS NOT NULL THEN 1
        WHEN value RLIKE r'{_NUMBER_PATTERN}' THEN 2 ELSE 3 END"""
    stats_df = (
        rows.selectExpr("posexplode(array(*)) AS (place, value)")
        .groupBy("place")
        .agg(
            F.expr(f"max({type_rank}) AS width"),
            F.expr("count(*) AS row_count"),
            F.expr("count(value) AS present_count"),
            F.expr("sum(length(value)) AS text_length"),
        )
    )
    return (
        _names_to_df(rows.sparkSession, "column_name", rows.columns)
        .join(stats_df, "place", "left")
        .fillna({"width": 3, "row_count": 0, "present_count": 0, "text_length": 0})
        .selectExpr(
            "column_name",
            "place + 1 AS column_no",
            "elt(width, 'integer', 'fraction', 'text') AS inferred_kind",
            "row_count",
            "present_count",
            "IF(width = 3, text_length, NULL) AS text_length",
        )
    )


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``distinct_count`` and a ``has_missing`` flag.

    Nulls and NaNs together count as one distinct value.
    """
    # Use one struct field per data type so values are compared without casting.
    dtypes = sorted({dtype for _, dtype in rows.dtypes})

    def build_struct_sql(name: str, col_type: str) -> str:
        exprs = (
            f"`{name}`" if dtype == col_type else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        fields = ", ".join(
            f"{expr} AS value_{index}" for index, expr in enumerate(exprs)
        )
        return f"struct({_string_literal_sql(name)} AS column_name, `{name}` IS NULL AS is_missing, {fields})"

    structs = ", ".join(build_struct_sql(name, dtype) for name, dtype in rows.dtypes)
    counts_df = (
        nan_to_null(rows)
        .selectExpr(f"inline(array({structs}))")
        .distinct()
        .groupBy("column_name")
        .agg(
            count("*").alias("distinct_count"),
            bool_or("is_missing").alias("has_missing"),
        )
    )
    profile_df = _add_missing_names(counts_df, "column_name", rows.columns)
    return profile_df.fillna({"distinct_count": 0, "has_missing": False})


def describe(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min, max and exact quartiles."""
    counts_df = measure_counts(rows, measures)
    # Center on the median, which is within one standard deviation of the mean, to avoid
    # catastrophic cancellation in the variance when the mean is large.
    centered = "(value - median)"
    total = f"sum(frequency * {centered})"
    sum_sq = f"sum(frequency * {centered} * {centered})"
    variance = (
        f"try_divide({sum_sq} - {total} * {total} / value_count, value_count - 1)"
    )
    quartiles_df = broadcast(quantiles(counts_df, ["measure"]))  # One row per measure.
    summary_df = (
        counts_df.join(quartiles_df, "measure")
        .groupBy("measure", "value_count", "q1", "median", "q3")
        .agg(
            F.expr(f"median + {total} / value_count AS mean"),
            F.expr(f"sqrt({variance}) AS std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        _add_missing_names(summary_df, "measure", measures)
        .fillna({"value_count": 0})
        .select(
            "measure",
            "value_count",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def box_plots(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``outliers.box_statistics`` for each measure.

    A measure with no values gets zero counts and null statistics.
    """
    stats_df = box_statistics(measure_counts(rows, measures), ["measure"])
    count_cols = ["value_count", "outliers_low", "outliers_high"]
    return _add_missing_names(stats_df, "measure", measures).fillna(0, count_cols)


def correlations(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` for each pair of measures.

    Uses the ``pair_count`` rows where both are present. The correlation is null if either measure
    is constant on those rows.
    """
    pairs = list(combinations(sorted(measures), 2))
    moments_df = checkpoint(_batch_moments(rows.select(*measures), pairs))
    # One row per pair, so this is small enough to broadcast.
    means_df = moments_df.groupBy("pair_no").agg(
        *(F.expr(f"sum(n * mean_{side}) / sum(n) AS centre_{side}") for side in "ab")
    )

    def comoment(x: str, y: str) -> Column:
        return F.expr(
            f"sum({x}{y} + n * (mean_{x} - centre_{x}) * (mean_{y} - centre_{y}))"
        )

    denominator = nanvl(sqrt(comoment("a", "a")) * sqrt(comoment("b", "b")), lit(0.0))
    # Floating-point error can give a constant column a tiny variance, so also check min < max.
    is_defined = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)") & (
        denominator > 0
    )
    coefficient = greatest(lit(-1.0), least(lit(1.0), comoment("a", "b") / denominator))
    corr_df = (
        moments_df.join(broadcast(means_df), "pair_no")
        .groupBy("pair_no")
        .agg(
            F.sum("n").alias("pair_count"),
            when(is_defined, coefficient).alias("correlation"),
        )
    )
    values_sql = ", ".join(
        f"({n}, {_string_literal_sql(a)}, {_string_literal_sql(b)})"
        for n, (a, b) in enumerate(pairs)
    )
    pairs_df = rows.sparkSession.sql(
        f"VALUES {values_sql} AS pairs(pair_no, measure_a, measure_b)"
    )
    return (
        pairs_df.join(corr_df, "pair_no", "left")
        .drop("pair_no")
        .fillna({"pair_count": 0})
    )


def _batch_moments(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the count, means, minima, maxima and co-moments per Arrow batch and column pair."""
    stat_cols = [
        "mean_a",
        "mean_b",
        "min_a",
        "min_b",
        "max_a",
        "max_b",
        "aa",
        "bb",
        "ab",
    ]

    def summarize(values: np.ndarray) -> dict[str, float]:
        means = values.mean(axis=1)
        a, b = values - means[:, None]
        comoments = [(a * a).sum(), (b * b).sum(), (a * b).sum()]
        return dict(
            zip(
                stat_cols,
                [*means, *values.min(axis=1), *values.max(axis=1), *comoments],
            )
        )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: np.asarray(batch[name], float) for name in batch.column_names
            }
            not_nan = {name: ~np.isnan(values) for name, values in columns.items()}
            summaries = []
            for pair_no, (a, b) in enumerate(pairs):
                mask = not_nan[a] & not_nan[b]
                if mask.any():
                    values = np.stack([columns[a][mask], columns[b][mask]])
                    summaries.append(
                        {"pair_no": pair_no, "n": values.shape[1], **summarize(values)}
                    )
            if summaries:
                yield pa.RecordBatch.from_pylist(summaries)

    schema = ", ".join(
        ["pair_no bigint", "n bigint", *(f"{name} double" for name in stat_cols)]
    )
    return rows.mapInArrow(summarize_batches, schema)


def _aggregate_per_column(
    rows: DataFrame, build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Return one row per column with ``column_name``, ``column_no`` and its SQL aggregates."""
    structs = (
        f"struct({_string_literal_sql(name)} AS column_name, {column_no} AS column_no, {build_agg_sql(name)})"
        for column_no, name in enumerate(rows.columns, start=1)
    )
    agg_df = rows.selectExpr(f"array({', '.join(structs)}) AS columns")
    return agg_df.selectExpr("inline(columns)")


def _add_missing_names(
    profile_df: DataFrame, name_col: str, names: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each name missing from the profile."""
    return (
        _names_to_df(profile_df.sparkSession, name_col, names)
        .drop("place")
        .join(profile_df, name_col, "left")
    )


def _names_to_df(spark: SparkSession, name_col: str, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per name and its zero-based index in ``place``."""
    values_sql = ", ".join(
        f"({index}, {_string_literal_sql(name)})" for index, name in enumerate(names)
    )
    return spark.sql(f"VALUES {values_sql} AS names(place, {name_col})")


def _string_literal_sql(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
