"""Tests for quantiles, outliers, scaling and approximate aggregates, checked against NumPy and pandas."""

import bisect
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import missing, profile
from tablewright.operators.duplicates import drop_duplicates_keep_first, flag_duplicates
from tablewright.operators.quantiles import quantiles, value_counts
from tablewright.operators.ranking import sample_n_rows
from tablewright.plans.phones import profiling, steps
from tablewright.plans.phones.specs import MEASURES
from tablewright.plans.shop import duckdb_sql as shop_sql
from tablewright.plans.shop import reports
from tablewright.sources.tables import source_path
from tests.comparison import assert_rows_equal, connect_duckdb, collect_sorted_rows


def read_measures(data_dir):
    return pd.read_parquet(source_path(data_dir, "phone_specs")).set_index("row_no")[
        list(MEASURES)
    ]


def is_iqr_outlier(values, q1, q3):
    return (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))


def test_quantiles_interpolate_like_numpy(frame):
    rng = np.random.default_rng(1)
    groups = {
        None: rng.normal(size=901),
        "ties": rng.integers(0, 3, 300),
        "one": [4],
        "two": [1, 2],
    }
    df = frame("g string, v double", [(g, float(v)) for g in groups for v in groups[g]])
    probabilities = {
        "least": 0,
        "p1": 0.01,
        "q1": 0.25,
        "median": 0.5,
        "p999": 0.999,
        "greatest": 1,
    }
    assert_rows_equal(
        quantiles(value_counts(df, ["g"], "v"), ["g"], probabilities),
        [
            (g, len(v), *np.quantile(v, list(probabilities.values())))
            for g, v in groups.items()
        ],
    )


def test_decimal_quantiles_are_exact(frame):
    df = frame(
        "v decimal(12,2)", [(Decimal("9999999999.98"),), (Decimal("9999999999.99"),)]
    )
    expected = map(Decimal, ["9999999999.9825", "9999999999.985", "9999999999.9875"])
    assert_rows_equal(quantiles(value_counts(df, [], "v"), []), [(2, *expected)])


def compute_outlier_removal_passes(remaining_pdf):
    """Map each row index to the pass that removes it (None if kept), recomputing IQR fences on every pass."""
    removal_passes = dict.fromkeys(remaining_pdf.index)
    pass_number = 0
    while (
        outlier_mask := is_iqr_outlier(
            remaining_pdf, remaining_pdf.quantile(0.25), remaining_pdf.quantile(0.75)
        ).any(axis=1)
    ).any():
        pass_number += 1
        removal_passes.update(
            dict.fromkeys(remaining_pdf.index[outlier_mask], pass_number)
        )
        remaining_pdf = remaining_pdf[~outlier_mask]
    return removal_passes


def test_profiles_include_empty_columns_and_preserve_precision_for_large_values(frame):
    df = frame("v double, none double", [(1e12 + v, math.nan) for v in (1, 2, 3)])
    assert_rows_equal(
        profile.describe(df, df.columns).select("measure", "value_count", "std"),
        [("v", 3, 1.0), ("none", 0, None)],
    )
    assert_rows_equal(profile.distinct_counts(df), [("v", 3, False), ("none", 1, True)])
    assert_rows_equal(
        profile.distinct_counts(df.limit(0)), [("v", 0, False), ("none", 0, False)]
    )


def test_correlation_is_null_when_measure_is_constant_on_pairwise_complete_rows(frame):
    df = frame(
        "a double, b double, c double", [(1, 0.1, 3), (2, 0.1, 1), (None, 5, None)]
    )
    expected = [("a", "b", 2, None), ("a", "c", 2, -1.0), ("b", "c", 2, None)]
    assert_rows_equal(profile.correlations(df, df.columns), expected)


def test_correlations_are_numerically_stable_for_large_values_across_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    df = spark.range(1000, numPartitions=7).selectExpr(
        "1e9 + id AS a", "IF(id % 5 = 0, NULL, sqrt(id) + id % 7) AS b", "0.1d AS c"
    )
    pdf = df.toPandas()
    actual = collect_sorted_rows(profile.correlations(df, df.columns))
    assert actual[0] == ("a", "b", 800, pytest.approx(pdf.a.corr(pdf.b), rel=1e-8))
    assert actual[1:] == [("a", "c", 1000, None), ("b", "c", 800, None)]
    assert_rows_equal(
        profile.correlations(df.where("a < 0"), ["a", "b"]), [("a", "b", 0, None)]
    )


def test_all_null_group_is_imputed_with_global_median(frame):
    df = frame(
        "g int, v double",
        [(1, 1), (1, 2), (1, None), (None, 9), (None, None), (2, None)],
    )
    expected = [(1, 1.0), (1, 2.0), (1, 1.5), (None, 9.0), (None, 9.0), (2, 2.0)]
    assert_rows_equal(missing.fill_median(df, ["v"], by=["g"]), expected)


def test_deduplication_treats_missing_values_as_equal(frame):
    df = frame(
        "p int, v double", [(4, None), (2, math.nan), (1, 0.0), (3, -0.0), (5, 1.0)]
    )
    df = missing.nan_to_null(df)
    assert_rows_equal(
        drop_duplicates_keep_first(df, "p"), [(1, 0.0), (2, None), (5, 1.0)]
    )
    assert_rows_equal(
        flag_duplicates(df, "p").drop("v"),
        [
            (1, False, 1, 2),
            (3, True, 1, 2),
            (2, False, 2, 2),
            (4, True, 2, 2),
            (5, False, 5, 1),
        ],
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, larger_sample_dir):
    amounts_by_country = defaultdict(list)
    query = f"{shop_sql.ORDER_AMOUNTS} ORDER BY netamount"
    for country, amount in connect_duckdb(larger_sample_dir).execute(query).fetchall():
        amounts_by_country[country].append(amount)
    estimates = collect_sorted_rows(
        reports.approx_order_quantiles(spark, larger_sample_dir)
    )
    assert len(estimates) == len(amounts_by_country) * len(reports.REPORTED_PERCENTILES)
    for country, pct, count, amount in estimates:
        values = amounts_by_country[country]
        tolerance = 0.001 * count + 1
        min_rank = bisect.bisect_left(values, amount) + 1
        max_rank = bisect.bisect_right(values, amount)
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_fraud_customer_counts_are_close_to_exact_counts(
    spark, larger_sample_dir
):
    exact_counts = (
        connect_duckdb(larger_sample_dir)
        .execute(shop_sql.EXACT_FRAUD_CUSTOMERS)
        .fetchall()
    )
    estimates = collect_sorted_rows(
        reports.approx_fraud_customers(spark, larger_sample_dir)
    )
    expected = {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_counts}
    assert {row[:3]: row[3] for row in estimates} == expected


def test_approx_distinct_counts_are_close_to_exact_counts(spark, awkward_dir):
    estimates = collect_sorted_rows(
        profiling.approx_distinct_profile(spark, awkward_dir)
    )
    assert len(estimates) == 15
    for table, column, row_count, null_count, estimate in estimates:
        values = pd.read_parquet(
            source_path(awkward_dir, table), dtype_backend="pyarrow"
        )[column]
        assert (row_count, null_count) == (len(values), values.isna().sum())
        assert estimate == pytest.approx(values.nunique(dropna=False), rel=0.05, abs=2)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted_rows(sample_n_rows(df, ["id"], 50, seed))

    df = spark.range(1000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(7), 1)
        != collect_sample(df, 2)
    )
    assert len(collect_sample(spark.range(20), 1)) == 20


def test_sampled_rows_are_distributed_across_source(spark, larger_sample_dir):
    sample_df = profiling.sample_rows(spark, larger_sample_dir)
    source_df = spark.read.parquet(source_path(larger_sample_dir, "phone_listings"))
    positions = {
        row: index
        for index, row in enumerate(
            collect_sorted_rows(source_df.select(sample_df.columns))
        )
    }
    quartile_counts = np.bincount(
        [
            4 * positions[row] // len(positions)
            for row in set(collect_sorted_rows(sample_df))
        ]
    )
    assert quartile_counts.sum() == 100 and all(
        8 <= count <= 45 for count in quartile_counts
    )
    assert (
        steps.sample_specs(spark, larger_sample_dir).select("row_no").distinct().count()
        == 50
    )
