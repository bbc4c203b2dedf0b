"""Tests for ML operators: holdout error for models, NumPy references for clustering and PCA."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tablewright.operators.learning import fit_classifier
from tablewright.plans.phones import duckdb_sql as phone_sql
from tablewright.sources.tables import source_path
from tests.comparison import assert_rows_equal, connect_duckdb


def to_pandas_by_row_no(df):
    return df.toPandas().set_index("row_no").sort_index()


def compute_z_scores(data_dir):
    scores = (
        connect_duckdb(data_dir)
        .execute(phone_sql.STANDARDIZED_PHONES_WITHOUT_OUTLIERS)
        .fetchall()
    )
    return pd.DataFrame(scores).set_index(0).sort_index()


def write_corrupted_holdout(data_dir, column, output_dir):
    """Write a copy of the specs in reverse order, with ``column`` corrupted in the holdout rows."""
    specs = pq.read_table(source_path(data_dir, "phone_specs"))
    rows = specs.to_pylist()[::-1]
    for row in rows:
        if row["row_no"] % 5 == 0 and row[column] is not None:
            row[column] += 77
    pq.write_table(
        pa.Table.from_pylist(rows, specs.schema), source_path(output_dir, "phone_specs")
    )
    return str(output_dir)


def make_unclustered_points(spark, num_points):
    """Return uniformly distributed points, on which k-means needs many iterations to converge."""
    return spark.range(0, num_points, 1, 1).selectExpr(
        "id", "rand(1) * 9 AS x", "rand(2) * 9 AS y"
    )


def test_classifier_handles_single_class_and_missing_features(frame):
    df = frame(
        "a double, b double, label bigint", [(a, None, -(2**62)) for a in (1, math.nan)]
    )
    predictions_df = fit_classifier(df, ["a", "b"], "label").transform(df)
    assert_rows_equal(predictions_df.select("predicted"), [(str(-(2**62)),)] * 2)
