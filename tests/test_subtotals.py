"""Tests for which rows are pre-aggregated before the shuffle by key, and that totals are unaffected."""

from pyspark.sql import functions as F

from tablewright.operators.subtotals import MAX_HOT_KEYS, subtotals_by_key
from tests.comparison import assert_rows_equal

SCHEMA = "buyer bigint, month int, price bigint"


def compute_subtotals(df):
    return subtotals_by_key(df, "buyer", "month", "price")


def test_hot_and_null_keys_are_preaggregated_and_other_rows_pass_through(frame):
    hot_key_rows = [(1, 5, 2), (1, None, None), (None, 5, 3)] * 500
    cold_key_rows = [(2, 5, 4), (2, 5, 4), (3, None, None)]
    assert_rows_equal(
        compute_subtotals(frame(SCHEMA, hot_key_rows + cold_key_rows)),
        [
            (1, 5, 500, 1000),
            (1, None, 500, 0),
            (None, 5, 500, 1500),
            (2, 5, 1, 4),
            (2, 5, 1, 4),
            (3, None, 1, 0),
        ],
    )


def test_all_keys_are_preaggregated_when_periods_have_many_rows_per_key(frame):
    buyers = [None, *range(50)]
    df = frame(SCHEMA, [(buyer, 5, 2) for buyer in buyers] * 10)
    assert_rows_equal(compute_subtotals(df), [(buyer, 5, 10, 20) for buyer in buyers])


def test_hot_key_is_detected_when_key_cardinality_exceeds_tracking_limit(spark):
    row_count = 10 * MAX_HOT_KEYS
    df = spark.range(row_count, numPartitions=2).selectExpr(
        "IF(id % 100 = 0, -1, id) AS buyer", "5 AS month", "2L AS price"
    )
    result_df = compute_subtotals(df)
    assert_rows_equal(
        result_df.where("buyer = -1"), [(-1, 5, row_count // 100, row_count // 50)]
    )
    assert_rows_equal(
        result_df.agg(F.sum("count"), F.sum("amount")), [(row_count, 2 * row_count)]
    )


def test_empty_input_returns_no_subtotals(frame):
    assert_rows_equal(compute_subtotals(frame(SCHEMA, [])), [])
