"""Tests that order-dependent operators match a sequential scan regardless of partitioning."""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from tablewright.operators import ordered
from tablewright.operators.missing import fill_backward, fill_forward
from tablewright.operators.ranking import rank_in_group, top_n_per_group
from tablewright.operators.sessions import merge_intervals
from tests.comparison import assert_rows_equal


def make_skewed_rows(num_rows):
    """Return (group, position, value) rows with two large groups and long runs of nulls."""
    rng = random.Random(num_rows)
    positions = sorted(rng.sample(range(-(2**61), 2**61), num_rows))
    return [
        (
            rng.choice(["hot", "hot", None, f"small {index % 40}"]),
            position,
            None if index // 100 % 2 or rng.random() < 0.3 else rng.randint(-9, 9),
        )
        for index, position in enumerate(positions)
    ]


def first_present(values):
    return next((value for value in values if value is not None), None)


@pytest.mark.parametrize("by", [[], ["g"]], ids=["one sequence", "groups"])
@pytest.mark.parametrize("max_whole_group", ["1", "100", "1000000"])
def test_scans_match_sequential_reference(frame, configure, by, max_whole_group):
    configure({ordered.MAX_UNSPLIT_GROUP_ROWS_KEY: max_whole_group})
    rows, expected = make_skewed_rows(700), []
    for group, position, value in rows:
        group_rows = [row for row in rows if not by or row[0] == group]
        preceding = [row[2] for row in reversed(group_rows) if row[1] < position]
        following = [row[2] for row in group_rows if row[1] > position]
        running_total = sum(filter(None, [value, *preceding]))
        nearest_non_nulls = map(
            first_present,
            ([value, *preceding], [value, *following], preceding, following),
        )
        total = running_total + sum(filter(None, following))
        expected.append(
            (group, position, value, running_total, total, *nearest_non_nulls)
        )
    value = col("v")
    amount = coalesce("v", lit(0))
    df = frame("g string, p bigint, v int", rows).repartition(5)
    scanned = ordered.OrderedRows.of(df, ["p"], by).add(
        so_far=ordered.running_sum(amount),
        total=ordered.group_sum(amount),
        last=ordered.last_non_null(value),
        next=ordered.next_non_null(value),
        before=ordered.previous(value),
        after=ordered.lead_non_null(value),
    )
    assert_rows_equal(scanned.rows, expected)


def test_skewed_group_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000).withColumn("g", when(col("id") % 4 == 0, col("id")))
    counted_df = (
        ordered.OrderedRows.of(df, ["id"], ["g"])
        .add(n=ordered.running_sum(lit(1)))
        .rows
    )
    partition_stats = (
        counted_df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("n")).collect()
    )
    assert max(row[1] for row in partition_stats) < 12_000
    assert max(row[2] for row in partition_stats) == 30_000


def test_fills_leave_only_leading_or_trailing_nulls(frame):
    df = frame("p int, v double", enumerate([None, 1.0, None, None, 4.0, None]))
    assert_rows_equal(
        fill_backward(df, ["v"], ["p"]), enumerate([1.0, 1.0, 4.0, 4.0, 4.0, None])
    )
    assert_rows_equal(
        fill_forward(df, ["v"], ["p"]), enumerate([None, 1.0, 1.0, 1.0, 4.0, 4.0])
    )


def test_row_numbers_order_by_string_and_microsecond_timestamp(frame):
    start = datetime(2024, 3, 10, 2, 30)
    rows = [
        (name, start + timedelta(microseconds=n)) for name in 'a"\\é' for n in range(60)
    ]
    df = frame("name string, t timestamp_ntz", rows)
    numbered_df = ordered.add_row_numbers(df, ["name", "t"], "n", start=5)
    assert_rows_equal(
        numbered_df,
        [(*row, number) for number, row in enumerate(sorted(rows), start=5)],
    )


def test_as_of_join_matches_latest_state_at_or_before_each_fact(frame):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3, None]
    facts = [
        (fact_id, rng.choice([*keys, 4]), rng.randint(0, 30)) for fact_id in range(400)
    ]
    states = [
        (state_id, rng.choice(keys), rng.randint(5, 30), state_id)
        for state_id in range(150)
    ]

    def get_latest_state(key, time):
        candidates = [
            (since, n)
            for n, k, since, _ in states
            if key is not None and k == key and since <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = ordered.join_as_of(
        frame("fact int, k int, t int", facts),
        frame("state int, k int, since int, v int", states),
        key="k",
        fact_time="t",
        state_time="since",
        fact_id="fact",
        state_id="state",
    )
    assert_rows_equal(
        joined_df, [(*fact, get_latest_state(*fact[1:])) for fact in facts]
    )


def test_ties_share_rank_and_nulls_rank_first(frame):
    rows = make_skewed_rows(500)

    def expected_rank(group, value):
        group_values = [v for g, _, v in rows if g == group]
        return (
            1
            if value is None
            else 1 + sum(v is None or v > value for v in group_values)
        )

    df = frame("g string, p bigint, v int", rows)
    expected = [(*row, expected_rank(row[0], row[2])) for row in rows]
    assert_rows_equal(rank_in_group(df, ["g"], "v", "rank"), expected)
    assert_rows_equal(
        top_n_per_group(df, ["g"], "v", 3, "rank"), [r for r in expected if r[3] <= 3]
    )


# Epoch seconds clustered around three day boundaries.
SECONDS_STRATEGY = st.builds(
    lambda day, step: day * 86_400 + step * 100, st.integers(0, 2), st.integers(-12, 12)
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(SECONDS_STRATEGY, SECONDS_STRATEGY), max_size=6),
        min_size=25,
        max_size=25,
    )
)
def test_merges_overlapping_and_nearby_intervals(frame, timelines):
    intervals, expected = [], []
    for key, pairs in enumerate(timelines):
        sessions = []
        for start, end in sorted((a, max(a, b)) for a, b in pairs):
            intervals.append((key, start, end, 1))
            if sessions and start - sessions[-1][2] <= 300:
                _, session_start, session_end, count = sessions.pop()
                sessions.append((key, session_start, max(session_end, end), count + 1))
            else:
                sessions.append((key, start, end, 1))
        expected += sessions
    df = frame("k int, first_second bigint, last_second bigint, n bigint", intervals)
    assert_rows_equal(merge_intervals(df, "k", 300, {"n": F.sum}), expected)


def test_brief_label_change_splits_multi_day_interval(frame):
    seconds = range(86_000, 2 * 86_400 + 500, 100)
    noon = 86_400 + 43_200
    points = [(1, "b" if second == noon else "a", second, second) for second in seconds]
    df = frame("k int, label string, first_second bigint, last_second bigint", points)
    assert_rows_equal(
        merge_intervals(df, "k", 300, {}, label="label"),
        [
            (1, "a", seconds[0], noon - 100),
            (1, "b", noon, noon),
            (1, "a", noon + 100, seconds[-1]),
        ],
    )
