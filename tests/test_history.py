"""Tests for SCD Type 2 snapshots and incremental loads. All card numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tablewright.operators.history import SnapshotHistory, versions_as_of
from tablewright.plans.shop.customers import CustomerTable
from tablewright.plans.shop.incremental import IncrementalFraudLossLoader
from tablewright.session import checkpoint
from tests.comparison import assert_rows_equal
from tests.interruption import interrupted_at

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
SCHEMA = "id string, amount int, note string"
CUSTOMERS_SCHEMA = """customerid bigint, firstname string, lastname string, country string,
    creditcard string"""
EDITS_SCHEMA = """edit_id bigint, edited_at timestamp_ntz, op string, customerid bigint, country string,
    creditcard string"""
ORDERS_SCHEMA = "customerid bigint, orderdate date, netamount decimal(12,2)"


def versions(history):
    return history.read().select(
        "id", "amount", "note", "valid_from", "valid_to", "end_reason"
    )


@pytest.mark.parametrize(
    ("close_absent", "absent_versions"),
    [
        (False, [("absent", 1, "a", JAN, None, None)]),
        (
            True,
            [
                ("absent", 1, "a", JAN, FEB, "vanished"),
                ("absent", 1, "c", MAR, None, None),
            ],
        ),
    ],
)
def test_only_tracked_column_changes_create_versions(
    spark, frame, tmp_path, close_absent, absent_versions
):
    history = SnapshotHistory(
        spark, str(tmp_path), SCHEMA, "id", ["amount"], close_absent
    )
    updated_rows = [("same", None, "b"), ("set", 5, "b")]
    initial_rows = [("same", None, "a"), ("set", None, "a"), ("absent", 1, "a")]
    history.record(frame(SCHEMA, initial_rows), JAN)
    history.record(frame(SCHEMA, updated_rows), FEB)
    history.record(frame(SCHEMA, [*updated_rows, ("absent", 1, "c")]), MAR)
    assert_rows_equal(
        versions(history),
        [
            ("same", None, "a", JAN, None, None),
            ("set", None, "a", JAN, FEB, "changed"),
            ("set", 5, "b", FEB, None, None),
            *absent_versions,
        ],
    )
    as_of_df = versions_as_of(
        history.read().where("id = 'set'"), [datetime(2023, 1, 1), JAN, FEB]
    )
    assert_rows_equal(as_of_df.select("as_of", "amount"), [(JAN, None), (FEB, 5)])


def test_snapshot_is_atomic_and_idempotent(spark, frame, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path), SCHEMA, "id", ["amount"])
    history.record(frame(SCHEMA, [("a", 1, "")]), JAN)
    changed_df = frame(
        SCHEMA, [("a", 2, ""), ("twice", 1, ""), ("twice", 1, ""), (None, 1, "")]
    )
    with interrupted_at("versions"):
        history.record(changed_df, FEB)
    assert_rows_equal(versions(history), [("a", 1, "", JAN, None, None)])
    for snapshot_time in (FEB, FEB, JAN):
        history.record(changed_df, snapshot_time)
    expected = [("a", 1, "", JAN, FEB, "changed"), ("a", 2, "", FEB, None, None)]
    assert_rows_equal(versions(history), expected)
    assert_rows_equal(history.set_aside(), [("twice", 2, FEB), (None, 1, FEB)])


def test_late_arriving_edit_does_not_overwrite_newer_state(spark, frame, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.start(
        frame(CUSTOMERS_SCHEMA, [(n, "First", "Last", "A", "18") for n in (1, 2, 3)])
    )
    table.merge(
        frame(EDITS_SCHEMA, [(n, FEB, "delete", n, None, None) for n in (1, 2)]), 1
    )
    late_edits = [
        (3, JAN, "update", 1, "B", "19"),
        (4, FEB, "update", 2, None, "19"),
        (5, JAN, "update", 4, "C", None),
    ]
    for _ in range(2):
        table.merge(frame(EDITS_SCHEMA, late_edits * 2), 2)
    assert_rows_equal(
        table.read(),
        [
            (2, "First", "Last", None, "19", FEB),
            (3, "First", "Last", "A", "18", None),
            (4, None, None, "C", None, JAN),
        ],
    )


def test_edits_retract_and_reassign_losses_after_interrupted_load(
    spark, frame, tmp_path
):
    day, amount = date(2024, 1, 1), Decimal(10)
    loader = IncrementalFraudLossLoader(spark, str(tmp_path))
    loader.customers.start(
        frame(CUSTOMERS_SCHEMA, [(n, "", "", c, "19") for n, c in enumerate("AAB")])
    )
    loader.load(
        frame(ORDERS_SCHEMA, [(0, day, amount), (1, day, None), (2, day, amount)]),
        frame(EDITS_SCHEMA, []),
        1,
    )
    edits_df = frame(
        EDITS_SCHEMA,
        [(1, FEB, "update", 0, "A", "18"), (2, FEB, "update", 2, "C", "19")],
    )
    orders_df = frame(ORDERS_SCHEMA, [(0, day, amount), (2, day, amount)])
    with interrupted_at("loss"):
        loader.load(orders_df, edits_df, 2)
    assert_rows_equal(
        loader.loss.read(), [(day, "A", 2, amount), (day, "B", 1, amount)]
    )
    for _ in range(2):
        loader.load(orders_df, edits_df, 2)
    assert_rows_equal(
        loader.loss.read(), [(day, "A", 1, None), (day, "C", 2, 2 * amount)]
    )
