"""Tests for warehouse surrogate keys, load validation and idempotent reruns."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tablewright.plans.warehouse import facts
from tablewright.plans.warehouse.fulfilment import OrderFulfilmentTable
from tablewright.plans.warehouse.inferred import InferredMemberLoader
from tablewright.sources.tables import SOURCE_SCHEMAS, read_sources
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.interruption import interrupted_at

MEMBERS_SCHEMA = "code bigint, name string"


@pytest.mark.parametrize(
    ("load", "sources"),
    [
        (facts.load_store_star, ["store_orders", "store_customers"]),
        (
            facts.load_versioned_order_star,
            ["store_orders", "store_customers", "source_edits"],
        ),
        (facts.load_order_line_star, ["lineitem", "orders", "part", "customer"]),
    ],
)
def test_rerun_preserves_surrogate_keys_and_adds_no_rows(
    spark, awkward_dir, tmp_path, load, sources
):
    def load_and_collect():
        star = load(*read_sources(spark, awkward_dir, *sources), str(tmp_path))
        return [
            collect_sorted_rows(table.read())
            for table in (star.facts, *star.dimensions)
        ]

    first_run = load_and_collect()
    assert load_and_collect() == first_run
    for dimension_rows in first_run[1:]:
        keys = [row[0] for row in dimension_rows]
        assert keys[0] == -1 and keys[1] > 0 and len(set(keys)) == len(keys)


def test_reload_rewrites_only_changed_month_partitions(frame, tmp_path):
    def load_orders(*orders):
        rows = [
            (order_id, month and date(2024, month, 9), *amounts)
            for order_id, month, *amounts in orders
        ]
        orders_df = frame(
            "orderid bigint, orderdate date, netamount int, tax int", rows
        )
        orders_df = orders_df.selectExpr("*", "1L AS customerid", "0 AS totalamount")
        return facts.load_store_star(orders_df, customers_df, str(tmp_path)).facts

    def list_partition_files(table):
        return {
            partition: table.read(partitions=[partition]).inputFiles()
            for partition in table.partitions()
        }

    customers_df = frame(SOURCE_SCHEMAS["store_customers"], [])
    files_before = list_partition_files(
        load_orders((1, 1, 5, 1), (2, 2, 5, None), (3, 3, 5, 1), (4, None, 5, 1))
    )
    table = load_orders((1, 1, 5, 1), (2, 2, None, 5), (3, 4, 5, 1), (4, None, 5, 1))
    files_after = list_partition_files(table)
    assert list(files_after) == ["0", "202401", "202402", "202404"]
    assert [
        name for name in files_after if files_after[name] == files_before.get(name)
    ] == ["0", "202401"]
    assert_rows_equal(
        table.read().select("orderid", "date_key", "netamount", "tax"),
        [
            (1, 20240109, 5, 1),
            (2, 20240209, None, 5),
            (3, 20240409, 5, 1),
            (4, -1, 5, 1),
        ],
    )


def test_orders_share_customer_version_until_it_changes_or_is_deleted(frame, tmp_path):
    def make_timestamp(day):
        return datetime(2024, 1, day)

    edits = [
        (1, make_timestamp(2), "update", "Unknown"),
        (2, make_timestamp(3), "delete", None),
        (3, make_timestamp(3), "update", None),
        (4, make_timestamp(4), "delete", None),
        (5, make_timestamp(5), "insert", None),
        (6, make_timestamp(6), "update", "B"),
    ]
    edits_df = frame(
        "edit_id bigint, edited_at timestamp_ntz, op string, country string", edits
    )
    orders_df = frame(
        "orderid bigint, entered_at timestamp_ntz",
        [(n, make_timestamp(n)) for n in range(1, 8)],
    )
    star = facts.load_versioned_order_star(
        orders_df.selectExpr(
            "*", "1L AS customerid", "date(NULL) AS orderdate", "0 AS netamount"
        ),
        frame("customerid bigint, country string, creditcard string", [(1, None, "0")]),
        edits_df.selectExpr("*", "1L AS customerid", "'0' AS creditcard"),
        str(tmp_path),
    )
    keys = [
        key for _, key in collect_sorted_rows(star.select("orderid", "customer_key"))
    ]
    assert [keys.index(key) for key in keys] == [0, 0, 0, 3, 4, 5, 5] and keys[3] == -1


def test_edit_of_any_age_overrides_stored_row_and_date_dimension_is_populated(
    frame, tmp_path
):
    order = (1, 1, datetime(2024, 5, 2), date(2024, 5, 1), None)
    edit = (1, datetime(1899, 1, 1), "update", 1, "edited", "0")
    customer_schema = "customerid bigint, country string, creditcard string"
    time_fields = "entered_at timestamp_ntz, orderdate date"
    star = facts.load_versioned_order_star(
        frame(
            f"orderid bigint, customerid bigint, {time_fields}, netamount int", [order]
        ),
        frame(customer_schema, [(1, "stored", "0")]),
        frame(
            f"edit_id bigint, edited_at timestamp_ntz, op string, {customer_schema}",
            [edit],
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        star.select("country", "calendar_date"), [("edited", date(2024, 5, 1))]
    )


def test_inferred_member_counts_early_arriving_orders_across_loads_and_retries(
    spark, frame, tmp_path
):
    def load_orders(*days):
        order_schema = (
            "orderid bigint, customerid bigint, entered_at timestamp_ntz, netamount int"
        )
        loader.load_orders(
            frame(order_schema, [(day, 1, datetime(2024, 1, day), 0) for day in days])
        )

    loader = InferredMemberLoader(spark, str(tmp_path))
    load_orders(5)
    with interrupted_at("fact_order_inferred", after_commit=True):
        load_orders(3, 6)
    load_orders(3, 6)
    load_orders(7)
    loader.load_customers(frame("customerid bigint, country string", [(1, "known")]))
    load_orders(1)
    inferred_df = loader.inferred_members().drop("customer_key")
    assert_rows_equal(inferred_df, [(1, datetime(2024, 1, 3), 4, True, "known")])
    assert loader.facts.read().count() == 5


def test_early_line_items_are_buffered_and_later_ones_update_order(
    spark, frame, tmp_path
):
    def load_batch(load_id, orders, line_items):
        table.load(
            frame("o_orderkey bigint, o_orderdate timestamp_ntz", orders),
            frame(
                "l_orderkey bigint, l_shipdate timestamp_ntz, l_extendedprice double",
                line_items,
            ),
            load_id,
        )

    table = OrderFulfilmentTable(spark, str(tmp_path))
    load_batch(1, [], [(1, datetime(2024, 1, 8), 2.0), (9, datetime(2024, 1, 9), 1.0)])
    assert_rows_equal(table.read(), [])
    for _ in range(2):
        load_batch(
            2, [(1, datetime(2024, 1, 10)), (2, None)], [(1, None, float("nan"))]
        )
    load_batch(3, [], [(1, datetime(2024, 2, 1, 23), 0.5)])
    assert_rows_equal(
        table.read(),
        [
            (1, 20240110, 20240108, 20240201, 3, 2.5, -2, 22),
            (2, -1, -1, -1, 0, None, None, None),
        ],
    )


def test_inferred_member_keeps_surrogate_key_when_resolved(spark, frame, tmp_path):
    loader = InferredMemberLoader(spark, str(tmp_path))
    customer_schema = "customerid bigint, country string"
    orders = [
        (n, customer_id, datetime(2024, 1, 1), None)
        for n, customer_id in enumerate([None, 1, 2, 3])
    ]
    order_schema = (
        "orderid bigint, customerid bigint, entered_at timestamp_ntz, netamount int"
    )
    loader.load_customers(frame(customer_schema, [(1, "known")]))
    for country in ("first", "second"):
        loader.load_orders(frame(order_schema, orders))
        loader.load_customers(frame(customer_schema, [(2, country), (4, country)]))
    joined_df = loader.facts.read().join(loader.dimension.read(), "customer_key")
    assert_rows_equal(
        joined_df.select("orderid", "customerid", "country"),
        [(0, -1, "Unknown"), (1, 1, "known"), (2, 2, "first"), (3, 3, "Unknown")],
    )
    inferred_df = loader.inferred_members().select("customerid", "is_resolved")
    assert_rows_equal(inferred_df, [(2, True), (3, False)])


def test_monthly_fact_supports_overwriting_single_month(frame, tmp_path):
    def load_months(amount, months, order_months=(1, 3)):
        rows = [(1, date(2024, month, 31), Decimal(amount)) for month in order_months]
        orders_df = frame(
            "customerid bigint, orderdate date, netamount decimal(12,2)", rows
        )
        empty_customers_df = frame("customerid bigint", [])
        stored_df = facts.load_customer_months(
            orders_df, empty_customers_df, str(tmp_path), months
        )
        return [
            (row[0], row[1].month, row[3]) for row in collect_sorted_rows(stored_df)
        ]

    assert load_months(5, None) == [(-1, 1, 5), (-1, 2, 0), (-1, 3, 5)]
    assert load_months(7, [date(2024, 3, 1)]) == [(-1, 1, 5), (-1, 2, 0), (-1, 3, 7)]
    assert load_months(9, [date(2024, 3, 1)], order_months=[1]) == [
        (-1, 1, 5),
        (-1, 2, 0),
    ]


def test_monthly_fact_groups_unknown_customers_and_counts_duplicate_customer_rows(
    frame,
):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    orders_df = frame(
        "customerid bigint, orderdate date, netamount decimal(12,2)",
        [
            (1, january, None),
            (1, None, Decimal(1000)),
            (1, february, Decimal(-3)),
            (1, february, Decimal(-3)),
            (2, january, Decimal(5)),
            (2, march, Decimal(7)),
            (None, january, Decimal(10)),
            (-1, january, Decimal(20)),
            (8, january, Decimal(100)),
            (9, march, None),
        ],
    )
    customers_df = frame(
        "customerid bigint", [(n,) for n in (1, 2, 2, 3, -1, -1, None)]
    )
    assert_rows_equal(
        facts.customer_months(orders_df, customers_df),
        [
            (-1, january, 4, 150, 150),
            (-1, february, 0, 0, 150),
            (-1, march, 1, 0, 150),
            (1, january, 1, 0, 0),
            (1, february, 2, -6, -6),
            (1, march, 0, 0, -6),
            (2, january, 2, 10, 10),
            (2, february, 0, 0, 10),
            (2, march, 2, 14, 24),
        ],
    )
    assert_rows_equal(
        facts.customer_months(orders_df.where("orderdate IS NULL"), customers_df), []
    )
    assert_rows_equal(facts.customer_months(orders_df.limit(0), customers_df), [])


def test_monthly_fact_aggregates_hot_and_cold_keys_consistently(frame):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    max_amount = Decimal("9999999999.99")
    hot_key_rows = [
        (1, january, max_amount),
        (1, march, None),
        (8, january, 1),
        (None, march, 2),
    ] * 500
    cold_key_rows = [
        (2, february, 3),
        (2, february, None),
        (9, january, 4),
        (2, None, 1000),
    ]
    orders_df = frame(
        "customerid bigint, orderdate date, netamount decimal(12,2)",
        hot_key_rows + cold_key_rows,
    )
    assert_rows_equal(
        facts.customer_months(
            orders_df, frame("customerid bigint", [(1,), (1,), (2,)])
        ),
        [
            (-1, january, 501, 504, 504),
            (-1, february, 0, 0, 504),
            (-1, march, 500, 1000, 1504),
            (1, january, 1000, 1000 * max_amount, 1000 * max_amount),
            (1, february, 0, 0, 1000 * max_amount),
            (1, march, 1000, 0, 1000 * max_amount),
            (2, february, 2, 3, 3),
            (2, march, 0, 0, 3),
        ],
    )
