"""Tests for previous order amounts, load timestamps and order archiving."""

from datetime import UTC, datetime

import pytest

from tablewright.plans.shop.orders import (
    archive_orders,
    previous_order_amounts,
    orders_with_load_timestamp,
)
from tablewright.sources.tables import SOURCE_SCHEMAS, source_path
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def shop(frame, tmp_path_factory):
    """Return a function that writes (customer ID, amount) orders, in entry order, to a new data directory."""

    def write_orders(orders):
        data_dir = str(tmp_path_factory.mktemp("shop"))
        rows = [
            (
                order_id,
                None,
                customer_id,
                amount,
                None,
                None,
                datetime(2024, 1, order_id),
            )
            for order_id, (customer_id, amount) in enumerate(orders, start=1)
        ]
        frame(SOURCE_SCHEMAS["store_orders"], rows).write.parquet(
            source_path(data_dir, "store_orders")
        )
        return data_dir

    return write_orders


def test_previous_amount_comes_from_same_customers_previous_order(spark, shop):
    data_dir = shop(
        [(1, 10), (None, 20), (2, 30), (None, 40), (1, None), (1, 60), (1, 70)]
    )
    result_df = previous_order_amounts(spark, data_dir).select(
        "orderid", "previous_amount"
    )
    assert_rows_equal(result_df, enumerate([0, 0, 0, 0, 10, 0, 60], start=1))


def test_load_timestamp_uses_given_time_or_defaults_to_now(spark, shop):
    data_dir = shop([(1, 10), (2, 20)])
    fixed_time = datetime(2025, 3, 9, 2, 30)
    assert_rows_equal(
        orders_with_load_timestamp(spark, data_dir, fixed_time).select("loaded_at"),
        [(fixed_time,)] * 2,
    )
    start_time = datetime.now(UTC)
    [(loaded_at,)] = collect_sorted_rows(
        orders_with_load_timestamp(spark, data_dir).select("loaded_at").distinct()
    )
    assert start_time <= loaded_at.replace(tzinfo=UTC) <= datetime.now(UTC)


def test_rerun_archives_only_new_orders(spark, shop, tmp_path):
    archive_orders(spark, shop([(1, 10)]), str(tmp_path))
    archived_df = archive_orders(spark, shop([(1, 11), (2, 20)]), str(tmp_path))
    assert_rows_equal(archived_df.select("orderid", "netamount"), [(1, 10), (2, 20)])
