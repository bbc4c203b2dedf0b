"""Profile and query the shop's orders and customers, and archive the orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from tablewright.functions.cards import luhn_valid
from tablewright.functions.numbers import direction, money_sum
from tablewright.functions.text import strip
from tablewright.functions.times import load_timestamp
from tablewright.operators import profile
from tablewright.operators.ordered import OrderedRows, add_row_numbers, previous
from tablewright.operators.ranking import top_n_rows
from tablewright.plans.shop.customers import read_customers
from tablewright.plans.shop.models import FLAGGED_ORDERS_SQL
from tablewright.plans.shop.reports import read_shop_tables
from tablewright.session import checkpoint, create_scratch_dir
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import read_source, source_schema


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders source table with its declared schema."""
    return read_source(spark, data_dir, "store_orders")


def order_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table's row count and each column's position, type and non-null count."""
    return profile.missing_counts(read_orders(spark, data_dir)).drop("missing_count")


def customer_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each customer column."""
    counts = profile.missing_counts(read_customers(spark, data_dir))
    return counts.select("column_name", "missing_count")


def customer_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each customer column, treating null as a value."""
    return profile.distinct_counts(read_customers(spark, data_dir))


def customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null customer countries after trimming whitespace."""
    countries = read_customers(spark, data_dir).select("country").dropna()
    return countries.select(strip(col("country")).alias("country")).distinct()


def validated_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer's card passes the Luhn check; null if missing or malformed."""
    customers = read_customers(spark, data_dir)
    return customers.select("customerid", luhn_valid("creditcard").alias("is_valid"))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to the customer's last name and location, dropping unmatched orders."""
    orders, customers = read_shop_tables(spark, data_dir)
    return orders.join(customers, "customerid").select(
        "orderid",
        "orderdate",
        "totalamount",
        "customerid",
        "lastname",
        "city",
        "country",
    )


def orders_on_invalid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that make up the fraud loss. Missing and malformed cards are excluded."""
    return _flagged_orders(spark, data_dir).where("NOT is_valid")


def sales_by_card_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the net amount by day, country and card validity (null if missing or malformed)."""
    grouped = _flagged_orders(spark, data_dir).groupBy(
        "orderdate", "country", "is_valid"
    )
    return grouped.agg(F.sum("netamount").alias("netamount"))


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the orders by date, ascending with nulls last."""
    return read_orders(spark, data_dir).orderBy(asc_nulls_last("orderdate"), "orderid")


def order_entry_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the orders by entry time, starting at 1."""
    entries = read_orders(spark, data_dir).select("orderid", "entered_at")
    return add_row_numbers(entries, ["entered_at", "orderid"], "entry_no")


def lowest_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` orders with the lowest net amount, which are the largest refunds."""
    order_by = [asc_nulls_last("netamount"), "orderid"]
    return top_n_rows(read_orders(spark, data_dir), order_by, n)


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently entered order, which indicates the table's freshness."""
    return (
        read_orders(spark, data_dir)
        .orderBy(desc("entered_at"), desc("orderid"))
        .limit(1)
    )


def previous_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount along with the amount of the customer's previous order.

    ``previous_amount`` is 0 if there is no previous order, its amount is null, or ``customerid``
    is null.
    """
    orders = read_orders(spark, data_dir).select(
        "orderid", "customerid", "entered_at", "netamount"
    )
    ordered_rows = OrderedRows.of(orders, ["entered_at", "orderid"], by=["customerid"])
    amount = expr("nvl2(customerid, ifnull(netamount, 0), NULL)")
    return ordered_rows.add(previous_amount=previous(amount)).rows.fillna(
        {"previous_amount": 0}
    )


def daily_sales_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales and whether they increased since the previous day with orders."""
    dated_orders = read_orders(spark, data_dir).dropna(subset=["orderdate"])
    daily_sales = checkpoint(
        dated_orders.groupBy("orderdate").agg(money_sum("netamount").alias("sales"))
    )
    with_previous = (
        OrderedRows.of(daily_sales, ["orderdate"])
        .add(previous_sales=previous(col("sales")))
        .rows
    )
    sales_direction = direction(col("sales"), col("previous_sales"))
    return with_previous.fillna({"previous_sales": 0}).withColumn(
        "direction", sales_direction
    )


def orders_with_load_timestamp(
    spark: SparkSession, data_dir: str, load_time: datetime | None = None
) -> DataFrame:
    """Return the orders with the extract timestamp added as ``loaded_at``."""
    return read_orders(spark, data_dir).withColumn(
        "loaded_at", load_timestamp(load_time)
    )


def archive_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append orders that are not yet in the archive table at ``target``, creating it if needed."""
    path = target or create_scratch_dir(spark, "order-archive")
    archive = StoredTable(spark, path, source_schema("store_orders"))
    archive.append(archive.without_stored(read_orders(spark, data_dir), ["orderid"]))
    return archive.read()


def _flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = read_shop_tables(spark, data_dir)
    return spark.sql(FLAGGED_ORDERS_SQL, store_orders=orders, store_customers=customers)
