"""Warehouse fact tables. Each star schema load writes its dimensions first and audits its facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    trunc,
    when,
)

from tablewright.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tablewright.functions.times import time_literal
from tablewright.operators.audit import ForeignKey, enforce_rules
from tablewright.operators.changes import MIN_VALID_FROM
from tablewright.operators.dimensions import UNKNOWN_KEY, DateDimension, Dimension
from tablewright.operators.ordered import join_as_of
from tablewright.operators.subtotals import subtotals_by_key
from tablewright.plans.warehouse.dimensions import (
    load_calendar,
    load_customer_versions,
    load_customers,
)
from tablewright.session import run_concurrently, create_scratch_dir
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import read_sources

# The month as yyyyMM, or 0 for the unknown date.
FACT_MONTH_PARTITION = "date_key div 100"


@dataclass(frozen=True)
class StarSchema:
    """A fact table and the dimensions that its foreign keys reference."""

    facts: StoredTable
    dimensions: Sequence[Dimension | DateDimension]

    def replace_facts(self, facts: DataFrame, expected_rows: int) -> None:
        """Replace the facts if they pass the row count and referential integrity checks.

        Unchanged month partitions keep their existing files.
        """
        dim_tables = {
            f"dim_{dimension.key}": dimension.read() for dimension in self.dimensions
        }
        rules = [
            ForeignKey(f"facts.{d.key}", f"dim_{d.key}.{d.key}")
            for d in self.dimensions
        ]

        def validate(written: DataFrame) -> None:
            enforce_rules({"facts": written, **dim_tables}, rules, expected_rows)

        self.facts.refresh(facts, validate)

    def select(self, *columns: str) -> DataFrame:
        """Select fact and dimension columns, joining only the dimensions that are needed."""
        df = self.facts.read()
        for dimension in self.dimensions:
            dim_df = dimension.read()
            dim_columns = sorted(
                set(dim_df.columns).intersection(columns) - set(df.columns)
            )
            if dim_columns:
                df = df.join(dim_df.select(dimension.key, *dim_columns), dimension.key)
        return df.select(*columns)


def load_store_star(orders: DataFrame, customers: DataFrame, target: str) -> StarSchema:
    """Load the store's customer and date dimensions under ``target``, then one fact per order."""
    spark = orders.sparkSession
    dim_customer, calendar = run_concurrently(
        spark,
        lambda: load_customers(customers, target),
        lambda: load_calendar(orders.select("orderdate"), target),
    )
    schema = """orderid bigint NOT NULL, date_key int NOT NULL, customer_key bigint NOT NULL,
        netamount decimal(12,2), tax decimal(12,2), totalamount decimal(12,2)"""
    table = StoredTable(spark, f"{target}/fact_order", schema, FACT_MONTH_PARTITION)
    star = StarSchema(table, [dim_customer, calendar])
    orders_with_date_key = orders.withColumn(
        "date_key", calendar.key_of(col("orderdate"))
    )
    star.replace_facts(dim_customer.attach_key(orders_with_date_key), orders.count())
    return star


def store_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order facts and return them with the customer's ID, country and city."""
    orders, customers = read_sources(spark, data_dir, "store_orders", "store_customers")
    star = load_store_star(orders, customers, create_scratch_dir(spark, "warehouse"))
    keys = ["orderid", "date_key", "customer_key"]
    measures = ["netamount", "tax", "totalamount"]
    return star.select(*keys, "customerid", "country", "city", *measures)


def load_order_line_star(
    lines: DataFrame,
    orders: DataFrame,
    parts: DataFrame,
    buyers: DataFrame,
    target: str,
) -> StarSchema:
    """Load the product, buyer and date dimensions under ``target``, then the order line facts."""
    spark = lines.sparkSession
    dim_product = Dimension(
        spark,
        f"{target}/dim_product",
        key="product_key",
        columns="productid bigint, brand string, category string",
        natural_key=["productid"],
    )
    dim_buyer = Dimension(
        spark,
        f"{target}/dim_buyer",
        key="customer_key",
        columns="customerid bigint, segment string",
        natural_key=["customerid"],
    )
    order_headers = orders.selectExpr(
        "o_orderkey AS orderid",
        "o_custkey AS customerid",
        "date(o_orderdate) AS orderdate",
    )
    products = parts.selectExpr(
        "p_partkey AS productid", "p_brand AS brand", "p_type AS category"
    )
    buyer_segments = buyers.selectExpr(
        "c_custkey AS customerid", "c_mktsegment AS segment"
    )
    calendar, *_ = run_concurrently(
        spark,
        lambda: load_calendar(order_headers.select("orderdate"), target),
        lambda: dim_product.upsert(products),
        lambda: dim_buyer.upsert(buyer_segments),
    )
    line_items = lines.selectExpr(
        "l_orderkey AS orderid",
        "l_linenumber AS line_number",
        "l_partkey AS productid",
        "l_quantity AS quantity",
        "l_extendedprice AS amount",
    )
    # Look up buyer keys once per order, before the join to the larger line item table.
    facts = (
        dim_product.attach_key(line_items)
        .join(dim_buyer.attach_key(order_headers), "orderid", "left")
        .fillna({dim_buyer.key: UNKNOWN_KEY})
        .withColumn("date_key", calendar.key_of(col("orderdate")))
    )
    schema = """orderid bigint NOT NULL, line_number int, date_key int NOT NULL,
        product_key bigint NOT NULL, customer_key bigint NOT NULL, quantity double, amount double"""
    table = StoredTable(
        spark, f"{target}/fact_order_line", schema, FACT_MONTH_PARTITION
    )
    star = StarSchema(table, [dim_product, dim_buyer, calendar])
    star.replace_facts(facts, lines.count())
    return star


def order_line_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order line facts and return them with brand, category and buyer segment."""
    sources = read_sources(spark, data_dir, "lineitem", "orders", "part", "customer")
    star = load_order_line_star(*sources, create_scratch_dir(spark, "warehouse"))
    keys = ["orderid", "line_number", "date_key", "product_key", "customer_key"]
    return star.select(*keys, "brand", "category", "segment", "quantity", "amount")


def load_versioned_order_star(
    orders: DataFrame, customers: DataFrame, log: DataFrame, target: str
) -> StarSchema:
    """Load order facts that reference the customer version valid when the order was entered."""
    # Backdate the initial customer rows so they precede every order and change, however early.
    dim_customer, calendar = run_concurrently(
        orders.sparkSession,
        lambda: load_customer_versions(customers, log, target, start=datetime.min),
        lambda: load_calendar(orders.select("orderdate"), target),
    )
    versions = dim_customer.members().select(
        "customerid",
        "valid_from",
        col("customer_key").alias("version"),
        "customer_key",
        when(~col("is_current"), col("valid_to")).alias("valid_to"),
    )
    orders_with_date_key = orders.select(
        "orderid",
        "customerid",
        "entered_at",
        calendar.key_of(col("orderdate")).alias("date_key"),
        "netamount",
    )
    orders_with_version = join_as_of(
        orders_with_date_key,
        versions,
        key="customerid",
        fact_time="entered_at",
        state_time="valid_from",
        fact_id="orderid",
        state_id="version",
    )
    is_missing_or_expired = isnull("customer_key") | (
        col("valid_to") <= col("entered_at")
    )
    customer_key = when(is_missing_or_expired, UNKNOWN_KEY).otherwise(
        col("customer_key")
    )
    schema = """orderid bigint NOT NULL, date_key int NOT NULL, customer_key bigint NOT NULL,
        netamount decimal(12,2)"""
    table = StoredTable(
        orders.sparkSession,
        f"{target}/fact_order_by_version",
        schema,
        FACT_MONTH_PARTITION,
    )
    star = StarSchema(table, [dim_customer, calendar])
    star.replace_facts(
        orders_with_version.withColumn("customer_key", customer_key), orders.count()
    )
    return star


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order facts and return them with the country and credit card as of order entry."""
    sources = read_sources(
        spark, data_dir, "store_orders", "store_customers", "source_edits"
    )
    star = load_versioned_order_star(*sources, create_scratch_dir(spark, "warehouse"))
    keys = ["orderid", "date_key", "customer_key"]
    values = ["country", "creditcard", "netamount"]
    is_known = (col("customer_key") != UNKNOWN_KEY).alias("is_known")
    return star.select(*keys, *values).select(*keys, is_known, *values)


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and net amount per customer version, including the unknown member.

    Any ``valid_from`` before 1900, which includes every initial customer row, is clamped to 1900.
    """
    sources = read_sources(
        spark, data_dir, "store_orders", "store_customers", "source_edits"
    )
    star = load_versioned_order_star(*sources, create_scratch_dir(spark, "warehouse"))
    return (
        star.select("customerid", "valid_from", "netamount")
        .withColumn("valid_from", greatest("valid_from", time_literal(MIN_VALID_FROM)))
        .groupBy("customerid", "valid_from")
        .agg(count("*").alias("order_count"), F.sum("netamount").alias("netamount"))
    )


def customer_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the order count, net amount and running total per customer and month.

    Each customer's rows run from their first order to the last month in the data. Orders without a
    known customer are assigned to customer -1, and orders without a date are dropped.
    """
    dated_orders = orders.dropna(subset=["orderdate"]).withColumn(
        "month", trunc("orderdate", "month")
    )
    last_month = lit(dated_orders.agg(F.max("month").cast("string")).first()[0]).cast(
        "date"
    )
    customer_ids = customers.select(col("customerid").alias("member"))
    monthly_totals = (
        subtotals_by_key(dated_orders, "customerid", "month", "netamount")
        .withColumnRenamed("count", "orders")
        .join(customer_ids, col("customerid") == col("member"), "left")
        .fillna({"member": UNKNOWN_KEY})
    )
    is_known = col("member") != UNKNOWN_KEY
    unknown_totals = (
        monthly_totals.where(~is_known)
        .groupBy(col("member").alias("customerid"), "month")
        .agg(F.sum("orders").alias("orders"), money_sum("amount").alias("amount"))
    )
    # Known customers keep the join's partitioning; only the unknown totals are shuffled again.
    # Filtering after the window keeps the join identical in both branches, so they reuse its shuffles.
    known_spans = (
        _build_month_spans(monthly_totals, last_month).where(is_known).drop("member")
    )
    spans = known_spans.unionByName(_build_month_spans(unknown_totals, last_month))
    # There is one row per customer and active month. Forward-fill it over the inactive months after it.
    month_offset = expr("explode(sequence(0, int(months_between(until, month))))")
    filled_months = spans.withColumn("quiet", month_offset)
    return filled_months.selectExpr(
        "customerid",
        "add_months(month, quiet) AS month_start",
        "IF(quiet = 0, orders, 0) AS order_count",
        "IF(quiet = 0, amount, 0) AS netamount",
        "netamount_to_date",
    )


def customer_months_table(spark: SparkSession, target: str) -> StoredTable:
    schema = f"""customerid bigint NOT NULL, month_start date NOT NULL,
        order_count bigint NOT NULL, netamount {MONEY_TOTAL_TYPE} NOT NULL,
        netamount_to_date {MONEY_TOTAL_TYPE} NOT NULL"""
    return StoredTable(spark, f"{target}/fact_customer_month", schema, "month_start")


def load_customer_months(
    orders: DataFrame,
    customers: DataFrame,
    target: str,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write the monthly fact, partitioned by month, replacing all months or only ``months``."""
    table = customer_months_table(orders.sparkSession, target)
    partitions = (
        None if months is None else [str(month.replace(day=1)) for month in months]
    )
    table.replace(customer_months(orders, customers), partitions=partitions)
    return table.read()


def fact_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the monthly snapshot of each customer's orders, including inactive months."""
    orders, customers = read_sources(spark, data_dir, "store_orders", "store_customers")
    return load_customer_months(
        orders, customers, create_scratch_dir(spark, "warehouse")
    )


def _build_month_spans(monthly_totals: DataFrame, last_month: Column) -> DataFrame:
    """Return each customer's active months, with the running total and the last month it applies to.

    Multiple rows for the same customer and month are summed, and only the last row is kept.
    """
    customer_window = Window.partitionBy("customerid").orderBy("month")
    same_month_window = customer_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    spans = monthly_totals.withColumns(
        {
            "orders": F.sum("orders").over(same_month_window),
            "amount": F.sum("amount").over(same_month_window).cast(MONEY_TOTAL_TYPE),
            "netamount_to_date": F.sum("amount")
            .over(customer_window)
            .cast(MONEY_TOTAL_TYPE),
            "until": coalesce(
                add_months(lead("month").over(customer_window), -1), last_month
            ),
        }
    )
    return spans.where(col("until") >= col("month"))
