"""Data quality checks run on the source tables before a warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.audit import ForeignKey, NotNull, Unique, audit
from tablewright.sources.tables import read_source

AUDITED_TABLES = (
    "store_orders",
    "store_customers",
    "phone_specs",
    "phone_listings",
    "price_ranges",
)

# Amount columns are nullable measures, so they have no not-null rule.
SOURCE_RULES = (
    NotNull("store_orders.orderdate"),
    NotNull("store_orders.customerid"),
    NotNull("store_customers.country"),
    NotNull("store_customers.creditcard"),
    Unique("store_orders.orderid"),
    Unique("store_customers.customerid"),
    Unique("phone_specs.id"),
    Unique("phone_listings.id"),
    ForeignKey("store_orders.customerid", parent="store_customers.customerid"),
    ForeignKey("phone_specs.phone_id", parent="phone_listings.id"),
    ForeignKey("phone_specs.price_range", parent="price_ranges.range_id"),
)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that violate each not-null, unique-key and foreign-key rule."""
    tables = {name: read_source(spark, data_dir, name) for name in AUDITED_TABLES}
    return audit(tables, SOURCE_RULES)
