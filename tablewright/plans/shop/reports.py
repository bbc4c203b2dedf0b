"""Order and card reports based on the source customer table, without applying the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    lower,
    nullif,
    percentile_approx,
    rank,
    trim,
    trunc,
    unix_date,
    when,
)

from tablewright.functions.cards import clean_card_number, luhn_valid
from tablewright.functions.numbers import (
    MONEY_TOTAL_TYPE,
    direction,
    money_sum,
    percent_of,
)
from tablewright.operators.components import connected_components_by_value
from tablewright.operators.joins import join_null_safe
from tablewright.operators.outliers import box_statistics
from tablewright.operators.profile import SKETCH_BITS
from tablewright.operators.quantiles import QUARTILES, value_counts
from tablewright.operators.ranking import top_n_per_group
from tablewright.operators.subtotals import subtotals_by_key
from tablewright.session import checkpoint
from tablewright.sources.tables import read_source, read_sources

REPORTED_PERCENTILES = (1, 25, 50, 75, 99)


def read_shop_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the orders and customers source tables."""
    return read_sources(spark, data_dir, "store_orders", "store_customers")


def invalid_card_holders(customers: DataFrame) -> DataFrame:
    """Return the id and country of customers whose card is well-formed but fails the Luhn check."""
    return customers.where(~luhn_valid("creditcard")).select("customerid", "country")


def card_validity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers with a valid, invalid, malformed or missing card per country."""
    cards = read_source(spark, data_dir, "store_customers").select(
        "country",
        luhn_valid("creditcard").alias("is_valid"),
        expr("ifnull(trim(creditcard), '') = '' AS is_missing"),
    )
    return cards.groupBy("country").agg(
        expr("count(*) AS customer_count"),
        expr("count_if(is_valid) AS valid_cards"),
        expr("count_if(NOT is_valid) AS invalid_cards"),
        expr("count_if(is_valid IS NULL AND NOT is_missing) AS malformed_cards"),
        expr("count_if(is_missing) AS missing_cards"),
    )


def top_fraud_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each country's top ``n`` customers by fraud loss, with their share of its total."""
    orders, customers = read_shop_tables(spark, data_dir)
    losses = checkpoint(
        orders.groupBy("customerid")
        .agg(count("*").alias("order_count"), money_sum("netamount").alias("loss"))
        .join(invalid_card_holders(customers), "customerid")
    )
    country_totals = losses.groupBy("country").agg(F.sum("loss").alias("country_loss"))
    top_customers = top_n_per_group(losses, ["country"], "loss", n, "loss_rank")
    return join_null_safe(top_customers, country_totals, ["country"]).select(
        "customerid",
        "country",
        "order_count",
        "loss",
        "loss_rank",
        percent_of("loss", "country_loss").alias("perc_of_country_loss"),
    )


def fraud_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily loss, previous loss and rolling seven-calendar-day total."""
    daily_loss = (
        _daily_fraud_totals(spark, data_dir)
        .groupBy("country", "orderdate")
        .agg(money_sum("netamount").alias("loss"))
    )
    # Window partitions stay small: each country has one row per day, regardless of order volume.
    country_window = Window.partitionBy("country").orderBy(unix_date("orderdate"))
    previous_loss = lag("loss", default=0).over(country_window)
    return daily_loss.withColumns(
        {
            "previous_loss": previous_loss,
            "direction": direction(col("loss"), previous_loss),
            "loss_7_days": F.sum("loss")
            .over(country_window.rangeBetween(-6, 0))
            .cast(MONEY_TOTAL_TYPE),
        }
    )


def fraud_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and the fraud loss share by country and month, by each alone, and overall.

    Each customer has one country, so counting each customer's first row per month gives the monthly
    distinct count, and counting only their first row overall gives the all-time distinct count.
    """
    orders, customers = read_shop_tables(spark, data_dir)
    orders_with_month = orders.withColumn("month_start", trunc("orderdate", "month"))
    # The window and the join share one sort and reuse the partitioning of the subtotals.
    customer_window = Window.partitionBy("customerid").orderBy("month_start")
    row_number = F.row_number().over(customer_window)
    per_customer = subtotals_by_key(
        orders_with_month, "customerid", "month_start", "netamount"
    ).withColumns(
        {
            "is_first": row_number == 1,
            "opens_month": row_number == rank().over(customer_window),
        }
    )
    cards = customers.select(
        "customerid", "country", luhn_valid("creditcard").alias("is_valid")
    )
    per_country = (
        per_customer.join(cards, "customerid")
        .groupBy("country", "month_start")
        .agg(
            F.sum("count").alias("orders"),
            count_if("opens_month").alias("buyers"),
            count_if("is_first").alias("new_buyers"),
            F.sum("amount").alias("amount"),
            F.sum(when(~col("is_valid"), col("amount"))).alias("lost"),
        )
    )
    is_monthly = "grouping(month_start) = 0"
    grain = f"""CASE WHEN grouping(country) = 0 THEN IF({is_monthly}, 'country_month', 'country')
        ELSE IF({is_monthly}, 'month', 'total') END"""
    rollup = per_country.cube("country", "month_start").agg(
        expr(grain).alias("grain"),
        F.sum("orders").alias("order_count"),
        expr(f"IF({is_monthly}, sum(buyers), sum(new_buyers))").alias("customer_count"),
        money_sum("amount").alias("netamount"),
        money_sum("lost").alias("loss"),
    )
    return rollup.select(
        "grain",
        "country",
        "month_start",
        "order_count",
        "customer_count",
        "netamount",
        "loss",
    ).withColumn("loss_perc", percent_of("loss", "netamount"))


def approx_fraud_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers who ordered on invalid cards, per country and month.

    The ``all`` period is the union of the monthly HyperLogLog sketches, so orders are read once.
    """
    monthly_sketches = (
        _daily_fraud_totals(spark, data_dir)
        .groupBy("country", trunc("orderdate", "month").alias("month"))
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_agg("customerid", SKETCH_BITS).alias("customers"),
        )
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("country", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def order_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order amount quartiles and the outlier count per country."""
    # Doubles represent these cent values, quartiles and IQR fences exactly, and are much faster
    # than the high-precision decimals that interpolation would produce.
    cents = (col("netamount") * 100).cast("bigint").cast("double")
    amounts = _amounts_by_country(spark, data_dir).withColumn("cents", cents)
    return box_statistics(
        value_counts(amounts, ["country"], "cents"), ["country"]
    ).select(
        "country",
        col("value_count").alias("order_count"),
        *(
            (col(name).cast("decimal(14,2)") / 100).cast("decimal(14,4)").alias(name)
            for name in QUARTILES
        ),
        (col("outliers_low") + col("outliers_high")).alias("outlier_count"),
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles per country in one pass, within 0.01% of the true rank."""
    fractions = [pct / 100 for pct in REPORTED_PERCENTILES]
    return (
        _amounts_by_country(spark, data_dir)
        .groupBy("country")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("netamount", fractions, 10_000).alias("amount"),
            lit(list(REPORTED_PERCENTILES)).alias("pct"),
        )
        .select("country", "order_count", inline(arrays_zip("pct", "amount")))
        .select("country", "pct", "order_count", "amount")
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts that are connected by shared card numbers or email addresses.

    Each account is returned with its group's minimum customer id, size and invalid card count.
    """
    email = nullif(lower(trim("email")), lit(""))
    identifiers = array(
        concat(lit("card:"), clean_card_number(col("creditcard"))),
        concat(lit("email:"), email),
    )
    account_identifiers = customers.select(
        "customerid", explode(identifiers).alias("identifier")
    )
    accounts = customers.join(
        connected_components_by_value(account_identifiers, "customerid", "identifier"),
        "customerid",
        "left",
    ).select(
        "customerid",
        isnotnull("label").alias("is_linked"),
        coalesce("label", "customerid").alias("label"),
        luhn_valid("creditcard").eqNullSafe(False).cast("bigint").alias("invalid"),
    )
    group_stats = (
        accounts.where("is_linked")
        .groupBy("label")
        .agg(
            F.min("customerid").alias("lowest"),
            count("*").alias("size"),
            F.sum("invalid").alias("all_invalid"),
        )
    )
    return join_null_safe(accounts, group_stats, ["label"], "left").selectExpr(
        "customerid",
        "ifnull(lowest, customerid) AS group_id",
        "ifnull(size, 1) AS group_size",
        "ifnull(all_invalid, invalid) AS invalid_card_accounts",
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shop account to a group based on shared cards and email addresses."""
    return link_accounts(read_source(spark, data_dir, "store_customers"))


def _daily_fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals per invalid card holder, aggregating before the join."""
    orders, customers = read_shop_tables(spark, data_dir)
    return (
        orders.dropna(subset=["orderdate"])
        .groupBy("customerid", "orderdate")
        .agg(count("*").alias("orders"), F.sum("netamount").alias("netamount"))
        .join(invalid_card_holders(customers), "customerid")
    )


def _amounts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers = read_shop_tables(spark, data_dir)
    return orders.dropna(subset=["netamount"]).join(customers, "customerid")
