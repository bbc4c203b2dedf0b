"""Tests for query execution: scans, shuffle volume and hot key handling."""

import contextlib
import io
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tablewright.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_group_aggregates,
)
from tablewright.plans.positions.feed import read_country_lookup, parse_valid_positions
from tablewright.plans.shop.incremental import LossTable, fraud_loss_upsert
from tablewright.plans.shop.orders import orders_on_invalid_cards
from tablewright.plans.shop.reports import (
    fraud_loss_trend,
    fraud_share_rollup,
    read_shop_tables,
)
from tablewright.plans.warehouse.facts import customer_months
from tablewright.session import (
    CHECKPOINT_DIR,
    create_scratch_dir,
    get_shared_dir,
    repartition_if_few_splits,
)
from tablewright.sources.tables import SOURCE_SCHEMAS, read_source, source_path

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module")
def busy_customer_dir(spark, sample_dir, tmp_path_factory):
    """Write skewed shop data: one invalid-card customer has 50,000 extra orders on one day."""
    data_dir = str(tmp_path_factory.mktemp("busy"))
    order_id = orders_on_invalid_cards(spark, sample_dir).dropna().first().orderid
    for name in ("store_orders", "store_customers", "source_edits"):
        df = read_source(spark, sample_dir, name)
        if name == "store_orders":
            new_ids = expr("explode(sequence(-50000L, -1L))")
            df = df.union(df[df.orderid == order_id].withColumn("orderid", new_ids))
        df.repartition(8).write.parquet(source_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def occasional_buyers_dir(frame, tmp_path_factory):
    """Write shop data: 1,000 customers order monthly for six months; one has 6,000 extra orders."""
    data_dir = str(tmp_path_factory.mktemp("occasional"))
    orders = [
        (n, date(2024, n % 6 + 1, 15), n // 6 if n < 6000 else 0, 1, None, None, None)
        for n in range(12_000)
    ]
    customers = [
        (customer_id, None, None, None, "Peru", None, None)
        for customer_id in range(1000)
    ]
    for name, rows in (("store_orders", orders), ("store_customers", customers)):
        frame(SOURCE_SCHEMAS[name], rows).write.parquet(source_path(data_dir, name))
    return data_dir


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_positions_are_parsed_once_and_geocoded_without_shuffle(spark, sample_dir):
    polls_df = read_source(spark, sample_dir, "position_feed")
    plan = get_query_plan(
        read_country_lookup(spark, sample_dir).attach_to(
            parse_valid_positions(polls_df)
        )
    )
    assert plan.count("from_json") == 1
    assert not re.search("hashpartitioning|NestedLoop|Cartesian|Python", plan)


def test_join_to_own_aggregate_uses_skew_join(spark, configure):
    configure(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 = 0, id, -1) AS k"
    )
    joined_df = join_null_safe(
        df, df.groupBy("k").agg(F.min("id").alias("first")), ["k"]
    )
    total_df = joined_df.agg(F.sum(col("id") - col("first")))
    total_df.collect()
    assert "skew=true" in get_query_plan(total_df, "simple")


@pytest.mark.parametrize("known", [0, 900, 1000])
def test_monthly_fact_shuffles_each_aggregate_at_most_twice(spark, configure, known):
    configure(NO_BROADCAST_CONF)
    # 1,000 customers order once in each of six months; one of them has 6,000 extra orders.
    orders_df = spark.range(12_000, numPartitions=4).selectExpr(
        "IF(id < 6000, id div 6, 0) AS customerid",
        "make_date(2024, id % 6 * 2 + 1, 15) AS orderdate",
        "CAST(id AS decimal(12,2)) AS netamount",
    )
    monthly_df = customer_months(orders_df, spark.range(known).toDF("customerid"))
    assert 6000 <= count_shuffled_rows(monthly_df) < 2 * 6000 + known + 100


def test_monthly_fact_shuffles_infrequent_customer_orders_once(
    spark, configure, occasional_buyers_dir
):
    configure(NO_BROADCAST_CONF)
    orders_df, customers_df = read_shop_tables(spark, occasional_buyers_dir)
    monthly_df = customer_months(orders_df, customers_df.where("customerid < 900"))
    assert 6900 <= count_shuffled_rows(monthly_df) < 7500


def test_rollup_shuffles_only_monthly_aggregates(spark, configure, frame, tmp_path):
    configure(NO_BROADCAST_CONF)
    # 1,000 customers order once each; one of them has 5,000 extra orders.
    customer_ids = [*range(1000), *[0] * 5000]
    orders = [
        (n, date(2024, 1, 15), customer_id, 1, None, None, None)
        for n, customer_id in enumerate(customer_ids)
    ]
    customers = [
        (customer_id, None, None, None, "Peru", None, None)
        for customer_id in range(1000)
    ]
    for name, rows in (("store_orders", orders), ("store_customers", customers)):
        frame(SOURCE_SCHEMAS[name], rows).write.parquet(source_path(tmp_path, name))
    # Each monthly total is shuffled twice (aggregation and join), and each customer once.
    assert (
        1000
        <= count_shuffled_rows(fraud_share_rollup(spark, str(tmp_path)))
        < 3 * 1000 + 100
    )


def test_rollup_shuffles_infrequent_customer_orders_once(
    spark, configure, occasional_buyers_dir
):
    configure(NO_BROADCAST_CONF)
    assert (
        7000
        <= count_shuffled_rows(fraud_share_rollup(spark, occasional_buyers_dir))
        < 7500
    )


def test_fraud_loss_upsert_aggregates_orders_before_join(
    spark, busy_customer_dir, monkeypatch
):
    joined_row_counts = []
    monkeypatch.setattr(
        LossTable, "adjust", lambda _, df, load: joined_row_counts.append(df.count())
    )
    fraud_loss_upsert(spark, busy_customer_dir, cutoffs=[])
    assert 0 < sum(joined_row_counts) < 2500


def test_invalid_card_filter_avoids_global_sort(spark, sample_dir):
    assert "rangepartitioning" not in get_query_plan(
        orders_on_invalid_cards(spark, sample_dir)
    )


def test_group_aggregate_join_does_not_shuffle_hot_key_rows(spark, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, NULL, id div 2) AS k"
    )
    joined_df = join_group_aggregates(df, df.groupBy("k").count(), ["k"], "count")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6000


@pytest.mark.parametrize(("summary_rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, configure, summary_rows, is_broadcast):
    configure(NO_BROADCAST_CONF)
    summary_df = broadcast_if_small(spark.range(summary_rows), max_rows=10)
    plan = get_query_plan(join_null_safe(spark.range(100), summary_df, ["id"]))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_few_splits(df, "id") is df


def test_scratch_dir_is_under_configured_shared_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR) in create_scratch_dir(spark, "test")


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
