"""Tests for per-task row counts on a large ledger. All orders are synthetic."""

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import (
    col,
    count_distinct,
    input_file_name,
    spark_partition_id,
)

from tallyhouse.plans.incremental.feed import publish_changes
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.incremental.maintenance import DAILY_REVENUE, MaintainedMart
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.samples import deliveries, jan, sale

ORDERS, MOST_PER_TASK = 600_000, 500_000


@pytest.fixture(scope="module", autouse=True)
def single_core():
    """Set default parallelism to 1 so the bucket count depends only on the row count."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
        yield


def make_orders_df(spark, day):
    template_df = deliveries(spark, sale(0, day)).drop("order_id")
    return spark.range(ORDERS).toDF("order_id").crossJoin(template_df)


def make_merged_ledger(spark):
    """Create a ledger and merge a single load that updates every order."""
    ledger = OrderLedger(Warehouse.scratch(spark))
    ledger.start(make_orders_df(spark, 9))
    ledger.merge(make_orders_df(spark, 3))
    return ledger


@pytest.fixture(scope="module")
def ledger(spark):
    return make_merged_ledger(spark)


def assert_evenly_distributed(df, partition_expr):
    """Assert that distinct order counts per partition sum to ORDERS and none exceeds MOST_PER_TASK."""
    by_partition = df.select(partition_expr.alias("part"), "order_id").groupBy("part")
    order_counts = [
        count for _, count in by_partition.agg(count_distinct("order_id")).collect()
    ]
    assert sum(order_counts) == ORDERS and max(order_counts) <= MOST_PER_TASK


def test_compaction_limits_orders_per_task(spark):
    ledger = make_merged_ledger(spark)
    ledger.compact()
    assert_evenly_distributed(ledger.entries(), input_file_name())


def test_reading_merged_orders_limits_orders_per_task(ledger):
    assert_evenly_distributed(
        ledger.orders().filter(col("load_no") == 1), spark_partition_id()
    )


def test_change_feed_limits_orders_per_task(ledger):
    updates_df = publish_changes(ledger).filter(col("change_kind") == "update")
    assert_evenly_distributed(updates_df, input_file_name())


def test_daily_mart_refreshes_after_merge_with_bounded_bucket_size(ledger):
    mart = MaintainedMart(ledger, DAILY_REVENUE)
    mart.refresh()
    assert_rows(mart.current(), [(jan(3), 200.0 * ORDERS, 80.0 * ORDERS)])
    assert_evenly_distributed(
        ledger.entries().filter(col("step") == 1), input_file_name()
    )


def test_load_rollback_limits_orders_per_task(spark):
    ledger = make_merged_ledger(spark)
    ledger.withdraw(1, make_orders_df(spark, 9), make_orders_df(spark, 3))
    assert_evenly_distributed(
        ledger.orders().filter(col("order_date") == jan(9)), spark_partition_id()
    )
