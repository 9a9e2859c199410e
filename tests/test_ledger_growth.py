"""Tests for merging loads much larger than the existing ledger. All rows are synthetic."""

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import input_file_name

from tallyhouse.operators import spreading
from tallyhouse.plans.incremental.delivering import LiveLayers
from tallyhouse.plans.incremental.feed import publish_changes
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.model.layers import CLEAN_SALES
from tallyhouse.sources import folders
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import assert_rows, list_stored_files
from tests.samples import deliveries, jan, sale, sales

ROWS_PER_TASK = 20
RAW_ROWS = [sale(1, 9), sale(None, 9)]
SMALL_LOAD = [sale(1, 8)]
NEW_IDS = range(100, 200)
LARGE_LOAD = [sale(order_id, 3, load_no=2) for order_id in (1, None, *NEW_IDS)]
EXPECTED_CHANGE_FEED = [
    (1, 1, jan(9), jan(8)),
    (2, 1, jan(8), jan(3)),
    (2, None, jan(9), jan(3)),
]
EXPECTED_CHANGE_FEED += [(2, order_id, None, jan(3)) for order_id in NEW_IDS]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def ledger(spark, warehouse):
    ledger = OrderLedger(warehouse)
    ledger.start(sales(spark, *RAW_ROWS))
    ledger.merge(deliveries(spark, *SMALL_LOAD))
    return ledger


def feed(ledger):
    return publish_changes(ledger).select(
        "load_no", "order_id", "old_order_date", "new_order_date"
    )


def get_max_rows_per_file(df):
    counts_df = df.select(input_file_name().alias("file")).groupBy("file").count()
    return max(row_count for _, row_count in counts_df.collect())


def test_large_load_is_merged_and_published_in_small_tasks(spark, ledger):
    ledger.merge(deliveries(spark, *LARGE_LOAD))
    assert_rows(feed(ledger), EXPECTED_CHANGE_FEED)
    assert get_max_rows_per_file(ledger.entries()) < 2 * ROWS_PER_TASK
    assert get_max_rows_per_file(feed(ledger)) < 2 * ROWS_PER_TASK


def test_small_loads_trigger_rebucketing_only_when_ledger_doubles(spark, ledger):
    bucket_counts = []
    for load_no in range(2, 6):
        load_rows = [
            sale(load_no * 100 + n, load_no=load_no) for n in range(ROWS_PER_TASK)
        ]
        ledger.merge(deliveries(spark, *load_rows))
        bucket_counts.append(ledger.stored_buckets())
    assert bucket_counts == [2, 2, 4, 4]
    assert feed(ledger).count() == len(SMALL_LOAD) + 4 * ROWS_PER_TASK


def test_higher_parallelism_alone_does_not_trigger_rebucketing(
    spark, ledger, monkeypatch
):
    files_before = set(list_stored_files(ledger.warehouse, "raw"))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    ledger.merge(deliveries(spark, sale(2, load_no=2)))
    assert files_before < set(list_stored_files(ledger.warehouse, "raw"))


def test_explicit_bucket_count_is_preserved(spark, ledger):
    OrderLedger(ledger.warehouse, buckets=1).merge(deliveries(spark, *LARGE_LOAD))
    assert ledger.stored_buckets() == 1


@pytest.mark.parametrize("commit", [("order_ledger_base", 1), ("order_ledger", 2)])
def test_interrupted_rebucketing_loses_no_changes(
    spark, ledger, reopen, stop_before_commit, commit
):
    entries = ledger.entries().collect()
    stop_before_commit(*commit)
    with pytest.raises(InterruptedError):
        ledger.merge(deliveries(spark, *LARGE_LOAD))
    resumed = OrderLedger(reopen())
    assert_rows(resumed.entries(), entries)
    assert resumed.merge(deliveries(spark, *LARGE_LOAD)) == [2]
    assert_rows(feed(resumed), EXPECTED_CHANGE_FEED)


def test_rebucketing_compacted_ledger_overwrites_files_from_previous_run(
    spark, ledger, monkeypatch
):
    monkeypatch.setattr(folders, "_MADE_IN_THIS_RUN", set())
    publish_changes(ledger)
    ledger.compact()
    ledger.merge(deliveries(spark, *LARGE_LOAD))
    assert ledger.stored_buckets() > 1 and ledger.is_compacted()
    assert_rows(
        ledger.entries().groupBy("step").count(), [(1, 2), (2, len(LARGE_LOAD) + 2)]
    )
    assert_rows(feed(ledger), EXPECTED_CHANGE_FEED)


def test_published_orders_stay_readable_if_load_is_interrupted_after_rebucketing(
    spark, warehouse, stop_before_commit
):
    layers = LiveLayers(warehouse, sales(spark, sale(1, 9)))
    layers.deliver(deliveries(spark, *SMALL_LOAD))
    stop_before_commit("order_ledger", 2)
    with pytest.raises(InterruptedError):
        layers.deliver(deliveries(spark, *(sale(n, load_no=2) for n in NEW_IDS)))
    assert layers.ledger.stored_buckets() > 1
    published_df = spark.table(warehouse.catalog_name(CLEAN_SALES))
    assert_rows(published_df.select("order_id", "order_date"), [(1, jan(8))])


def test_large_initial_delivery_requires_no_prior_build(spark, warehouse):
    layers = LiveLayers(warehouse, sales(spark))
    layers.deliver(deliveries(spark, *map(sale, NEW_IDS)))
    assert layers.ledger.stored_buckets() > 1
    assert_rows(layers[CLEAN_SALES.name].select("order_id"), [(n,) for n in NEW_IDS])


def test_change_feed_and_partitioned_write_share_one_sort(ledger, monkeypatch, capsys):
    captured_args = []
    monkeypatch.setattr(
        Warehouse, "stage_partitions", lambda *args: captured_args.extend(args)
    )
    publish_changes(ledger)
    captured_args[-1].sortWithinPartitions("step").explain()
    assert capsys.readouterr().out.count("Sort [") == 1
