"""Tests for order ledger compaction, load rollback and their effect on downstream layers."""

import pytest

from tallyhouse.plans.incremental import maintenance
from tallyhouse.plans.incremental.delivering import LiveLayers
from tallyhouse.plans.incremental.feed import publish_changes
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.incremental.maintenance import DAILY_REVENUE, MaintainedMart
from tallyhouse.plans.model.layers import MODELS, Layers
from tallyhouse.sources import folders
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import assert_rows, list_stored_files
from tests.samples import deliveries, jan, sale, sales

RAW_ROWS = [sale(1, 9, country="Gone", unit_price=30.0), sale(None, 9), sale(2, 9)]
# Load 2 updates two orders and inserts one; load 3 has a version superseded only by load 2.
LOAD_ROWS = [
    sale(1, 8),
    sale(1, 3, load_no=2),
    sale(None, 3, load_no=2),
    sale(3, 3, load_no=2),
]
LOAD_ROWS += [sale(1, 5, load_no=3)]
EXPECTED_MERGED_ROWS = [
    (1, jan(3), 2),
    (None, jan(3), 2),
    (2, jan(9), None),
    (3, jan(3), 2),
]


@pytest.fixture
def ledger(spark, warehouse):
    ledger = OrderLedger(warehouse, buckets=2)
    ledger.start(sales(spark, *RAW_ROWS))
    ledger.merge(deliveries(spark, *LOAD_ROWS))
    return ledger


def get_order_dates(ledger):
    return ledger.orders().select("order_id", "order_date", "load_no")


def test_compaction_rebuckets_without_changing_results(
    spark, ledger, reopen, stop_before_commit
):
    expected_feed = publish_changes(ledger).collect()
    stop_before_commit("order_ledger_base", 1)
    with pytest.raises(InterruptedError):
        OrderLedger(reopen(), buckets=7).compact()
    assert_rows(get_order_dates(OrderLedger(reopen())), EXPECTED_MERGED_ROWS)
    OrderLedger(reopen(), buckets=5).compact()
    compacted = OrderLedger(reopen())
    assert_rows(
        compacted.entries().select("order_id", "order_date", "load_no"),
        EXPECTED_MERGED_ROWS,
    )
    assert not list_stored_files(ledger.warehouse, "raw", "order_ledger_0")
    assert_rows(publish_changes(compacted), expected_feed)
    assert compacted.merge(deliveries(spark, *LOAD_ROWS, sale(3, 1, load_no=4))) == [4]
    assert_rows(get_order_dates(compacted), [*EXPECTED_MERGED_ROWS[:3], (3, jan(1), 4)])


def test_files_from_previous_run_are_retained_until_overwritten(ledger, monkeypatch):
    monkeypatch.setattr(folders, "_MADE_IN_THIS_RUN", set())
    files_before = list_stored_files(ledger.warehouse, "raw", "order_ledger_0")
    ledger.compact()
    assert list_stored_files(ledger.warehouse, "raw", "order_ledger_0") == files_before
    ledger.compact()
    assert_rows(
        ledger.entries().select("order_id", "order_date", "load_no"),
        EXPECTED_MERGED_ROWS,
    )
    with pytest.raises(ValueError, match="compacted before"):
        publish_changes(ledger)


def test_load_rollback_restores_superseded_rows(spark, ledger, stop_before_commit):
    sources = sales(spark, *RAW_ROWS), deliveries(
        spark, *LOAD_ROWS, sale(1, 4, load_no=4)
    )
    stop_before_commit("order_ledger", 4)
    with pytest.raises(InterruptedError):
        ledger.withdraw(2, *sources)
    assert_rows(get_order_dates(ledger), EXPECTED_MERGED_ROWS)
    for load_no in (2, 2, 9):
        ledger.withdraw(load_no, *sources)
    other_orders = [(None, jan(9), None), (2, jan(9), None)]
    assert_rows(get_order_dates(ledger), [(1, jan(5), 3), *other_orders])
    assert ledger.merge(sources[1]) == [4]
    assert_rows(get_order_dates(ledger), [(1, jan(4), 4), *other_orders])


def test_refresh_reads_only_latest_aggregate_state_and_new_changes(
    spark, ledger, monkeypatch
):
    monkeypatch.setattr(maintenance, "STEPS_PER_PASS", 3)
    mart = MaintainedMart(ledger, DAILY_REVENUE)
    mart.refresh()
    old_files = list_stored_files(ledger.warehouse, "raw")
    ledger.merge(deliveries(spark, sale(2, 3, load_no=4)))
    for path in old_files:
        if path.suffix == ".parquet":
            path.write_text("deliberately corrupted for the test")
    mart.refresh()
    assert_rows(mart.current(), [(jan(3), 800.0, 320.0)])


def test_all_relations_match_full_rebuild_after_delivery(spark, warehouse, reopen):
    raw_df = sales(spark, *RAW_ROWS)
    deliveries_df = deliveries(spark, sale(1, 8), sale(3, item_type="New"))
    LiveLayers(warehouse, raw_df).deliver(deliveries_df)
    incremental = LiveLayers(reopen(), raw_df)
    rebuilt = Layers(
        Warehouse.scratch(spark), raw_df.union(deliveries_df.select(raw_df.columns))
    ).build()
    for model in MODELS:
        assert_rows(incremental[model.name], rebuilt[model.name].collect())


def test_interleaved_loads_builds_and_deliveries_lose_no_data(spark, warehouse):
    def get_order_ids(layers):
        return sorted(order.source_order_id for order in layers["orders"].collect())

    LiveLayers(warehouse, sales(spark, sale(1))).deliver(deliveries(spark, sale(2)))
    layers = LiveLayers(warehouse, sales(spark, sale(1), sale(3))).build()
    assert get_order_ids(layers) == [1, 2, 3]
    layers.deliver(deliveries(spark, sale(4, load_no=2)))
    assert get_order_ids(layers) == [1, 2, 3, 4]
    layers.withdraw(2)
    assert get_order_ids(layers) == [1, 2, 3]
    assert get_order_ids(layers.build()) == [1, 2, 3]


def test_mart_catches_up_after_interrupted_refresh(spark, ledger, stop_before_commit):
    mart = MaintainedMart(ledger, DAILY_REVENUE)
    mart.refresh()
    ledger.merge(deliveries(spark, sale(2, 3, load_no=4)))
    stop_before_commit("daily_revenue_tally", 2)
    with pytest.raises(InterruptedError):
        mart.refresh()
    ledger.merge(deliveries(spark, sale(3, 1, load_no=5)))
    mart.refresh()
    assert_rows(mart.current(), [(jan(1), 200.0, 80.0), (jan(3), 600.0, 240.0)])
