from datetime import date

import pytest

from tallyhouse.crosscheck import build_expected_sql
from tallyhouse.plans.incremental.append import append_newer_orders
from tallyhouse.plans.incremental.backfill import (
    MONTHLY_ORDERS,
    backfill,
    write_monthly_partitions,
)
from tallyhouse.plans.incremental.delivering import LiveLayers
from tallyhouse.plans.incremental.feed import publish_changes
from tallyhouse.plans.incremental.gate import LoadGate
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.incremental.maintenance import (
    CHANNEL_TOTALS,
    DAILY_REVENUE,
    MaintainedMart,
)
from tallyhouse.plans.incremental.products import ProductDimension
from tallyhouse.sources.datasets import read_deliveries, read_raw
from tests.comparing import assert_matches_sql, assert_rows, list_stored_files
from tests.samples import deliveries, make_golden_df, jan, sale, sales


@pytest.fixture
def merged(spark, warehouse):
    def build_ledger(raw_rows, delivery_rows):
        ledger = OrderLedger(warehouse)
        ledger.start(sales(spark, *raw_rows))
        ledger.merge(deliveries(spark, *delivery_rows))
        return ledger

    return build_ledger


@pytest.fixture
def appended(spark, warehouse):
    def build_fact_table(raw_rows, delivery_rows):
        return append_newer_orders(
            warehouse, sales(spark, *raw_rows), deliveries(spark, *delivery_rows)
        )

    return build_fact_table


def get_order_dates(ledger):
    return ledger.orders().select("order_id", "order_date", "load_no")


def test_incremental_loads_match_full_rebuild(spark, reopen, awkward_dir):
    deliveries_df = read_deliveries(spark, awkward_dir)
    for (load_no,) in sorted(deliveries_df.select("load_no").distinct().collect()):
        ledger = OrderLedger(reopen())
        ledger.start(read_raw(spark, awkward_dir))
        assert ledger.merge(deliveries_df.filter(deliveries_df.load_no == load_no)) == [
            load_no
        ]
        daily_mart, channel_mart = (
            MaintainedMart(ledger, mart) for mart in (DAILY_REVENUE, CHANNEL_TOTALS)
        )
        daily_mart.refresh()
        channel_mart.refresh()
        feed_df = publish_changes(ledger)
        cumulative_df = deliveries_df.filter(deliveries_df.load_no <= load_no)
        fact_df = append_newer_orders(
            ledger.warehouse, read_raw(spark, awkward_dir), cumulative_df
        )
    results = {
        "merge_deliveries": ledger.orders(),
        "order_change_feed": feed_df,
        "incremental_append": fact_df,
        "refresh_daily_mart": daily_mart.current(),
        "channel_snapshots": channel_mart.history(),
    }
    for name, df in results.items():
        assert_matches_sql(df, build_expected_sql(name), awkward_dir)


def test_interrupted_load_preserves_last_committed_state(
    spark, merged, reopen, stop_before_commit
):
    delivery_rows = [sale(1, 9 - load_no, load_no=load_no) for load_no in (1, 2, 3)]
    stop_before_commit("order_ledger", 2)
    with pytest.raises(InterruptedError):
        merged([sale(1, 9), sale(2, 9)], delivery_rows)
    ledger = OrderLedger(reopen())
    assert_rows(get_order_dates(ledger), [(1, jan(8), 1), (2, jan(9), None)])
    assert ledger.merge(deliveries(spark, *delivery_rows)) == [2, 3]
    assert_rows(get_order_dates(ledger), [(1, jan(6), 3), (2, jan(9), None)])


def test_out_of_order_load_is_rejected(spark, merged):
    ledger = merged([], [sale(1, load_no=5)])
    with pytest.raises(ValueError, match="too late"):
        ledger.merge(deliveries(spark, sale(2, load_no=4)))


def test_repeated_and_out_of_order_deliveries_write_nothing(spark, warehouse, reopen):
    def apply_deliveries(deliveries_df):
        layers = LiveLayers(reopen(), make_golden_df(spark))
        merged_loads = layers.deliver(deliveries_df)
        layers.update_side_tables()
        return merged_loads

    deliveries_df = deliveries(spark, sale(1, 9), sale(2, 9, load_no=2, units_sold=0))
    assert apply_deliveries(deliveries_df) == [1]
    files_before = list_stored_files(warehouse)
    with pytest.raises(ValueError, match="too late"):
        apply_deliveries(deliveries(spark, sale(3, load_no=0)))
    assert apply_deliveries(deliveries_df) == []
    assert list_stored_files(warehouse) == files_before


def test_append_skips_late_same_day_and_undated_orders(appended):
    fact_df = appended(
        [sale(1, 4)], [sale(1, 9), sale(2, 3), sale(3, 4), sale(4, None), sale(5, 5)]
    )
    assert_rows(fact_df.select("source_order_id", "load_no"), [(1, None), (5, 1)])


def test_append_without_watermark_inserts_new_ids(appended):
    fact_df = appended(
        [sale(1, None)], [sale(1, 9), sale(2, 3), sale(None, None), sale(3, load_no=2)]
    )
    assert_rows(
        fact_df.select("source_order_id", "order_date", "load_no"),
        [(1, None, None), (2, jan(3), 1), (None, None, 1), (1, jan(9), 2)],
    )


def test_daily_mart_drops_superseded_prices_and_empty_days(merged):
    raw_rows = [
        sale(1, 2),
        sale(2, 9, unit_price=30.0),
        sale(3, 5),
        sale(4, 5, units_sold=None),
    ]
    mart = MaintainedMart(merged(raw_rows, [sale(2, 3), sale(3, 3)]), DAILY_REVENUE)
    mart.refresh()
    expected = [(jan(2), 200.0, 80.0), (jan(3), 400.0, 160.0), (jan(5), None, None)]
    assert_rows(mart.current(), expected)


def test_backfill_clears_stale_partition_and_preserves_out_of_range_months(
    spark, warehouse
):
    february = date(2015, 2, 1)
    march = date(2015, 3, 1)
    existing_rows = [sale(1), sale(2, order_date=march), sale(3, None)]
    write_monthly_partitions(warehouse, sales(spark, *existing_rows))
    january_files = list_stored_files(
        warehouse, "raw", MONTHLY_ORDERS.name, "order_month=2015-01-01"
    )
    source_df = sales(spark, *existing_rows, sale(2, order_date=february), sale(4))
    unchanged_months = [(jan(1), 1, 1, 10), (None, 1, 1, 10)]
    assert_rows(
        backfill(warehouse, source_df, february, march),
        [*unchanged_months, (february, 0, 1, 10), (march, 1, 0, None)],
    )
    assert_rows(
        backfill(warehouse, source_df, february, march),
        [*unchanged_months, (february, 1, 1, 10)],
    )
    assert (
        january_files and january_files.items() <= list_stored_files(warehouse).items()
    )


def test_repeated_upsert_leaves_amounts_unchanged(spark, warehouse):
    dimension = ProductDimension(warehouse)
    dimension.replace(
        sales(spark, sale(1, unit_cost=None), sale(1, item_type="Retired"))
    )
    deliveries_df = deliveries(spark, sale(1), sale(2, item_type="New"))
    for actions in (["update", "insert", "keep"], ["keep"] * 3):
        dimension.upsert(deliveries_df)
        item_actions = zip(["Cereal", "New", "Retired"], actions, strict=True)
        assert_rows(
            dimension.read(),
            [(item, 12.0, 20.0, action) for item, action in item_actions],
        )


def test_validator_quarantines_load_only_above_ten_percent_invalid_rows(
    spark, warehouse, stop_before_commit
):
    first_load = [sale(1)] * 9 + [sale(None)]
    deliveries_df = deliveries(
        spark, *first_load, *(row | {"load_no": 2} for row in first_load[1:])
    )
    validator = LoadGate(warehouse)
    stop_before_commit("load_gate", 1)
    with pytest.raises(InterruptedError):
        validator.admit(deliveries_df)
    assert validator.read().isEmpty()
    validator.admit(deliveries_df)
    assert_rows(
        validator.summary(),
        [(1, 10, 1, "published", 9, 1, 0), (2, 9, 1, "held", 0, 0, 9)],
    )
