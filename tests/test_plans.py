"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tallyhouse.catalog import QUERIES
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.ingest.parsing import parse_lines
from tallyhouse.plans.model.layers import build_scratch_layers
from tallyhouse.plans.model.marts import MARTS
from tallyhouse.plans.quality.report import check_layers
from tallyhouse.plans.quality.suites import ORDERS_SUITE, RAW_SUITE
from tallyhouse.sources.datasets import read_deliveries, read_input, read_raw
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.warehouse import Warehouse
from tests.samples import deliveries, jan, sale, sales


@pytest.fixture
def plan(capsys, setting):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plans_run(spark, plan, monkeypatch):
    """Record Parquet writes and first() calls, and return a function that gets their plans."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_first = df_class.first

    def spy_write(writer, path):
        captured_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(
        df_class, "first", lambda df: captured_dfs.append(df) or original_first(df)
    )
    return lambda: "".join(plan(df.select("*")) for df in captured_dfs)


@pytest.mark.parametrize(
    "name",
    ["check_ship_after_order", "check_table_equality", "top_items_per_country"],
)
def test_skewed_order_id_is_partially_deduplicated_before_shuffle(
    spark, small_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, small_dir))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(order_id.*\n(.*)", plan_text
    )
    assert shuffle_inputs and all(
        re.search("WindowGroupLimit.*Partial", node) for node in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_order_anomalies",
        "load_drift",
        "match_unknown_countries",
        "revenue_map",
        "run_declared_checks",
        "saved_filter_kpis",
    ],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(
    spark, small_dir, plan, name
):
    assert not re.search("Cartesian|Broadcast", plan(QUERIES[name](spark, small_dir)))


def test_marts_aggregate_fact_table_before_join(spark, small_dir, plan):
    layers = build_scratch_layers(spark, small_dir)
    for mart in MARTS:
        above_scan, scan = re.split(
            r"FileScan parquet \S+_orders_copy_\d", plan(layers[mart.name])
        )
        assert "partial_sum" in above_scan.rpartition("Exchange")[2]
        assert not scan.startswith("[id#")


def test_ledger_read_avoids_shuffle_and_pushes_down_filters(
    spark, small_dir, warehouse, plan
):
    ledger = OrderLedger(warehouse)
    ledger.start(read_raw(spark, small_dir))
    plan_text = plan(ledger.orders().filter(col("order_date") > jan(1)))
    assert "Exchange" not in plan_text
    assert "GreaterThan(order_date,2015-01-01)" in plan_text
    ledger.merge(read_deliveries(spark, small_dir))
    assert "Exchange" not in plan(ledger.orders())


def test_merge_shuffles_the_load_but_not_the_ledger(
    spark, small_dir, warehouse, plan, monkeypatch
):
    ledger = OrderLedger(warehouse)
    ledger.start(read_raw(spark, small_dir))
    staged_dfs = []
    monkeypatch.setattr(
        CommitLog, "stage_many", lambda *args: staged_dfs.append(args[-1])
    )
    ledger.merge(read_deliveries(spark, small_dir))
    join_to_scan = re.search(
        r"LeftSemi(.*?FileScan[^\n]*)", plan(staged_dfs[0]), re.DOTALL
    ).group(1)
    assert "Bucketed: true" in join_to_scan and "Exchange" not in join_to_scan


@pytest.mark.parametrize("factor", [1.5, 3])
def test_compaction_rebuckets_before_sort_only_on_large_bucket_count_mismatch(
    spark, warehouse, plan, monkeypatch, factor
):
    ledger = OrderLedger(
        warehouse, buckets=int(spark.sparkContext.defaultParallelism * factor)
    )
    ledger.start(sales(spark, sale(1)))
    ledger.merge(deliveries(spark, sale(1, 1)))
    captured_args = []
    monkeypatch.setattr(
        Warehouse, "stage_partitions", lambda *args: captured_args.extend(args)
    )
    monkeypatch.setattr(Warehouse, "release", lambda *_: False)
    OrderLedger(warehouse).compact()
    _, table, _, orders_df = captured_args
    above_sort, _, below_sort = plan(
        orders_df.repartition(table.buckets, "order_id")
    ).rpartition("Sort [")
    assert "Exchange" not in above_sort
    assert ("Exchange" in below_sort) == (factor > 2)


def test_parsing_avoids_python_udfs_and_shuffles(spark, small_dir, plan):
    plan_text = plan(parse_lines(read_input(spark, small_dir, "landing_lines")))
    assert not re.search("Python|Arrow|Exchange", plan_text)


def test_quality_checks_share_fact_and_clean_table_scans(spark, small_dir, plans_run):
    check_layers(
        build_scratch_layers(spark, small_dir), suite={**RAW_SUITE, **ORDERS_SUITE}
    )
    scanned_tables = re.findall(
        r"FileScan parquet \S+_(orders|clean)_copy", plans_run()
    )
    assert sorted(scanned_tables) == ["clean", "orders", "orders", "orders"]


def test_key_constraint_check_scans_fact_table_twice(spark, small_dir, plan, plans_run):
    result_df = QUERIES["check_key_constraints"](spark, small_dir)
    assert (
        len(
            re.findall(
                r"FileScan parquet \S+_orders_copy", plan(result_df) + plans_run()
            )
        )
        == 2
    )


def test_filter_sales_pushes_down_item_filter_and_deduplicates_once(
    spark, small_dir, plan, plans_run
):
    plan_text = plan(QUERIES["filter_sales"](spark, small_dir)) + plans_run()
    assert "PushedFilters: [In(item_type" in plan_text
    assert len(re.findall("WindowGroupLimit.*Partial", plan_text)) == 1
