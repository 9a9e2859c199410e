"""Incremental jobs, each run on a directory of input tables in an isolated warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.incremental import products
from tallyhouse.plans.incremental.append import (
    append_newer_orders,
    find_orders_skipped_by_append,
)
from tallyhouse.plans.incremental.backfill import backfill, write_monthly_partitions
from tallyhouse.plans.incremental.delivering import LiveLayers
from tallyhouse.plans.incremental.feed import publish_changes
from tallyhouse.plans.incremental.gate import LoadGate
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.incremental.maintenance import (
    CHANNEL_TOTALS,
    DAILY_REVENUE,
    MaintainedMart,
)
from tallyhouse.plans.model.cleaning import read_orders, append_deliveries
from tallyhouse.plans.model.layers import CLEAN_SALES, build_scratch_layers
from tallyhouse.sources.datasets import read_deliveries, read_input, read_raw
from tallyhouse.sources.scratch import materialize, materialize_all
from tallyhouse.sources.warehouse import Warehouse

BROKEN_LOAD = 7

# The grouping key of each mart, followed by the value columns across all marts.
_MART_GROUP_KEYS = {
    "revenue_by_date": "order_date",
    "performance_by_channel": "sales_channel",
    "performance_by_order_priority": "order_priority",
    "performance_by_region": "country",
    "product_performance": "item_type",
}
_MART_VALUE_COLUMNS = (
    "region order_count total_units total_revenue total_profit avg_days_to_ship profit_margin"
).split()


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads and return the stored clean orders with their source load numbers."""
    return _build_merged_ledger(spark, data_dir).orders()


def deliver_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, apply all loads and return the rows of all five marts."""
    warehouse = Warehouse.scratch(spark)
    layers = LiveLayers(
        warehouse, read_raw(spark, data_dir), LoadGate(warehouse, checking=False)
    )
    layers.build().deliver(read_deliveries(spark, data_dir))
    marts = {
        name: layers[name].withColumn("group_value", col(group_key).cast("string"))
        for name, group_key in _MART_GROUP_KEYS.items()
    }
    return union_with_label("mart", materialize_all(marts)).select(
        "mart", "group_value", *_MART_VALUE_COLUMNS
    )


def compact_order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact before and after the last load, resubmit all loads and return the stored orders."""
    deliveries = read_deliveries(spark, data_dir)
    ledger = OrderLedger(Warehouse.scratch(spark))
    last_load = deliveries.agg(F.max("load_no")).first()[0]
    ledger.start(read_raw(spark, data_dir))
    for batch in (deliveries.filter(col("load_no") < last_load), deliveries):
        ledger.merge(batch)
        ledger.compact()
    ledger.merge(deliveries)
    return ledger.entries().drop("sign", "step")


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the broken load and return the orders, flagging those restored from other rows."""
    ledger = _build_merged_ledger(spark, data_dir)
    affected = ledger.orders().filter(col("load_no") == BROKEN_LOAD)
    flags = materialize(affected.select("order_id", lit(True).alias("restored")))
    ledger.withdraw(
        BROKEN_LOAD, read_raw(spark, data_dir), read_deliveries(spark, data_dir)
    )
    flagged = null_safe_join(
        ledger.orders(), flags, ["order_id"], "left", ledger.stored_buckets()
    )
    return flagged.fillna(False, "restored")


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted or updated by each load, with their old and new values."""
    return publish_changes(_build_merged_ledger(spark, data_dir))


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load using an order date high-water mark and return the orders fact table."""
    raw = read_raw(spark, data_dir)
    deliveries = read_deliveries(spark, data_dir)
    return append_newer_orders(Warehouse.scratch(spark), raw, deliveries)


def check_order_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders that an order date high-water mark would skip, with reasons."""
    return find_orders_skipped_by_append(
        read_raw(spark, data_dir), read_deliveries(spark, data_dir)
    )


def refresh_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily revenue mart for each load in order and return the current version."""
    mart = MaintainedMart(_build_merged_ledger(spark, data_dir), DAILY_REVENUE)
    mart.refresh()
    return mart.current()


def channel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history of the channel totals, with one snapshot per load."""
    mart = MaintainedMart(_build_merged_ledger(spark, data_dir), CHANNEL_TOTALS)
    mart.refresh()
    return mart.history()


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Q4 2023 with the deliveries and return a comparison for every month."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw(spark, data_dir)
    write_monthly_partitions(warehouse, raw)
    combined = append_deliveries(raw, read_deliveries(spark, data_dir))
    return backfill(warehouse, combined, date(2023, 10, 1), date(2023, 12, 31))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the loads and report which were published or held, and where their rows went."""
    validator = LoadGate(Warehouse.scratch(spark))
    validator.admit(read_deliveries(spark, data_dir))
    return validator.summary()


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivered prices and costs and return the dimension, one row per item."""
    dimension = products.ProductDimension(Warehouse.scratch(spark))
    dimension.replace(read_input(spark, data_dir, "stored_product"))
    dimension.upsert(read_deliveries(spark, data_dir))
    return dimension.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 product dimension with one price per item on any date."""
    periods = products.build_price_history(read_orders(spark, data_dir))
    return Warehouse.scratch(spark).overwrite(products.PRICE_HISTORY, periods)


def revenue_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per item, both as paid and at the list price on each order date."""
    layers = build_scratch_layers(spark, data_dir, [CLEAN_SALES])
    orders = layers[CLEAN_SALES.name]
    periods = layers.warehouse.overwrite(
        products.PRICE_HISTORY, products.build_price_history(orders)
    )
    return products.compute_revenue_at_effective_prices(orders, periods)


def _build_merged_ledger(spark: SparkSession, data_dir: str) -> OrderLedger:
    ledger = OrderLedger(Warehouse.scratch(spark))
    ledger.start(read_raw(spark, data_dir))
    ledger.merge(read_deliveries(spark, data_dir))
    return ledger
