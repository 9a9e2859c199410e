"""Data quality checks and audits, each run on a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.checks import symmetric_difference
from tallyhouse.operators.profiling import find_frequent_values, profile_columns
from tallyhouse.plans.model.cleaning import clean_orders, read_orders, append_deliveries
from tallyhouse.plans.model.layers import CLEAN_SALES, Layers, build_scratch_layers
from tallyhouse.plans.model.marts import MARTS, PERFORMANCE_BY_CHANNEL, REVENUE_BY_DATE
from tallyhouse.plans.model.normalized import (
    DIMENSIONS,
    NORMALIZED,
    ORDER_PRIORITY,
    ORDERS,
    REGION,
)
from tallyhouse.plans.quality import audits, loads, losses, report, suites
from tallyhouse.plans.quality.checks import Suite
from tallyhouse.plans.quality.constraints import audit_keys
from tallyhouse.plans.quality.declared import evaluate_rules
from tallyhouse.plans.quality.enforcing import build_strict_layer, read_order_outcomes
from tallyhouse.plans.quality.snapshot import compare_with_snapshot, store_snapshot
from tallyhouse.sources.datasets import read_deliveries, read_input, read_raw
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, View

# A value in one of these columns is a hot key if it occurs in this fraction of all raw rows.
KEY_COLUMNS = ("order_id", "country", "item_type")
HOT_KEY_THRESHOLD = 0.0015


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, run all 71 checks, and report whether the run passes."""
    return report.check_layers(build_scratch_layers(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the row, value or totals behind each reported failure, for remediation."""
    return report.store_violations(build_scratch_layers(spark, data_dir))


def raw_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw layer check failures: required fields, positive units, no remaining duplicates."""
    return _run_suite(spark, data_dir, [CLEAN_SALES], suites.RAW_SUITE)


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dimension check failures: keys, nulls, codes, prices and region coverage."""
    return _run_suite(spark, data_dir, DIMENSIONS, suites.DIMENSION_SUITE)


def orders_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact table check failures: nulls, keys, units, ship dates and completeness."""
    return _run_suite(spark, data_dir, NORMALIZED, suites.ORDERS_SUITE)


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mart check failures: nulls, ranges, codes, relationships and reconciliations."""
    return _run_suite(spark, data_dir, MARTS, suites.MART_SUITE)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's revenue and profit grand totals against the daily mart."""
    layers = build_scratch_layers(spark, data_dir, MARTS)
    other_marts = {
        mart.name: layers.audited(mart) for mart in MARTS if mart is not REVENUE_BY_DATE
    }
    return audits.reconcile_marts(layers.audited(REVENUE_BY_DATE), other_marts)


def run_declared_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in the analysts' rules table against the raw table."""
    return evaluate_rules(
        read_raw(spark, data_dir), read_input(spark, data_dir, "check_rules")
    )


def check_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key constraint for the current orders and stored dimensions."""
    tables = [ORDERS, REGION, ORDER_PRIORITY]
    layers = build_scratch_layers(spark, data_dir, tables)
    relations = {table.name: layers[table.name] for table in tables}
    relations["country"] = read_input(spark, data_dir, "stored_country")
    relations["product"] = read_input(spark, data_dir, "stored_product")
    return audit_keys(relations)


def enforce_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict layer and return each order, with the reason if it was quarantined."""
    layers = build_scratch_layers(spark, data_dir, [CLEAN_SALES])
    build_strict_layer(layers.warehouse, layers[CLEAN_SALES.name])
    return read_order_outcomes(layers.warehouse)


def check_channel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the channel mart without and with deliveries, and compare each run to its snapshot."""
    baseline = build_scratch_layers(spark, data_dir)
    mart_name = PERFORMANCE_BY_CHANNEL.name
    snapshot = store_snapshot(baseline)

    def rebuild_and_compare(run_no: int, raw: DataFrame) -> DataFrame:
        layers = Layers(baseline.warehouse, raw).build()
        result = report.check_layers(
            layers, suite={mart_name: [suites.EQUALS_SNAPSHOT]}
        ).first()
        return compare_with_snapshot(materialize(layers[mart_name]), snapshot).select(
            lit(run_no).alias("run_no"),
            "*",
            lit(result.failures).cast("bigint").alias("failures"),
            lit(result.status).alias("status"),
        )

    raw_with_deliveries = append_deliveries(
        baseline.raw, read_deliveries(spark, data_dir)
    )
    return rebuild_and_compare(1, baseline.raw).union(
        rebuild_and_compare(2, raw_with_deliveries)
    )


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table rows that differ before and after appending all deliveries."""
    raw = read_raw(spark, data_dir)
    rebuilt = clean_orders(append_deliveries(raw, read_deliveries(spark, data_dir)))
    return symmetric_difference({"snapshot": clean_orders(raw), "rebuilt": rebuilt})


def check_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a missing required field or non-positive units, and the violated rules."""
    return audits.find_invalid_rows(read_raw(spark, data_dir))


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids and duplicate (order id, order date) pairs in the raw table."""
    return audits.find_duplicate_keys(read_raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown channel and priority codes in the raw table, with their frequencies."""
    return audits.find_unknown_codes(read_raw(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered rows whose country or item is missing from the stored dimensions."""
    return audits.find_orphan_deliveries(
        read_deliveries(spark, data_dir),
        read_input(spark, data_dir, "stored_country"),
        read_input(spark, data_dir, "stored_product"),
    )


def check_ship_after_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose ship date precedes their order date."""
    return audits.find_early_shipments(read_orders(spark, data_dir))


def check_price_covers_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced below cost, with the number of affected orders."""
    return audits.find_sales_below_cost(read_orders(spark, data_dir))


def check_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each region has countries and all of them appear in the geography mart."""
    return audits.compute_region_coverage(read_orders(spark, data_dir))


def match_unknown_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown country names in the raw table against the stored country dimension."""
    country_dim = read_input(spark, data_dir, "stored_country")
    return audits.suggest_countries(read_raw(spark, data_dir), country_dim)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and ranges for every column of the raw table."""
    return profile_columns(read_raw(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the raw table's ids, countries and items, such as placeholder ids."""
    hot_keys = find_frequent_values(
        read_raw(spark, data_dir), KEY_COLUMNS, HOT_KEY_THRESHOLD
    )
    return hot_keys.withColumnRenamed("row_count", "approx_rows")


def dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dropped rows per order id: exact duplicates, conflicting versions and their revenue."""
    return losses.summarize_dropped_duplicates(read_raw(spark, data_dir))


def price_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the marts overstate revenue for items with multiple prices."""
    return losses.measure_price_fanout(read_orders(spark, data_dir))


def rekeyed_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of order ids that represent the same order resent under new ids."""
    return losses.find_rekeyed_order_groups(read_raw(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag per load, to help size the lookback window for incremental loads."""
    return loads.compute_arrival_lag(read_deliveries(spark, data_dir))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's drift from the historical distribution of geography, items and codes."""
    return loads.compute_distribution_drift(
        read_raw(spark, data_dir), read_deliveries(spark, data_dir)
    )


def _run_suite(
    spark: SparkSession, data_dir: str, models: Sequence[Table | View], suite: Suite
) -> DataFrame:
    results = report.check_layers(
        build_scratch_layers(spark, data_dir, models), suite=suite
    )
    return results.select("relation", "check_name", "failures")
