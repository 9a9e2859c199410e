"""Warehouse model queries, each built from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.model import marts
from tallyhouse.plans.model.cleaning import read_orders
from tallyhouse.plans.model.export import export_by_year, denormalize_orders
from tallyhouse.plans.model.layers import (
    CLEAN_SALES,
    RAW_TABLE_NAME,
    build_scratch_layers,
)
from tallyhouse.plans.model.normalized import (
    COUNTRY,
    ORDER_PRIORITY,
    ORDERS,
    PRODUCT,
    REGION,
    normalize,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import Table, Warehouse

ORDERS_BY_REGION_AND_CHANNEL = """
    SELECT region, is_online, count(DISTINCT id) AS order_count, sum(units_sold) AS total_units
    FROM normalized_orders JOIN normalized_country USING (country)
    WHERE order_date BETWEEN :first_day AND :last_day AND order_priority = :priority
    GROUP BY region, is_online
"""


def build_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild six tables and five views, and return the row count of each stored relation."""
    return (
        build_scratch_layers(spark, data_dir)
        .row_counts()
        .filter(col("relation") != RAW_TABLE_NAME)
    )


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table, deduplicated to the earliest row per order id."""
    return build_scratch_layers(spark, data_dir, [CLEAN_SALES])[CLEAN_SALES.name]


def orders_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders fact table, with a surrogate key and channel flag but no region or prices."""
    return _build_normalized_table(spark, data_dir, ORDERS)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions in the clean orders."""
    return _build_normalized_table(spark, data_dir, REGION)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (country, region) pairs in the clean orders."""
    return _build_normalized_table(spark, data_dir, COUNTRY)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (item, cost, price) combinations in the clean orders."""
    return _build_normalized_table(spark, data_dir, PRODUCT)


def dim_order_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct priority codes in the clean orders."""
    return _build_normalized_table(spark, data_dir, ORDER_PRIORITY)


def revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per order date."""
    return _mart(spark, data_dir, marts.REVENUE_BY_DATE)


def performance_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units, revenue and profit for online and offline sales."""
    return _mart(spark, data_dir, marts.PERFORMANCE_BY_CHANNEL)


def performance_by_order_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean shipping delay, orders, revenue and profit per priority, ranked fastest first."""
    return _mart(spark, data_dir, marts.PERFORMANCE_BY_ORDER_PRIORITY)


def performance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and order count per region and country, ranked by revenue."""
    return _mart(spark, data_dir, marts.PERFORMANCE_BY_REGION)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, profit and margin per item, ranked by profit."""
    return _mart(spark, data_dir, marts.PRODUCT_PERFORMANCE)


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high-priority 2023 orders by region and channel using parameterized SQL."""
    parameters = {
        "first_day": date(2023, 1, 1),
        "last_day": date(2023, 12, 31),
        "priority": "H",
    }
    return build_scratch_layers(spark, data_dir).sql(
        ORDERS_BY_REGION_AND_CHANNEL, parameters
    )


def export_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to geography and prices, export it by year and read it back."""
    layers = build_scratch_layers(spark, data_dir, [ORDERS, COUNTRY, REGION, PRODUCT])
    return export_by_year(
        denormalize_orders(layers), create_scratch_folder(spark, "export")
    )


def _build_normalized_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    df = normalize(read_orders(spark, data_dir), table)
    return Warehouse.scratch(spark).overwrite(table, df)


def _mart(spark: SparkSession, data_dir: str, mart: marts.Mart) -> DataFrame:
    return mart.numbered(build_scratch_layers(spark, data_dir, [mart])[mart.name])
