"""A normalized layer that enforces key constraints and quarantines orders that violate them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.operators.contracts import ContractError
from tallyhouse.operators.quantiles import count_rows
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.plans.model.normalized import NORMALIZED, build_fact_rows, join_prices
from tallyhouse.plans.quality.constraints import PRIMARY_KEYS, audit_keys
from tallyhouse.schema import ITEM_PRICE, GEOGRAPHY, SALES
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.warehouse import Table, Warehouse

STRICT_TABLES = {table.name: replace(table, layer="strict") for table in NORMALIZED}
REJECTED_ORDERS = Table(
    "strict", "refused_orders", {**SALES, "missing_parent": "string"}
)

# Dimensions referenced by an order. If several have no match, the first listed is reported.
_PARENT_TABLES = ("country", "order_priority", "product")


def build_strict_layer(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the ``strict`` layer from stored clean orders, publishing only if all keys are valid.

    Each country gets its most frequent region and each item its most frequent (price, cost) pair;
    ties go to the smallest value. Orders whose country, priority or item is missing from the
    resulting dimensions are quarantined.
    """
    spark = warehouse.spark
    dimensions = _dimensions(orders)
    staged = run_in_parallel(
        spark,
        lambda name: warehouse.draft(STRICT_TABLES[name], dimensions[name]),
        dimensions,
    )
    relations = dict(zip(dimensions, staged, strict=True))
    for parent in _PARENT_TABLES:
        parent_keys = relations[parent].select(
            PRIMARY_KEYS[parent], lit(True).alias(f"has_{parent}")
        )
        orders = orders.join(parent_keys, PRIMARY_KEYS[parent], "left")
    missing_parent = coalesce(
        *(when(isnull(f"has_{parent}"), parent) for parent in _PARENT_TABLES)
    )
    checked_orders = orders.select(*SALES, missing_parent.alias("missing_parent"))
    fact = build_fact_rows(checked_orders.filter(isnull("missing_parent")))
    relations["orders"] = warehouse.draft(STRICT_TABLES["orders"], fact)
    warehouse.draft(REJECTED_ORDERS, checked_orders.filter(isnotnull("missing_parent")))
    if violations := audit_keys(relations).filter(col("failures") > 0).collect():
        raise ContractError(f"Refusing to publish the strict layer: {violations}")
    run_in_parallel(
        spark, warehouse.promote, [*STRICT_TABLES.values(), REJECTED_ORDERS]
    )


def read_order_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each stored order with its region, price and cost, or its missing parent if rejected."""
    fact, country, product = (
        warehouse.read(STRICT_TABLES[name]) for name in ("orders", "country", "product")
    )
    joined = join_prices(fact, product).join(country, "country")
    valid_orders = joined.withColumnRenamed("source_order_id", "order_id")
    order_columns = ["order_id", "country", "item_type"]
    return valid_orders.select(
        *order_columns, "region", "unit_price", "unit_cost"
    ).unionByName(
        warehouse.read(REJECTED_ORDERS).select(*order_columns, "missing_parent"),
        allowMissingColumns=True,
    )


def _dimensions(orders: DataFrame) -> dict[str, DataFrame]:
    def select_most_frequent(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
        sort_order = [desc("row_count"), *map(asc_nulls_last, value_columns)]
        return first_per_group(
            count_rows(df, key, *value_columns), [key], sort_order
        ).drop("row_count")

    items = orders.select(*ITEM_PRICE).dropna(subset="item_type")
    return {
        "region": orders.select("region").dropna().distinct(),
        "order_priority": orders.select("order_priority").dropna().distinct(),
        "country": select_most_frequent(
            orders.select(*GEOGRAPHY).dropna(), "country", "region"
        ),
        "product": select_most_frequent(items, "item_type", "unit_price", "unit_cost"),
    }
