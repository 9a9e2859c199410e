"""Compute order totals from product dimension prices, pre-aggregating before the join.

The fact table has no prices: each order counts once per cost/price pair of its item. A row-level
join would fan out the largest table and skew a popular item's orders into one task. Per item, the
sum of units times prices equals the sum of units times the sum of prices. So orders are aggregated
to volumes per item and the dimension to one row per item, and only those aggregates are joined.

Volumes are counted before any fan-out and clean orders are unique, so order counts
don't need ``count(distinct ...)`` either.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import (
    ROUNDING_SUFFIX,
    decimal_price_sql,
    rounding_error_sql,
    sum_money_sql,
)
from tallyhouse.schema import ITEM_PRICE
from tallyhouse.sources.scratch import materialize

# Aggregates over orders. ``units`` is exact and can't overflow; ``quantity`` is its double form.
VOLUME_AGGREGATES = {
    "orders": "count(*)",
    "units": "sum(CAST(units_sold AS DECIMAL(20, 0)))",
    "quantity": "sum(CAST(units_sold AS DOUBLE))",
}
# Aggregates over the distinct cost/price pairs of one item.
PRICE_BOOK_AGGREGATES = {
    "price_pairs": "count(*)",
    "price_sum": sum_money_sql("unit_price"),
    "margin_sum": sum_money_sql("unit_price - unit_cost"),
}
EXACT_PRICE_AGGREGATES = {
    "exact_price_sum": f"sum({decimal_price_sql('unit_price')})",
    "exact_margin_sum": f"sum({decimal_price_sql('unit_price - unit_cost')})",
}
# Aggregates over volumes joined to the price book.
MEASURES = {
    "order_count": "coalesce(sum(orders), 0)",
    "total_units": "CAST(sum(units * price_pairs) AS BIGINT)",
    "total_revenue": sum_money_sql("quantity * price_sum"),
    "total_profit": sum_money_sql("quantity * margin_sum"),
}
# Rounding error of each amount against its exact value, which is independent of the grouping.
# Requires the exact prices in the price book.
ROUNDING_EXPRESSIONS = {
    amount
    + ROUNDING_SUFFIX: rounding_error_sql(
        MEASURES[amount], "units", f"exact_{factor}_sum"
    )
    for amount, factor in {"total_revenue": "price", "total_profit": "margin"}.items()
}


def aggregate_order_volumes(
    orders: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate clean orders by ``keys``, item, unit cost and unit price, and materialize them.

    A single scan of the orders then provides both sides of the join in ``join_price_book``.
    """
    return materialize(
        orders.groupBy(*keys, *ITEM_PRICE).agg(*_to_aliased_columns(VOLUME_AGGREGATES))
    )


def build_price_book(products: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate distinct product prices to one row per item and any ``group_cols``."""
    return products.groupBy(*group_cols, "item_type").agg(
        *_to_aliased_columns(PRICE_BOOK_AGGREGATES)
    )


def join_price_book(volumes: DataFrame) -> DataFrame:
    """Join order volumes to the price book by item, for aggregation with ``measures``."""
    return volumes.join(
        materialize(build_price_book(volumes.select(*ITEM_PRICE).distinct())),
        "item_type",
    )


def compute_priced_volumes(
    orders: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate clean orders to priced volumes that ``measures`` can roll up by any of the keys."""
    return join_price_book(aggregate_order_volumes(orders, keys))


def measures(*names: str) -> list[Column]:
    """Return the named aggregates over priced volumes, defaulting to all four."""
    return _to_aliased_columns({name: MEASURES[name] for name in names or MEASURES})


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in expressions.items()]
