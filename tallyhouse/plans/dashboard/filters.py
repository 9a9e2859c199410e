"""Date range, country and item filters, for a single drill-down or all saved filters in bulk.

A missing bound or an empty list matches everything. Null values never match an active condition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    size,
    transform,
    when,
)

from tallyhouse.functions.money import line_amounts, sum_money, whole_cents
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans.dashboard.charts import CHART_TOP_N, with_average_order_value
from tallyhouse.plans.model.cleaning import clean_orders_where
from tallyhouse.plans.model.pricing import measures, compute_priced_volumes
from tallyhouse.schema import ITEM_PRICE
from tallyhouse.sources.scratch import materialize

# Maps each filterable column to the saved filter field that lists its allowed values.
_LIST_FILTER_FIELDS = {"country": "countries", "item_type": "item_types"}


@dataclass(frozen=True)
class SalesFilter:
    """The settings of the dashboard's filter panel. Dates are inclusive."""

    date_from: date | None = None
    date_to: date | None = None
    countries: Sequence[str] = ()
    item_types: Sequence[str] = ()


def matching_sales(raw: DataFrame, criteria: SalesFilter) -> DataFrame:
    """Return matching orders joined to every cost and price pair their item has across all orders.

    Deduplication runs once, and only for order IDs that have a row for a selected item.
    """
    item_orders = materialize(
        clean_orders_where(raw, _optional_isin("item_type", criteria.item_types))
    )
    in_range = _in_date_range(lit(criteria.date_from), lit(criteria.date_to))
    columns = ["order_id", "order_date", "country", "item_type", "units_sold"]
    sales = item_orders.filter(
        in_range & _optional_isin("country", criteria.countries)
    ).select(*columns)
    priced_sales = sales.join(item_orders.select(*ITEM_PRICE).distinct(), "item_type")
    return priced_sales.select(*columns, "unit_cost", "unit_price", *line_amounts())


def compute_kpis_per_filter(orders: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute KPIs for every saved filter, including filters that match no orders."""
    totals = filters.select("filter_id").join(
        _aggregate_per_filter(orders, filters), "filter_id", "left"
    )
    return with_average_order_value(totals.fillna(0, ["order_count"]))


def top_countries_per_filter(
    orders: DataFrame, filters: DataFrame, n: int = CHART_TOP_N
) -> DataFrame:
    """Return the top ``n`` countries by revenue for each saved filter."""
    totals = _aggregate_per_filter(orders, filters, "country").dropna()
    sort_keys = [whole_cents("total_revenue").desc(), "country"]
    ranked = top_n_per_group(totals, ["filter_id"], sort_keys, n)
    return ranked.select("filter_id", "rank_no", "country", "total_revenue")


def _aggregate_per_filter(
    orders: DataFrame, filters: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate revenue and order counts per filter without cross joining filters and orders.

    Daily volumes are aggregated under both an exact key and a wildcard key, for country and item.
    Each filter is exploded to its listed values or the wildcard, so an equi-join finds its matches.
    """
    volumes = compute_priced_volumes(orders, ["order_date", "country"])
    join_keys = []
    for column, field in _LIST_FILTER_FIELDS.items():
        key = f"{column}_key"
        exact_keys = when(
            size(field) > 0, array_distinct(transform(field, _exact_join_key))
        )
        filters = filters.withColumn(
            key, explode(exact_keys.otherwise(array(_wildcard_join_key())))
        )
        volumes = volumes.withColumn(
            key, explode(array(_exact_join_key(col(column)), _wildcard_join_key()))
        )
        join_keys.append(key)
    # The planner's estimates ignore rows added by explode, so materialize to expose the real size.
    filters = materialize(filters)
    daily_totals = (
        volumes.join(filters, join_keys, "left_semi")
        .groupBy(*join_keys, "order_date", *group_cols)
        .agg(*measures("total_revenue", "order_count"))
    )
    in_range = _in_date_range(col("date_from"), col("date_to"))
    grouped = (
        daily_totals.join(filters, join_keys)
        .filter(in_range)
        .groupBy("filter_id", *group_cols)
    )
    return grouped.agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.sum("order_count").alias("order_count"),
    )


def _exact_join_key(value: Column) -> Column:
    """Build the join key for a value. The prefix prevents collisions with the wildcard key."""
    return concat(lit("="), value)


def _wildcard_join_key() -> Column:
    return lit("*")


def _in_date_range(start: Column, end: Column) -> Column:
    order_date = col("order_date")
    return (start.isNull() | (order_date >= start)) & (
        end.isNull() | (order_date <= end)
    )


def _optional_isin(column: str, values: Sequence[str]) -> Column:
    return col(column).isin(*values) if values else lit(True)
