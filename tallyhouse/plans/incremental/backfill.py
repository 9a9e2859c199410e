"""Cleaned orders partitioned by month, so selected months can be backfilled with late data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    last_day,
    lit,
    trunc,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.plans.model.cleaning import clean_orders
from tallyhouse.schema import SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

MONTHLY_ORDERS = Table(
    "raw", "orders_by_month", {**SALES, "order_month": "date"}, "order_month"
)


def write_monthly_partitions(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the monthly table with cleaned orders. Undated orders get their own partition."""
    warehouse.overwrite(MONTHLY_ORDERS, _rebalance_by_month(clean_orders(raw)))


def backfill(warehouse: Warehouse, raw: DataFrame, start: date, end: date) -> DataFrame:
    """Rebuild only the monthly partitions covering ``start`` through ``end``, inclusive.

    An order whose earliest date moved across the range boundary is missing or duplicated until
    its other month is also rebuilt. Returns each month's row counts before and after.
    """
    months = _month_range(start, end)
    by_month = warehouse.read(MONTHLY_ORDERS).groupBy("order_month")
    counts_before = materialize(by_month.agg(count("*").alias("rows_before")))
    warehouse.replace_partitions(
        MONTHLY_ORDERS,
        months,
        _rebalance_by_month(_clean_orders_for_months(raw, months)),
    )
    orders_after = warehouse.read(MONTHLY_ORDERS).select("order_month", "units_sold")
    combined = counts_before.unionByName(orders_after, allowMissingColumns=True)
    return combined.groupBy("order_month").agg(
        coalesce(F.sum("rows_before"), lit(0)).alias("rows_before"),
        count_if(isnull("rows_before")).alias("rows_after"),
        F.sum("units_sold").alias("units_after"),
    )


def _clean_orders_for_months(raw: DataFrame, months: list[date]) -> DataFrame:
    """Return cleaned orders for consecutive months, cleaning only the rows in that range.

    Later and undated rows never take precedence, and only the IDs of earlier rows are needed.
    """
    order_date = col("order_date")
    candidates = clean_orders(
        raw.filter(order_date.between(months[0], last_day(lit(months[-1]))))
    )
    earlier_ids = raw.filter(order_date < months[0]).select("order_id").distinct()
    return null_safe_join(candidates, earlier_ids, ["order_id"], "left_anti")


def _rebalance_by_month(orders: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files while still splitting large months across tasks."""
    monthly = orders.withColumn("order_month", trunc("order_date", "month"))
    return monthly.hint("rebalance", "order_month")


def _month_range(start: date, end: date) -> list[date]:
    if end < start:
        raise ValueError(
            f"The range to backfill ends on {end}, before it starts on {start}."
        )
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]
