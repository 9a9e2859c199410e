"""The analytics layer: five views over the fact table and its dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.money import margin_sql, whole_cents_sql
from tallyhouse.functions.orders import channel_label_sql
from tallyhouse.operators.ranking import add_row_number
from tallyhouse.plans.model.normalized import COUNTRY, ORDERS, PRODUCT, REGION
from tallyhouse.plans.model.pricing import (
    EXACT_PRICE_AGGREGATES,
    MEASURES,
    PRICE_BOOK_AGGREGATES,
    ROUNDING_EXPRESSIONS,
    VOLUME_AGGREGATES,
)
from tallyhouse.sources.warehouse import Table, View


class SortKey(NamedTuple):
    """A SQL expression to sort by. Nulls sort as the largest value in either direction."""

    expression: str
    descending: bool = False

    def sql(self) -> str:
        return f"{self.expression} {'DESC NULLS FIRST' if self.descending else 'ASC NULLS LAST'}"

    def column(self) -> Column:
        key = expr(self.expression)
        return key.desc_nulls_first() if self.descending else key.asc_nulls_last()


@dataclass(frozen=True, eq=False)
class Mart(View):
    """A view in the analytics layer, with its sort order.

    ``audit_query`` returns the same rows unsorted, plus the rounding error of each amount.
    """

    order: tuple[SortKey, ...]
    audit_query: str

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``sort_pos`` row number if the mart defines a sort order."""
        if not self.order:
            return df
        return add_row_number(df, [], [key.column() for key in self.order], "sort_pos")


# Partial aggregates for computing the average shipping delay.
_DELAY_AGGREGATES = {
    "delay_days": "sum(datediff(ship_date, order_date))",
    "delays": "count(datediff(ship_date, order_date))",
}
# Computed output columns. All other output columns are grouping columns.
_COMPUTED_COLUMNS = {
    **MEASURES,
    "sales_channel": channel_label_sql(),
    "avg_days_to_ship": "try_divide(sum(delay_days * price_pairs), sum(delays * price_pairs))",
    "profit_margin": margin_sql(MEASURES["total_profit"], MEASURES["total_revenue"]),
}


def _select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())


def _mart(
    name: str,
    group_by: Sequence[str],
    columns: Sequence[str],
    order: Sequence[SortKey] = (),
    through: Sequence[Table] = (),
) -> Mart:
    """Define a mart that aggregates priced volumes.

    Each dimension in ``through`` is joined first, using its table name as the join key.
    """
    grain = ", ".join(
        [*(key for key in group_by if key in ORDERS.layout), "product_id"]
    )
    joins = " ".join(f"JOIN {{{table.name}}} USING ({table.name})" for table in through)
    column_exprs = {column: _COMPUTED_COLUMNS.get(column, column) for column in columns}

    def build_query(
        price_aggregates: Mapping[str, str], output_exprs: Mapping[str, str]
    ) -> str:
        return f"""
            WITH volumes AS (
                SELECT {grain}, {_select_list(VOLUME_AGGREGATES | _DELAY_AGGREGATES)} FROM {{orders}} GROUP BY {grain}
            ), price_book AS (
                SELECT item_type, {_select_list(price_aggregates)} FROM {{product}} GROUP BY item_type
            ), totals AS (
                SELECT {_select_list(output_exprs)}
                FROM volumes JOIN price_book ON product_id = item_type {joins}
                GROUP BY {", ".join(group_by)}
            )
            SELECT * FROM totals
        """

    query = build_query(PRICE_BOOK_AGGREGATES, column_exprs)
    if order:
        query += f"ORDER BY {', '.join(key.sql() for key in order)}"
    audit_query = build_query(
        PRICE_BOOK_AGGREGATES | EXACT_PRICE_AGGREGATES,
        column_exprs | ROUNDING_EXPRESSIONS,
    )
    return Mart(
        "analytics", name, query, (ORDERS, PRODUCT, *through), tuple(order), audit_query
    )


def _descending_amount_key(amount: str) -> SortKey:
    return SortKey(whole_cents_sql(amount), descending=True)


REVENUE_BY_DATE = _mart(
    "revenue_by_date",
    group_by=["order_date"],
    columns=["order_date", "total_revenue", "total_profit"],
    order=[SortKey("order_date")],
)
# Grouped by the flag and labelled afterwards, so unknown channels form a second Offline row.
PERFORMANCE_BY_CHANNEL = _mart(
    "performance_by_channel",
    group_by=["is_online"],
    columns=[
        "sales_channel",
        "order_count",
        "total_units",
        "total_revenue",
        "total_profit",
    ],
)
PERFORMANCE_BY_ORDER_PRIORITY = _mart(
    "performance_by_order_priority",
    group_by=["order_priority"],
    columns=[
        "order_priority",
        "avg_days_to_ship",
        "order_count",
        "total_revenue",
        "total_profit",
    ],
    order=[SortKey("avg_days_to_ship"), SortKey("order_priority")],
)
PERFORMANCE_BY_REGION = _mart(
    "performance_by_region",
    group_by=["region", "country"],
    columns=["region", "country", "total_revenue", "total_profit", "order_count"],
    order=[
        _descending_amount_key("total_revenue"),
        SortKey("region"),
        SortKey("country"),
    ],
    through=[COUNTRY, REGION],
)
PRODUCT_PERFORMANCE = _mart(
    "product_performance",
    group_by=["item_type"],
    columns=[
        "item_type",
        "total_units",
        "total_revenue",
        "total_profit",
        "profit_margin",
    ],
    order=[_descending_amount_key("total_profit"), SortKey("item_type")],
)
MARTS = (
    REVENUE_BY_DATE,
    PERFORMANCE_BY_CHANNEL,
    PERFORMANCE_BY_ORDER_PRIORITY,
    PERFORMANCE_BY_REGION,
    PRODUCT_PERFORMANCE,
)
