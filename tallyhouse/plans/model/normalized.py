"""The normalized layer: four dimensions and the orders fact table.

Key uniqueness is not enforced. A country with two regions or an item with two prices produces
two rows, which the data quality checks report.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.orders import channel_flag_sql, surrogate_key_sql
from tallyhouse.schema import ITEM_PRICE, GEOGRAPHY, TEXT_WIDTH, Layout
from tallyhouse.sources.warehouse import Table


def _table(name: str, schema: Layout) -> Table:
    return Table("normalized", name, schema, text_width=TEXT_WIDTH)


REGION = _table("region", {"region": "string"})
COUNTRY = _table("country", GEOGRAPHY)
PRODUCT = _table("product", ITEM_PRICE)
ORDER_PRIORITY = _table("order_priority", {"order_priority": "string"})
ORDERS = _table(
    "orders",
    {
        "id": "string",
        "source_order_id": "bigint",
        "country": "string",
        "is_online": "boolean",
        "order_priority": "string",
        "product_id": "string",
        "units_sold": "bigint",
        "order_date": "date",
        "ship_date": "date",
    },
)
# SQL expressions that derive the fact table's columns from a clean order.
FACT_COLUMNS = (
    f"{surrogate_key_sql('order_id', 'order_date')} AS id",
    "order_id AS source_order_id",
    "country",
    f"{channel_flag_sql()} AS is_online",
    "order_priority",
    "item_type AS product_id",
    "units_sold",
    "order_date",
    "ship_date",
)
DIMENSIONS = (REGION, COUNTRY, PRODUCT, ORDER_PRIORITY)
NORMALIZED = (*DIMENSIONS, ORDERS)


def normalize(orders: DataFrame, table: Table) -> DataFrame:
    """Build the rows of a normalized table. Dimensions hold their columns' distinct values."""
    return (
        build_fact_rows(orders)
        if table is ORDERS
        else orders.select(*table.layout).distinct()
    )


def build_fact_rows(orders: DataFrame) -> DataFrame:
    """Build one fact row per clean order. Region and prices are stored in the dimensions."""
    return orders.selectExpr(*FACT_COLUMNS)


def join_prices(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Join each order to every cost/price pair of its item, dropping orders with no item."""
    return fact.withColumnRenamed("product_id", "item_type").join(product, "item_type")


def join_geography(fact: DataFrame, country: DataFrame, region: DataFrame) -> DataFrame:
    """Join each order to every region of its country, dropping orders missing either one."""
    return fact.join(country, "country").join(region, "region")
