"""Column layouts and accepted values shared by all layers.

A layout maps column names to Spark SQL type names, in column order.
"""

from collections.abc import Mapping

Layout = Mapping[str, str]

SALES: Layout = {
    "region": "string",
    "country": "string",
    "item_type": "string",
    "sales_channel": "string",
    "order_priority": "string",
    "order_date": "date",
    "order_id": "bigint",
    "ship_date": "date",
    "units_sold": "bigint",
    "unit_price": "double",
    "unit_cost": "double",
}
DELIVERY: Layout = {**SALES, "load_no": "int", "loaded_at": "timestamp"}
ITEM_PRICE: Layout = {
    "item_type": "string",
    "unit_cost": "double",
    "unit_price": "double",
}
GEOGRAPHY: Layout = {"country": "string", "region": "string"}
LINE: Layout = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}

# Maximum length, in code points, of a string in a stored sales column.
TEXT_WIDTH = 255

# The valid sales channels and order priorities (high, medium, low, critical).
ONLINE, OFFLINE = "Online", "Offline"
CHANNELS = (ONLINE, OFFLINE)
PRIORITIES = ("H", "M", "L", "C")


def to_ddl(layout: Layout) -> str:
    """Convert a layout to a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in layout.items())
