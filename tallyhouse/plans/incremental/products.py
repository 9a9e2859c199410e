"""Product dimensions with each item's latest price (SCD Type 1) or price history (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lag,
    last,
    lead,
    lit,
    nvl2,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.money import REVENUE, sum_money
from tallyhouse.operators.quantiles import count_rows
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.schema import ITEM_PRICE
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.warehouse import Table, Warehouse

CURRENT_PRODUCT = Table(
    "normalized",
    "current_product",
    {**ITEM_PRICE, "change_kind": "string", "version": "bigint"},
    partition_by="version",
)
PRICE_HISTORY = Table(
    "normalized",
    "product_price_history",
    {
        "item_type": "string",
        "valid_from": "date",
        "valid_to": "date",
        "unit_price": "double",
        "unit_cost": "double",
        "order_count": "bigint",
        "off_price_orders": "bigint",
    },
)


class ProductDimension:
    """A stored product dimension, versioned on every change so readers never see partial writes."""

    def __init__(self, warehouse: Warehouse):
        self._journal = CommitLog(warehouse, CURRENT_PRODUCT.name)

    def read(self) -> DataFrame:
        """Return the current version, with each item's ``change_kind`` from the last write."""
        return self._journal.read_latest(CURRENT_PRODUCT)

    def replace(self, products: DataFrame) -> None:
        """Replace the dimension with the given products, keeping duplicate and null items."""
        self._store(products.select(*ITEM_PRICE, lit("insert").alias("change_kind")))

    def upsert(self, deliveries: DataFrame) -> None:
        """Upsert each item's latest delivered price and cost, if any, leaving one row per item.

        Stored items are deduplicated by keeping the highest price. No item is deleted.
        """
        valid_deliveries = deliveries.dropna(
            subset=["order_date", "unit_price", "unit_cost"]
        )
        joined = _select_top_price_pair(self.read(), "stored").join(
            _select_top_price_pair(
                valid_deliveries, "delivered", "order_date", "loaded_at"
            ),
            "item_type",
            "full",
        )
        stored = col("stored")
        delivered = col("delivered")
        change_kind = when(stored.isNull(), "insert").when(
            stored != delivered, "update"
        )
        upserted = joined.withColumns(
            {
                "pair": coalesce(delivered, stored),
                "change_kind": change_kind.otherwise("keep"),
            }
        )
        self._store(upserted.select("item_type", "pair.*", "change_kind"))

    def _store(self, df: DataFrame) -> None:
        self._journal.write(CURRENT_PRODUCT, self._journal.next_number(), df)


def build_price_history(orders: DataFrame) -> DataFrame:
    """Build validity periods for each item's price and cost; ``valid_to`` is exclusive.

    Each day uses its most frequent (price, cost) pair, with ties going to the lowest. The windows
    run over one row per item and day, so high-volume items do not cause skew.
    """
    order_prices = orders.select("order_date", *ITEM_PRICE).dropna()
    most_frequent = F.min(
        struct(
            (-col("row_count")).alias("minus_orders"),
            _price_cost_struct().alias("pair"),
        )
    )
    price_counts = count_rows(order_prices, *order_prices.columns)
    daily_prices = price_counts.groupBy("item_type", "order_date").agg(
        most_frequent["pair"].alias("pair"),
        F.sum("row_count").alias("orders"),
        (F.sum("row_count") - F.max("row_count")).alias("off_price"),
    )
    item_window = Window.partitionBy("item_type").orderBy("order_date")
    changed = ~col("pair").eqNullSafe(lag("pair").over(item_window))
    with_valid_from = daily_prices.withColumn(
        "changed_on", when(changed, col("order_date"))
    ).withColumn("valid_from", F.max("changed_on").over(item_window))
    periods = with_valid_from.groupBy("item_type", "valid_from", "pair").agg(
        F.sum("orders").alias("order_count"),
        F.sum("off_price").alias("off_price_orders"),
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("item_type").orderBy("valid_from")
    )
    return periods.select("*", "pair.*", valid_to.alias("valid_to")).select(
        *PRICE_HISTORY.layout
    )


def compute_revenue_at_effective_prices(
    orders: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute monthly revenue per item, both as paid and at the list price on each order date.

    Unlike the marts, this counts every order once. Orders before their item's first period count
    as ``unlisted_orders`` and have no list revenue. Prices are looked up with an as-of join (union
    and forward fill), because a range join would pair each of an item's days with all its periods.
    """
    daily_totals = (
        orders.dropna(subset=["item_type", "order_date"])
        .groupBy("item_type", "order_date")
        .agg(
            count("*").alias("orders"),
            F.sum(col("units_sold").cast("double")).alias("quantity"),
            sum_money(REVENUE).alias("paid"),
        )
    )
    period_starts = periods.select(
        "item_type", col("valid_from").alias("order_date"), "unit_price"
    )
    item_window = Window.partitionBy("item_type").orderBy("order_date")
    effective_price = last("unit_price", ignorenulls=True).over(item_window)
    return (
        daily_totals.unionByName(period_starts, allowMissingColumns=True)
        .withColumn("list_price", effective_price)
        .dropna(subset="orders")
        .groupBy("item_type", trunc("order_date", "month").alias("order_month"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(nvl2("list_price", lit(0), "orders")).alias("unlisted_orders"),
            sum_money("paid").alias("paid_revenue"),
            sum_money("quantity * list_price").alias("list_revenue"),
        )
    )


def _price_cost_struct() -> Column:
    return struct("unit_price", "unit_cost")


def _select_top_price_pair(df: DataFrame, alias: str, *leading_keys: str) -> DataFrame:
    sort_keys = [
        desc_nulls_last(column) for column in (*leading_keys, "unit_price", "unit_cost")
    ]
    top_rows = first_per_group(df.dropna(subset="item_type"), ["item_type"], sort_keys)
    return top_rows.select("item_type", _price_cost_struct().alias(alias))
