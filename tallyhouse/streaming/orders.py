"""Streaming jobs that maintain deduplicated orders and their daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import sum_money
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.incremental.maintenance import (
    AMOUNTS,
    MaintainedMart,
    MartDefinition,
)
from tallyhouse.plans.model.cleaning import precedence_key
from tallyhouse.schema import SALES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob, batch_partitioned_table
from tallyhouse.streaming.updating import UpsertJob, latest_by_key_view

LIVE_ORDERS = batch_partitioned_table(
    "raw", "live_orders", {**SALES, "rows_seen": "bigint"}
)


class OrderDeduplicationJob(UpsertJob):
    """Keeps the earliest row of each order, and the number of rows seen for it.

    State holds one row per order, and each batch writes only the affected orders.
    """

    name = "earliest_rows"
    views = (latest_by_key_view(LIVE_ORDERS, "order_id"),)

    def transform(self, source_df: DataFrame) -> DataFrame:
        deduplicated_df = source_df.groupBy("order_id").agg(
            F.min(precedence_key()).alias("kept"), count("*").alias("rows_seen")
        )
        return deduplicated_df.select("*", "kept.*").select(*SALES, "rows_seen")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.journal.stage(LIVE_ORDERS, batch_no, batch_df)


def _aggregate_at_order_prices(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy("step", "order_date").agg(
        F.sum("orders").alias("order_count"),
        sum_money("quantity * unit_price").alias("total_revenue"),
        sum_money("quantity * (unit_price - unit_cost)").alias("total_profit"),
    )


LIVE_DAILY_TOTALS = MartDefinition(
    "live_daily_totals",
    cell={"order_date": "date", "unit_price": "double", "unit_cost": "double"},
    layout={"order_date": "date", "order_count": "bigint", **AMOUNTS},
    summarize=_aggregate_at_order_prices,
)


class DailyTotalsJob(StreamJob):
    """Maintains daily order count, revenue and profit, using the prices recorded on each order.

    Streaming aggregations don't support retractions, so each batch is merged into a ledger that
    retracts a superseded order from its previous date. Every ``compact_every`` batches the ledger
    is compacted, which also adjusts its bucket count to its current size.
    """

    name = "daily_totals"

    def __init__(self, warehouse: Warehouse, compact_every: int = 64):
        super().__init__(warehouse)
        self._compact_every = compact_every
        self._ledger = OrderLedger(warehouse, "live_order_ledger")
        self._mart = MaintainedMart(self._ledger, LIVE_DAILY_TOTALS)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._ledger.merge(batch_df.withColumn("load_no", lit(batch_no)), [batch_no])
        self._mart.refresh()
        if len(self._ledger.steps()) > self._compact_every:
            self._ledger.compact()

    def result(self) -> DataFrame:
        return self._mart.current()
