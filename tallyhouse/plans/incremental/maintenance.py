"""Incrementally maintained marts, with one stored version per load."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.orders import channel_flag
from tallyhouse.operators.spreading import partial_sums, choose_task_count
from tallyhouse.plans.incremental.ledger import OrderLedger, step_partitioned_table
from tallyhouse.plans.model.pricing import measures, build_price_book
from tallyhouse.schema import ITEM_PRICE, Layout
from tallyhouse.sources.journal import CommitLog, all_steps, last_step
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import STORAGE, Table, View

# Maximum number of versions written per pass when processing a backlog.
STEPS_PER_PASS = 16

_NET_VOLUMES: Layout = {
    "orders": "bigint",
    "sized_orders": "bigint",
    "net_units": "decimal(38,0)",
}
# The inclusive step range in which a running total is valid, and the last step the totals cover.
_STEPS: Layout = dict.fromkeys(["step", "until", "as_of"], "bigint")


@dataclass(frozen=True)
class MartDefinition:
    """A mart defined as an aggregation over the volumes of the active orders.

    ``summarize`` takes ``orders``, ``units`` and ``quantity`` grouped by ``step`` and the ``cell``
    columns, and returns the ``layout`` columns per ``step``.
    """

    name: str
    cell: Layout
    layout: Layout
    summarize: Callable[[DataFrame], DataFrame]
    layer: str = "analytics"


def _define_priced_mart(name: str, keys: Layout, totals: Layout) -> MartDefinition:
    def summarize(volumes: DataFrame) -> DataFrame:
        price_book = materialize(
            build_price_book(volumes.select("step", *ITEM_PRICE).distinct(), "step")
        )
        priced = volumes.join(price_book, ["step", "item_type"])
        return priced.groupBy("step", *keys).agg(*measures(*totals))

    return MartDefinition(name, {**keys, **ITEM_PRICE}, {**keys, **totals}, summarize)


AMOUNTS: Layout = {"total_revenue": "double", "total_profit": "double"}
DAILY_REVENUE = _define_priced_mart("daily_revenue", {"order_date": "date"}, AMOUNTS)
CHANNEL_TOTALS = _define_priced_mart(
    "channel_totals",
    {"is_online": "boolean"},
    {"order_count": "bigint", "total_units": "bigint", **AMOUNTS},
)


class MaintainedMart:
    """A materialized mart that reads only changes and matches a full rebuild after every load.

    Totals can't be updated in place, because adding or removing a price affects every earlier
    order of that item. Instead, running totals of orders and units are stored per key and price.
    Each step applies its changes to these totals, and the mart is repriced from the result.

    In SQL, the mart's name exposes the current version and ``<name>_history`` exposes all versions.
    """

    def __init__(self, ledger: OrderLedger, definition: MartDefinition):
        self.ledger = ledger
        self.definition = definition
        layer, name = definition.layer, definition.name
        self._tally = Table(
            STORAGE, f"{name}_tally", {**definition.cell, **_NET_VOLUMES, **_STEPS}
        )
        self.versions = step_partitioned_table(
            layer, name, {"load_no": "int", **definition.layout}
        )
        self._view = View.of(self.versions, definition.layout)
        history = View(
            layer, f"{name}_history", View.of(self.versions).query, self._view.sources
        )
        self.journal = CommitLog(
            ledger.warehouse, name, {self._view: last_step, history: all_steps}
        )

    def current(self) -> DataFrame:
        """Return the mart as of the last applied step."""
        return self.journal.read(self._view)

    def history(self) -> DataFrame:
        """Return the mart's snapshot after each load. Later loads never change earlier versions."""
        return self.journal.read(self.versions).dropna(subset="load_no").drop("step")

    def refresh(self) -> None:
        """Apply pending ledger steps to the mart in order."""
        warehouse = self.ledger.warehouse
        ledger_steps = self.ledger.steps()
        for steps in batched(self.journal.pending(ledger_steps), STEPS_PER_PASS):
            totals = warehouse.draft(
                self._tally, self._carried_forward(ledger_steps[0], steps[-1])
            )
            units = when(col("sized_orders") > 0, col("net_units"))
            exploded_steps = explode(sequence(greatest("step", lit(steps[0])), "until"))
            volumes = (
                totals.filter(col("until") >= steps[0])
                .withColumns({"units": units, "quantity": units.cast("double")})
                .withColumn("step", exploded_steps)
            )
            versions = self.definition.summarize(volumes)
            with_load_no = versions.withColumn("load_no", self.ledger.load_of(steps))
            self.journal.stage_many(self.versions, steps, with_load_no)
            self.journal.commit(*steps)
            warehouse.promote(self._tally)

    def _carried_forward(self, base_step: int, end_step: int) -> DataFrame:
        """Add new changes to the running totals, returning one row per group plus one per change.

        Start from the base snapshot if the stored totals are missing or predate its step.
        """
        group_keys = self.definition.cell
        totals = self.ledger.warehouse.read(self._tally)
        previous = totals.filter(
            (col("until") == col("as_of")) & (col("as_of") >= base_step)
        )
        (as_of,) = previous.select("as_of").first() or [base_step - 1]
        sign = col("sign")
        units = col("units_sold").cast("decimal(20,0)")
        changes = (
            self.ledger.entries()
            .filter(col("step").between(as_of + 1, end_step))
            .withColumn("is_online", channel_flag())
            .select(
                *group_keys, "step", sign, when(units.isNotNull(), sign), units * sign
            )
        )
        combined = previous.select(*group_keys, "step", *_NET_VOLUMES).union(changes)
        num_tasks = choose_task_count(combined)
        end_step_col = lit(end_step).cast("bigint")
        # A window can't reuse a shuffle on floating-point keys, so partition by their hash.
        running_window = Window.partitionBy("cell_hash", *group_keys).orderBy("step")
        return (
            partial_sums(combined, [*group_keys, "step"], num_tasks)
            .withColumn("cell_hash", xxhash64(*group_keys))
            .repartition(num_tasks, "cell_hash")
            .groupBy("cell_hash", *group_keys, "step")
            .agg(*(F.sum(name).alias(name) for name in _NET_VOLUMES))
            .withColumns(
                {name: F.sum(name).over(running_window) for name in _NET_VOLUMES}
            )
            .withColumn(
                "until", coalesce(lead("step").over(running_window) - 1, end_step_col)
            )
            .withColumn("as_of", end_step_col)
            .filter(col("orders") > 0)
            .drop("cell_hash")
        )
