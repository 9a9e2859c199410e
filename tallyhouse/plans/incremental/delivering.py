"""Warehouse layers that apply loads incrementally, and the tables downstream of those loads."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.incremental.append import append_newer_orders
from tallyhouse.plans.incremental.feed import publish_changes
from tallyhouse.plans.incremental.gate import LoadGate
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.incremental.maintenance import (
    CHANNEL_TOTALS,
    DAILY_REVENUE,
    MaintainedMart,
    MartDefinition,
)
from tallyhouse.plans.model.cleaning import append_deliveries
from tallyhouse.plans.model.layers import CLEAN_SALES, MODELS, Layers
from tallyhouse.plans.model.normalized import DIMENSIONS, FACT_COLUMNS, ORDERS
from tallyhouse.sources.journal import CommitLog, steps_sql
from tallyhouse.sources.warehouse import STORAGE, Table, View, Warehouse

_DELIVERED = "delivered"
_DIMENSION_COLUMNS = {
    name: dtype for table in DIMENSIONS for name, dtype in table.layout.items()
}


def _build_dimension_rows(volumes: DataFrame) -> DataFrame:
    rows_by_dimension = {
        table.name: volumes.select("step", *table.layout) for table in DIMENSIONS
    }
    return union_with_label("dimension", rows_by_dimension).distinct()


_DIMENSION_ROWS_MART = MartDefinition(
    "dimension_rows",
    _DIMENSION_COLUMNS,
    {"dimension": "string", **_DIMENSION_COLUMNS},
    _build_dimension_rows,
    STORAGE,
)


class LiveLayers(Layers):
    """Warehouse layers over a raw table and all subsequent incremental loads.

    After a full build, the published views point to the built tables. After an incremental load,
    the clean and fact tables are read from the order ledger and the dimensions from its aggregates,
    so a load writes only its changes. In both cases the marts match a full rebuild from all rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw: DataFrame,
        validator: LoadGate | None = None,
        ledger: OrderLedger | None = None,
    ):
        super().__init__(warehouse, raw)
        self.gate = validator or LoadGate(warehouse)
        self.ledger = ledger or OrderLedger(warehouse)
        self._shown = CommitLog(warehouse, "live_layers")

    @property
    def raw(self) -> DataFrame:
        """The base raw rows plus the published rows of loads that have not been rolled back."""
        if not self.gate.journal.committed():
            return self._loaded
        return append_deliveries(self._loaded, self._delivered())

    def build(self, models: Sequence[Table | View] = MODELS) -> Self:
        """Rebuild from the base and incremental rows, which cover every ledger step."""
        super().build(models)
        self._shown.commit(*self._shown.pending(self.ledger.steps()))
        return self

    def deliver(self, deliveries: DataFrame) -> list[int]:
        """Validate new loads, merge and publish the valid rows, and return the merged load numbers.

        Each stage skips committed work, so repeating the call resumes an interrupted run.
        """
        # An out-of-order load must fail before it is published, or it would block reruns.
        if self.ledger.pending(self.gate.pending(deliveries)):
            self.gate.admit(deliveries)
        loads = self.ledger.pending(self.gate.published_loads())
        source_rows = self.gate.read()
        if loads and self.ledger.steps() and self._last_outcome() != _DELIVERED:
            # A full build since the last merge may have included base rows missing from the ledger.
            base_rows = self._loaded.withColumn("load_no", lit(loads[0]))
            source_rows = source_rows.unionByName(base_rows, allowMissingColumns=True)
        self.ledger.start(self._loaded)
        merged_loads = self.ledger.merge(source_rows, loads, on_switch=self._attach)
        self._show_ledger()
        return merged_loads

    def withdraw(self, load_no: int) -> None:
        """Roll back a merged load in all layers and exclude it from future builds."""
        self.ledger.withdraw(load_no, self._loaded, self.gate.read())
        if self._last_outcome() == _DELIVERED:
            self._show_ledger()
        elif self._shown.pending(self.ledger.steps()):
            self.build()

    def compact(self) -> None:
        """Update all downstream tables, then compact the ledger's steps into one."""
        self._show_ledger()
        self.update_side_tables()
        self.ledger.compact(on_switch=self._attach)

    def update_side_tables(self) -> None:
        """Update the change feed, the append-only fact table and the materialized marts."""
        if self.ledger.steps():
            publish_changes(self.ledger)
            append_newer_orders(self.warehouse, self._loaded, self._delivered())
            for definition in (DAILY_REVENUE, CHANNEL_TOTALS):
                MaintainedMart(self.ledger, definition).refresh()

    @cached_property
    def _dimensions(self) -> MaintainedMart:
        return MaintainedMart(self.ledger, _DIMENSION_ROWS_MART)

    def _delivered(self) -> DataFrame:
        return self.gate.read().filter(~col("load_no").isin(self.ledger.withdrawn()))

    def _show_ledger(self) -> None:
        if steps := self._shown.pending(self.ledger.steps()):
            self._dimensions.refresh()
            self._record(_DELIVERED)
            self._attach()
            self._shown.commit(*steps)

    def _publish_tables(self) -> None:
        if self._last_outcome() != _DELIVERED:
            super()._publish_tables()
            return
        # An interrupted run can leave the ledger ahead, so publish as of the dimensions' last step.
        step = self._dimensions.journal.committed()[-1]
        orders_sql = f"({self.ledger.orders_sql(step)})"
        dims_sql = steps_sql(self.warehouse, self._dimensions.versions, [step])
        sources = {
            View.of(CLEAN_SALES, CLEAN_SALES.layout): orders_sql,
            View.of(ORDERS, FACT_COLUMNS): orders_sql,
        }
        for table in DIMENSIONS:
            sources[View.of(table, table.layout)] = (
                f"{dims_sql} WHERE dimension = '{table.name}'"
            )
        for view, source in sources.items():
            self.warehouse.publish(view, {view.name: source})
