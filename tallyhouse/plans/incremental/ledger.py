"""Clean orders stored as a base snapshot plus an append-only change log."""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    create_map,
    desc,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sieving import sieve
from tallyhouse.operators.splitting import PAGE_SIZE, iter_distinct_values
from tallyhouse.operators.spreading import (
    SALT_COLUMN,
    repartition_with_salt,
    choose_task_count,
    estimate_tasks_by_size,
)
from tallyhouse.plans.model.cleaning import (
    deduplicate_stored_orders,
    precedence_sort_keys,
    compute_validity_periods,
)
from tallyhouse.schema import SALES, Layout
from tallyhouse.session import create_literal_df
from tallyhouse.sources.journal import CommitLog, steps_sql
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

_ORDER_SCHEMA: Layout = {**SALES, "load_no": "int"}
_ENTRY_SCHEMA: Layout = {**_ORDER_SCHEMA, "sign": "int", "step": "bigint"}
_START = "start"
_LOAD = "load"
_WITHDRAWAL = "withdrawal"


def step_partitioned_table(layer: str, name: str, layout: Layout) -> Table:
    """Define a table partitioned by ledger step."""
    return Table(layer, name, {**layout, "step": "bigint"}, partition_by="step")


class _BaseSnapshot(NamedTuple):
    """The ledger's backing table and its first step, which holds a full snapshot of the orders."""

    table: Table
    step: int


class OrderLedger:
    """A change log that tracks the earliest row of each order and its source ``load_no``.

    Each load or withdrawal is a numbered step. It writes an entry with ``sign`` 1 for each added
    row and a retraction with ``sign`` -1 for each replaced row. The table is bucketed and sorted
    by order id, so merging a load and reading the orders both avoid shuffling stored data. An
    order has at most two entries per step, regardless of how many input rows share its id.

    Each bucket is read by one task. ``buckets`` sets the bucket count for a new ledger and for
    ``compact``. By default the count scales with the row count, with at least one bucket per core,
    and ``merge`` increases it as loads arrive.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "order_ledger",
        buckets: int | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.buckets = buckets
        self.journal = CommitLog(warehouse, name)
        self._bases = CommitLog(warehouse, f"{name}_base")

    def steps(self) -> list[int]:
        """Return the committed steps from the base snapshot onward."""
        base = self._base()
        return [step for step in self.journal.committed() if base and step >= base.step]

    def is_compacted(self) -> bool:
        """Return whether compaction has collapsed several steps, discarding their history."""
        base_steps = {
            label.partition("_")[2] for label in self._bases.labels().values()
        }
        return len(base_steps) > 1

    def stored_buckets(self) -> int | None:
        """Return the stored table's bucket count, or None if the ledger is uninitialized."""
        base = self._base()
        return base.table.buckets if base else None

    def load_of(self, steps: Iterable[int]) -> Column:
        """Map the ``step`` column to the load it merged or withdrew, for the given steps."""
        labels = self.journal.labels()
        map_args = (
            lit(x) for step in steps for x in (step, labels[step].partition("_")[2])
        )
        return create_map(*map_args)[col("step")].try_cast("int")

    def entries(self) -> DataFrame:
        """Return all committed entries."""
        if base := self._base():
            return self.journal.read(base.table)
        return create_literal_df(self.warehouse.spark, [], _ENTRY_SCHEMA)

    def orders(self) -> DataFrame:
        """Return the current row of each order."""
        return self.warehouse.spark.sql(self.orders_sql())

    def orders_sql(self, as_of: float = math.inf) -> str:
        """Return SQL for a fixed snapshot of the orders as of a step, by default the latest."""
        base = self._base()
        steps = [step for step in self.steps() if step <= as_of]
        if base is None:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in _ORDER_SCHEMA.items()
            )
            return f"SELECT {nulls} WHERE false"
        entries_sql = steps_sql(self.warehouse, base.table, steps)
        if len(steps) > 1:
            return _current_orders_sql(entries_sql)
        return f"SELECT {', '.join(_ORDER_SCHEMA)} FROM {entries_sql}"

    def start(self, raw: DataFrame) -> None:
        """Write the deduplicated rows as step 0, unless a step is already committed."""
        if not self.journal.committed():
            orders = deduplicate_stored_orders(raw).withColumn(
                "load_no", lit(None).cast("int")
            )
            self.journal.stage(
                self._table_for(raw, 0), 0, orders.withColumn("sign", lit(1))
            )
            self.journal.commit(0, label=_START)

    def merge(
        self,
        deliveries: DataFrame,
        loads: Sequence[int] | None = None,
        on_switch: Callable[[], None] = lambda: None,
    ) -> list[int]:
        """Upsert uncommitted loads in ascending order and return their load numbers.

        New ids are inserted. An existing row is replaced only by a row with higher precedence.
        Each page of pending loads takes one pass over the ledger, but loads commit individually.

        If the ledger plus a page needs at least twice the buckets, the entries are rebucketed
        first, keeping their steps. ``on_switch`` and the old entries are handled as in ``compact``.
        """
        merged = []
        load_numbers = (
            iter_distinct_values(deliveries, "load_no")
            if loads is None
            else sorted(loads)
        )
        for page in batched(load_numbers, PAGE_SIZE):
            if pending := self.pending(page):
                incoming = deliveries.filter(col("load_no").isin(pending))
                self._make_room(incoming, on_switch)
                self._merge_page(incoming, pending)
                merged += pending
        return merged

    def pending(self, loads: Iterable[int]) -> list[int]:
        """Return the loads not yet merged. Raise ValueError if one precedes a merged load."""
        merged = self._loads(_LOAD)
        pending = sorted(set(loads) - set(merged))
        if pending and merged and pending[0] < merged[-1]:
            raise ValueError(
                f"Load {pending[0]} is too late: {merged[-1]} is already merged."
            )
        return pending

    def withdrawn(self) -> list[int]:
        """Return the withdrawn load numbers. These loads are never merged again."""
        return self._loads(_WITHDRAWAL)

    def withdraw(self, load_no: int, raw: DataFrame, deliveries: DataFrame) -> None:
        """Roll back a load. This is a no-op if it was never merged or is already withdrawn.

        The ledger does not store rows dropped by deduplication, so the load's orders are recomputed
        from the initial rows and the other active loads. A Bloom filter on their ids avoids
        shuffling unrelated rows. False positives are dropped, so only the load's orders are written.
        """
        active_loads = set(self._loads(_LOAD)) - set(self.withdrawn())
        if load_no not in active_loads:
            return
        retracted = materialize(self.orders().filter(col("load_no") == load_no))
        other_deliveries = deliveries.filter(
            col("load_no").isin(active_loads - {load_no})
        ).select(*_ORDER_SCHEMA)
        remaining = raw.select(*SALES).unionByName(
            other_deliveries, allowMissingColumns=True
        )
        table = self._base().table
        id_hash = xxhash64("order_id")
        candidates, _ = sieve(remaining, id_hash, retracted.select(id_hash))
        sort_keys = [*precedence_sort_keys(), "load_no"]
        replacements = first_per_group(
            candidates, ["order_id"], sort_keys, choose_task_count(remaining)
        )
        entries = retracted.withColumn("sign", lit(-1)).union(
            replacements.withColumn("sign", lit(1))
        )
        changes = (
            entries.repartition(table.buckets, "order_id")
            .withColumn(
                "withdrawn", F.min("sign").over(Window.partitionBy("order_id")) < 0
            )
            .filter("withdrawn")
            .drop("withdrawn")
        )
        step = self.journal.next_number()
        self.journal.stage(table, step, changes)
        self.journal.commit(step, label=f"{_WITHDRAWAL}_{load_no}")

    def compact(self, on_switch: Callable[[], None] = lambda: None) -> None:
        """Compact all steps into a new base snapshot of the current rows, rebucketing if needed.

        The snapshot is written to a separate table, and readers use the old entries until it is
        complete. ``on_switch`` can then repoint views. The old entries are deleted if this run
        wrote them; otherwise the next compaction overwrites them. Downstream tables that consume
        the ledger's changes must be up to date first.

        Rebucketing shuffles all entries, so by default it happens only when the bucket count is off
        by a factor of two or more. It runs before the sort, so no task sorts an oversized bucket.
        """
        old_base, steps = self._base(), self.steps()
        if not steps:
            return
        entries = self.entries()
        buckets = self._bucket_count(entries)
        if not self.buckets and buckets / 2 < old_base.table.buckets < buckets * 2:
            buckets = old_base.table.buckets
        orders = _current_orders(entries.repartition(buckets, "order_id"))
        constants = {"sign": lit(1), "step": lit(steps[-1]).cast("bigint")}
        self._move(orders.withColumns(constants), buckets, steps[-1], on_switch)

    def _make_room(self, incoming: DataFrame, on_switch: Callable[[], None]) -> None:
        """Rebucket once the required bucket count doubles, keeping total rewrite cost linear."""
        base = self._base()
        if base is None or self.buckets:
            return
        entries = self.entries()
        buckets = estimate_tasks_by_size(
            entries.select("order_id").union(incoming.select("order_id"))
        )
        if buckets >= base.table.buckets * 2:
            self._move(entries, buckets, base.step, on_switch)

    def _move(
        self,
        entries: DataFrame,
        buckets: int,
        base_step: int,
        on_switch: Callable[[], None],
    ) -> None:
        """Write the entries to the alternate table and switch to it in a single commit."""
        old_base = self._base()
        generation = self._bases.next_number()
        self.warehouse.stage_partitions(self._table(generation, buckets), None, entries)
        self._bases.commit(generation, label=f"{buckets}_{base_step}")
        on_switch()
        self.warehouse.release(old_base.table)

    def _merge_page(self, incoming: DataFrame, loads: Sequence[int]) -> None:
        load_by_step = dict(enumerate(loads, self.journal.next_number()))
        step_col = array_position(lit(loads), col("load_no")) + min(load_by_step) - 1
        with_step = incoming.select(*_ORDER_SCHEMA, step_col.alias("step"))
        table = self._table_for(incoming, min(load_by_step))
        num_tasks = choose_task_count(incoming)
        deduplicated = first_per_group(
            with_step, ["order_id", "step"], precedence_sort_keys(), num_tasks
        )
        existing = self._orders_among(incoming, num_tasks, table.buckets).withColumn(
            "step", lit(-1)
        )
        candidates = deduplicated.unionByName(existing).repartition(
            table.buckets, "order_id"
        )
        events = array(
            struct(lit(1).alias("sign"), col("step")),
            struct(lit(-1).alias("sign"), col("beaten_in").alias("step")),
        )
        entries = compute_validity_periods(candidates).select(
            *_ORDER_SCHEMA, inline(events)
        )
        self.journal.stage_many(
            table, list(load_by_step), entries.filter(col("step") >= min(load_by_step))
        )
        for step, load_no in load_by_step.items():
            self.journal.commit(step, label=f"{_LOAD}_{load_no}")

    def _orders_among(
        self, incoming: DataFrame, num_tasks: int, buckets: int
    ) -> DataFrame:
        """Return the current rows for the incoming order ids.

        Spark uses the bucketing only for a plain equi-join against co-partitioned ids.
        """
        entries = self.entries()
        salted_ids = repartition_with_salt(
            incoming.select("order_id"), ["order_id"], num_tasks
        ).distinct()
        ids = salted_ids.drop(SALT_COLUMN).repartition(buckets, "order_id")
        matched = entries.join(ids, "order_id", "left_semi").unionByName(
            entries.filter(isnull("order_id"))
        )
        return _current_orders(matched.repartition(buckets, "order_id"))

    def _loads(self, operation: str) -> list[int]:
        labels = (label.partition("_") for label in self.journal.labels().values())
        return [int(load_no) for prefix, _, load_no in labels if prefix == operation]

    def _base(self) -> _BaseSnapshot | None:
        if not (labels := self._bases.labels()):
            return None
        generation, label = labels.popitem()
        buckets, step = map(int, label.split("_"))
        return _BaseSnapshot(self._table(generation, buckets), step)

    def _table_for(self, df: DataFrame, step: int) -> Table:
        """Return the target table for a step. The first write sets the initial bucket count."""
        if self._base() is None:
            self._bases.commit(0, label=f"{self._bucket_count(df)}_{step}")
        return self._base().table

    def _table(self, generation: int, buckets: int) -> Table:
        name = f"{self.name}_{generation % 2}"
        return Table(
            "raw", name, _ENTRY_SCHEMA, "step", bucket_by="order_id", buckets=buckets
        )

    def _bucket_count(self, df: DataFrame) -> int:
        return self.buckets or choose_task_count(df)


def _current_orders(entries: DataFrame) -> DataFrame:
    latest = first_per_group(entries, ["order_id"], [desc("step"), desc("sign")])
    return latest.filter(col("sign") > 0).select(*_ORDER_SCHEMA)


def _current_orders_sql(entries_sql: str) -> str:
    recency = "row_number() OVER (PARTITION BY order_id ORDER BY step DESC, sign DESC)"
    return f"""
        SELECT {", ".join(_ORDER_SCHEMA)} FROM (SELECT *, {recency} AS recency FROM {entries_sql})
        WHERE recency = 1 AND sign > 0
    """
