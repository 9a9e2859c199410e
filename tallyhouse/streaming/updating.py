"""Streaming upserts with periodic compaction."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.sources.journal import CommitLog, steps_sql
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, View, Warehouse
from tallyhouse.streaming.job import StreamJob

# Commit label for a batch whose partitions hold a full snapshot of the current rows.
_FULL_SNAPSHOT = "whole"


def latest_by_key_view(table: Table, key: str) -> View:
    """Build a view that selects each key's rows from the latest batch containing that key."""
    columns = ", ".join(name for name in table.layout if name != "batch_no")
    rank_expr = f"rank() OVER (PARTITION BY {key} ORDER BY batch_no DESC) AS recency"
    query = f"SELECT {columns} FROM (SELECT *, {rank_expr} FROM {{{table.name}}}) WHERE recency = 1"
    return View(table.layer, table.name, query, (table,))


class UpsertJob(StreamJob):
    """An upsert stream whose read cost and storage scale with its current rows, not its history.

    Every ``compact_every``-th batch replaces its updates with a full snapshot in the same commit,
    and readers then skip earlier batches. Those are retained for one more compaction interval so
    that running queries can finish, and are then deleted if this run wrote them.
    """

    # Each view resolves the current rows of one batch-partitioned table. The first is the result.
    views: tuple[View, ...]

    def __init__(self, warehouse: Warehouse, compact_every: int = 64):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1.")
        super().__init__(warehouse)
        self.journal = CommitLog(
            warehouse,
            self.name,
            dict.fromkeys(self.views, _batches_since_last_snapshot),
        )
        self._compact_every = compact_every

    def result(self) -> DataFrame:
        return self.journal.read(self.views[0])

    def read_with_staged(self, view: View, batch_no: int) -> DataFrame:
        """Read a view of the job's tables as if the staged batch were already committed."""
        steps = [*_batches_since_last_snapshot(self.journal.labels()), batch_no]
        sources = {
            table.name: steps_sql(self.warehouse, table, steps)
            for table in view.sources
        }
        return self.warehouse.spark.sql(view.query.format_map(sources))

    def store_and_commit(self, batch_df: DataFrame, batch_no: int) -> None:
        tables = {view: view.sources[0] for view in self.views}
        for table in tables.values():
            self.warehouse.partition_folder(table, batch_no).create()
        if batch_no == 0 or batch_no % self._compact_every:
            super().store_and_commit(batch_df, batch_no)
            return
        self.store(batch_df, batch_no)
        for view, table in tables.items():
            self.journal.stage(
                table, batch_no, materialize(self.read_with_staged(view, batch_no))
            )
        retention_cutoff = _batches_since_last_snapshot(self.journal.labels())[0]
        self.journal.commit(batch_no, label=_FULL_SNAPSHOT)
        for table in tables.values():
            self.warehouse.release_partitions_before(table, retention_cutoff)


def _batches_since_last_snapshot(labels: Mapping[int, str]) -> list[int]:
    last_snapshot = max(
        (batch_no for batch_no, label in labels.items() if label == _FULL_SNAPSHOT),
        default=0,
    )
    return [batch_no for batch_no in labels if batch_no >= last_snapshot]
