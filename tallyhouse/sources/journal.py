"""A commit log that uses marker files to make writes to partitioned tables atomic."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.sources.warehouse import Table, View, Warehouse

# Selects the steps that a view exposes, given the labels of all committed steps.
StepSelector = Callable[[Mapping[int, str]], Sequence[int]]


def all_steps(labels: Mapping[int, str]) -> list[int]:
    """Select every step, for append-only tables."""
    return list(labels)


def last_step(labels: Mapping[int, str]) -> list[int]:
    """Select the latest step, for tables where each step writes a full snapshot."""
    return list(labels)[-1:]


class CommitLog:
    """A durable log of which numbered steps of a job (loads, batches) are committed.

    A step first stages its rows in the partition for its number, in one or more tables, and then
    commits by creating a single marker file. Readers see only committed partitions, so an
    interruption at any point leaves the previous state readable, and restaging the step overwrites
    any partial output. SQL queries read the tables through ``views``, which each commit refreshes.
    Only one writer at a time is supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        views: Mapping[View, StepSelector] | None = None,
    ):
        self.warehouse = warehouse
        self._markers = warehouse.folder("_commits", name)
        self._views = views or {}

    def labels(self) -> dict[int, str]:
        """Return the label of each committed step, keyed by step number in ascending order."""
        markers = (name.partition("_") for name in self._markers.names())
        return dict(sorted((int(step), label) for step, _, label in markers))

    def committed(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return list(self.labels())

    def next_number(self) -> int:
        """Return the step number after the highest committed one."""
        return max(self.committed(), default=0) + 1

    def pending(self, steps: Iterable[int]) -> list[int]:
        """Return the uncommitted step numbers in ``steps``, in ascending order."""
        return sorted(set(steps) - set(self.committed()))

    def read(self, relation: Table | View) -> DataFrame:
        """Read all committed rows of a table, or the rows exposed by a view."""
        view = View.of(relation) if isinstance(relation, Table) else relation
        return self.warehouse.spark.sql(view.query.format_map(self._sources(view)))

    def read_latest(self, table: Table) -> DataFrame:
        """Read the latest committed step, for tables where each step writes a full snapshot."""
        is_latest = col(table.partition_by).isin(last_step(self.labels()))
        return self.warehouse.read(table).filter(is_latest).drop(table.partition_by)

    def stage(self, table: Table, step: int, df: DataFrame) -> None:
        """Write the rows of one step. They are not visible to readers until it is committed."""
        self.stage_many(table, [step], df.withColumn(table.partition_by, lit(step)))

    def stage_many(self, table: Table, steps: Sequence[int], df: DataFrame) -> None:
        """Stage multiple steps in one pass. The partition column holds each row's step number."""
        if len(self.pending(steps)) < len(steps):
            raise ValueError(
                f"Steps {list(steps)} of {table.name} include a committed one."
            )
        partition_col = table.partition_by
        df = df.withColumn(
            partition_col, col(partition_col).cast(table.layout[partition_col])
        )
        self.warehouse.stage_partitions(table, steps, df)

    def commit(self, *steps: int, label: str = "") -> None:
        """Commit staged steps one at a time in ascending order, making them visible to readers."""
        for step in sorted(steps):
            self._markers.mark(f"{step}_{label}" if label else str(step))
        self.publish()

    def write(self, table: Table, step: int, df: DataFrame) -> None:
        """Stage and commit a step that writes to a single table."""
        self.stage(table, step, df)
        self.commit(step)

    def publish(self) -> None:
        """Point the views at the steps committed so far, if there are any."""
        if self._views and self.committed():
            for view in self._views:
                self.warehouse.publish(view, self._sources(view))

    def _sources(self, view: View) -> dict[str, str]:
        steps = self._views.get(view, all_steps)(self.labels())
        return {
            table.name: steps_sql(self.warehouse, table, steps)
            for table in view.sources
        }


def steps_sql(warehouse: Warehouse, table: Table, steps: Sequence[int]) -> str:
    """Build a subquery for the partitions of ascending ``steps``, with one predicate per range."""
    consecutive_groups = groupby(enumerate(steps), lambda pair: pair[1] - pair[0])
    spans = ([step for _, step in group] for _, group in consecutive_groups)
    predicate = " OR ".join(
        f"{table.partition_by} BETWEEN {span[0]} AND {span[-1]}" for span in spans
    )
    return (
        f"(SELECT * FROM {warehouse.storage_name(table)} WHERE {predicate or 'false'})"
    )
