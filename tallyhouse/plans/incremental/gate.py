"""Data quality validation of each load before any of its rows are visible to readers."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.operators.quantiles import count_rows
from tallyhouse.operators.splitting import PAGE_SIZE, iter_distinct_values
from tallyhouse.plans.quality.audits import violates_source_rules
from tallyhouse.schema import SALES
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.journal import CommitLog, all_steps
from tallyhouse.sources.warehouse import Table, View, Warehouse

_LOAD_SCHEMA = {**SALES, "loaded_at": "timestamp", "load_no": "int"}
PUBLISHED_ROWS = Table("raw", "published_rows", _LOAD_SCHEMA, partition_by="load_no")
QUARANTINED_ROWS = Table(
    "raw", "quarantined_rows", _LOAD_SCHEMA, partition_by="load_no"
)
HELD_ROWS = Table("raw", "held_rows", _LOAD_SCHEMA, partition_by="load_no")
LOAD_VERDICTS = Table(
    "audit",
    "load_verdicts",
    {
        "row_count": "bigint",
        "bad_rows": "bigint",
        "decision": "string",
        "load_no": "int",
    },
    partition_by="load_no",
)


class LoadGate:
    """Publishes valid rows, quarantines invalid ones, and holds loads over the error threshold.

    With ``checking=False``, every row is treated as valid and published.
    """

    def __init__(
        self, warehouse: Warehouse, max_bad_percent: int = 10, checking: bool = True
    ):
        self.warehouse = warehouse
        self.max_bad_percent = max_bad_percent
        self._bad = violates_source_rules() if checking else lit(False)
        views = {
            View.of(table): all_steps
            for table in (PUBLISHED_ROWS, QUARANTINED_ROWS, HELD_ROWS, LOAD_VERDICTS)
        }
        self.journal = CommitLog(warehouse, "load_gate", views)

    def read(self, table: Table = PUBLISHED_ROWS) -> DataFrame:
        """Read the committed rows of the published, quarantined or held table."""
        return self.journal.read(table)

    def pending(self, deliveries: DataFrame) -> list[int]:
        """Return the incoming load numbers that have not been validated yet."""
        return self.journal.pending(iter_distinct_values(deliveries, "load_no"))

    def published_loads(self) -> list[int]:
        """Return the committed load numbers that passed validation."""
        return _get_loads_by_decision("published", self.read(LOAD_VERDICTS))

    def admit(self, deliveries: DataFrame) -> None:
        """Validate pending loads and route each row to the published, quarantined or held table."""
        for loads in batched(self.pending(deliveries), PAGE_SIZE):
            self._admit_page(deliveries, list(loads))

    def summary(self) -> DataFrame:
        """Return each load's validation result with published, quarantined and held row counts."""
        summary = self.read(LOAD_VERDICTS)
        for table in (PUBLISHED_ROWS, QUARANTINED_ROWS, HELD_ROWS):
            row_counts = count_rows(self.read(table), "load_no").toDF(
                "load_no", table.name
            )
            summary = summary.join(row_counts, "load_no", "left")
        return summary.fillna(0)

    def _admit_page(self, deliveries: DataFrame, loads: list[int]) -> None:
        in_batch = col("load_no").isin(loads)
        batch = deliveries.filter(in_batch)
        self.journal.stage_many(LOAD_VERDICTS, loads, self._verdicts(batch))
        held_loads = _get_loads_by_decision(
            "held", self.warehouse.read(LOAD_VERDICTS).filter(in_batch)
        )
        is_held = col("load_no").isin(held_loads)
        routes = {
            PUBLISHED_ROWS: ~is_held & ~self._bad,
            QUARANTINED_ROWS: ~is_held & self._bad,
            HELD_ROWS: is_held,
        }
        run_in_parallel(
            self.warehouse.spark,
            lambda table: self.journal.stage_many(
                table, loads, batch.filter(routes[table])
            ),
            routes,
        )
        self.journal.commit(*loads)

    def _verdicts(self, batch: DataFrame) -> DataFrame:
        row_count = count("*")
        bad_row_count = count_if(self._bad)
        exceeds_threshold = bad_row_count * 100 > row_count * self.max_bad_percent
        return batch.groupBy("load_no").agg(
            row_count.alias("row_count"),
            bad_row_count.alias("bad_rows"),
            when(exceeds_threshold, "held").otherwise("published").alias("decision"),
        )


def _get_loads_by_decision(decision: str, results: DataFrame) -> list[int]:
    return list(
        iter_distinct_values(results.filter(col("decision") == decision), "load_no")
    )
