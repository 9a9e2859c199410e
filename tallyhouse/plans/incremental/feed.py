"""Change data feed of the orders each load inserted or updated, for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.plans.incremental.ledger import OrderLedger, step_partitioned_table
from tallyhouse.schema import SALES
from tallyhouse.sources.journal import CommitLog, all_steps
from tallyhouse.sources.warehouse import View, Warehouse

# Maps feed field names to the sales columns whose old and new values are captured.
_TRACKED_COLUMNS = {
    "order_date": "order_date",
    "country": "country",
    "units": "units_sold",
}
_IMAGE_SIGNS = {"old": -1, "new": 1}
_CHANGE_SCHEMA = {
    "load_no": "int",
    "order_id": "bigint",
    "change_kind": "string",
    **{
        f"{prefix}_{name}": SALES[column]
        for name, column in _TRACKED_COLUMNS.items()
        for prefix in _IMAGE_SIGNS
    },
}
ORDER_CHANGES = step_partitioned_table("normalized", "order_changes", _CHANGE_SCHEMA)


def get_feed_journal(warehouse: Warehouse) -> CommitLog:
    """Return the commit log that tracks which ledger steps have been published to the feed."""
    return CommitLog(warehouse, ORDER_CHANGES.name, {View.of(ORDER_CHANGES): all_steps})


def publish_changes(ledger: OrderLedger) -> DataFrame:
    """Append unpublished ledger steps to the feed, one partition per step, and return the feed.

    A rollback appears as additional updates and deletes under the rolled-back load's number.
    """
    commit_log = get_feed_journal(ledger.warehouse)
    ledger_steps = ledger.steps()
    if steps := commit_log.pending(set(ledger.journal.committed()) - {0}):
        if ledger.is_compacted() and steps[0] <= ledger_steps[0]:
            raise ValueError(
                f"The ledger was compacted before step {steps[0]} reached the feed."
            )
        changes = _build_change_records(
            ledger.entries().filter(col("step").between(steps[0], steps[-1]))
        )
        with_load_no = changes.withColumn("load_no", ledger.load_of(steps))
        commit_log.stage_many(ORDER_CHANGES, steps, with_load_no)
        commit_log.commit(*steps)
    return commit_log.read(ORDER_CHANGES).select(*_CHANGE_SCHEMA)


def _build_change_records(entries: DataFrame) -> DataFrame:
    change_kind = (
        when(F.min("sign") > 0, "insert")
        .when(F.max("sign") > 0, "update")
        .otherwise("delete")
    )
    image_cols = [
        F.max(when(col("sign") == sign, col(column))).alias(f"{prefix}_{name}")
        for name, column in _TRACKED_COLUMNS.items()
        for prefix, sign in _IMAGE_SIGNS.items()
    ]
    # Group by step first so the partitioned write can reuse this aggregation's sort order.
    return entries.groupBy("step", "order_id").agg(
        change_kind.alias("change_kind"), *image_cols
    )
