"""Registry of built-in queries and auxiliary tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.analysis import queries as analysis
from tallyhouse.plans.dashboard import queries as dashboard
from tallyhouse.plans.incremental import append, feed, gate, maintenance
from tallyhouse.plans.incremental import queries as incremental
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.ingest import loading, staging
from tallyhouse.plans.ingest import queries as ingest
from tallyhouse.plans.learning import queries as learning
from tallyhouse.plans.model import queries as model
from tallyhouse.plans.quality import enforcing, report, snapshot
from tallyhouse.plans.quality import queries as quality
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in a ``queries`` module is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        model,
        quality,
        incremental,
        dashboard,
        analysis,
        learning,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def register_auxiliary_tables(warehouse: Warehouse) -> None:
    """Register the auxiliary tables written by CLI commands so they can be queried in SQL."""
    warehouse.attach(
        [
            staging.QUARANTINED_ARCHIVES,
            report.CHECK_RESULTS,
            report.CHECK_VIOLATIONS,
            snapshot.SNAPSHOT,
            *enforcing.STRICT_TABLES.values(),
            enforcing.REJECTED_ORDERS,
        ]
    )
    marts = (maintenance.DAILY_REVENUE, maintenance.CHANNEL_TOTALS)
    for journal in (
        loading.RawLoader(warehouse).journal,
        gate.LoadGate(warehouse).journal,
        feed.get_feed_journal(warehouse),
        append.get_append_journal(warehouse),
        *(
            maintenance.MaintainedMart(OrderLedger(warehouse), mart).journal
            for mart in marts
        ),
    ):
        journal.publish()
