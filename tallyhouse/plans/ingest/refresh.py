"""End-to-end pipeline: stage, load, build and validate."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.money import sum_money
from tallyhouse.plans.incremental.delivering import LiveLayers
from tallyhouse.plans.ingest.loading import RawLoader
from tallyhouse.plans.ingest.parsing import STANDARD_DIALECT, Dialect
from tallyhouse.plans.ingest.staging import (
    deduplicate_downloads,
    landed_lines,
    read_landed_parts,
    stage,
)
from tallyhouse.plans.model.layers import Layers
from tallyhouse.plans.quality.report import (
    CHECK_RESULTS,
    check_layers,
    raise_on_failed_checks,
)
from tallyhouse.sources.warehouse import Warehouse


def get_stored_layers(warehouse: Warehouse) -> LiveLayers:
    """Return the layers backed by the warehouse's currently stored raw table and deliveries."""
    return LiveLayers(warehouse, RawLoader(warehouse).sales())


def load_new_landed_files(loader: RawLoader, num_batches: int = 1) -> None:
    """Load each landed file with a new name or new content exactly once."""
    parts = deduplicate_downloads(read_landed_parts(loader.warehouse))
    loader.load_new_files(parts, num_batches, partial(landed_lines, loader.warehouse))


def load_and_build(
    warehouse: Warehouse, lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> Layers:
    """Append the lines to the raw table, then rebuild the downstream layers after the commit."""
    RawLoader(warehouse, dialect).load(lines)
    return get_stored_layers(warehouse).build()


def full_refresh(
    source: str, warehouse: Warehouse, dialect: Dialect = STANDARD_DIALECT
) -> None:
    """Stage and load the archives and CSV files at ``source``, then build and validate the marts.

    Each step runs only if the previous one succeeded. If a check fails, ``ChecksFailed``
    is raised at the end; the tables and the report in ``audit.check_results`` are retained.
    """
    stage(warehouse, source)
    raise_on_failed_checks(
        check_layers(load_and_build(warehouse, landed_lines(warehouse), dialect))
    )


def summarize_run(warehouse: Warehouse) -> DataFrame:
    """Return row counts, check counts and run status per relation. Checks must have run first."""
    checks = warehouse.read(CHECK_RESULTS).groupBy("relation", "run_ok")
    check_counts = checks.agg(
        count("*").alias("checks"),
        count_if(col("status") == "fail").alias("failed_checks"),
    )
    summary = get_stored_layers(warehouse).row_counts().join(check_counts, "relation")
    return summary.select("relation", "row_count", "checks", "failed_checks", "run_ok")


def compute_control_totals(layers: Layers) -> DataFrame:
    """Return a single row of control totals for reconciling two builds."""
    tables = {
        "raw_rows": "raw_sales_data",
        "order_rows": "orders",
        "product_rows": "product",
    }
    counts = [
        layers[table].agg(count("*")).scalar().alias(name)
        for name, table in tables.items()
    ]
    amounts = [
        sum_money(name).alias(name) for name in ("total_revenue", "total_profit")
    ]
    return layers["revenue_by_date"].agg(*amounts).select(*counts, "*")
