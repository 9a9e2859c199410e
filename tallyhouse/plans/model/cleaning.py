"""Deduplicate raw sales to one row per order id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from tallyhouse.operators.checks import repeated_combinations
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sieving import sieve
from tallyhouse.operators.spreading import choose_task_count
from tallyhouse.schema import SALES
from tallyhouse.sources.datasets import read_raw
from tallyhouse.sources.scratch import materialize

# Keep the earliest row. The other columns are tiebreakers that make reruns deterministic.
PRECEDENCE_COLUMNS = (
    "order_date",
    *(name for name in SALES if name not in ("order_date", "order_id")),
)


def precedence_sort_keys() -> list[Column]:
    """Return sort keys that rank an order's rows by precedence, with nulls last."""
    return [col(name).asc_nulls_last() for name in PRECEDENCE_COLUMNS]


def precedence_key() -> Column:
    """Return the precedence ordering as a struct for ``min``, covering every column but the id."""
    fields = [
        (col(name).isNull().alias(f"lacks_{name}"), col(name))
        for name in PRECEDENCE_COLUMNS
    ]
    return struct(*(field for pair in fields for field in pair))


def clean_orders(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the earliest row per order id, unchanged. All null ids count as one order."""
    return first_per_group(
        raw.select(*SALES), ["order_id"], precedence_sort_keys(), tasks
    )


def deduplicate_stored_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate a stored table, sorting and shuffling only rows whose id may be duplicated.

    The table is counted to size the tasks, then scanned three times (once for ids only).
    Every scan must return the same rows.
    """
    id_hash = xxhash64("order_id")
    tasks = choose_task_count(raw)
    duplicate_hashes = repeated_combinations(raw, ["order_id"], tasks).select(id_hash)
    possible_duplicates, unique_rows = sieve(
        raw.select(*SALES), id_hash, duplicate_hashes
    )
    return unique_rows.union(clean_orders(possible_duplicates, tasks))


def clean_orders_where(raw: DataFrame, condition: Column) -> DataFrame:
    """Return clean orders matching a selective condition, deduplicating only candidate ids."""
    ids = materialize(raw.filter(condition).select("order_id").distinct())
    return clean_orders(null_safe_join(raw, ids, ["order_id"], "left_semi")).filter(
        condition
    )


def compute_validity_periods(versions: DataFrame) -> DataFrame:
    """Return the order versions that were ever current, with the step that superseded each.

    Expects at most one row per order and ``step``. ``beaten_in`` is the earliest step among the
    order's higher-precedence rows, or null if the row is still current. Superseded rows are kept
    only if they arrived before that step.
    """
    window = Window.partitionBy("order_id").orderBy(*precedence_sort_keys(), "step")
    superseded_step = F.min("step").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.withColumn("beaten_in", superseded_step).filter(
        isnull("beaten_in") | (col("step") < col("beaten_in"))
    )


def append_deliveries(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the union of the raw rows and all deliveries."""
    return raw.select(*SALES).unionByName(deliveries.select(*SALES))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from ``data_dir`` and return the deduplicated orders."""
    return clean_orders(read_raw(spark, data_dir))
