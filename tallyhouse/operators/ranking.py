"""Top-N, row numbers and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.spreading import SALT_COLUMN, repartition_with_salt
from tallyhouse.sources.scratch import materialize

SortKeys = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit map-side before the shuffle, so even the largest group shuffles at most
    ``n`` rows per task. Null keys are grouped like any other value.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, tasks: int | None = None
) -> DataFrame:
    """Return the first row of each group.

    Setting ``tasks`` salts the sort evenly across that many tasks, regardless of input partition
    sizes. This costs a second shuffle to select each group's first row from the per-salt results.
    """
    if tasks:
        candidates = first_per_group(
            repartition_with_salt(rows, keys, tasks), [*keys, SALT_COLUMN], order
        )
        rows = candidates.drop(SALT_COLUMN).repartition(tasks, *keys)
    return top_n_per_group(rows, keys, order, 1).drop("rank_no")


def top_n(rows: DataFrame, order: SortKeys, n: int) -> DataFrame:
    """Return the first ``n`` rows, with a 1-based ``rank_no`` as the first column."""
    rank = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(rank.alias("rank_no"), "*")


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    weight: Column,
    slice_no: Column | None = None,
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of a non-null ``weight``.

    Rows are split into ordered slices so that a large group spans many tasks. Each slice computes
    its own cumulative sum, offset by the total of the group's preceding slices. Slices default to
    the range partitions of a sort; a custom ``slice_no`` must be non-decreasing in sort order.
    """
    weighted = rows.withColumn("_weight", weight)
    if slice_no is not None:
        sliced = weighted.withColumn("_slice", slice_no)
    else:
        sorted_df = weighted.orderBy(*keys, *order)
        sliced = materialize(sorted_df.withColumn("_slice", spark_partition_id()))
    offset_df = _with_offsets(sliced, keys)
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum("_weight").over(window)
    return offset_df.select(
        *rows.columns, running_total.alias("running_total"), "group_total"
    )


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    name: str,
    slice_no: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``keys`` is empty."""
    numbered = add_running_total(rows, keys, order, lit(1), slice_no)
    return numbered.select(*rows.columns, col("running_total").alias(name))


def _with_offsets(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the starting offset of each (group, slice) pair, windowing over one row per pair.

    Using a single struct as the join key makes the join null-safe and lets the subsequent window
    reuse the join's partitioning.
    """
    keyed_df = sliced.withColumn("_part", struct(*keys, "_slice"))
    weight_sum = F.sum("_weight")
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = sliced.groupBy(*keys, "_slice").agg(weight_sum.alias("_weight"))
    offsets = slice_totals.select(
        struct(*keys, "_slice").alias("_part"),
        coalesce(weight_sum.over(preceding_window), lit(0)).alias("_offset"),
        weight_sum.over(group_window).alias("group_total"),
    )
    return keyed_df.join(offsets, "_part")
