"""Repartition by row count, so that larger tables get more tasks rather than larger ones.

Spark sizes input splits and shuffle partitions by compressed bytes. A single partition can hold
millions of narrow rows, and sorting or grouping them takes many times that size in memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

# A task may sort its rows several times, using roughly 500 bytes of memory per row.
ROWS_PER_TASK = 500_000

SALT_COLUMN = "_share"


def estimate_tasks_by_size(df: DataFrame) -> int:
    """Return the number of tasks needed for each to process about ``ROWS_PER_TASK`` rows."""
    return math.ceil(df.count() / ROWS_PER_TASK)


def choose_task_count(df: DataFrame) -> int:
    """Choose a task count based on the row count, with at least one task per core."""
    return max(
        estimate_tasks_by_size(df), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_with_salt(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Add a ``SALT_COLUMN`` with up to ``tasks`` values and repartition into that many partitions.

    Grouping by the keys and salt needs no further shuffle. The salt depends only on a row's values
    and input partition, so it is deterministic across task retries.
    """
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), lit(tasks))
    return df.withColumn(SALT_COLUMN, salt).repartition(tasks, *keys, SALT_COLUMN)


def count_per_group(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Compute each group's ``count`` with a two-stage salted aggregation, including null keys."""
    partial_counts = (
        repartition_with_salt(df.select(*keys), keys, tasks)
        .groupBy(*keys, SALT_COLUMN)
        .count()
    )
    return (
        partial_counts.repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def partial_sums(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Pre-aggregate the non-key columns into at most ``tasks`` rows of partial sums per group."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    salted = df.withColumn(SALT_COLUMN, spark_partition_id() % tasks).repartition(
        tasks, *keys, SALT_COLUMN
    )
    return salted.groupBy(*keys, SALT_COLUMN).agg(*sums).drop(SALT_COLUMN)
