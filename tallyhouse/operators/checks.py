"""Reusable data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from tallyhouse.operators.spreading import count_per_group


def find_rule_violations(rows: DataFrame, rule: Column) -> DataFrame:
    """Return the rows where ``rule`` is false. Rows where it evaluates to null pass."""
    return rows.filter(~rule)


def emptiness(rows: DataFrame) -> DataFrame:
    """Return a single row with a ``row_count`` of 0 if the input is empty."""
    return rows.agg(count("*").alias("row_count")).filter(col("row_count") == 0)


def repeated_combinations(
    rows: DataFrame, columns: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Return duplicate combinations of ``columns``, with ``n_records``. Nulls compare equal.

    Setting ``tasks`` salts the aggregation evenly across that many tasks, adding a second shuffle.
    """
    return _count_occurrences(rows, columns, tasks).filter(col("n_records") > 1)


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their counts in ``n_records``."""
    return repeated_combinations(rows.filter(col(column).isNotNull()), [column])


def unaccepted_values(rows: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return non-null values that are not in ``accepted``, with their counts in ``n_records``."""
    return _count_occurrences(rows.filter(~col(column).isin(*accepted)), [column])


def find_primary_key_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return null or duplicate primary key values, with their counts in ``n_records``."""
    return _count_occurrences(rows, [column]).filter(
        col(column).isNull() | (col("n_records") > 1)
    )


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in ``parent``."""
    parent_keys = parent.select(col(parent_key).alias("_parent_key"))
    non_null_df = child.filter(col(column).isNotNull())
    return non_null_df.join(parent_keys, col(column) == col("_parent_key"), "left_anti")


def symmetric_difference(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows found in only one of two tables, with its name in ``side``.

    A single aggregation over the union replaces a set difference in each direction.
    """
    first, second = tables
    tagged = [
        df.withColumn("_first", lit(name == first)) for name, df in tables.items()
    ]
    columns = tables[first].columns
    membership = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*columns)
        .agg(
            bool_or("_first").alias("_in_first"),
            bool_and("_first").alias("_only_first"),
        )
    )
    side = when(col("_in_first"), first).otherwise(second)
    return membership.filter(col("_in_first") == col("_only_first")).select(
        side.alias("side"), *columns
    )


def _count_occurrences(
    rows: DataFrame, columns: Sequence[str], tasks: int | None = None
) -> DataFrame:
    if tasks:
        return count_per_group(rows, columns, tasks).withColumnRenamed(
            "count", "n_records"
        )
    return rows.groupBy(*columns).agg(count("*").alias("n_records"))
