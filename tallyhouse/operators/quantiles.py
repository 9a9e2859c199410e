"""Exact percentiles computed from value counts, which scale with cardinality, not row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.operators.ranking import add_running_total


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles per group: rank ``ceil(p * n / 100)`` of n non-null values.

    ``counts`` holds each value's frequency in ``row_count``. ``percentiles`` maps output column
    names to integer percentiles, where 100 is the maximum. Groups with no non-null values get
    nulls. Additional ``aggregates`` over ``counts`` are computed in the same pass.
    """
    weight = when(col(value_column).isNull(), 0).otherwise(col("row_count"))
    cumulative_counts = add_running_total(counts, keys, [value_column], weight)

    def compute_percentile(p: int) -> Column:
        reaches_rank = col("running_total") * 100 >= col("group_total") * p
        return F.min(when(reaches_rank, col(value_column)))

    percentile_exprs = [
        compute_percentile(p).alias(name) for name, p in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*aggregates, *percentile_exprs)


def count_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``row_count`` of each distinct key combination."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def count_rows_where(condition: Column) -> Column:
    """Sum ``row_count`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col("row_count"))), lit(0))
