"""Column profiling: value counts, summary statistics and frequent values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.quantiles import count_rows, count_rows_where
from tallyhouse.session import create_literal_df

# Maps each data type to the ``value_counts`` output column that holds its values.
VALUE_COLUMNS_BY_TYPE = {
    "string": "text",
    "bigint": "integer",
    "double": "number",
    "date": "day",
}
# A sketch's count error is below 4 * rows / counters. This many counters per potentially frequent
# value keeps the error below half the frequency threshold.
_COUNTERS_PER_CANDIDATE = 8
_SKETCHES_PER_MERGE = 1024


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` for each value of each column, including null, in one scan and shuffle.

    Each output row has the source ``column_name`` and the uncast value in the column for its type.
    """
    dtypes = dict(df.dtypes)

    def build_value_struct(name: str) -> Column:
        nulls = {
            column: lit(None).cast(dtype)
            for dtype, column in VALUE_COLUMNS_BY_TYPE.items()
        }
        fields = {
            "column_name": lit(name),
            **nulls,
            VALUE_COLUMNS_BY_TYPE[dtypes[name]]: col(name),
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    values = df.select(*by, inline(array(*map(build_value_struct, columns))))
    return count_rows(values, *values.columns)


def has_value() -> Column:
    """Return whether a ``value_counts`` row represents a non-null value."""
    return greatest(
        *(col(column).isNotNull() for column in VALUE_COLUMNS_BY_TYPE.values())
    )


def numeric_value() -> Column:
    """Return the value of a ``value_counts`` row as a double, or null if it is not numeric."""
    return coalesce(col("integer").cast("double"), "number")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact null count, distinct count, top value count and min/max."""
    # Add a zero count per column so that an empty table still yields one row per column.
    schema = {"column_name": "string", "row_count": "bigint"}
    zero_counts = create_literal_df(
        df.sparkSession, [(name, 0) for name in df.columns], schema
    )
    counts = value_counts(df, df.columns).unionByName(
        zero_counts, allowMissingColumns=True
    )
    return counts.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        count_rows_where(~has_value()).alias("null_count"),
        count_if(has_value()).alias("distinct_count"),
        F.max(when(has_value(), col("row_count")).otherwise(0)).alias("top_count"),
        F.min(numeric_value()).alias("min_number"),
        F.max(numeric_value()).alias("max_number"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        F.max(length("text")).alias("max_length"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the non-null values found in at least ``share`` of all rows, as strings with counts.

    Fixed-size frequent-items sketches, merged in two stages, generate candidates with no false
    negatives. A second scan counts only those candidates. Unlike grouping by the columns, neither
    step shuffles the rare values.
    """
    max_items = math.ceil(1 / share)
    sketch_size = max_items * _COUNTERS_PER_CANDIDATE
    partition_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("_team")
    sketch_exprs = [
        expr(f"approx_top_k_accumulate(`{n}`, {sketch_size})").alias(n) for n in columns
    ]
    merge_exprs = [
        expr(f"approx_top_k_combine(`{n}`, {sketch_size})").alias(n) for n in columns
    ]
    top_k_exprs = [
        f"approx_top_k_estimate(`{name}`, {2 * max_items}).item" for name in columns
    ]
    partial_sketches = (
        df.select(partition_group, *columns).groupBy("_team").agg(*sketch_exprs)
    )
    # Merging zero sketches fails, so group by a constant: empty input then produces no groups.
    merged = partial_sketches.groupBy(lit(True)).agg(*merge_exprs)
    top_items = merged.selectExpr(*top_k_exprs).first() or [[] for _ in columns]
    candidates = [
        when(col(name).isin(items), col(name).cast("string")).alias(name)
        for name, items in zip(columns, top_items, strict=True)
    ]
    values = df.select(*candidates).unpivot(
        [], list(columns), "column_name", "key_value"
    )
    counts = count_rows(values.dropna(), "column_name", "key_value")
    counts_with_total = counts.withColumn("table_rows", df.agg(count("*")).scalar())
    return counts_with_total.filter(col("row_count") >= col("table_rows") * share)
