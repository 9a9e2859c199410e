"""Split a DataFrame into chunks for sequential processing."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

# Number of load ids to fetch and process at a time.
PAGE_SIZE = 1000


def split_by_range(df: DataFrame, column: str, max_chunks: int) -> list[DataFrame]:
    """Split ``df`` into at most ``max_chunks`` DataFrames, or return an empty list if it is empty.

    ``column`` must be numeric and non-null. Chunks cover ascending ranges with roughly equal
    numbers of distinct values, and each range predicate is pushed down to the scan.
    """
    quantiles = [(i + 1) / max_chunks for i in range(max_chunks)]
    values = df.select(column).distinct()
    max_value, split_points = values.agg(
        F.max(column), percentile_approx(column, quantiles)
    ).first()
    if max_value is None:
        return []
    value = col(column)
    bounds = sorted({*split_points[:-1], max_value})
    remaining_chunks = [
        df.filter((value > lower) & (value <= upper))
        for lower, upper in pairwise(bounds)
    ]
    return [df.filter(value <= bounds[0]), *remaining_chunks]


def iter_distinct_values(
    df: DataFrame, column: str, page_size: int = PAGE_SIZE
) -> Iterator[int]:
    """Yield distinct non-null load or batch ids in ascending order, using keyset pagination."""
    values = remaining = df.select(column).dropna().distinct()
    while True:
        page = [value for (value,) in remaining.orderBy(column).take(page_size)]
        yield from page
        if len(page) < page_size:
            return
        remaining = values.filter(col(column) > page[-1])
