"""Null-safe joins."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_buckets: int | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named keys.

    As with a join on a list of column names, each join key appears once in the result.

    Pass ``num_buckets`` if ``left`` is bucketed by the keys, to join without shuffling it. Bucketed
    joins require plain equality, so rows with a null key are joined separately.
    """
    if num_buckets:
        has_null_key = reduce(or_, map(isnull, keys))
        right_non_null = (
            right.filter(~has_null_key).repartition(num_buckets, *keys).hint("merge")
        )
        # Nulls compare equal inside a struct.
        left_nulls, right_nulls = (
            df.filter(has_null_key)
            .withColumn("_key", struct(*keys))
            .repartition(num_buckets, "_key")
            for df in (left, right)
        )
        joined_nulls = left_nulls.join(right_nulls.drop(*keys), "_key", how).drop(
            "_key"
        )
        return joined_nulls.unionByName(
            left.filter(~has_null_key).join(right_non_null, list(keys), how)
        )
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
