"""Fuzzy joins on edit distance, using blocking to avoid comparing every pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    substring,
)

_BLOCKING_KEYS = ["_length", "_piece_no", "_piece"]


def edit_distance_join(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs whose strings are within ``max_distance``, with ``edit_distance``.

    If a string is split into ``max_distance + 1`` segments, ``max_distance`` edits leave at least
    one intact and near its original position. An equi-join of right-side segments with left-side
    substrings therefore finds every match, and the distance is computed for those candidates only
    (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    deltas = sequence(lit(-max_distance), lit(max_distance))

    def explode_segments(
        df: DataFrame, column: str, length: Column, shift: Column
    ) -> DataFrame:
        index = col("_piece_no")
        start, end = (
            floor(length * n / num_segments).cast("int") for n in (index, index + 1)
        )
        exploded = df.withColumn(
            "_piece_no", explode(sequence(lit(0), lit(num_segments - 1)))
        )
        segment = substring(column, greatest(start + shift, lit(0)) + 1, end - start)
        return exploded.withColumns({"_length": length, "_piece": segment})

    segments = explode_segments(right, right_column, F.length(right_column), lit(0))
    variants = left.withColumn("_growth", explode(deltas)).withColumn(
        "_shift", explode(deltas)
    )
    probes = explode_segments(
        variants, left_column, F.length(left_column) + col("_growth"), col("_shift")
    )
    distance = levenshtein(left_column, right_column, max_distance).alias(
        "edit_distance"
    )
    pairs = probes.join(segments, _BLOCKING_KEYS).select(
        *left.columns, *right.columns, distance
    )
    return pairs.filter(col("edit_distance") >= 0).distinct()
