"""Cluster countries into market segments by product mix.

Implements k-means on sparse rows: centroids are stored as one row per item, and distances are
computed by joining on item. Nothing that grows with the number of items is broadcast or collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    get,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.operators.quantiles import count_rows
from tallyhouse.sources.scratch import materialize

# Floating-point tolerance for comparing squared distances.
_EPSILON = 1e-14


def cluster_countries(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each country's k-means segment and its distance from that segment's centroid.

    Each country is a vector of order shares per item, weighted by its order count. All countries
    start in one segment, and an empty segment is seeded with the country that has the largest
    weighted error. Every iteration lowers the total error, so the loop terminates, and only once
    every country is assigned to its nearest centroid.
    """
    country_items = orders.select("country", "item_type").dropna()
    counts = materialize(count_rows(country_items, "country", "item_type"))
    countries = counts.groupBy("country").agg(F.sum("row_count").alias("order_count"))
    assignments = materialize(countries.withColumn("segment", lit(0)))
    while True:
        sizes = dict(assignments.groupBy("segment").sum("order_count").collect())
        distances = materialize(
            _with_squared_distances(counts, assignments, sizes, num_segments)
        )
        current_sq_dist = get("squares", col("segment"))
        min_sq_dist = array_min("squares")
        is_reassigned = _nearest_segment() != col("segment")
        error = when(
            min_sq_dist > _EPSILON, struct(min_sq_dist * col("order_count"), "country")
        )
        num_reassigned, seed_country = distances.agg(
            count_if(is_reassigned), F.max(error)["country"]
        ).first()
        empty_segments = (
            sorted(set(range(num_segments)) - set(sizes))
            if seed_country is not None
            else []
        )
        if not num_reassigned and not empty_segments:
            distance = when(
                current_sq_dist > _EPSILON, sqrt(current_sq_dist)
            ).otherwise(0.0)
            return distances.select(*assignments.columns, distance.alias("distance"))
        segment = _nearest_segment()
        if empty_segments:
            segment = when(col("country") == seed_country, empty_segments[0]).otherwise(
                segment
            )
        assignments = distances.select(
            "country", "order_count", segment.cast("int").alias("segment")
        )


def _nearest_segment() -> Column:
    """Return the nearest segment. Ties go to the lowest index so no two share a centroid."""
    threshold = array_min("squares") + _EPSILON
    return (
        array_position(transform("squares", lambda sq_dist: sq_dist <= threshold), True)
        - 1
    )


def _with_squared_distances(
    counts: DataFrame, assignments: DataFrame, sizes: dict[int, int], num_segments: int
) -> DataFrame:
    """Add ``squares``, the squared distance to each centroid (null for an empty segment).

    Each is the centroid's squared norm plus a correction for every item the country ordered.
    """
    country_items = counts.join(assignments, "country")
    item_orders = col("row_count")
    centroid_shares = [
        F.sum(when(col("segment") == i, item_orders).otherwise(0)) / lit(sizes.get(i))
        for i in range(num_segments)
    ]
    centroids = materialize(
        country_items.groupBy("item_type").agg(array(*centroid_shares).alias("centres"))
    )
    coords = [col("centres")[i] for i in range(num_segments)]
    squared_norms = centroids.agg(
        array(*(F.sum(coord * coord) for coord in coords))
    ).scalar()
    share = item_orders / col("order_count")
    corrections = array(*(F.sum(share * (share - 2 * coord)) for coord in coords))
    return (
        country_items.join(centroids, "item_type")
        .groupBy(*assignments.columns)
        .agg(corrections.alias("corrections"))
        .select(*assignments.columns, "corrections", squared_norms.alias("lengths"))
        .withColumn("squares", zip_with("lengths", "corrections", lambda a, b: a + b))
        .drop("lengths", "corrections")
    )
