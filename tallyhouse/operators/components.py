"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    when,
)

from tallyhouse.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    ``edge_list`` has two columns of non-null node ids. No adjacency lists are built: each step
    aggregates or joins materialized DataFrames, so Spark can split a high-degree node's edges.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    while True:
        edges = materialize(edges.filter(col("high") != col("low")).distinct())
        large_star_edges = materialize(_large_star(edges))
        parents = materialize(
            large_star_edges.groupBy("high").agg(
                F.min("low").alias("parent"),
                ((count("*") > 1) | bool_or("moved")).alias("unsettled"),
            )
        )
        if parents.filter("unsettled").isEmpty():
            leaves = edges.toDF("node", "component")
            return leaves.union(edges.select("low", "low").distinct())
        edges = _small_star(large_star_edges, parents)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its minimum neighbour, if that is smaller."""
    parents = materialize(edges.groupBy("high").agg(F.min("low")).toDF("low", "parent"))
    return edges.join(parents, "low", "left").select(
        "high",
        coalesce("parent", "low").alias("low"),
        isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return edges.join(parents, "high").select(
        node.alias("high"), col("parent").alias("low")
    )
