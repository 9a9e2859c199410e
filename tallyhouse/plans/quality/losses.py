"""Impact of the model's simplifications: deduplication losses, price fan-out, rekeyed orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from tallyhouse.functions.money import REVENUE, sum_money
from tallyhouse.operators.checks import repeated_combinations
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.quantiles import count_rows
from tallyhouse.operators.sieving import sieve
from tallyhouse.plans.model.cleaning import clean_orders
from tallyhouse.plans.model.pricing import measures, compute_priced_volumes
from tallyhouse.schema import SALES
from tallyhouse.sources.scratch import materialize

_NON_KEY_COLUMNS = [name for name in SALES if name != "order_id"]


def summarize_dropped_duplicates(raw: DataFrame) -> DataFrame:
    """Count exact duplicates and conflicting versions for each duplicated order id.

    ``dropped_revenue`` is the revenue of the conflicting versions removed by deduplication.
    """
    # Most ids are unique, and finding the duplicates only requires scanning the id column.
    duplicate_ids = materialize(
        repeated_combinations(raw, ["order_id"]).select("order_id")
    )
    versions = materialize(
        count_rows(null_safe_join(raw, duplicate_ids, ["order_id"]), *SALES)
    )
    deduplicated = clean_orders(versions).select(
        "order_id", struct(*_NON_KEY_COLUMNS).alias("kept")
    )
    joined = null_safe_join(versions, deduplicated, ["order_id"]).withColumn(
        "dropped", struct(*_NON_KEY_COLUMNS) != col("kept")
    )
    is_same_day = col("order_date").eqNullSafe(col("kept.order_date"))
    return joined.groupBy("order_id", col("kept.order_date").alias("kept_date")).agg(
        F.sum("row_count").alias("raw_rows"),
        F.sum(col("row_count") - 1).alias("copies"),
        count_if(col("dropped") & is_same_day).alias("same_day_versions"),
        count_if(col("dropped") & ~is_same_day).alias("other_day_versions"),
        coalesce(sum_money(f"if(dropped, {REVENUE}, NULL)"), lit(0.0)).alias(
            "dropped_revenue"
        ),
    )


def measure_price_fanout(orders: DataFrame) -> DataFrame:
    """Compare mart revenue with revenue at the prices paid, for each item with multiple prices."""
    multi_price_items = compute_priced_volumes(orders, []).filter(
        col("price_pairs") > 1
    )
    totals = multi_price_items.groupBy("item_type", "price_pairs").agg(
        *measures("order_count"),
        sum_money("quantity * unit_price").alias("own_revenue"),
        *measures("total_revenue"),
    )
    comparison = totals.withColumnRenamed("total_revenue", "mart_revenue")
    return comparison.withColumn("inflation", try_divide("mart_revenue", "own_revenue"))


def find_rekeyed_order_groups(raw: DataFrame) -> DataFrame:
    """Group orders that were resent under new ids, using the minimum id as the group id.

    Two ids are linked when they have rows that match on every other column, and links are
    transitive. Rows with a null date, item or quantity are too incomplete to match and are skipped.
    """
    matchable = raw.dropna(subset=["order_id", "order_date", "item_type", "units_sold"])
    # Aggregation holds each distinct key in memory, so prefilter the rows by hash.
    fingerprint = xxhash64(*_NON_KEY_COLUMNS)
    shared_hashes = _find_keys_with_multiple_ids(
        matchable, fingerprint.alias("hash")
    ).select("hash")
    prefiltered, _ = sieve(matchable.select(*SALES), fingerprint, shared_hashes)
    candidates = materialize(prefiltered)
    # Rebalance so each task aggregates one shuffle partition's worth, however many rows remain.
    shared_keys = materialize(
        _find_keys_with_multiple_ids(
            candidates.hint("rebalance", "order_id"), *_NON_KEY_COLUMNS
        )
    )
    # Linking each id to the minimum id gives the same connected components as linking all pairs.
    edges = null_safe_join(candidates, shared_keys, _NON_KEY_COLUMNS).select(
        "order_id", "least_id"
    )
    components = connected_components(edges).toDF("order_id", "group_id")
    group_sizes = materialize(
        components.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return components.join(group_sizes, "group_id").select(
        "order_id", "group_id", "group_size"
    )


def _find_keys_with_multiple_ids(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return keys shared by multiple order ids, with the minimum and maximum id for each."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("order_id").alias("least_id"), F.max("order_id").alias("greatest_id")
    )
    return id_ranges.filter(col("least_id") < col("greatest_id"))
