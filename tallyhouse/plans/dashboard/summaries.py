"""Precomputed and approximate summaries that let the dashboard avoid a full scan of the orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from tallyhouse.functions.money import REVENUE
from tallyhouse.functions.orders import channel_flag
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.plans.model.pricing import measures, compute_priced_volumes
from tallyhouse.session import create_literal_df
from tallyhouse.sources.warehouse import Table

_CUBE_KEYS = {
    "order_year": "int",
    "country": "string",
    "item_type": "string",
    "is_online": "boolean",
}
SALES_CUBE = Table(
    "analytics",
    "sales_cube",
    {
        "rolled_up": "int",
        **_CUBE_KEYS,
        "order_count": "bigint",
        "total_units": "bigint",
        "total_revenue": "double",
        "total_profit": "double",
    },
)

VALUE_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With 2**14 buckets, a distinct count has a standard error of about 0.8%.
SKETCH_BITS = 14


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate sales for every grouping set of year, country, item and channel.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes rolled-up dimensions from nulls.
    """
    enriched = orders.withColumns(
        {"order_year": year("order_date"), "is_online": channel_flag()}
    )
    cube = compute_priced_volumes(
        enriched, ["order_year", "country", "is_online"]
    ).cube(*_CUBE_KEYS)
    return cube.agg(grouping_id().cast("int").alias("rolled_up"), *measures())


def estimate_order_counts(raw: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct order IDs per region and year, with totals.

    Rows are not deduplicated. Totals merge per-group HLL sketches, so each row is sketched once.
    """
    rows = raw.select(
        "order_id", "region", year("order_date").alias("order_year")
    ).dropna()
    sketches = rows.groupBy("region", "order_year").agg(
        count("*").alias("rows"),
        hll_sketch_agg("order_id", SKETCH_BITS).alias("sketch"),
    )
    totals = sketches.cube("region", "order_year").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
    )
    # A cube over empty input has no grand total row, so add a row of zeros to guarantee one.
    zero_row = create_literal_df(
        raw.sparkSession, [(None, None, 0, 0)], dict(totals.dtypes)
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("row_count", "approx_orders")]
    return totals.union(zero_row).groupBy("region", "order_year").agg(*agg_exprs)


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order value percentiles per country, using each order's own unit price."""
    order_values = orders.select("country", expr(REVENUE).alias("value")).dropna(
        subset="value"
    )
    probabilities = [percentile / 100 for percentile in VALUE_PERCENTILES]
    quantiles = order_values.groupBy("country").agg(
        count("*").alias("order_count"),
        percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "order_value"
        ),
    )
    pairs = arrays_zip(lit(list(VALUE_PERCENTILES)).alias("pct"), "order_value")
    exploded = quantiles.select("country", "order_count", inline(pairs))
    return exploded.select("country", "pct", "order_count", "order_value")


def sample_orders(orders: DataFrame, sampling_interval: int = 100) -> DataFrame:
    """Return a weighted, stratified sample of orders that includes every country."""
    columns = [
        "order_id",
        "country",
        "item_type",
        "order_date",
        "units_sold",
        "unit_price",
    ]
    return stratified_sample(
        orders.select(*columns), "country", "order_id", sampling_interval
    )
