"""Dashboard KPIs and chart data. Revenue uses the marts' pricing logic, so the two always match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    sequence,
    try_divide,
    when,
)

from tallyhouse.functions.money import sum_money, whole_cents
from tallyhouse.operators.calendar import fill_missing_dates
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.model.pricing import (
    measures,
    join_price_book,
    compute_priced_volumes,
    aggregate_order_volumes,
)
from tallyhouse.sources.scratch import materialize

CHART_TOP_N = 5
MOVING_AVERAGE_DAYS = (7, 28)


def with_average_order_value(totals: DataFrame) -> DataFrame:
    """Add the average revenue per order, which is null when revenue is null."""
    return totals.withColumn(
        "avg_order_value", try_divide("total_revenue", "order_count")
    )


def compute_kpis(orders: DataFrame) -> DataFrame:
    """Return one row with total revenue, the number of priced orders and their average value."""
    totals = compute_priced_volumes(orders, []).agg(
        *measures("total_revenue", "order_count")
    )
    return with_average_order_value(totals)


def top_countries(orders: DataFrame, n: int = CHART_TOP_N) -> DataFrame:
    """Return the top ``n`` countries by revenue."""
    totals = (
        compute_priced_volumes(orders, ["country"])
        .groupBy("country")
        .agg(*measures("total_revenue"))
    )
    return top_n(totals.dropna(), [whole_cents("total_revenue").desc(), "country"], n)


def top_customers(
    orders: DataFrame, customers: DataFrame, n: int = CHART_TOP_N
) -> DataFrame:
    """Return the top ``n`` known customers by spend, ignoring orders without a finite price."""
    valid_orders = orders.filter(F.abs("o_totalprice") < float("inf"))
    spend = valid_orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
        sum_money("o_totalprice").alias("total_spend"), count("*").alias("order_count")
    )
    customer_spend = customers.select("c_custkey", "c_name").join(spend, "c_custkey")
    return top_n(customer_spend, [whole_cents("total_spend").desc(), "c_custkey"], n)


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with moving averages and a year-to-date total."""
    by_date = (
        compute_priced_volumes(orders, ["order_date"])
        .dropna(subset="order_date")
        .groupBy("order_date")
    )
    series = fill_missing_dates(
        materialize(by_date.agg(*measures("total_revenue"))), [], "order_date"
    )
    # Partition by year, padding each partition with the prior-year days the moving averages need.
    year = F.year("order_date")
    lookahead_year = F.year(date_add("order_date", max(MOVING_AVERAGE_DAYS) - 1))
    padded = series.withColumn("year", explode(sequence(year, lookahead_year)))
    window = Window.partitionBy("year").orderBy("order_date")
    averages = {
        f"avg_{days}d": avg("total_revenue").over(window.rowsBetween(1 - days, 0))
        for days in MOVING_AVERAGE_DAYS
    }
    in_year = year == col("year")
    ytd_revenue = F.sum(when(in_year, col("total_revenue"))).over(window)
    return (
        padded.withColumns({**averages, "year_to_date": ytd_revenue})
        .filter(in_year)
        .drop("year")
    )


def revenue_by_geography(orders: DataFrame) -> DataFrame:
    """Roll up revenue by country, region and world, with each row's share of its parent level.

    As in the geography mart, a country's full revenue is counted in every region it appears in.
    """
    volumes = aggregate_order_volumes(orders, ["region", "country"])
    region_countries = volumes.select("region", "country").dropna().distinct()
    revenue = (
        join_price_book(volumes).groupBy("country").agg(*measures("total_revenue"))
    )
    countries = materialize(region_countries.join(revenue, "country"))
    regions = countries.groupBy("region").agg(
        sum_money("total_revenue").alias("total_revenue")
    )
    world = countries.agg(sum_money("total_revenue").alias("total_revenue"))
    levels = {
        "country": countries.join(regions.toDF("region", "parent_revenue"), "region"),
        "region": regions.withColumn("parent_revenue", world.scalar()),
        "world": world,
    }
    share = try_divide("total_revenue", "parent_revenue").alias("parent_share")
    all_levels = union_with_label("geo_level", levels)
    return all_levels.select("geo_level", "region", "country", "total_revenue", share)
