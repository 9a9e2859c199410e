"""Dashboard queries, each computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.dashboard import charts, filters, summaries
from tallyhouse.plans.model.cleaning import read_orders
from tallyhouse.sources.datasets import read_input, read_raw
from tallyhouse.sources.warehouse import Warehouse

DEFAULT_DRILL_DOWN = filters.SalesFilter(
    date_from=date(2021, 1, 1),
    date_to=date(2023, 6, 30),
    countries=("Gorvivane", "Quilararoq, Upper", "Murvilorn"),
    item_types=("Jorvulorn Grain", "Jorvulorn Lamp", "Jorvulorn Kettle"),
)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value."""
    return charts.compute_kpis(read_orders(spark, data_dir))


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by revenue."""
    return charts.top_countries(read_orders(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five spenders from the customer tables, as sales rows have no customer key."""
    orders = read_input(spark, data_dir, "orders")
    return charts.top_customers(orders, read_input(spark, data_dir, "customer"))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with 7- and 28-day moving averages and a YTD total."""
    return charts.compute_daily_trend(read_orders(spark, data_dir))


def revenue_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by country, region and world, with each row's share of its parent level."""
    return charts.revenue_by_geography(read_orders(spark, data_dir))


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced orders that match the default date, country and item drill-down."""
    return filters.matching_sales(read_raw(spark, data_dir), DEFAULT_DRILL_DOWN)


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved filter."""
    saved_filters = read_input(spark, data_dir, "dashboard_filters")
    return filters.compute_kpis_per_filter(read_orders(spark, data_dir), saved_filters)


def saved_filter_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by revenue for each saved filter."""
    saved_filters = read_input(spark, data_dir, "dashboard_filters")
    return filters.top_countries_per_filter(read_orders(spark, data_dir), saved_filters)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales cube over year, country, item and channel."""
    cube = summaries.build_sales_cube(read_orders(spark, data_dir))
    return Warehouse.scratch(spark).overwrite(summaries.SALES_CUBE, cube)


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per region and year, with totals, directly from the raw table."""
    return summaries.estimate_order_counts(read_raw(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per country."""
    return summaries.estimate_order_value_quantiles(read_orders(spark, data_dir))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, deterministic 1% sample of orders, stratified by country."""
    return summaries.sample_orders(read_orders(spark, data_dir))
