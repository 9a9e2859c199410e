"""Analytical report queries, each computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.analysis import anomalies, revenue
from tallyhouse.plans.model.cleaning import read_orders


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country with month-over-month and year-over-year ratios."""
    return revenue.compute_monthly_growth(read_orders(spark, data_dir))


def top_items_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most profitable items per country and year."""
    return revenue.top_items_by_profit(read_orders(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC class of each region's items, to identify the main revenue drivers."""
    return revenue.assign_abc_classes(read_orders(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's year-over-year revenue change, split into volume and price effects."""
    return revenue.compute_revenue_bridge(read_orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each item."""
    return revenue.estimate_price_elasticity(read_orders(spark, data_dir))


def order_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose quantity is an outlier for their item."""
    return anomalies.find_order_size_outliers(read_orders(spark, data_dir))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each region's daily order count high, low or normal against a same-weekday baseline."""
    return anomalies.detect_daily_anomalies(read_orders(spark, data_dir))
