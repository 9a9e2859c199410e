"""Machine learning queries. Each fits a model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.learning.forecast import backtest_revenue
from tallyhouse.plans.learning.predictors import predict_channels, predict_ship_delays
from tallyhouse.plans.learning.segments import cluster_countries
from tallyhouse.plans.model.cleaning import read_orders

# The predictors are trained on orders before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2023, 1, 1)


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into five market segments by product mix."""
    return cluster_countries(read_orders(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per region for the latest four weeks."""
    return backtest_revenue(read_orders(spark, data_dir))


def ship_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to ship for orders from 2023 onward, including unshipped orders."""
    return predict_ship_delays(read_orders(spark, data_dir), HOLDOUT_START_DATE)


def infer_missing_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the online probability of orders with an unknown channel or from 2023 onward."""
    return predict_channels(read_orders(spark, data_dir), HOLDOUT_START_DATE)
