"""Linear models that predict missing order values: days to ship and sales channel.

All features are categorical. Orders with identical features are aggregated into one weighted row
before fitting, so the cost per iteration doesn't grow with the number of orders. Feature hashing
needs no vocabulary and gives null or unseen values no effect of their own.
"""

import warnings
from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    log2,
    when,
)

from tallyhouse.functions.orders import channel_flag, days_to_ship
from tallyhouse.sources.scratch import materialize

MAX_USABLE_DELAY = 365
NUM_HASHED_FEATURES = 2**15
# Regularization shrinks each coefficient toward zero, roughly as if this many orders had no effect.
SHRINKAGE_ORDERS = 3.0
# Warn if a fit has not converged after this many iterations.
MAX_ITERATIONS = 1000


def predict_ship_delays(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict days to ship for orders on or after ``cutoff``, training on earlier orders.

    The model is fitted to the log-transformed delay, so it predicts a typical delay rather than
    a mean inflated by outliers.
    """
    valid_delay = when(days_to_ship().between(0, MAX_USABLE_DELAY), days_to_ship())
    features = {name: col(name) for name in ("order_priority", "region", "item_type")}
    features_df = _describe(orders, features, valid_delay.alias("actual_days"))
    labeled_df = features_df.filter(
        (col("order_date") < cutoff) & isnotnull("actual_days")
    )
    train_df = labeled_df.groupBy(*features).agg(
        avg(log1p("actual_days")).alias("label"), count("*").alias("weight")
    )
    days = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_USABLE_DELAY))
    inference_df = features_df.filter(col("order_date") >= cutoff)
    scored_df = _fit_and_predict(
        LinearRegression(), train_df, inference_df, days, untrained=0.0
    )
    return scored_df.select(
        "order_id", "actual_days", col("estimate").alias("predicted_days")
    )


def predict_channels(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the online probability of orders with no channel or dated on or after ``cutoff``.

    The model is trained on earlier orders, so the later ones serve as a holdout set.
    """
    features = {
        **{name: col(name) for name in ("country", "item_type", "order_priority")},
        "size_band": floor(log2("units_sold")),
    }
    features_df = _describe(orders, features, channel_flag().alias("is_online"))
    labeled_df = features_df.filter(
        (col("order_date") < cutoff) & isnotnull("is_online")
    )
    label = col("is_online").cast("double").alias("label")
    train_df = labeled_df.groupBy(*features, label).agg(count("*").alias("weight"))
    inference_df = features_df.filter(
        (col("order_date") >= cutoff) | isnull("is_online")
    )
    p_online = vector_to_array("probability")[1]
    scored_df = _fit_and_predict(
        LogisticRegression(family="binomial"),
        train_df,
        inference_df,
        p_online,
        untrained=0.5,
    )
    return scored_df.select("order_id", "is_online", col("estimate").alias("p_online"))


def _describe(
    orders: DataFrame, features: Mapping[str, Column], target: Column
) -> DataFrame:
    """Select and materialize the columns shared by training and scoring."""
    feature_cols = [
        column.cast("string").alias(name) for name, column in features.items()
    ]
    return materialize(orders.select("order_id", "order_date", target, *feature_cols))


def _fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    inference_df: DataFrame,
    estimate: Column,
    untrained: float,
) -> DataFrame:
    """Fit on the weighted training rows and score ``inference_df``, adding ``estimate``.

    ``estimate`` is an expression over the model's output. If there is no training data, the
    constant ``untrained`` is used instead.
    """
    train_df = materialize(train_df)
    order_count = train_df.agg(F.sum("weight")).first()[0]
    if not order_count:
        return inference_df.withColumn("estimate", lit(untrained))
    feature_cols = train_df.drop("label", "weight").columns
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        weightCol="weight",
        regParam=SHRINKAGE_ORDERS / order_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"The fit has not converged in {MAX_ITERATIONS} passes.", stacklevel=3
        )
    return model.transform(hasher.transform(inference_df)).withColumn(
        "estimate", estimate
    )
