"""Tests for approximate aggregates and fitted models, using exact results and holdout orders."""

import math
from datetime import timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.catalog import QUERIES
from tallyhouse.crosscheck import build_expected_sql
from tallyhouse.plans.learning.forecast import backtest_revenue
from tallyhouse.plans.learning.predictors import predict_channels, predict_ship_delays
from tallyhouse.plans.learning.queries import HOLDOUT_START_DATE
from tallyhouse.plans.learning.segments import cluster_countries
from tallyhouse.plans.model.cleaning import read_orders
from tests.comparing import assert_rows, query_duckdb
from tests.samples import jan, sale, sales

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "large"], indirect=True
)


@cache
def orders_in(data_dir):
    orders_df = query_duckdb(data_dir, build_expected_sql("clean_orders"))
    return orders_df.assign(
        value=orders_df.units_sold.astype(float) * orders_df.unit_price
    )


@pytest.fixture
def result(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).toPandas()


@parametrize_datasets
def test_hot_keys_include_frequent_values_and_exclude_rare_ones(result, data_dir):
    hot_keys_df = result("approx_hot_keys")
    raw_df = query_duckdb(data_dir, "FROM raw_sales_data")
    assert set(hot_keys_df.table_rows) == {len(raw_df)}
    for column in ("order_id", "country", "item_type"):
        exact_counts = raw_df[column].dropna().astype(str).value_counts()
        approx_counts = (
            hot_keys_df[hot_keys_df.column_name == column]
            .set_index("key_value")
            .approx_rows
        )
        assert set(exact_counts[exact_counts >= 0.002 * len(raw_df)].index) <= set(
            approx_counts.index
        )
        assert (approx_counts >= 0.001 * len(raw_df)).all()
        assert (approx_counts == exact_counts[approx_counts.index]).all()


@parametrize_datasets
def test_approx_order_counts_are_within_five_percent(result, data_dir):
    exact_df = query_duckdb(
        data_dir,
        """
        SELECT region, year(order_date) AS order_year, count(*) AS row_count,
               count(DISTINCT order_id) AS orders
        FROM raw_sales_data
        WHERE COLUMNS(['order_id', 'region', 'order_date']) IS NOT NULL
        GROUP BY CUBE (region, order_year)
        """,
    )
    joined_df = result("approx_order_counts").merge(
        exact_df.astype({"order_year": float}), how="outer"
    )
    assert len(joined_df) == len(exact_df)
    assert (
        (joined_df.approx_orders - joined_df.orders).abs()
        <= np.maximum(2, 0.05 * joined_df.orders)
    ).all()


@pytest.mark.parametrize("mixes", [1, 2, 5])
def test_few_distinct_product_mixes_get_one_segment_each(spark, mixes):
    rows = [
        sale(n, country=f"country {n}", item_type=f"item {n % mixes}")
        for n in range(11)
    ]
    segments_df = (
        cluster_countries(sales(spark, *rows)).select("segment", "distance").distinct()
    )
    assert_rows(segments_df, [(segment, 0.0) for segment in range(mixes)])


def test_forecast_does_not_leak_holdout_revenue(spark, small_dir):
    orders_df = read_orders(spark, small_dir).dropna(subset="region")
    is_holdout = col("order_date") > orders_df.agg(F.max("order_date")).first()[
        0
    ] - timedelta(28)
    perturbed_df = orders_df.withColumn(
        "unit_price", when(is_holdout, 1e6).otherwise(col("unit_price"))
    )
    before, after = (
        backtest_revenue(df).drop("actual_revenue") for df in (orders_df, perturbed_df)
    )
    assert_rows(after, before.collect())


def test_forecast_without_history_is_zero_for_all_holdout_days(spark):
    forecast_df = backtest_revenue(sales(spark, sale(1))).select("forecast_revenue")
    assert_rows(forecast_df, [(0.0,)] * 28)


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [(predict_ship_delays, "ship_date"), (predict_channels, "sales_channel")],
)
def test_predictions_do_not_leak_holdout_labels(spark, small_dir, predict, outcome):
    orders_df = read_orders(spark, small_dir)
    is_holdout = col("order_date") >= HOLDOUT_START_DATE
    masked_df = orders_df.withColumn(
        outcome, when(is_holdout, None).otherwise(col(outcome))
    )
    before, after = (predict(df, HOLDOUT_START_DATE) for df in (orders_df, masked_df))
    assert_rows(after.drop(after.columns[1]), before.drop(before.columns[1]).collect())


@pytest.mark.parametrize("history", [[], [sale(1)]], ids=["no history", "one order"])
def test_predictors_handle_minimal_training_data_and_unseen_values(spark, history):
    orders_df = sales(
        spark, *history, sale(2, 20, item_type="New", country=None, units_sold=0)
    )
    assert 0 <= predict_ship_delays(orders_df, jan(10)).first().predicted_days <= 365
    assert 0 <= predict_channels(orders_df, jan(10)).first().p_online <= 1
