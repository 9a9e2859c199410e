"""Seasonal forecast of daily revenue, backtested on the most recent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    greatest,
    lit,
    month,
    try_divide,
)

from tallyhouse.functions.money import REVENUE, sum_money
from tallyhouse.operators.calendar import fill_missing_dates
from tallyhouse.sources.scratch import materialize

# Lookback before the holdout period, used to estimate each region's level: 52 full weeks.
LEVEL_WINDOW_DAYS = 364


def backtest_revenue(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Return actual and forecast revenue per region for the last ``horizon`` days.

    The model is trained on earlier days only. The forecast is the region's level times a weekday
    factor and a month factor. Daily revenue for a single region is noisy, so the seasonal factors
    are pooled across all regions.
    """
    dated = orders.withColumnRenamed("order_date", "calendar_day")
    grouped = dated.dropna(subset=["region", "calendar_day"]).groupBy(
        "region", "calendar_day"
    )
    daily = materialize(grouped.agg(sum_money(REVENUE).alias("actual_revenue")))
    day = col("calendar_day")
    series = materialize(
        fill_missing_dates(
            daily, ["region"], "calendar_day", at_least=horizon
        ).withColumns(
            {
                "age": datediff(daily.agg(F.max(day)).scalar(), day),
                "weekday": dayofweek(day),
                "month": month(day),
            }
        )
    )
    history = series.filter(col("age") >= horizon)
    for period in ("weekday", "month"):
        series = series.join(
            _compute_seasonal_factors(history, period), period, "left"
        ).fillna(1.0, f"{period}_factor")
    seasonal_factor = col("weekday_factor") * col("month_factor")
    lookback = series.filter(
        col("age").between(horizon, horizon + LEVEL_WINDOW_DAYS - 1)
    )
    level = try_divide(F.sum(_non_negative_revenue()), F.sum(seasonal_factor))
    levels = lookback.groupBy("region").agg(level.alias("level"))
    forecast = coalesce(col("level") * seasonal_factor, lit(0.0)).alias(
        "forecast_revenue"
    )
    holdout = series.filter(col("age") < horizon).join(levels, "region", "left")
    return holdout.select("region", day, "actual_revenue", forecast)


def _compute_seasonal_factors(history: DataFrame, period: str) -> DataFrame:
    """Return mean revenue per value of the ``period`` column, divided by the overall mean."""
    factor = try_divide("mean", history.agg(avg(_non_negative_revenue())).scalar())
    means = history.groupBy(period).agg(avg(_non_negative_revenue()).alias("mean"))
    return means.select(period, factor.alias(f"{period}_factor"))


def _non_negative_revenue() -> Column:
    """Clip daily revenue at zero so that net refunds can't produce a negative forecast."""
    return greatest("actual_revenue", lit(0.0))
