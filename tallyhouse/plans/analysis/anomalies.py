"""Outlier detection for order quantities and anomaly detection for daily order counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dayofweek,
    get,
    size,
    sort_array,
    when,
)

from tallyhouse.operators.calendar import fill_missing_dates
from tallyhouse.operators.quantiles import count_rows, exact_percentiles
from tallyhouse.sources.scratch import materialize

# A quantity is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 3
# A daily count is anomalous if it deviates from the baseline by more than a factor of PEAK_FACTOR
# plus PEAK_SLACK orders. The baseline is the same-weekday median over the previous HISTORY_WEEKS.
PEAK_FACTOR, PEAK_SLACK, HISTORY_WEEKS = 2, 5, 8


def find_order_size_outliers(orders: DataFrame) -> DataFrame:
    """Return orders with a quantity outside their item's IQR bounds (likely data entry errors)."""
    quantities = orders.select("order_id", "item_type", "units_sold")
    quantities = materialize(quantities.dropna(subset=["item_type", "units_sold"]))
    counts = count_rows(quantities, "item_type", "units_sold")
    quartiles = exact_percentiles(
        counts, ["item_type"], "units_sold", {"q1": 25, "q3": 75}
    )
    units = col("units_sold")
    q1 = col("q1")
    q3 = col("q3")
    # A bound that overflows bigint becomes null, which is safe because no quantity can cross it.
    margin = (q3.cast("decimal(20,0)") - q1) * IQR_MULTIPLIER
    bounds = {
        "low": (q1 - margin).try_cast("bigint"),
        "high": (q3 + margin).try_cast("bigint"),
    }
    with_bounds = quantities.join(
        materialize(quartiles.withColumns(bounds)), "item_type"
    )
    side = when(units > col("high"), "high").when(units < col("low"), "low")
    return with_bounds.select(*quantities.columns, q1, q3, side.alias("side")).dropna(
        subset="side"
    )


def detect_daily_anomalies(orders: DataFrame) -> DataFrame:
    """Flag spikes and missing data in each region's daily orders using a same-weekday baseline."""
    order_dates = orders.select(
        "region", col("order_date").alias("calendar_day")
    ).dropna()
    daily_counts = order_dates.groupBy(*order_dates.columns).agg(
        count("*").alias("order_count")
    )
    series = fill_missing_dates(materialize(daily_counts), ["region"], "calendar_day")
    window = Window.partitionBy("region", dayofweek("calendar_day")).orderBy(
        "calendar_day"
    )
    recent_counts = collect_list("order_count").over(
        window.rowsBetween(-HISTORY_WEEKS, -1)
    )
    has_history = size("recent") == HISTORY_WEEKS
    with_history = series.withColumn("recent", sort_array(recent_counts)).filter(
        has_history
    )
    median = (
        get("recent", (HISTORY_WEEKS - 1) // 2) + get("recent", HISTORY_WEEKS // 2)
    ) / 2
    label = (
        when(col("order_count") > median * PEAK_FACTOR + PEAK_SLACK, "high")
        .when(col("order_count") < median / PEAK_FACTOR - PEAK_SLACK, "low")
        .otherwise("normal")
    )
    return with_history.select(
        *series.columns, median.alias("usual_count"), label.alias("verdict")
    )
