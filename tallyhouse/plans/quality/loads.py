"""Per-load delivery metrics: arrival lag and distribution drift from historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, least, lit

from tallyhouse.functions.orders import utc_date
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.profiling import VALUE_COLUMNS_BY_TYPE, value_counts
from tallyhouse.operators.quantiles import (
    count_rows,
    exact_percentiles,
    count_rows_where,
)
from tallyhouse.sources.scratch import materialize

CATEGORICAL_COLUMNS = (
    "region",
    "country",
    "item_type",
    "sales_channel",
    "order_priority",
)
LAG_PERCENTILES = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}


def compute_arrival_lag(deliveries: DataFrame) -> DataFrame:
    """Summarize the days from order to arrival and count late-arriving rows for each load.

    ``behind_rows`` counts rows dated on or before the high-water mark (the latest order date in
    any earlier load). An incremental append based on that watermark would skip them.
    """
    lag = datediff(utc_date("loaded_at"), "order_date").alias("lag")
    counts = materialize(count_rows(deliveries, "load_no", "order_date", lag))
    # The unpartitioned window is safe because its input has only one row per load.
    earlier_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    latest_dates = counts.groupBy("load_no").agg(F.max("order_date").alias("latest"))
    watermarks = latest_dates.select(
        "load_no", F.max("latest").over(earlier_loads).alias("mark")
    )
    stats = exact_percentiles(
        counts.join(watermarks, "load_no"),
        ["load_no"],
        "lag",
        LAG_PERCENTILES,
        F.sum("row_count").alias("row_count"),
        count_rows_where(col("order_date").isNull()).alias("undated_rows"),
        count_rows_where(col("lag") < 0).alias("future_rows"),
        count_rows_where(col("order_date") <= col("mark")).alias("behind_rows"),
    )
    count_columns = ["row_count", "undated_rows", "future_rows"]
    return stats.select("load_no", *count_columns, *LAG_PERCENTILES, "behind_rows")


def compute_distribution_drift(
    history: DataFrame,
    deliveries: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Measure drift from the historical distribution and count new values, per load and column.

    ``distance`` is the total variation distance: 0 for equal distributions, 1 for disjoint ones.
    """
    baseline_counts = value_counts(history, columns).withColumnRenamed(
        "row_count", "usual_rows"
    )
    load_sizes = count_rows(deliveries, "load_no").withColumnRenamed(
        "row_count", "load_rows"
    )
    load_counts = value_counts(deliveries, columns, by=["load_no"]).join(
        load_sizes, "load_no"
    )
    joined = (
        null_safe_join(
            load_counts,
            baseline_counts,
            ["column_name", *VALUE_COLUMNS_BY_TYPE.values()],
            "left",
        )
        .fillna(0, ["usual_rows"])
        .withColumn("history_rows", history.agg(count("*")).scalar())
    )
    baseline_share = col("usual_rows") / greatest("history_rows", lit(1))
    abs_diff_sum = F.sum(F.abs(col("row_count") / col("load_rows") - baseline_share))
    # Values absent from a load contribute their full baseline share: the total minus matched values.
    history_rows = F.max("history_rows")
    missing_share = (history_rows - F.sum("usual_rows")) / greatest(
        history_rows, lit(1)
    )
    is_new = col("usual_rows") == 0
    return joined.groupBy("load_no", "column_name").agg(
        least((abs_diff_sum + missing_share) / 2, lit(1.0)).alias("distance"),
        count_if(is_new).alias("new_values"),
        count_rows_where(is_new).alias("new_rows"),
    )
