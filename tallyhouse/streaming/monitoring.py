"""Streams that watch arriving rows, timed by ``loaded_at``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    struct,
    window,
)

from tallyhouse.functions.orders import channel_flag, days_to_ship, utc_date
from tallyhouse.operators.checks import repeated_values
from tallyhouse.plans.quality.suites import REQUIRED_COLUMNS
from tallyhouse.schema import SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import View
from tallyhouse.streaming.job import batch_partitioned_table
from tallyhouse.streaming.updating import UpsertJob, latest_by_key_view

_COUNT_COLUMNS = (
    "row_count",
    "missing_rows",
    "bad_units_rows",
    "bad_channel_rows",
    "early_ship_rows",
)
QUALITY_WINDOWS = batch_partitioned_table(
    "audit",
    "quality_windows",
    {"window_start": "timestamp", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
)

_ARRIVAL_STATS_LAYOUT = {
    "first_loaded_at": "timestamp",
    "last_loaded_at": "timestamp",
    "row_count": "bigint",
}
ARRIVALS = batch_partitioned_table(
    "audit",
    "version_arrivals",
    {**SALES, "arrival_day": "date", **_ARRIVAL_STATS_LAYOUT},
)
DAILY_ARRIVALS = View(
    "audit",
    "version_arrivals",
    f"""
    SELECT {", ".join(SALES)}, arrival_day, min(first_loaded_at) AS first_loaded_at,
           max(last_loaded_at) AS last_loaded_at, sum(row_count) AS row_count
    FROM {{version_arrivals}} GROUP BY ALL
    """,
    (ARRIVALS,),
)
CONFLICTS = batch_partitioned_table(
    "audit",
    "order_conflicts",
    {"order_id": "bigint", **_ARRIVAL_STATS_LAYOUT, "version_count": "bigint"},
)


class QualityWindowsJob(UpsertJob):
    """Counts rule violations in windows of 24 hours that start every 6 hours from midnight UTC."""

    name = "quality_windows"
    views = (latest_by_key_view(QUALITY_WINDOWS, "window_start"),)

    def transform(self, source: DataFrame) -> DataFrame:
        incomplete = greatest(*map(isnull, REQUIRED_COLUMNS))
        windows = source.groupBy(window("loaded_at", "24 hours", "6 hours")).agg(
            count("*").alias("row_count"),
            count_if(incomplete).alias("missing_rows"),
            count_if(col("units_sold") <= 0).alias("bad_units_rows"),
            count_if(channel_flag().isNull()).alias("bad_channel_rows"),
            count_if(days_to_ship() < 0).alias("early_ship_rows"),
        )
        return windows.select(
            col("window.start").alias("window_start"), *_COUNT_COLUMNS
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.journal.stage(QUALITY_WINDOWS, batch_no, batch)


class ConflictAlertsJob(UpsertJob):
    """Reports bursts in which different versions of one order arrive within 24 hours of each other.

    A late row can join two bursts into one, which session windows allow only up to a watermark.
    So arrivals are stored, and each batch works out anew the bursts of the orders it touched.
    """

    name = "conflict_alerts"
    # An order never loses its last alert, so the latest batch that names it has them all.
    views = (latest_by_key_view(CONFLICTS, "order_id"), DAILY_ARRIVALS)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.journal.stage(ARRIVALS, batch_no, _aggregate_arrivals(batch))
        arrivals = self.read_with_staged(View.of(ARRIVALS), batch_no)
        touched = (
            arrivals.filter(col("batch_no") == batch_no).select("order_id").distinct()
        )
        affected = materialize(
            arrivals.join(materialize(touched), "order_id", "left_semi")
        )
        contested = affected.join(
            repeated_values(affected, "order_id"), "order_id", "left_semi"
        )
        self.journal.stage(CONFLICTS, batch_no, _find_conflicts(materialize(contested)))


def _aggregate_arrivals(batch: DataFrame) -> DataFrame:
    day = utc_date("loaded_at").alias("arrival_day")
    versions = batch.dropna(subset="order_id").groupBy(*SALES, day)
    return versions.agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        count("*").alias("row_count"),
    )


def _find_conflicts(arrivals: DataFrame) -> DataFrame:
    """The bursts with several versions.

    Rows of one day are less than 24 hours apart, so bursts are found among days. That keeps the
    window at one row per order and day even for a placeholder id that arrives all the time.
    """
    first = F.min("first_loaded_at").alias("first_loaded_at")
    last = F.max("last_loaded_at").alias("last_loaded_at")
    keys = ["order_id", "arrival_day"]
    by_day = Window.partitionBy("order_id").orderBy("arrival_day")
    reach = lag("last_loaded_at").over(by_day) + expr("INTERVAL 24 HOURS")
    days = arrivals.groupBy(*keys).agg(first, last)
    bursts = days.withColumn("after_pause", col("first_loaded_at") > reach).select(
        *keys, count_if("after_pause").over(by_day).alias("burst_no")
    )
    versions = count_distinct(struct(*SALES)).alias("version_count")
    figures = (
        arrivals.join(bursts, keys)
        .groupBy("order_id", "burst_no")
        .agg(first, last, F.sum("row_count").alias("row_count"), versions)
    )
    return figures.filter(col("version_count") > 1).drop("burst_no")
