"""Queries that replay an input table through each streaming job in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import LAYOUTS, input_path, read_input
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.loading import EnrichmentJob, LandingLoad
from tallyhouse.streaming.monitoring import ConflictAlertsJob, QualityWindowsJob
from tallyhouse.streaming.orders import DailyTotalsJob, OrderDeduplicationJob


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing files exactly once as they arrive and return the raw table."""
    return _replay_input_table(
        LandingLoad(Warehouse.scratch(spark)), data_dir, "landing_lines"
    )


def stream_dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed order's earliest row, even if it arrived late, and its row count."""
    return _replay_input_table(
        OrderDeduplicationJob(Warehouse.scratch(spark)), data_dir
    )


def stream_revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of the streamed orders, corrected when an earlier version arrives."""
    return _replay_input_table(DailyTotalsJob(Warehouse.scratch(spark)), data_dir)


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the stream and add each row's stored region and list price."""
    country_df = read_input(spark, data_dir, "stored_country")
    product_df = read_input(spark, data_dir, "stored_product")
    return _replay_input_table(
        EnrichmentJob(Warehouse.scratch(spark), country_df, product_df), data_dir
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in incoming rows over sliding one-day windows."""
    return _replay_input_table(QualityWindowsJob(Warehouse.scratch(spark)), data_dir)


def stream_conflict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival sessions that contain conflicting versions of an order."""
    return _replay_input_table(ConflictAlertsJob(Warehouse.scratch(spark)), data_dir)


def _replay_input_table(
    job: StreamJob, data_dir: str, table: str = "raw_sales_deliveries"
) -> DataFrame:
    return job.replay(input_path(data_dir, table), LAYOUTS[table])
