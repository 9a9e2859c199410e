"""Helpers for creating a Spark session and sharing it between independent jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schema import Layout, to_ddl

MAX_CONCURRENT_JOBS = 8

# These settings affect performance and memory usage at scale, but not results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build and its checks generate far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. Resource sizing is left to the cluster."""
    return SparkSession.builder.appName("tallyhouse").config(map=SETTINGS)


def run_in_parallel[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark job per item concurrently, so small jobs don't leave the cluster idle.

    Results keep the order of ``items``. If a job fails, its error is raised after all jobs finish.
    """

    def make_thread_target() -> Callable[[T], R]:
        # Each thread needs its own copy of the job group and other local properties.
        return inheritable_thread_target(spark)(job)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(make_thread_target(), item) for item in items]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], layout: Layout
) -> DataFrame:
    """Create a small DataFrame of metadata rows whose size is known to the planner."""
    schema = StructType.fromDDL(to_ddl(layout))
    records = [dict(zip(layout, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
