"""Scratch storage that survives executor loss and lasts for the lifetime of the application."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_in_parallel
from tallyhouse.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the cluster's shared checkpoint directory."""
    parent_dir = _SCOPE.get() or _create_temp_folder(
        spark.sparkContext, _get_checkpoint_root(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch storage that this thread allocated inside the block."""
    folder = Folder(spark.sparkContext, create_scratch_folder(spark, "scope"))
    folder.create()
    token = _SCOPE.set(folder.uri)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        folder.remove_if_own()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to shared storage, and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner the
    actual result size, so a join broadcasts it only if it is under the session's threshold, and
    otherwise uses a shuffle whose skewed partitions adaptive query execution can split.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent DataFrames in parallel."""
    if not dfs:
        return {}
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(dfs, run_in_parallel(spark, materialize, dfs.values()), strict=True)
    )


@cache
def _create_temp_folder(context: SparkContext, root: str) -> str:
    return Folder(context, root).make_temporary("tallyhouse-")


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()
