"""Read, inspect and land downloaded zip archives and plain CSV files in parallel.

An archives DataFrame has the columns ``archive_id``, ``archive_name``, ``fetched_at`` and
``zip_bytes``. A plain file is treated as the only member of an unnamed archive.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    split,
    substr,
    substring_index,
    to_timestamp,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schema import Layout, to_ddl
from tallyhouse.sources import text_parts, unzip
from tallyhouse.sources.folders import Folder

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(text_parts)
cloudpickle.register_pickle_by_value(unzip)

# Target size of a landed part file. Each part is loaded by one task.
PART_BYTES = 128 << 20

_ORIGIN: Layout = {
    "archive_id": "bigint",
    "archive_name": "string",
    "member_name": "string",
}
_SIZE: Layout = {"byte_count": "bigint", "line_count": "bigint"}
MEMBER: Layout = {**_ORIGIN, "status": "string", **_SIZE, "header": "string"}
PART: Layout = {
    **_ORIGIN,
    "fetched_at": "timestamp",
    "fault": "string",
    "part_no": "bigint",
    "file_name": "string",
    **_SIZE,
    "digest": "string",
}
_BLOCK: Layout = {
    **_ORIGIN,
    "file_id": "bigint",
    "first_line_no": "bigint",
    "lines": "string",
}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives from a ``.parquet`` table, or from the zip files at or under ``path``."""
    if _is_parquet_path(path):
        return spark.read.parquet(path).withColumn(
            "fetched_at", to_timestamp("fetched_at")
        )
    archive_name = substring_index("path", "/", -1).alias("archive_name")
    files_df = _list_files(spark, path, "*.[zZ][iI][pP]")
    return files_df.select(
        "archive_id", archive_name, "fetched_at", col("content").alias("zip_bytes")
    )


def list_archive_members(archives_df: DataFrame, data_only: bool = False) -> DataFrame:
    """List members, only CSVs if ``data_only``. An unreadable or empty archive yields one row."""
    list_members = unzip.list_members
    return _flat_map_rows(
        archives_df, lambda row: list_members(row["zip_bytes"], data_only), MEMBER
    )


def land_archives(
    archives_df: DataFrame, landing_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return the archives' parts and errors. Evaluating the DataFrame writes the part files."""
    return _flat_map_rows(
        archives_df, partial(unzip.land_archive, landing_dir, part_bytes), PART
    )


def land_source(
    spark: SparkSession, path: str, landing_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Like ``land_archives``, but for all archives and plain CSV files at or under ``path``.

    A plain file keeps its name relative to ``path``, and each part is landed by a separate task.
    """
    archive_parts_df = land_archives(
        read_archives(spark, path), landing_dir, part_bytes
    )
    if _is_parquet_path(path):
        return archive_parts_df
    relative_path = substr("path", lit(len(Folder(spark.sparkContext, path).uri) + 2))
    member_name = coalesce(
        nullif(relative_path, lit("")), substring_index("path", "/", -1)
    )
    part_no = explode(sequence(lit(0), ceil(col("length") / part_bytes) - 1))
    ranges_df = _list_files(spark, path, "*.[cC][sS][vV]").drop("content")
    ranges_df = ranges_df.withColumn("member_name", member_name).withColumn(
        "part_no", part_no
    )
    repartitioned_df = _repartition_by_size(ranges_df, least("length", lit(part_bytes)))
    return archive_parts_df.union(
        _flat_map_rows(
            repartitioned_df,
            partial(text_parts.land_range, landing_dir, part_bytes),
            PART,
        )
    )


def read_part_lines(parts_df: DataFrame, landing_dir: str) -> DataFrame:
    """Read landed parts as lines with source metadata. Needs ``file_id`` and ``first_line_no``."""
    repartitioned_df = _repartition_by_size(parts_df, col("byte_count"))
    blocks_df = _flat_map_rows(
        repartitioned_df, partial(text_parts.read_part, landing_dir), _BLOCK
    )
    lines_df = blocks_df.select(
        "*", posexplode(split("lines", "\n")).alias("offset", "line_text")
    )
    line_no = col("first_line_no") + col("offset")
    return lines_df.select(*_ORIGIN, "file_id", line_no.alias("line_no"), "line_text")


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    with_id_df = files_df.withColumn("archive_id", xxhash64("path"))
    return with_id_df.withColumnRenamed("modificationTime", "fetched_at")


def _repartition_by_size(df: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition metadata rows by the referenced data size, which is unknown to the planner."""
    total_bytes, row_count = df.agg(F.sum(size_bytes), count("*")).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil((total_bytes or 0) / PART_BYTES), min(row_count, parallelism), 1)
    )


def _flat_map_rows(df: DataFrame, expand: Callable, layout: Layout) -> DataFrame:
    schema = StructType.fromDDL(to_ddl(layout))
    return df.mapInArrow(
        partial(text_parts.map_records, expand, to_arrow_schema(schema)), schema
    )
