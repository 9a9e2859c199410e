"""Helpers for running Python functions over DataFrame partitions in bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[tuple]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_READ = 256
_BYTES_PER_WRITE = 2 << 20
_BYTES_PER_ROW = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since tasks hold copies of each batch."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) or "4m"
    )


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], ddl: str) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches for data transfer."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(func(_iter_rows(batches)), _BYTES_PER_WRITE):
            columns = map(pa.array, zip(*chunk, strict=True), arrow_schema.types)
            yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def chunk_rows(rows: Rows, max_bytes: int) -> Iterator[list[tuple]]:
    """Yield chunks of consecutive rows, ending each once its estimated size hits ``max_bytes``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _BYTES_PER_ROW
        size += sum(
            len(value)
            for value in row
            if isinstance(value, (bytes, str, list, np.ndarray))
        )
        if size >= max_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` so each Python worker calls it once and reuses the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array of the slices between consecutive ``bounds``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_READ):
            columns = batch.slice(start, _ROWS_PER_READ).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)
