"""Web archives as seekable Zstandard bundles of WARC records, with an index for random access.

An archive is a folder with ``bundles/<number>.warc.zst`` and the Parquet table ``index``, which
maps each record id to its bundle, its frame and its offset in that frame. Tasks write and read the
bundles directly, so the folder must be on storage that all executors share and PyArrow can open.
"""

import math
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm.frames import store, to_utf8_bytes
from tallyhouse.llm.seekable import SeekableReader, SeekableWriter
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.llm.warc_records import Record
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.files import resolve_filesystem
from tallyhouse.sources.folders import Folder

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle int, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "record_type string, record_id string, page_id bigint, url string, payload_digest string,"
    " refers_to string, payload binary"
)


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    bundle_bytes: int = 256 << 20,
    frame_bytes: int = 256 << 10,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new archive, failing if the archive already exists.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    (nulls last) becomes a response record and the rest become revisit records. Null HTML is written
    as an empty payload, while null ids and URLs are preserved. Duplicate rows produce one record,
    and empty input produces an empty archive.

    Each bundle is moved to its final path only once complete, and task retries write the same
    bundle. The archive exists once its index is committed.
    """
    spark = pages.sparkSession
    folder = Folder(spark.sparkContext, f"{path}/bundles")
    folder.create()
    payload = to_utf8_bytes(col(html_column))
    records = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        col(url_column).alias("url"),
        sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    ).withColumn("record_id", _record_id())
    metadata = store(
        records.withColumn("size", octet_length("payload")).drop("url", "payload")
    )
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
    num_bundles = max(
        math.ceil(total_bytes / bundle_bytes), spark.sparkContext.defaultParallelism
    )

    # Union the revisit references with the records so that payloads are shuffled only once.
    revisits = _find_revisits(metadata.filter(col("size") >= min_revisit_bytes))
    bundle_id = pmod(xxhash64("record_id"), lit(num_bundles)).cast("int")
    merged = (
        records.unionByName(revisits, allowMissingColumns=True)
        .withColumn("bundle", bundle_id)
        .repartitionById(num_bundles, "bundle")
        .groupBy("bundle", "record_id")
        .agg(
            *(first(name, ignorenulls=True).alias(name) for name in Record._fields[1:])
        )
        .sortWithinPartitions("bundle", "record_id")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index = map_rows(
        merged, partial(_write_bundles, folder.uri, frame_bytes, date), _INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index mapping ``record_id`` and ``page_id`` to bundle, frame, offset and length."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records using the bundles' seek tables, with one task per bundle.

    The columns are ``record_type`` and the fields of ``Record``.
    """
    bundles = store(read_index(spark, path).select("bundle").distinct())
    partitioned = bundles.repartitionById(max(bundles.count(), 1), "bundle")
    folder = Folder(spark.sparkContext, f"{path}/bundles")
    return map_rows(partitioned, partial(_scan_bundles, folder.uri), _RECORD_SCHEMA)


def fetch_records(ids_df: DataFrame, path: str) -> DataFrame:
    """Fetch the records listed in ``ids_df.record_id``, decompressing only their frames.

    Each record is returned once. Null and unknown ids are ignored.
    """
    spark = ids_df.sparkSession
    locations = read_index(spark, path).join(
        ids_df.select("record_id"), "record_id", "left_semi"
    )
    partitioned = locations.select("bundle", "frame", "offset").repartition(
        "bundle", "frame"
    )
    folder = Folder(spark.sparkContext, f"{path}/bundles")
    return map_rows(
        partitioned.sortWithinPartitions("bundle", "frame"),
        partial(_fetch_from_bundles, folder.uri),
        _RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate ``columns`` and ``response_page_id`` of each revisit from the referenced response.

    ``records`` is scanned three times, so materialize it first if it is expensive to compute.
    """
    responses = records.filter(isnull("refers_to"))
    response_lookup = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("response_page_id"),
        *columns,
    )
    revisits = records.filter(isnotnull("refers_to")).drop(*columns)
    return responses.unionByName(
        revisits.join(response_lookup, "refers_to", "left"), allowMissingColumns=True
    )


def _record_id() -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    digest = md5(to_json(struct("page_id", "url", "payload_digest")))
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _find_revisits(records: DataFrame) -> DataFrame:
    order = [asc_nulls_last("page_id"), "record_id"]
    responses = first_per_group(records, ["payload_digest"], order).select(
        "payload_digest", col("record_id").alias("refers_to")
    )
    references = records.join(store(responses), "payload_digest").select(
        "record_id", "refers_to"
    )
    return references.filter(col("record_id") != col("refers_to"))


def _locate_bundle(folder_uri: str, bundle_id: int) -> tuple[FileSystem, str]:
    return resolve_filesystem(f"{folder_uri}/{bundle_id:06d}.warc.zst")


def _write_bundles(folder_uri: str, frame_bytes: int, date: str, rows: Rows) -> Rows:
    for bundle_id, bundle_rows in groupby(rows, itemgetter(0)):
        fs, path = _locate_bundle(folder_uri, bundle_id)
        temp_path = f"{path}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(temp_path, compression=None) as file:
            writer = SeekableWriter(file, frame_bytes)
            for _, *fields in bundle_rows:
                record = Record(*fields)
                content = record.serialize(date)
                yield record.record_id, record.page_id, bundle_id, *writer.add(
                    content
                ), len(content)
            writer.finish()
        fs.move(temp_path, path)


def _scan_bundles(folder_uri: str, rows: Rows) -> Rows:
    for (bundle_id,) in rows:
        fs, path = _locate_bundle(folder_uri, bundle_id)
        with fs.open_input_file(path) as file:
            reader = SeekableReader(file)
            for content in map(reader.frame, range(reader.frame_count)):
                offset = 0
                while offset < len(content):
                    record, offset = Record.parse(content, offset)
                    yield record.record_type, *record


def _fetch_from_bundles(folder_uri: str, rows: Rows) -> Rows:
    for bundle_id, bundle_rows in groupby(rows, itemgetter(0)):
        fs, path = _locate_bundle(folder_uri, bundle_id)
        with fs.open_input_file(path) as file:
            reader = SeekableReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                content = reader.frame(frame_index)
                for _, _, offset in frame_rows:
                    record, _ = Record.parse(content, offset)
                    yield record.record_type, *record
