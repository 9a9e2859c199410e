"""Landing folders of headerless UTF-8 files with one CSV record per line, from any producer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

# Maximum input size per micro-batch, which also limits reprocessing after a restart.
BYTES_PER_BATCH = 16 << 30

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_IDS_PER_TASK = 1 << 33


def write_landing(lines_df: DataFrame, folder: str) -> None:
    """Overwrite the folder with each row's ``line_text``, written verbatim.

    Readers strip a file's leading byte order mark, so a first line that has one gets an extra one.
    """
    text = col("line_text")
    is_first_line = monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
    bom_prefix = when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    writer = lines_df.select(concat(bom_prefix, text)).write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("overwrite").text(folder)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files at or under ``folder``."""
    return _to_line_records(spark.read.text(folder, recursiveFileLookup=True))


def stream_landing(
    spark: SparkSession, folder: str, max_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the lines of files as they arrive at or under ``folder``."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes)
    return _to_line_records(reader.text(folder, recursiveFileLookup=True))


def _to_line_records(text_df: DataFrame) -> DataFrame:
    """Add file metadata. Rewritten files get a new ID; input splits provide no line numbers."""
    metadata = col("_metadata")
    return text_df.select(
        metadata.file_path.alias("source_file"),
        xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        ).alias("file_id"),
        lit(None).cast("bigint").alias("line_no"),
        col("value").alias("line_text"),
    )
