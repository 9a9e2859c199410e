"""Stage zipped or plain downloads as headerless text files in the landing folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.archives import (
    PART,
    PART_BYTES,
    land_archives,
    land_source,
    read_part_lines,
)
from tallyhouse.sources.warehouse import Table, View, Warehouse

# Manifest of the latest staging run. It drives the loads and links each line to its source.
LANDED_PARTS = Table("raw", "landed_parts", PART)
QUARANTINED_ARCHIVES = View(
    "raw",
    "set_aside_archives",
    """
    SELECT DISTINCT archive_id, archive_name, member_name, fault AS reason
    FROM {landed_parts} WHERE fault IS NOT NULL
    """,
    (LANDED_PARTS,),
)


def landing_folder(warehouse: Warehouse) -> str:
    """Return the path of the warehouse's landing folder."""
    return warehouse.path("landing")


def stage(
    warehouse: Warehouse, source: DataFrame | str, part_bytes: int = PART_BYTES
) -> None:
    """Land a frame of archives, or the downloads at a path, in place of the last staging.

    Each CSV file or member loses its first line and lands under a name that is the same in every
    run, overwriting its earlier version. An archive that is no zip or has a damaged or non-UTF-8
    CSV member, and a plain file that isn't UTF-8, are listed in ``raw.set_aside_archives`` instead.
    """
    landing_dir = landing_folder(warehouse)
    warehouse.folder("landing").create()
    if isinstance(source, str):
        parts = land_source(warehouse.spark, source, landing_dir, part_bytes)
    else:
        parts = land_archives(source, landing_dir, part_bytes)
    warehouse.overwrite(LANDED_PARTS, parts)
    warehouse.publish(QUARANTINED_ARCHIVES)


def read_landed_parts(warehouse: Warehouse) -> DataFrame:
    """Return the parts of all valid files, adding ``first_line_no`` and ``file_id``.

    The file id depends only on the archive name, the member name and the landed content.
    """
    file_window = Window.partitionBy("archive_id", "member_name")
    content_hash = bit_xor(xxhash64("part_no", "digest")).over(file_window)
    running_line_count = F.sum("line_count").over(file_window.orderBy("part_no"))
    enriched_parts = warehouse.read(LANDED_PARTS).withColumns(
        {
            "faults": count("fault").over(file_window),
            "file_id": xxhash64("archive_name", "member_name", content_hash),
            "first_line_no": running_line_count - col("line_count") + 1,
        }
    )
    return enriched_parts.filter(col("faults") == 0).drop("fault", "faults")


def deduplicate_downloads(parts: DataFrame) -> DataFrame:
    """Deduplicate file parts, keeping those from the earliest download."""
    dedup_keys = ["archive_name", "member_name", "file_id", "part_no"]
    return first_per_group(parts, dedup_keys, ["fetched_at", "archive_id"])


def landed_lines(warehouse: Warehouse, parts: DataFrame | None = None) -> DataFrame:
    """Read the lines of ``parts`` from the landing folder, defaulting to all valid parts."""
    return read_part_lines(
        parts or read_landed_parts(warehouse), landing_folder(warehouse)
    )
