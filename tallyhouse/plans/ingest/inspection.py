"""Inspect source files before loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sha2,
    split,
    trim,
    unhex,
    xxhash64,
)

from tallyhouse.functions.names import ascii_lower
from tallyhouse.operators.quantiles import count_rows
from tallyhouse.operators.ranking import add_row_number
from tallyhouse.sources.archives import list_archive_members
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.unzip import EMPTY, OK

# The source file header, with fields in the order the loader expects.
EXPECTED_HEADER = (
    "Region,Country,Item,Channel,Priority,Ordered,Id,Shipped,Units,Price,Cost,Note"
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FINGERPRINT_WORDS = 3
_LINES_PER_BLOCK = 50_000


def build_inventory(archives: DataFrame) -> DataFrame:
    """List all archive members with their status, size and line count, plus unusable archives."""
    return list_archive_members(archives).drop("header")


def find_unusable_archives(archives: DataFrame) -> DataFrame:
    """List the archives and members that staging would reject and why, without landing files."""
    members = list_archive_members(archives, data_only=True).filter(
        ~col("status").isin(OK, EMPTY)
    )
    reason = col("status").alias("reason")
    return members.select("archive_id", "archive_name", "member_name", reason)


def find_header_mismatches(
    archives: DataFrame, expected: str = EXPECTED_HEADER
) -> DataFrame:
    """Return the positions where a CSV member's header differs from the expected header.

    The loader maps fields by position and ignores the header, so it would silently misread the file.
    """
    actual = split(regexp_replace("header", f"^{_BYTE_ORDER_MARK}", ""), ",")
    pairs = arrays_zip(
        lit(expected.split(",")).alias("expected"), actual.alias("found")
    )
    members = list_archive_members(archives, data_only=True).filter(isnotnull("header"))
    fields = members.select("*", posexplode(pairs).alias("offset", "pair")).select(
        "archive_id",
        "member_name",
        (col("offset") + 1).alias("field_no"),
        col("pair.expected").alias("expected_name"),
        trim("pair.found").alias("found_name"),
    )
    names_match = ascii_lower(col("expected_name")).eqNullSafe(
        ascii_lower(col("found_name"))
    )
    return fields.filter(~names_match)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """For each file, find the first identical file and count the lines seen in earlier files.

    Files are identical if they have the same lines in the same order. Lines are compared by
    SHA-256 digest, so only 32 bytes of each are shuffled. A file's fingerprint combines line hashes
    and positions with a commutative aggregate, so a file of any size can be hashed in parallel.
    """
    digests = materialize(
        lines.select(
            "file_id",
            "line_no",
            unhex(sha2("line_text", 256)).alias("digest"),
            (col("line_text") != "").alias("filled"),
        )
    )
    hashes = [
        xxhash64(lit(seed), "position", "digest") for seed in range(_FINGERPRINT_WORDS)
    ]
    block_no = floor(col("line_no") / _LINES_PER_BLOCK)
    files = materialize(
        add_row_number(digests, ["file_id"], ["line_no"], "position", slice_no=block_no)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if("filled").alias("filled_lines"),
            array(count("*"), *map(bit_xor, hashes)).alias("fingerprint"),
        )
    )
    originals = materialize(
        files.groupBy("fingerprint").agg(F.min("file_id").alias("same_as"))
    )
    seen_lines = col("filled_lines") - coalesce("new_lines", lit(0))
    return (
        files.join(originals, "fingerprint")
        .join(_count_new_lines(digests.filter("filled")), "file_id", "left")
        .select("file_id", "line_count", "same_as", seen_lines.alias("seen_lines"))
    )


def _count_new_lines(digests: DataFrame) -> DataFrame:
    """Count the lines in each file whose text does not appear in any earlier file."""
    occurrences = count_rows(digests, "digest", "file_id")
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min("file_id").alias("file_id"),
        min_by("row_count", "file_id").alias("row_count"),
    )
    return first_occurrences.groupBy("file_id").agg(
        F.sum("row_count").alias("new_lines")
    )
