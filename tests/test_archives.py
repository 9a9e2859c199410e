"""Tests for archive staging and inspection. The corrupt archives are synthetic."""

import io
import re
import zipfile
import zlib
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.ingest import queries
from tallyhouse.plans.ingest.inspection import (
    EXPECTED_HEADER,
    find_header_mismatches,
    build_inventory,
)
from tallyhouse.plans.ingest.staging import (
    QUARANTINED_ARCHIVES,
    landed_lines,
    landing_folder,
    stage,
)
from tallyhouse.sources.datasets import input_path
from tallyhouse.sources.landing import read_landing
from tallyhouse.sources.text_parts import BLOCK_SIZE
from tallyhouse.sources.unzip import list_members
from tests.comparing import assert_rows, list_stored_files
from tests.samples import make_archives_df, make_zip

LATIN_1_CSV = "head\nCôte\n".encode("latin-1")
CORRUPT_ZIP = make_zip(("good.csv", "head\nkept"), ("bad.csv", "head\nxyz")).replace(
    b"xyz", b"\xffyz"
)
TRUNCATED_ZIP = make_zip(("a.csv", "head\nline"))[:-30]


def get_staged_lines(warehouse, archives_df):
    stage(warehouse, archives_df)
    return landed_lines(warehouse).select(
        "archive_id", "member_name", "line_no", "line_text"
    )


def test_staging_strips_headers_and_handles_mixed_line_endings(spark, warehouse):
    content = make_zip(
        ("twice.csv", "head\nfirst"),
        ("twice.csv", "head\nlast"),
        ("in/späte.CSV", "\ufeffhead\r\na\rb\n\n c\u2028d\r\n"),
        ("header only.csv", "head\n"),
        ("empty.csv", ""),
        ("folder.csv/", ""),
        ("notes.txt", LATIN_1_CSV),
    )
    staged_df = get_staged_lines(warehouse, make_archives_df(spark, content))
    lines = ["a", "b", "", " c\u2028d"]
    expected = [
        (1, "in/späte.CSV", *numbered_line) for numbered_line in enumerate(lines, 1)
    ]
    assert_rows(staged_df, [(1, "twice.csv", 1, "last"), *expected])
    landing_df = read_landing(spark, landing_folder(warehouse)).select("line_text")
    assert_rows(landing_df, [(text,) for text in ["last", *lines]])


def test_line_numbers_are_preserved_across_blocks(spark, warehouse):
    lines = ["é" * (i % 7) for i in range(20_000)] + ["x" * 3 * BLOCK_SIZE, "", "end"]
    content = make_zip(("big.csv", "\r\n".join(["head", *lines])))
    staged_df = get_staged_lines(warehouse, make_archives_df(spark, content))
    assert_rows(staged_df.select("line_no", "line_text"), enumerate(lines, 1))


def test_invalid_archives_are_quarantined_entirely(spark, warehouse):
    mixed_encoding_zip = make_zip(("good.csv", "head\nkept"), ("old.csv", LATIN_1_CSV))
    archives_df = make_archives_df(
        spark, CORRUPT_ZIP, TRUNCATED_ZIP, b"<html>Not found</html>", mixed_encoding_zip
    )
    assert get_staged_lines(warehouse, archives_df).isEmpty() and not list_stored_files(
        warehouse, "landing"
    )
    assert_rows(
        warehouse.read(QUARANTINED_ARCHIVES).drop("archive_name"),
        [
            (1, "bad.csv", "damaged"),
            (2, None, "unreadable"),
            (3, None, "unreadable"),
            (4, "old.csv", "not_utf8"),
        ],
    )


def test_staging_overwrites_existing_landing_files(spark, warehouse):
    landing_dir = landing_folder(warehouse)
    for text in ("old", "new"):
        stage(warehouse, make_archives_df(spark, make_zip(("a.csv", f"head\n{text}"))))
    assert_rows(read_landing(spark, landing_dir).select("line_text"), [("new",)])


def test_inventory_describes_every_member(spark):
    non_csv_zip = make_zip(("empty", ""), ("old.txt", LATIN_1_CSV))
    archives_df = make_archives_df(
        spark, CORRUPT_ZIP, TRUNCATED_ZIP, make_zip(("folder/", "")), non_csv_zip
    )
    assert_rows(
        build_inventory(archives_df).drop("archive_name"),
        [
            (1, "good.csv", "ok", 9, 2),
            (1, "bad.csv", "damaged", None, None),
            (2, None, "unreadable", None, None),
            (3, None, "empty", None, None),
            (4, "empty", "ok", 0, 0),
            (4, "old.txt", "not_utf8", 10, None),
        ],
    )


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_single_byte_corruption_never_raises_or_reports_wrong_counts(method):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr("späte.csv", "head\r\nline")
    for position in range(buffer.tell()):
        content = bytearray(buffer.getvalue())
        content[position] ^= 0xFF
        for member in list_members(bytes(content)):
            assert member.status != "ok" or (member.byte_count, member.line_count) == (
                10,
                2,
            )


def test_headers_are_compared_by_position(spark):
    content = make_zip(
        ("same.csv", "\ufeff" + EXPECTED_HEADER.upper().replace(",", " , ") + "\rline"),
        ("swapped.csv", EXPECTED_HEADER.replace("Price,Cost", "Cost,Price")),
        ("short.csv", EXPECTED_HEADER.removesuffix(",Note")),
        ("long.csv", EXPECTED_HEADER + ","),
        ("quoted.csv", EXPECTED_HEADER.replace("Id", '"Id"')),
        ("empty.csv", ""),
        ("old.csv", LATIN_1_CSV),
        ("other.txt", "anything"),
    )
    assert_rows(
        find_header_mismatches(make_archives_df(spark, content, TRUNCATED_ZIP)).drop(
            "archive_id"
        ),
        [
            ("swapped.csv", 10, "Price", "Cost"),
            ("swapped.csv", 11, "Cost", "Price"),
            ("short.csv", 12, "Note", None),
            ("long.csv", 13, None, ""),
            ("quoted.csv", 7, "Id", '"Id"'),
        ],
    )


def test_staging_matches_zipfile_reference(spark, medium_dir):
    expected, rejected_ids = [], set()
    for row in pq.read_table(input_path(medium_dir, "source_archives")).to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            names = {
                name for name in archive.namelist() if name.lower().endswith(".csv")
            }
            text_by_member = {name: archive.read(name).decode() for name in names}
        except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
            rejected_ids.add((row["archive_id"],))
            continue
        for name, text in text_by_member.items():
            lines = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))
            expected += [
                (row["archive_id"], name, *line) for line in enumerate(lines[1:], 1)
            ]
    assert_rows(queries.stage_archives(spark, medium_dir), expected)
    quarantined_df = queries.set_aside_archives(spark, medium_dir)
    assert_rows(quarantined_df.select("archive_id").distinct(), rejected_ids)


def test_inventory_and_header_drift_match_zipfile_reference(spark, large_dir):
    expected_inventory, expected_mismatches = [], []
    for row in pq.read_table(input_path(large_dir, "source_archives")).to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        for name in {name for name in archive.namelist() if not name.endswith("/")}:
            try:
                content = archive.read(name)
                content.decode()
            except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
                continue
            expected_inventory.append(
                (row["archive_id"], name, len(content), len(content.splitlines()))
            )
            if content and name.lower().endswith(".csv"):
                header = content.splitlines()[0].decode("utf-8-sig")
                actual_fields = [field.strip(" ") for field in header.split(",")]
                pairs = enumerate(
                    zip_longest(EXPECTED_HEADER.split(","), actual_fields), 1
                )
                expected_mismatches += [
                    (row["archive_id"], name, field_no, *pair)
                    for field_no, pair in pairs
                    if None in pair or pair[0].lower() != pair[1].lower()
                ]
    valid_df = queries.archive_inventory(spark, large_dir).filter("status = 'ok'")
    assert_rows(valid_df.drop("archive_name", "status"), expected_inventory)
    assert_rows(queries.header_drift(spark, large_dir), expected_mismatches)
