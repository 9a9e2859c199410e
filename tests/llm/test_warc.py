from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tallyhouse.llm.seekable import SeekableReader
from tallyhouse.llm.warc import (
    fetch_records,
    read_archive,
    read_index,
    resolve_revisits,
    write_archive,
)
from tests.comparing import assert_rows
from tests.llm.corpus import prose, table

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
HUNDRED_BYTE_TEXT = "é" * 50
ROWS = [(n, f"http://example.com/{n}", prose(n, 100)) for n in range(20, 120)] + [
    (3, "http://example.com/ü ", HUNDRED_BYTE_TEXT),
    (2, None, HUNDRED_BYTE_TEXT),
    (None, "", HUNDRED_BYTE_TEXT),
    (4, "a", "x" * 99),
    (5, "b", "x" * 99),
    (6, "c", None),
    (7, "d", ""),
    # A synthetic payload that mimics a WARC record boundary.
    (8, "e", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (9, "f", prose(0, 200_000)),
]
OPTIONS = {"frame_bytes": 3000, "captured_at": datetime(2024, 1, 2, tzinfo=UTC)}


def read_bundles(archive_dir):
    return {
        path.name: path.read_bytes() for path in (archive_dir / "bundles").iterdir()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(
        table(spark, ROWS + ROWS[:3], PAGE_SCHEMA), str(archive_dir), **OPTIONS
    )
    return archive_dir


def test_round_trip_returns_each_page_once(spark, archive):
    records_df = resolve_revisits(read_archive(spark, str(archive)))
    columns = (
        "page_id",
        "url",
        "CAST(payload AS STRING)",
        "record_type",
        "response_page_id",
    )
    expected = [
        (
            n,
            url,
            html or "",
            *(("revisit", 2) if n in (3, None) else ("response", None)),
        )
        for n, url, html in ROWS
    ]
    assert_rows(records_df.selectExpr(*columns), expected)


def test_bundles_are_readable_by_standard_zstd_decompressor(archive):
    decompressor = zstandard.ZstdDecompressor()
    bundles = read_bundles(archive).values()
    content = b"".join(
        decompressor.stream_reader(compressed).readall() for compressed in bundles
    )
    assert content.count(b"WARC-Date: 2024-01-02T00:00:00Z\r\n") == len(ROWS)
    assert content.count(HUNDRED_BYTE_TEXT.encode()) == 1


def test_index_locates_each_record_within_its_frame(spark, archive):
    index_entries = read_index(spark, str(archive)).collect()
    assert any(entry.frame > 0 and entry.offset > 0 for entry in index_entries)
    for entry in index_entries:
        with open(archive / "bundles" / f"{entry.bundle:06d}.warc.zst", "rb") as file:
            record = SeekableReader(file).frame(entry.frame)[entry.offset :][
                : entry.length
            ]
        assert record.startswith(b"WARC/1.1\r\n") and entry.record_id.encode() in record


def test_fetch_reads_only_requested_frames_and_full_scan_detects_corruption(
    spark, archive, tmp_path
):
    write_archive(
        table(spark, ROWS[::-1], PAGE_SCHEMA, partitions=1), str(tmp_path), **OPTIONS
    )
    assert read_bundles(tmp_path) == read_bundles(archive)
    for name, content in read_bundles(tmp_path).items():
        # Deliberately corrupt the first frame of every bundle.
        (tmp_path / "bundles" / name).write_bytes(content[:40] + b"?!" + content[42:])
    requested_df = read_index(spark, str(tmp_path)).filter("frame > 0")
    page_ids = {row.page_id for row in requested_df.collect()}
    fetched_df = fetch_records(requested_df, str(tmp_path)).select("page_id", "url")
    assert_rows(fetched_df, [(n, url) for n, url, _ in ROWS if n in page_ids])
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    write_archive(
        table(spark, [(1, "a\r\nWARC-Page-ID: 9", "x")], PAGE_SCHEMA), str(tmp_path)
    )
    result_df = read_archive(spark, str(tmp_path)).select("page_id", "url")
    assert_rows(result_df, [(1, "a%0D%0AWARC-Page-ID: 9")])


def test_write_to_existing_archive_fails_without_modifying_it(spark, archive):
    original_bundles = read_bundles(archive)
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(table(spark, ROWS[:1], PAGE_SCHEMA), str(archive))
    assert read_bundles(archive) == original_bundles


def test_handles_empty_input(spark, tmp_path):
    write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
