"""Tests for staging and loading downloads. The malformed files in this module are synthetic."""

import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyhouse.plans.ingest.loading import RawLoader
from tallyhouse.plans.ingest.refresh import load_new_landed_files
from tallyhouse.plans.ingest.staging import QUARANTINED_ARCHIVES, landed_lines, stage
from tallyhouse.sources.landing import read_landing, write_landing
from tallyhouse.sources.text_parts import BLOCK_SIZE, Block, map_records
from tallyhouse.sources.unzip import land_archive, list_members
from tests.comparing import assert_rows, list_stored_files
from tests.samples import GOLDEN_CSV_FILE, make_csv_line, lines, make_zip

BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "the downloads"
    (source_dir / "2024").mkdir(parents=True)
    return source_dir


def test_files_are_deduplicated_by_name_and_content(reopen, source):
    def stage_and_load(text):
        (source / "a.zip").write_bytes(make_zip(("in/a.csv", text)))
        loader = RawLoader(reopen())
        stage(loader.warehouse, str(source))
        load_new_landed_files(loader)
        return loader

    assert stage_and_load(GOLDEN_CSV_FILE).sales().count() == 7
    assert stage_and_load(GOLDEN_CSV_FILE.replace("\n", "\r\n")).sales().count() == 7
    loader = stage_and_load(f"header\n{make_csv_line(region=BOM + 'Asia')}\nbad")
    assert_rows(loader.sales().filter("region LIKE '_Asia'").select("line_no"), [(1,)])
    assert_rows(
        loader.quarantine().select(
            "archive_name", "member_name", "line_no", "line_text"
        ),
        [("a.zip", "in/a.csv", 2, "bad")],
    )


def test_chunked_staging_yields_same_lines_for_plain_and_zipped_files(
    warehouse, source
):
    data_lines = [BOM + "é" * (n % 40) for n in range(300)] + [
        "x" * 2 * BLOCK_SIZE,
        "",
        "end",
    ]
    content = "\r\n".join(["head", *data_lines]).encode()
    (source / "2024" / "plain.CSV").write_bytes(content)
    (source / "packed.zip").write_bytes(make_zip(("packed.csv", content)))
    (source / "old.csv").write_bytes(content + b"\n\xff")
    stage(warehouse, str(source), part_bytes=5000)
    assert_rows(
        landed_lines(warehouse).select("member_name", "line_no", "line_text"),
        [
            (name, *row)
            for name in ("2024/plain.CSV", "packed.csv")
            for row in enumerate(data_lines, 1)
        ],
    )
    quarantined_df = warehouse.read(QUARANTINED_ARCHIVES).select(
        "member_name", "reason"
    )
    assert_rows(quarantined_df, [("old.csv", "not_utf8")])


def test_plain_file_overwrites_landed_file_with_same_name(warehouse, source):
    for content in (b"head\r\nold\r\nlines\r\n", b"head\rnew"):
        (source / "sales.csv").write_bytes(content)
        stage(warehouse, str(source / "sales.csv"))
    (landed_file,) = list_stored_files(warehouse, "landing")
    assert (landed_file.name, landed_file.read_bytes()) == ("sales.csv", b"new\n")
    landed_file.write_bytes(b"now\n")
    with pytest.raises(PythonException, match="stage the source again"):
        landed_lines(warehouse).collect()


def test_land_archive_opens_each_csv_once_and_skips_other_members(
    tmp_path, monkeypatch
):
    content = make_zip(("a.csv", "head\n1"), ("notes.txt", "x"), ("b.csv", "head\n2"))
    opened_members = []
    original_open = zipfile.ZipFile.open

    def spy_open(archive, entry):
        opened_members.append(entry.filename)
        return original_open(archive, entry)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    land_archive(f"file:{tmp_path}", 1000, {"archive_id": 1, "zip_bytes": content})
    assert opened_members == ["a.csv", "b.csv"]


def test_list_members_uses_bounded_memory_for_long_lines():
    content = make_zip(("endless.txt", "x" * 20_000_000))
    tracemalloc.start()
    (member,) = list_members(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert member.line_count == 1 and peak_bytes < 2_000_000


def test_map_records_splits_large_files_into_small_batches():
    def generate_blocks(row):
        return (Block(line_no, "x" * BLOCK_SIZE) for line_no in range(row["blocks"]))

    schema = pa.schema({"first_line_no": pa.int64(), "lines": pa.string()})
    batches = list(
        map_records(generate_blocks, schema, [pa.record_batch({"blocks": [1001]})])
    )
    assert max(batch.nbytes for batch in batches) < 1_000_000
    assert pa.Table.from_batches(batches)["first_line_no"].to_pylist() == list(
        range(1001)
    )


def test_landing_round_trip_preserves_leading_bom(spark, tmp_path):
    write_landing(lines(spark, [BOM + "a"] * 4).coalesce(2), str(tmp_path))
    assert_rows(
        read_landing(spark, str(tmp_path)).select("line_text"), [(BOM + "a",)] * 4
    )


def test_overwritten_external_file_is_reloaded(spark, warehouse, source):
    loader = RawLoader(warehouse)
    for order_id in ("1", "22"):
        (source / "a.csv").write_text(make_csv_line(order_id=order_id))
        assert [
            loader.load_new_files(read_landing(spark, str(source))) for _ in "12"
        ] == [1, 0]
    assert_rows(loader.sales().select("order_id"), [(1,), (22,)])
