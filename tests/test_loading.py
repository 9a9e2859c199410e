"""Tests for raw loading. The malformed lines in this module are synthetic."""

import pytest
from tallyhouse.plans.ingest import queries
from tallyhouse.plans.ingest.loading import RAW_SALES, REJECTED_LINES, RawLoader
from tests.comparing import assert_rows, connect_duckdb, query_duckdb, list_stored_files
from tests.samples import make_csv_line, lines

FILES = [
    [make_csv_line(), make_csv_line(), "bad"],
    [make_csv_line(order_id="x")],
    [make_csv_line()],
    [make_csv_line(), make_csv_line(), "bad"],
]
EXPECTED_SUMMARY = [(1, 2, 1), (2, 0, 1), (3, 1, 0), (4, 2, 1)]


def summary(loader):
    return loader.file_summary().select("file_id", "loaded_rows", "rejected_rows")


def test_reload_appends_duplicate_rows(spark, warehouse, reopen):
    RawLoader(warehouse).load(lines(spark, *FILES))
    loader = RawLoader(reopen())
    loader.load(lines(spark, *FILES))
    assert_rows(
        summary(loader),
        [
            (file_id, 2 * loaded, 2 * rejected)
            for file_id, loaded, rejected in EXPECTED_SUMMARY
        ],
    )


@pytest.mark.parametrize("batch_no", [1, 2, 3])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, warehouse, reopen, stop_before_commit, batch_no
):
    source_df = lines(spark, *FILES)
    stop_before_commit("raw_load", batch_no)
    with pytest.raises(InterruptedError):
        RawLoader(warehouse).load_new_files(source_df, batches=8)
    assert_rows(summary(RawLoader(reopen())), EXPECTED_SUMMARY[: batch_no - 1])

    loader = RawLoader(reopen())
    assert loader.load_new_files(source_df) == 1
    assert_rows(summary(loader), EXPECTED_SUMMARY)
    assert loader.warehouse.read(RAW_SALES).count() == 5

    files_after_load = list_stored_files(warehouse)
    assert RawLoader(reopen()).load_new_files(source_df) == 0
    assert list_stored_files(warehouse) == files_after_load


def test_replay_moves_lines_out_of_quarantine_once(
    spark, warehouse, stop_before_commit
):
    loader = RawLoader(warehouse)
    other_dialect_line = make_csv_line(
        order_date="02.01.2015", unit_price="$20"
    ).replace(",", ";")
    loader.load(
        lines(spark, [make_csv_line(), other_dialect_line, "bad", other_dialect_line])
    )
    stop_before_commit("raw_load", 2)
    with pytest.raises(InterruptedError):
        loader.replay_quarantine()
    assert_rows(summary(loader), [(1, 1, 3)])

    assert_rows(
        loader.replay_quarantine().select("line_no", "unit_price"),
        [(2, 20.0), (4, 20.0)],
    )
    assert loader.replay_quarantine().isEmpty()
    assert_rows(summary(loader), [(1, 3, 1)])
    assert_rows(
        spark.table(warehouse.catalog_name(REJECTED_LINES)).select("line_text"),
        [("bad",)],
    )


def test_staged_batch_is_not_visible_in_catalog_until_committed(spark, warehouse):
    def get_row_counts():
        tables_df = spark.sql(f"SHOW TABLES IN {warehouse.prefix}raw").where(
            "NOT isTemporary"
        )
        return {
            name: spark.table(f"{layer}.{name}").count()
            for layer, name, _ in tables_df.collect()
        }

    loader = RawLoader(warehouse)
    loader.load(lines(spark, *FILES))
    batch_no = loader.stage(lines(spark, *FILES))
    assert get_row_counts() == {
        "raw_sales_data": 5,
        "rejected_lines": 3,
        "finished_files": 4,
    }
    loader.journal.commit(batch_no)
    assert get_row_counts() == {
        "raw_sales_data": 10,
        "rejected_lines": 6,
        "finished_files": 8,
    }


def test_each_distinct_download_is_stored_by_the_first_run_that_finds_it(
    spark, medium_dir
):
    staged_pdf = queries.stage_archives(spark, medium_dir).toPandas()
    downloads_pdf = query_duckdb(
        medium_dir, "SELECT * EXCLUDE zip_bytes FROM source_archives"
    )
    lines_pdf = staged_pdf.merge(downloads_pdf).sort_values("line_no")
    seen, expected = set(), []
    group_keys = ["fetched_at", "archive_id", "archive_name", "member_name"]
    for (
        fetched_at,
        archive_id,
        archive_name,
        member_name,
    ), file_pdf in lines_pdf.groupby(group_keys):
        if (dedup_key := (archive_name, member_name, *file_pdf.line_text)) not in seen:
            seen.add(dedup_key)
            run_no = 1 if fetched_at.tz_localize("UTC") < queries.FIRST_RUN_AT else 2
            expected += [
                (int(archive_id), member_name, line_no, run_no)
                for line_no in file_pdf.line_no
            ]
    stored_df = queries.ingest_new_downloads(spark, medium_dir)
    assert len(expected) < len(staged_pdf)
    assert_rows(
        stored_df.select("archive_id", "member_name", "line_no", "run_no"), expected
    )
    assert stored_df.where(
        "NOT accepted AND coalesce(order_id, units_sold) IS NOT NULL"
    ).isEmpty()
