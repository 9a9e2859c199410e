from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import timestamp_diff

from tallyhouse.crosscheck import build_expected_sql
from tallyhouse.schema import DELIVERY, to_ddl
from tallyhouse.sources.datasets import read_input
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.streaming.job import STATE_SETTINGS
from tallyhouse.streaming.loading import EnrichmentJob, LandingLoad
from tallyhouse.streaming.monitoring import ConflictAlertsJob, QualityWindowsJob
from tallyhouse.streaming.orders import DailyTotalsJob, OrderDeduplicationJob
from tests.comparing import assert_matches_sql, assert_rows, list_stored_files
from tests.samples import deliveries, jan, sale

DELIVERIES_TABLE = "raw_sales_deliveries"
# Maps each query name to its job class, streaming source table and any lookup tables.
JOBS = {
    "stream_landing_load": (LandingLoad, "landing_lines"),
    "stream_dedup_earliest": (OrderDeduplicationJob, DELIVERIES_TABLE),
    "stream_revenue_by_date": (DailyTotalsJob, DELIVERIES_TABLE),
    "stream_enrich_orders": (
        EnrichmentJob,
        DELIVERIES_TABLE,
        "stored_country",
        "stored_product",
    ),
    "stream_quality_windows": (QualityWindowsJob, DELIVERIES_TABLE),
    "stream_conflict_alerts": (ConflictAlertsJob, DELIVERIES_TABLE),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that feeds batches of rows to a job, restarting it for each batch."""

    def run_batches(job, *batches):
        for rows in batches:
            deliveries(spark, *rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path)
            )
            stream_df = spark.readStream.schema(to_ddl(DELIVERY)).parquet(str(tmp_path))
            job.start(stream_df).awaitTermination()
        return job.result()

    return run_batches


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, reopen, awkward_dir, tmp_path, stop_before_commit, monkeypatch, name
):
    job_class, *tables = JOBS[name]
    input_df, *lookup_dfs = (read_input(spark, awkward_dir, table) for table in tables)
    input_dir = str(tmp_path / "inbox")
    input_df.repartition(3).write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema(input_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )

    stop_before_commit(job_class.name, 1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job_class(reopen(), *lookup_dfs).start(stream_df).awaitTermination()

    job = job_class(reopen(), *lookup_dfs)
    original_commit = job.journal.commit

    def commit_then_fail(batch_no):
        original_commit(batch_no)
        raise InterruptedError("stopped before Spark recorded the batch")

    monkeypatch.setattr(job.journal, "commit", commit_then_fail)
    with pytest.raises(StreamingQueryException, match="before Spark recorded"):
        job.start(stream_df).awaitTermination()

    job = job_class(reopen(), *lookup_dfs)
    job.start(stream_df).awaitTermination()
    assert job.journal.committed() == [0, 1, 2]
    assert_matches_sql(job.result(), build_expected_sql(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["stream_dedup_earliest", "stream_quality_windows", "stream_conflict_alerts"],
)
def test_compaction_preserves_results_even_when_interrupted(
    spark, reopen, awkward_dir, tmp_path, stop_before_commit, name
):
    job_class, table = JOBS[name]
    input_df = read_input(spark, awkward_dir, table)
    input_dir = str(tmp_path / "inbox")
    input_df.repartition(4).write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema(input_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    stop_before_commit(job_class.name, 2)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job_class(reopen(), compact_every=2).start(stream_df).awaitTermination()
    job = job_class(reopen(), compact_every=2)
    job.start(stream_df).awaitTermination()
    published_df = spark.table(job.warehouse.catalog_name(job.views[0]))
    assert_matches_sql(published_df, build_expected_sql(name), awkward_dir)


def test_compaction_deletes_only_compacted_batches_from_current_run(warehouse, feed):
    table_dir = Path(warehouse.path("raw", "live_orders").removeprefix("file:"))
    # Simulate a partition directory created by an earlier run.
    (table_dir / "batch_no=0").mkdir(parents=True)
    batches = [sale(1, 9), sale(2, 4)], [sale(1, 7)], [sale(1, 3)], [sale(1, 5)]
    orders_df = feed(OrderDeduplicationJob(warehouse, compact_every=1), *batches)
    expected = [(1, jan(3), 4), (2, jan(4), 1)]
    assert_rows(orders_df.select("order_id", "order_date", "rows_seen"), expected)
    assert {path.name for path in table_dir.glob("batch_no=*")} == {
        f"batch_no={n}" for n in (0, 2, 3)
    }


def test_late_version_with_earlier_date_retracts_previous_daily_total(warehouse, feed):
    totals_df = feed(
        DailyTotalsJob(warehouse, compact_every=0),
        [sale(1, 9)],
        [sale(1, 3), sale(1, 5)],
    )
    assert_rows(totals_df, [(jan(3), 1, 200.0, 80.0)])


def test_late_row_merges_two_sessions_at_exact_24_hour_gap(spark, warehouse, feed):
    def make_event(offset_hours, units_sold, load_no):
        loaded_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=offset_hours)
        return sale(1, units_sold=units_sold, loaded_at=loaded_at, load_no=load_no)

    on_time_rows = [
        make_event(0, 1, 1),
        make_event(1, 2, 1),
        make_event(49, 2, 1),
        make_event(50, 3, 1),
    ]
    late_rows = [make_event(25, 1, 2)] * 3 + [make_event(74.001, 4, 2)]
    job = ConflictAlertsJob(warehouse)
    scratch_root = Folder(
        spark.sparkContext, create_scratch_folder(spark, "any").rpartition("/")[0]
    )
    warehouse.folder().create()
    folders_before = scratch_root.names()
    alerts_df = feed(job, on_time_rows, late_rows)
    assert scratch_root.names() == folders_before
    duration_hours = timestamp_diff("HOUR", "first_loaded_at", "last_loaded_at")
    assert job.journal.committed() == [0, 1]
    assert_rows(
        alerts_df.select(duration_hours, "row_count", "version_count"), [(50, 7, 3)]
    )


def test_deduplication_treats_negative_zero_as_zero(spark, warehouse, feed):
    rows = [sale(1, unit_cost=0.0), sale(1, unit_cost=-0.0)]
    lookup_df = deliveries(spark, *rows)
    assert feed(EnrichmentJob(warehouse, lookup_df, lookup_df), rows).count() == 1


def test_replay_splits_single_file_load_into_multiple_batches(
    spark, warehouse, tmp_path
):
    path = str(tmp_path / "table")
    job = OrderDeduplicationJob(warehouse)
    deliveries(spark, *map(sale, range(30))).coalesce(1).write.parquet(path)
    assert job.replay(path, DELIVERY).count() == 30
    assert job.journal.committed() == [0, 1, 2]


def test_state_is_stored_off_heap_without_session_config(spark, warehouse, feed):
    for config_key in STATE_SETTINGS:
        spark.conf.unset(config_key)
    feed(OrderDeduplicationJob(warehouse), [sale(1)])
    assert any(
        path.suffix == ".changelog" for path in list_stored_files(warehouse, "_streams")
    )


def test_checkpoint_mismatch_raises_instead_of_dropping_rows(
    warehouse, feed, monkeypatch
):
    job = OrderDeduplicationJob(warehouse)
    original_path = warehouse.path
    feed(job, [sale(1)])
    monkeypatch.setattr(
        warehouse,
        "path",
        lambda *parts: original_path(*parts).replace("_streams", "_new"),
    )
    with pytest.raises(StreamingQueryException, match="not the one that fed"):
        feed(job, [sale(2)])
