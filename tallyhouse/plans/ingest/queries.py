"""Ingestion jobs. Each reads a directory of input tables and runs in an isolated warehouse."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from tallyhouse.plans.ingest import inspection, refresh
from tallyhouse.plans.ingest.loading import PARSED_LINES, RawLoader
from tallyhouse.plans.ingest.staging import landed_lines, landing_folder, stage
from tallyhouse.plans.quality.report import ChecksFailed
from tallyhouse.schema import LINE, SALES
from tallyhouse.sources.datasets import input_path, read_input
from tallyhouse.sources.landing import read_landing, write_landing
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

# The first incremental run only sees downloads fetched before this timestamp.
FIRST_RUN_AT = datetime(2024, 2, 1, tzinfo=UTC)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the archives and summarize row counts and checks per relation.

    Failed checks are reported in the summary instead of being raised.
    """
    warehouse = Warehouse.scratch(spark)
    with suppress(ChecksFailed):
        refresh.full_refresh(input_path(data_dir, "source_archives"), warehouse)
    return refresh.summarize_run(warehouse)


def stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archives' CSV members without their headers and return the landed lines."""
    warehouse = Warehouse.scratch(spark)
    stage(warehouse, read_input(spark, data_dir, "source_archives"))
    return landed_lines(warehouse).select(
        "archive_id", "member_name", "line_no", "line_text"
    )


def ingest_new_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads and return every stored line with its lineage.

    The first run sees only the early downloads, the second sees all, and the third finds none new.
    """
    warehouse = Warehouse.scratch(spark)
    archives = read_input(spark, data_dir, "source_archives")
    last_batches = []
    for available in (
        archives.filter(col("fetched_at") < FIRST_RUN_AT),
        archives,
        archives,
    ):
        loader = RawLoader(warehouse.reopened())
        stage(loader.warehouse, available)
        refresh.load_new_landed_files(loader)
        last_batches.append(loader.journal.next_number() - 1)
    prior_runs = F.filter(
        lit(last_batches), lambda last_batch: last_batch < col("batch_no")
    )
    lines = loader.journal.read(PARSED_LINES).withColumn("run_no", size(prior_runs) + 1)
    return lines.select(
        "archive_id",
        "member_name",
        "line_no",
        "run_no",
        "accepted",
        "order_id",
        "units_sold",
    )


def set_aside_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives that staging rejects and that must be re-downloaded, with reasons."""
    return inspection.find_unusable_archives(
        read_input(spark, data_dir, "source_archives")
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contents of each downloaded archive and flag unusable downloads or members."""
    return inspection.build_inventory(read_input(spark, data_dir, "source_archives"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source file header fields that differ from the expected schema."""
    return inspection.find_header_mismatches(
        read_input(spark, data_dir, "source_archives")
    )


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that were fully or partially redelivered."""
    return inspection.find_duplicate_files(read_input(spark, data_dir, "landing_lines"))


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into a new raw table, skipping bad lines, and return that table."""
    loader = RawLoader(Warehouse.scratch(spark))
    loader.load(read_landing(spark, _stage_landing_files(loader.warehouse, data_dir)))
    return loader.sales().select(*SALES)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return each quarantined line with its location and first error."""
    return _loaded(spark, data_dir).quarantine().select(*LINE, "reason", "bad_column")


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move quarantined lines that parse in another dialect to the raw table and return them."""
    return _loaded(spark, data_dir).replay_quarantine()


def rerun_load_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build twice from the same files: the raw table doubles, the marts don't change."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = _stage_landing_files(warehouse, data_dir)

    def run(run_no: int) -> DataFrame:
        layers = refresh.load_and_build(warehouse, read_landing(spark, landing_dir))
        totals = refresh.compute_control_totals(layers)
        return materialize(totals.select(lit(run_no).alias("run_no"), "*"))

    return run(1).unionByName(run(2))


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume it twice, and summarize the stored data per file.

    The first attempt stops in the worst-case state, with a batch written but not committed. The
    second completes the load and the third is a no-op.
    """
    warehouse = Warehouse.scratch(spark)
    lines = read_input(spark, data_dir, "landing_lines")
    interrupted_loader = RawLoader(warehouse)
    started_batches = interrupted_loader.unfinished(lines, batches=3)[:2]
    for batch in started_batches[:-1]:
        interrupted_loader.load(batch)
    for batch in started_batches[-1:]:
        interrupted_loader.stage(batch)
    for _attempt in range(2):
        RawLoader(warehouse).load_new_files(lines)
    return RawLoader(warehouse).file_summary()


def _stage_landing_files(warehouse: Warehouse, data_dir: str) -> str:
    landing_dir = landing_folder(warehouse)
    write_landing(read_input(warehouse.spark, data_dir, "landing_lines"), landing_dir)
    return landing_dir


def _loaded(spark: SparkSession, data_dir: str) -> RawLoader:
    loader = RawLoader(Warehouse.scratch(spark))
    loader.load(read_input(spark, data_dir, "landing_lines"))
    return loader
