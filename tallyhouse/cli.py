"""Load, build, validate and query a sales warehouse."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES, register_auxiliary_tables
from tallyhouse.plans.incremental.delivering import LiveLayers
from tallyhouse.plans.incremental.gate import LoadGate
from tallyhouse.plans.incremental.ledger import OrderLedger
from tallyhouse.plans.ingest import staging
from tallyhouse.plans.ingest.loading import RawLoader
from tallyhouse.plans.ingest.parsing import STANDARD_DIALECT, Dialect
from tallyhouse.plans.ingest.refresh import (
    full_refresh,
    load_new_landed_files,
    get_stored_layers,
)
from tallyhouse.plans.model.layers import CLEAN_SALES
from tallyhouse.plans.quality import report
from tallyhouse.plans.quality.enforcing import build_strict_layer
from tallyhouse.plans.quality.snapshot import store_snapshot
from tallyhouse.schema import DELIVERY, to_ddl
from tallyhouse.session import session_builder
from tallyhouse.sources.landing import read_landing, stream_landing
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.loading import LandingLoad

MAX_DISPLAY_ROWS = 100


def run(args: argparse.Namespace) -> None:
    """Run a full refresh: stage, load, build and check. Fails if any check fails."""
    full_refresh(args.source, _get_warehouse(args), Dialect(args.fields))


def stage(args: argparse.Namespace) -> None:
    """Stage zipped and plain CSV files without headers, and list quarantined files."""
    warehouse = _get_warehouse(args)
    staging.stage(warehouse, args.source)
    _show_or_write(warehouse.read(staging.QUARANTINED_ARCHIVES))


def load(args: argparse.Namespace) -> None:
    """Append landing files to the raw table and quarantine malformed lines."""
    warehouse = _get_warehouse(args)
    loader = RawLoader(warehouse, Dialect(args.fields))
    if args.landing and args.resume:
        loader.load_new_files(read_landing(warehouse.spark, args.landing), args.batches)
    elif args.landing:
        loader.load(read_landing(warehouse.spark, args.landing))
    elif args.resume:
        load_new_landed_files(loader, args.batches)
    else:
        loader.load(staging.landed_lines(warehouse))


def follow(args: argparse.Namespace) -> None:
    """Stream landing files as they arrive, loading each exactly once."""
    warehouse = _get_warehouse(args)
    lines = stream_landing(
        warehouse.spark, args.landing or staging.landing_folder(warehouse)
    )
    LandingLoad(warehouse, Dialect(args.fields)).start(
        lines, args.every
    ).awaitTermination()


def replay(args: argparse.Namespace) -> None:
    """Move quarantined lines that parse under another CSV dialect to the raw table."""
    recovered_df = RawLoader(
        _get_warehouse(args), Dialect(args.fields)
    ).replay_quarantine()
    print(f"Recovered lines: {recovered_df.count()}")


def build(args: argparse.Namespace) -> None:
    """Rebuild the clean table, dimensions, fact table and marts from all stored rows."""
    layers = get_stored_layers(_get_warehouse(args)).build()
    if args.strict:
        build_strict_layer(layers.warehouse, layers[CLEAN_SALES.name])


def snapshot(args: argparse.Namespace) -> None:
    """Snapshot the channel mart as a baseline for later checks."""
    _show_or_write(store_snapshot(get_stored_layers(_get_warehouse(args))))


def check(args: argparse.Namespace) -> None:
    """Run all data quality checks on the latest build. Fails if any check fails."""
    layers = get_stored_layers(_get_warehouse(args))
    snapshot_df = (
        layers.warehouse.spark.read.parquet(args.snapshot) if args.snapshot else None
    )
    results_df = report.check_layers(layers, snapshot_df)
    if args.store_violations:
        report.store_violations(layers, snapshot_df)
    _show_or_write(results_df.orderBy("relation", "check_name"))
    report.raise_on_failed_checks(results_df)


def deliver(args: argparse.Namespace) -> None:
    """Incrementally merge numbered loads into all layers without a rebuild."""
    warehouse = _get_warehouse(args)
    validator = LoadGate(warehouse, checking=not args.unchecked)
    ledger = OrderLedger(warehouse, buckets=args.buckets)
    layers = LiveLayers(warehouse, RawLoader(warehouse).sales(), validator, ledger)
    merged = layers.deliver(
        warehouse.spark.read.schema(to_ddl(DELIVERY)).parquet(args.deliveries)
    )
    layers.update_side_tables()
    print(f"Merged loads: {merged}")


def withdraw(args: argparse.Namespace) -> None:
    """Roll back a delivered load, restoring the rows it replaced."""
    layers = get_stored_layers(_get_warehouse(args))
    layers.withdraw(args.load_no)
    layers.update_side_tables()


def compact(args: argparse.Namespace) -> None:
    """Compact the order ledger's loads into a single base without changing query results."""
    warehouse = _get_warehouse(args)
    ledger = OrderLedger(warehouse, buckets=args.buckets)
    LiveLayers(warehouse, RawLoader(warehouse).sales(), ledger=ledger).compact()


def sql(args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse layers and auxiliary tables."""
    layers = get_stored_layers(_get_warehouse(args))
    register_auxiliary_tables(layers.warehouse)
    _show_or_write(layers.sql(args.statement, dict(args.param)), args.output)


def query(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _show_or_write(QUERIES[args.name](_get_spark_session(), args.data_dir), args.output)


def queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "source": {
        "help": "a zip or CSV file, a folder of them, or a .parquet table of archives"
    },
    "deliveries": {"help": "a Parquet table of sales rows with load_no and loaded_at"},
    "statement": {"help": "SQL, with :name for each parameter"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "as listed by the queries command",
    },
    "data_dir": {"help": "the folder of input tables"},
    "load_no": {"type": int, "help": "the number of a delivered load"},
    "--prefix": {
        "default": "",
        "help": "put before the names of the layers' databases",
    },
    "--fields": {
        "type": int,
        "default": STANDARD_DIALECT.field_count,
        "help": "fields per CSV line",
    },
    "--landing": {
        "help": "a folder of headerless CSV files, instead of the warehouse's own"
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the files that are already loaded",
    },
    "--batches": {
        "type": int,
        "default": 1,
        "help": "with --resume, the number of commits",
    },
    "--buckets": {
        "type": int,
        "help": "the order ledger's buckets, instead of a number by size",
    },
    "--unchecked": {"action": "store_true", "help": "hold back no load and no row"},
    "--strict": {
        "action": "store_true",
        "help": "also write a layer whose keys are enforced",
    },
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
    "--snapshot": {
        "help": "a Parquet copy of the channel mart, instead of the stored snapshot"
    },
    "--store-violations": {
        "action": "store_true",
        "help": "also store the offending rows",
    },
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
}
_COMMANDS: dict[Callable[[argparse.Namespace], None], str] = {
    run: "source warehouse --prefix --fields",
    stage: "source warehouse --prefix",
    load: "warehouse --prefix --fields --landing --resume --batches",
    follow: "warehouse --prefix --fields --landing --every",
    replay: "warehouse --prefix --fields",
    build: "warehouse --prefix --strict",
    snapshot: "warehouse --prefix",
    check: "warehouse --prefix --snapshot --store-violations",
    deliver: "deliveries warehouse --prefix --buckets --unchecked",
    withdraw: "warehouse load_no --prefix",
    compact: "warehouse --prefix --buckets",
    sql: "warehouse statement --prefix --param --output",
    query: "name data_dir --output",
    queries: "",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if data quality checks failed."""
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(action.__name__, help=action.__doc__)
        subparser.set_defaults(action=action)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except report.ChecksFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse, args.prefix)


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
