"""Append CSV lines to the raw table and quarantine invalid lines."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.splitting import split_by_range
from tallyhouse.plans.ingest.parsing import STANDARD_DIALECT, Dialect, parse_lines
from tallyhouse.schema import LINE, SALES, Layout
from tallyhouse.sources.journal import CommitLog, all_steps
from tallyhouse.sources.warehouse import Table, View, Warehouse

# File lineage: the path for a file loaded in place, otherwise its source archive and member.
_SOURCE: Layout = {
    "source_file": "string",
    "archive_id": "bigint",
    "archive_name": "string",
    "member_name": "string",
}
_FILE: Layout = {**_SOURCE, "file_id": "bigint"}
_FILE_KEY_COLUMNS = [name for name in _FILE if name != "archive_id"]
_LOADED_COLUMNS = ["file_id", "line_no", *SALES]
_REJECTED: Layout = {**_FILE, **LINE, "reason": "string", "bad_column": "string"}

PARSED_LINES = Table(
    "raw",
    "parsed_lines",
    {**_REJECTED, **SALES, "batch_no": "bigint", "accepted": "boolean"},
    partition_by="batch_no",
    split_by="accepted",
)
COMPLETED_FILES = Table(
    "raw", "finished_files", {**_FILE, "batch_no": "bigint"}, "batch_no"
)
RAW_SALES = View(
    "raw",
    "raw_sales_data",
    f"SELECT {', '.join([*_LOADED_COLUMNS, *_SOURCE])}, batch_no FROM {{parsed_lines}} WHERE accepted",
    (PARSED_LINES,),
)
REJECTED_LINES = View(
    "raw",
    "rejected_lines",
    f"SELECT {', '.join(_REJECTED)} FROM {{parsed_lines}} WHERE NOT accepted",
    (PARSED_LINES,),
)

_REPLAY = "replay"


class RawLoader:
    """Loads CSV lines in atomic batches.

    Each batch writes its accepted rows, rejected lines and list of completed files in one commit.
    Input lines have ``file_id``, ``line_no`` and ``line_text``, plus optional source columns.
    """

    def __init__(self, warehouse: Warehouse, dialect: Dialect = STANDARD_DIALECT):
        self.warehouse = warehouse
        self.dialect = dialect
        views = dict.fromkeys([RAW_SALES, View.of(COMPLETED_FILES)], all_steps)
        self.journal = CommitLog(
            warehouse, "raw_load", views | {REJECTED_LINES: _batches_since_last_replay}
        )

    def sales(self) -> DataFrame:
        """Return the file id, line number and sales columns of every accepted line."""
        return self.journal.read(RAW_SALES).select(*_LOADED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines that have not been recovered, each with its first error."""
        return self.journal.read(REJECTED_LINES)

    def load(self, lines: DataFrame, label: str = "") -> None:
        """Append the lines as one batch. Loading the same lines again creates duplicates.

        Pass a ``label`` to make retries idempotent: a labeled batch is loaded only once.
        """
        if not label or label not in self.journal.labels().values():
            self.journal.commit(self.stage(lines), label=label)

    def load_new_files(
        self,
        files: DataFrame,
        batches: int = 1,
        read_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    ) -> int:
        """Load the files not completed by an earlier attempt and return the number of batches.

        ``files`` holds either lines or rows that ``read_lines`` converts to lines, which avoids
        opening completed files. More ``batches`` means less work is lost if an attempt fails.
        """
        pending = self.unfinished(files, batches)
        for batch in pending:
            self.load(read_lines(batch))
        return len(pending)

    def unfinished(self, files: DataFrame, batches: int) -> list[DataFrame]:
        """Return the rows of pending files in at most ``batches`` batches of whole files."""
        completed = self.journal.read(COMPLETED_FILES).select(*_FILE_KEY_COLUMNS)
        pending = null_safe_join(
            _add_missing_source_columns(files),
            completed,
            _FILE_KEY_COLUMNS,
            "left_anti",
        )
        return split_by_range(pending, "file_id", batches)

    def stage(self, lines: DataFrame) -> int:
        """Write the lines as the next batch without committing it, and return its number.

        Each line is parsed and written once, to the batch's accepted or rejected partition.
        """
        batch_no = self.journal.next_number()
        accepted = isnull("reason")
        parsed = parse_lines(_add_missing_source_columns(lines), self.dialect)
        status_columns = {
            "accepted": accepted,
            "line_text": when(~accepted, col("line_text")),
        }
        sales_columns = {name: when(accepted, col(name)) for name in SALES}
        self.journal.stage(
            PARSED_LINES, batch_no, parsed.withColumns(status_columns | sales_columns)
        )
        staged = self.warehouse.read(PARSED_LINES).filter(col("batch_no") == batch_no)
        self.journal.stage(COMPLETED_FILES, batch_no, staged.select(*_FILE).distinct())
        return batch_no

    def replay_quarantine(self) -> DataFrame:
        """Reparse the quarantine leniently, move recovered rows to the raw table and return them."""
        lenient_loader = RawLoader(self.warehouse, replace(self.dialect, lenient=True))
        batch_no = lenient_loader.stage(self.quarantine().drop("reason", "bad_column"))
        self.journal.commit(batch_no, label=_REPLAY)
        return (
            self.journal.read(RAW_SALES)
            .filter(col("batch_no") == batch_no)
            .select(*_LOADED_COLUMNS)
        )

    def file_summary(self) -> DataFrame:
        """Return the loaded and rejected row counts, total units and order date range per file."""
        lines = self.sales().unionByName(self.quarantine(), allowMissingColumns=True)
        return lines.groupBy("file_id").agg(
            count_if(isnull("reason")).alias("loaded_rows"),
            count("reason").alias("rejected_rows"),
            F.sum("units_sold").alias("total_units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )


def _batches_since_last_replay(labels: Mapping[int, str]) -> list[int]:
    """Return the batches from the last replay onward, as a replay rewrites all unrecovered lines."""
    last_replay = max((n for n, label in labels.items() if label == _REPLAY), default=0)
    return [batch_no for batch_no in labels if batch_no >= last_replay]


def _add_missing_source_columns(df: DataFrame) -> DataFrame:
    missing = {name: dtype for name, dtype in _SOURCE.items() if name not in df.columns}
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )
